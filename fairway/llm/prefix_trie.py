"""What dialogues share from their first turn on, as a tree of common beginnings.

A node stands for the same first turns in one or more dialogues; below it the dialogues part.
A model that keeps what it has read of a beginning need not read it again for the other
dialogues that share it, and the sums over subtrees say how much that saves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairway.llm.contraction import subtree_totals
from fairway.llm.ordering import numbered
from fairway.llm.storage import stored

#: Turns of a dialogue whose beginnings one task works out.
BLOCK_TURNS = 1024
#: Ids are written out in runs of 2**16 neighbouring numbers.
RUN_BITS = 16
#: A beginning is told by its length and two hashes.
PREFIX = ["depth", "first_hash", "second_hash"]


def _beginnings(turns: DataFrame) -> DataFrame:
    """A row for each turn: ``conv_id``, the beginning that ends with it, the one before it
    (``before_*``), the turn's ``chars`` and whether it is the dialogue's ``last``."""
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("first"), F.xxhash64(text, role, F.lit(1)).alias("second"))
    placed = numbered(said, ["conv_id"], ["turn", "role", "text"], ["chars", "first", "second"], "turns")
    # A beginning's hash joins those of its turns, each mixed with its place.
    hashes = ["first_hash", "second_hash"]
    placed = placed.select("conv_id", "at", "chars", (F.col("at") + 1).alias("depth"),
                           (F.col("at") + 1 == F.col("of")).alias("last"), F.expr(f"at div {BLOCK_TURNS}").alias("block"),
                           F.xxhash64("first", "at").alias("first_hash"), F.xxhash64("second", "at").alias("second_hash"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv_id", "block").agg(*[F.bit_xor(h).alias(h) for h in hashes]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"earlier_{h}") for h in hashes])
    so_far = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.withColumns({f"own_{h}": F.bit_xor(h).over(so_far) for h in hashes}).join(blocks, ["conv_id", "block"])
    whole = {h: F.col(f"own_{h}").bitwiseXOR(F.col(f"earlier_{h}")) for h in hashes}
    return joined.select("conv_id", "depth", "chars", "last", *[whole[h].alias(h) for h in hashes],
                         *[whole[h].bitwiseXOR(F.col(h)).alias(f"before_{h}") for h in hashes])


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each beginning's texts, which follow each other in order."""
    schema = pa.schema([(name, pa.int64()) for name in PREFIX] + [("ends_sha256", pa.string())])
    held, digest = None, None
    for batch in batches:
        finished = []
        for *prefix, ids in zip(*[batch[name].to_pylist() for name in (*PREFIX, "ids")]):
            if prefix == held:
                digest.update(b",")
            else:
                finished.append((held, digest))
                held, digest = prefix, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(finished, schema)
    yield _digest_rows([(held, digest)], schema)


def _digest_rows(finished: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(PREFIX, prefix), ends_sha256=digest.hexdigest()) for prefix, digest in finished if prefix], schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the dialogues that end with each beginning, however many."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    runs = ends.groupBy(*PREFIX, F.shiftright("conv_id", RUN_BITS).alias("run")).agg(ids.alias("ids"))
    in_order = runs.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "run").select(*PREFIX, "ids")
    return in_order.mapInArrow(_hashed_lists, "depth long, first_hash long, second_hash long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the dialogues in ``conv_id, turn, role, text``.

    A node is named by the smallest ``conv_id`` that starts with it and its ``depth`` in turns;
    the root, of depth 0, has all dialogues. ``n_convs`` counts the dialogues of a node,
    ``n_children`` its children, ``n_leaves`` the childless nodes in its subtree (itself
    included). ``saved_tokens`` sums over the subtree the characters that need not be read again:
    each node's last text, once for every dialogue but one. ``ends_sha256`` is the SHA-256 of the
    ids of the dialogues that end here, in order and comma-joined.

    Turns stand by ``turn`` (NULL first), then role and text; a NULL role or text is empty, a
    repeated row is a turn of its own, rows without ``conv_id`` are left out. ``conversations``
    may add ids (``conv_id``) of dialogues without a turn. Without any dialogue there are no rows.
    """
    beginnings = stored(_beginnings(turns), "beginnings")
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    everyone = known.where("conv_id is not null").distinct()
    nodes = beginnings.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        *[F.max(f"before_{h}").alias(f"before_{h}") for h in PREFIX[1:]])
    nothing = [F.lit(0).cast("long").alias(name) for name in PREFIX]
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *nothing, "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"), *[F.lit(None).cast("long").alias(f"before_{h}") for h in PREFIX[1:]])
    nodes = stored(nodes.unionByName(root).withColumn("id", F.monotonically_increasing_id()), "trie")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(h).alias(f"before_{h}") for h in PREFIX[1:]],
                           F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = stored(nodes.join(parents, ["depth", "before_first_hash", "before_second_hash"], "left").select(
        "id", "parent", "parent_conv_id"), "trie")
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    silent = everyone.join(beginnings.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(*nothing, "conv_id")
    ends = _end_digests(beginnings.where("last").select(*PREFIX, "conv_id").unionByName(silent))
    nodes = stored(
        nodes.join(placed, "id").join(children, "id", "left").join(ends, PREFIX, "left").select(
            "id", "conv_id", "depth", "parent", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "trie")
    totals = subtree_totals(
        nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), ["n_leaves", "saved_tokens"])
    return nodes.drop("saved_tokens", "parent").join(totals, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
