"""A Merkle manifest: one hash for a dataset, and a short proof for each of its rows.

The rows of every part of the dataset are leaves of a tree in which up to three neighbours
are hashed into one node; the roots of the parts are the leaves of one more such tree. Whoever
knows the root can check a row with the hashes beside its path and needs no other row.

A tree is stored in blocks, aligned subtrees of ``BLOCK_LEVELS`` levels, one a row. A block's
nodes lie in van Emde Boas order: the upper half of its levels first, then one by one the
subtrees that hang from it, each laid out in the same way. The roots of the blocks are the
leaves of the next blocks up, until one block is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.ordering import numbered
from fairway.llm.storage import stored

#: Nodes that are hashed into one.
ARITY = 3
#: Levels from a block's leaves to its root; it has at most 243 leaves.
BLOCK_LEVELS = 5
BLOCK_LEAVES = ARITY**BLOCK_LEVELS
#: Blocks whose proofs are held at once.
PROVED_BLOCKS = 16

SIBLINGS = "array<struct<left:string,right:string>>"


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (hex) of a row's values, each after its length in bytes, so that no two rows
    read alike; a NULL is ``-``."""
    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[framed(c) for c in columns]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its path."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of each level of a full tree lie, from its top; it has ``levels`` of them."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    hanging = np.arange(ARITY ** len(upper))[:, None]
    first = sum(map(len, upper)) + hanging * sum(map(len, lower))
    return [*upper, *[(first + level).ravel() for level in lower]]


def _widths(leaves: int, height: int) -> list[int]:
    """Nodes of each level, from the top, over so many leaves."""
    return [-(-leaves // ARITY ** (height - depth)) for depth in range(height + 1)]


def build_block(leaves: bytes, height: int) -> np.ndarray:
    """All nodes of a block (32 bytes each) over its leaves, in their layout."""
    place = addresses(height + 1)
    nodes = np.zeros((sum(map(len, place)), 32), dtype=np.uint8)
    widths = _widths(len(leaves) // 32, height)
    nodes[place[height][: widths[height]]] = np.frombuffer(leaves, dtype=np.uint8).reshape(-1, 32)
    for depth in range(height - 1, -1, -1):
        below = nodes[place[depth + 1][: widths[depth + 1]]].tobytes().hex().encode()
        run = 64 * ARITY
        hashed = b"".join(hashlib.sha256(below[i : i + run]).digest() for i in range(0, len(below), run))
        nodes[place[depth][: widths[depth]]] = np.frombuffer(hashed, dtype=np.uint8).reshape(-1, 32)
    return nodes


def block_siblings(nodes: np.ndarray, leaves: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands left and right of every leaf's path in its block: a row for each leaf, with
    a text for each level from the leaves up."""
    place, widths = addresses(height + 1), _widths(leaves, height)
    sides = np.empty((2, leaves, height), dtype=object)
    for depth in range(height, 0, -1):
        text = nodes[place[depth][: widths[depth]]].tobytes().hex()
        run = 64 * ARITY
        at = range(0, len(text), 64)
        left = np.array([text[i - i % run : i] for i in at], dtype=object)
        right = np.array([text[i + 64 : i - i % run + run] for i in at], dtype=object)
        above = np.arange(leaves) // ARITY ** (height - depth)
        sides[0, :, height - depth], sides[1, :, height - depth] = left[above], right[above]
    return sides[0], sides[1]


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = [build_block(b"".join(leaves.as_py()), height.as_py())
                 for leaves, height in zip(batch["leaves"], batch["levels"])]
        columns = [batch[c] for c in ("tree", "at", "height", "levels", "rows")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([n.tobytes() for n in nodes]), pa.array([n[0].tobytes() for n in nodes])],
            ["tree", "at", "height", "levels", "rows", "nodes", "top"])


def _proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), PROVED_BLOCKS):
            batch = whole.slice(start, PROVED_BLOCKS)
            siblings, leaves, paths, blocks = [], [], [0], [0]
            for nodes, height, rows in zip(batch["nodes"], batch["levels"], batch["rows"]):
                height, n = height.as_py(), len(rows)
                nodes = np.frombuffer(nodes.as_buffer(), dtype=np.uint8).reshape(-1, 32)
                siblings.append(np.stack(block_siblings(nodes, n, height)).reshape(2, -1))
                text = nodes[addresses(height + 1)[height][:n]].tobytes().hex()
                leaves += [text[i : i + 64] for i in range(0, len(text), 64)]
                paths += range(paths[-1] + height, paths[-1] + height * n + 1, height) if height else [paths[-1]] * n
                blocks.append(blocks[-1] + n)
            left, right = np.concatenate(siblings, axis=1)
            sides = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())],
                                               ["left", "right"])
            proofs = pa.StructArray.from_arrays(
                [pa.array(leaves, pa.string()), pa.ListArray.from_arrays(pa.array(paths, pa.int32()), sides)],
                ["leaf", "siblings"])
            yield pa.RecordBatch.from_arrays(
                [batch["rows"], pa.ListArray.from_arrays(pa.array(blocks, pa.int32()), proofs), batch["above"]],
                ["rows", "proofs", "above"])


def grow_trees(leaves: DataFrame) -> list[DataFrame]:
    """Build all trees from ``tree, at, of, leaf, row``: the ``at``-th of a tree's ``of`` leaves,
    with whatever ``row`` describes it. Returns the stored blocks, bottom ones first."""
    height = sum(F.when(F.col("of") > ARITY**k, 1).otherwise(0) for k in range(39))
    nodes = leaves.select("tree", "at", height.cast("int").alias("height"), "leaf", "row")
    blocks = []
    while True:
        held = F.sort_array(F.collect_list(F.struct("at", "leaf", "row")))
        grouped = nodes.groupBy("tree", F.expr(f"at div {BLOCK_LEAVES}").alias("block")).agg(
            F.max("height").alias("height"), held.alias("held"))
        prepared = grouped.select("tree", F.col("block").alias("at"), "height",
                                  F.least("height", F.lit(BLOCK_LEVELS)).alias("levels"),
                                  F.col("held.row").alias("rows"), F.col("held.leaf").alias("leaves"))
        schema = prepared.drop("leaves").schema.add("nodes", "binary").add("top", "binary")
        blocks.append(stored(prepared.mapInArrow(_built, schema), "manifest"))
        higher = blocks[-1].where(F.col("height") > BLOCK_LEVELS)
        if higher.isEmpty():
            return blocks
        nodes = higher.select("tree", "at", (F.col("height") - BLOCK_LEVELS).alias("height"), F.col("top").alias("leaf"),
                              F.struct("tree", "at").alias("row"))


def tree_tops(blocks: list[DataFrame]) -> DataFrame:
    """``tree, top`` for every tree: the hash (hex) of the node that no other stands above."""
    tops = [level.where(F.col("height") <= BLOCK_LEVELS).select("tree", F.lower(F.hex("top")).alias("top"))
            for level in blocks]
    return tops[0] if len(tops) == 1 else tops[0].unionByName(tree_tops(blocks[1:]))


def prove(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row, leaf, siblings`` of every leaf, with the columns of ``above``, which has a row for
    each ``tree`` and in ``siblings`` what stands beside the tree's own way up."""
    rest = [c for c in above.columns if c not in ("tree", "siblings")]
    higher = None
    for level in reversed(blocks):
        outer = above.withColumn("at", F.lit(0).cast("long"))
        topmost = level.where(F.col("height") <= BLOCK_LEVELS).join(outer, ["tree", "at"])
        held = topmost if higher is None else topmost.unionByName(
            level.where(F.col("height") > BLOCK_LEVELS).join(higher, ["tree", "at"]))
        held = held.select("rows", "levels", "nodes", F.struct("siblings", *rest).alias("above"))
        schema = held.select("rows", F.lit(None).cast(f"array<struct<leaf:string,siblings:{SIBLINGS}>>").alias("proofs"),
                             "above").schema
        each = held.mapInArrow(_proved, schema).select(F.inline(F.arrays_zip("rows", "proofs")), "above")
        proofs = each.select(F.col("rows").alias("row"), "proofs.leaf",
                             F.concat("proofs.siblings", "above.siblings").alias("siblings"),
                             *[F.col(f"above.{c}").alias(c) for c in rest])
        higher = proofs.select("row.*", "siblings", *rest) if level is not blocks[0] else None
    return proofs


def merkle_proofs(rows: DataFrame, part: str, order: str, leaf: Column, keep: Sequence[Column | str]) -> DataFrame:
    """``row, leaf, siblings, subroot, root`` for every row of a dataset.

    ``leaf`` is the row's own hash (hex), ``siblings`` lists the hashes left and right of its
    path from the leaf up, ``subroot`` is the top of its part's tree and ``root`` that of the
    dataset. ``row`` holds the columns named in ``keep``, whatever they are called. The rows of a part stand by
    ``order``, then by their hash, the parts by ``part``, NULL first. Equal rows are leaves
    of their own. An empty dataset has no rows and no root.
    """
    leaves = rows.select(F.struct(F.col(part).alias("part")).alias("tree"), F.col(order).alias("order"),
                         F.unhex(leaf).alias("leaf"), F.struct(*keep).alias("row"))
    blocks = grow_trees(numbered(leaves, ["tree"], ["order", "leaf"], ["leaf", "row"], "manifest-rows"))
    parts = tree_tops(blocks).select(F.struct(F.lit(0).alias("part")).alias("tree"), F.col("tree.part").alias("order"),
                                     F.unhex("top").alias("leaf"), F.col("tree").alias("row"))
    upper = grow_trees(numbered(parts, ["tree"], ["order"], ["leaf", "row"], "manifest-parts"))
    none = F.array().cast(SIBLINGS)
    roots = tree_tops(upper).select("tree", none.alias("siblings"), F.col("top").alias("root"))
    above = stored(prove(upper, roots).select(
        F.col("row").alias("tree"), "siblings", F.col("leaf").alias("subroot"), "root"), "manifest-parts")
    return prove(blocks, above)
