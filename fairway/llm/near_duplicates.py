"""Near-duplicate documents by a chosen-path similarity join of their word shingles.

Documents with equal shingle sets are joined first and stand behind the one with the
smallest id. The others go down several independent trees. A tree's root deals documents
out by one minwise token; a node that holds too many deals them out again by tokens chosen
for that node; documents in a small node are compared with one another. Two documents with
nearly equal sets agree in almost every token, so they meet in at least one tree but for a
chance of 0.15 to the number of trees at the similarity bound.

A large group of near copies stays together however often it is dealt out. So a large node
is first compared in parts, which links such a group through the different parts it has in
each tree. A node that is one component by then is done. Where one component has most of
the documents, the others are compared with everything there, in blocks, and so they are in
a node of a few pieces; any other node branches.

Token agreement only selects candidates: links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.components import connected_components
from fairway.llm.storage import stored
from fairway.llm.words import distinct_in_rows, mix, shingles, slices, split_words
from fairway.operators.joins import join_side_table

TREES = 8
TOKENS = 32
#: Tokens by which a large node deals its documents out again.
BRANCHES = 2
#: Documents, and shingles of theirs, that are compared in one piece.
NODE_DOCUMENTS = 4000
NODE_SHINGLES = 2_000_000
#: A node of so many pieces at most is compared in blocks sooner than dealt out again.
BLOCK_PARTS = 8

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, tokens binary"
_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, value = distinct_in_rows(*shingles(split_words(batch.column("text")), size))
            count = np.bincount(row, minlength=batch.num_rows)
            filled = np.flatnonzero(count)
            tokens = np.zeros((batch.num_rows, TOKENS), np.uint32)
            keys = np.zeros((2, batch.num_rows), np.uint64)
            if len(filled):
                first = np.searchsorted(row, filled)
                keys[0, filled] = np.add.reduceat(value, first)
                keys[1, filled] = np.add.reduceat(mix(value ^ _SEEDS[0]), first)
                for k, seed in enumerate(_SEEDS):
                    draws = (value * (seed | np.uint64(1))) >> np.uint64(32)
                    tokens[filled, k] = np.minimum.reduceat(draws, first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), *[pa.array(k.view(np.int64)) for k in keys],
                 pa.array([t.tobytes() for t in tokens], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "tokens"])

    return sign


def _sets(size: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, value = distinct_in_rows(*shingles(split_words(batch.column("text")), size))
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([value[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                ["doc_id", "shingles"])

    return collect


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that come sorted by ``key``, in tables that split no group."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None:
        yield held


def _merged(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected place of each of ``n`` places, given pairs of them."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _candidates(similarity: float):
    """Groups of documents in one node whose tokens agree enough to be compared in full."""
    spread = np.sqrt(similarity * (1 - similarity) / TOKENS)
    least = int((similarity - 4.5 * spread) * TOKENS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "task"):
            task, doc, component = [table.column(c).to_numpy() for c in ("task", "doc", "component")]
            size = table.column("size").to_numpy().astype(float)
            tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            left, right, step = [], [], 1
            at = np.arange(len(task))
            while len(at):
                at = at[at + step < len(task)]
                at = at[task[at] == task[at + step]]
                far = at + step
                near = at[(component[at] != component[far])
                          & (np.minimum(size[at], size[far]) >= similarity * np.maximum(size[at], size[far]))]
                near = near[(tokens[near] == tokens[near + step]).sum(axis=1) >= least]
                left.append(near)
                right.append(near + step)
                step += 1
            a, b = [np.concatenate([*x, np.zeros(0, np.int64)]) for x in (left, right)]
            if not len(a):
                continue
            label = _merged(len(task), a, b)
            used = np.unique(np.concatenate([a, b]))
            # The same documents found together again, in another tree, get the same name.
            names = np.zeros(len(task), np.uint64)
            np.add.at(names, label[used], mix(doc[used].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(names[label[used]].view(np.int64)), pa.array(doc[used])],
                                             ["cluster", "doc"])

    return compare


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the first one that it is connected with through similar sets."""
    per_cent = round(100 * similarity)
    sizes = np.array([len(s) for s in sets])
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(values, np.cumsum(sizes)[:-1])
    root = np.full(len(sets), -1)
    marked = np.zeros(int(values.max()) + 1 if len(values) else 1, dtype=bool)
    rest = np.arange(len(sets))
    while len(rest):
        first, queue = rest[0], [rest[0]]
        root[first] = first
        rest, flat = rest[1:], None
        while queue and len(rest):
            at = queue.pop()
            if flat is None:
                flat = np.concatenate([own[i] for i in rest])
                starts = np.cumsum(sizes[rest]) - sizes[rest]
            marked[own[at]] = True
            common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own[at]] = False
            near = 100 * common >= per_cent * (sizes[rest] + sizes[at] - common)
            if near.any():
                root[rest[near]] = first
                queue += list(rest[near])
                rest, flat = rest[~near], None
    return root


def _confirmed(similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "cluster"):
            cluster, doc = table.column("cluster").to_numpy(), table.column("doc").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
            bounds = np.append(np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1])), len(cluster))
            other = np.concatenate([doc[a:b][linked(sets[a:b], similarity)]
                                    for a, b in zip(bounds[:-1], bounds[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(other)], ["a", "b"])

    return confirm


def _links(rows: DataFrame, sets_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Links found by comparing the rows ``task, doc, size, tokens, component`` of each task."""
    clusters = stored(
        rows.select("task", "doc", "size", "tokens", "component")
        .repartition("task").sortWithinPartitions("task")
        .mapInArrow(_candidates(similarity), "cluster long, doc long").distinct(), "clusters")
    sets = sets_of(clusters.select(F.col("doc").alias("doc_id")).distinct())
    return stored(
        clusters.join(sets.withColumnRenamed("doc_id", "doc"), "doc")
        .repartition("cluster").sortWithinPartitions("cluster")
        .mapInArrow(_confirmed(similarity), "a long, b long").where("a <> b").distinct(), "links")


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the documents (``doc_id, text``) that are linked by similar shingle sets.

    Two documents are linked when their sets of ``shingle_words`` consecutive words (A-Z
    lower-cased; a shorter text is one shingle) have a Jaccard similarity of ``similarity``
    (in whole hundredths) or more. Returns one row per row of ``docs``: ``doc_id,
    n_shingles, component_id`` (the smallest id reachable over links) and ``kept``, true for
    the document that gives its group the name. A NULL or wordless text has no shingles and
    no links. A row with a NULL ``doc_id`` is kept and has no component. Rows that share an
    id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(_signatures(shingle_words), SIGNATURE), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        wanted_texts = join_side_table(texts, wanted, "doc_id", "left_semi")
        return wanted_texts.mapInArrow(_sets(shingle_words), "doc_id long, shingles binary").dropDuplicates(["doc_id"])

    def token(k) -> F.Column:
        return F.substring("tokens", F.lit(4 * k + 1) if isinstance(k, int) else 4 * k + 1, F.lit(4))

    distinct = filled.join(copies, ["set_a", "set_b"]).where("doc_id = doc").select(
        "doc", F.col("n_shingles").alias("size"), "tokens")
    trees = F.array(*[F.xxhash64(F.lit(k), token(k)) for k in range(TREES)])
    nodes = stored(distinct.select("doc", "size", "tokens", F.col("doc").alias("component"),
                                   F.explode(trees).alias("node")), "nodes")
    links = None
    while True:
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.sum("size").alias("held")).where("n > 1")
        parts = F.ceil(F.greatest(F.col("n") / NODE_DOCUMENTS, F.col("held") / NODE_SHINGLES)).cast("long")
        rows = nodes.join(sizes.select("node", parts.alias("parts")), "node")
        part = F.pmod(F.xxhash64("doc", "node"), F.col("parts"))
        found = _links(rows.withColumn("task", F.xxhash64("node", part)), sets_of, similarity)
        groups = connected_components(found if links is None else links.union(found))
        links = groups.toDF("a", "b")

        # What is left: large nodes that hold more than one component.
        large = stored(
            rows.where("parts > 1").drop("component")
            .join(groups.withColumnRenamed("id", "doc"), "doc", "left")
            .withColumn("component", F.coalesce("component", "doc")), "large")
        shares = (
            large.groupBy("node", "component").count().groupBy("node")
            .agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("n"))
            .select("node", "n", F.col("most.component").alias("main"),
                    (F.col("n") - F.col("most.count")).alias("outside"))
        )
        large = large.join(shares.where("outside > 0"), "node")
        if large.isEmpty():
            break
        tight = (2 * F.col("outside") <= F.col("n")) | (F.col("parts") <= BLOCK_PARTS)
        blocks = F.ceil(F.col("outside") / NODE_DOCUMENTS).cast("long")

        def tasks(block_of: F.Column, part_of: F.Column) -> F.Column:
            return F.flatten(F.transform(block_of, lambda b: F.transform(
                part_of, lambda p: F.xxhash64("node", b, p))))

        def all_of(n: F.Column) -> F.Column:
            return F.sequence(F.lit(0).cast("long"), n - 1)

        one_part = tasks(all_of(blocks), F.array(F.pmod(F.xxhash64("doc"), "parts")))
        one_block = tasks(F.array(F.pmod(F.xxhash64("doc", F.lit(1)), blocks)), all_of(F.col("parts")))
        task = F.when(F.col("component") == F.col("main"), one_part).otherwise(F.array_union(one_part, one_block))
        against = large.where(tight).withColumn("task", F.explode(task))
        links = links.union(_links(against, sets_of, similarity))
        picks = [F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS)).cast("int") for k in range(BRANCHES)]
        children = F.array(*[F.xxhash64("node", pick, token(pick)) for pick in picks])
        nodes = stored(large.where(~tight).select("doc", "size", "tokens", "component",
                                                F.explode(children).alias("node")), "nodes")
        if nodes.isEmpty():
            groups = connected_components(links)
            break
    named = copies.join(groups.withColumnRenamed("id", "doc"), "doc", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc").alias("component"))
    joined = signed.join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return find_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"),
                                shingle_words=3, similarity=0.85)
