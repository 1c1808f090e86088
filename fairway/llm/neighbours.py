"""Approximate nearest neighbours by inner product.

Vectors are dealt into shards of bounded size. Each shard gets a hierarchical navigable
small-world graph: every level holds a random part of the level below, and links each
vector to close ones that lie in different directions. The graph is kept as flat arrays, so a
shard is one row of a table. Queries travel in blocks to every shard and descend its levels
side by side; the best of all shards are merged.

For the graph, a component is added that gives all vectors one length. Inner products with
a query don't change, and the nearest by inner product becomes the nearest by angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.llm.storage import stored
from fairway.llm.words import mix

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 2048
#: Links of a vector, twice as many on the lowest level; one vector in so many rises a level.
LINKS = 16
#: Close vectors among which links are chosen.
CHOICE = 48
#: Vectors that a search keeps in view, and those it follows up at once.
BEAM = 96
STEP = 4

INDEX = "size int, shard long, ids binary, vectors binary, kinds binary, levels array<binary>, links array<binary>"


def _levelled(vectors: np.ndarray) -> np.ndarray:
    """Vectors with the component that makes them equally long."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def _linked(vectors: np.ndarray, most: int) -> np.ndarray:
    """Links among the given vectors: one row each, filled up with -1."""
    n = len(vectors)
    choice = min(CHOICE, n - 1)
    if choice < 1:
        return np.full((n, 1), -1, np.int32)
    chosen = []
    for at in range(0, n, 512):
        own = np.arange(at, min(at + 512, n))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        close = np.argpartition(-near, choice - 1, axis=1)[:, :choice]
        value = np.take_along_axis(near, close, axis=1)
        order = np.argsort(-value, axis=1)
        close, value = np.take_along_axis(close, order, axis=1), np.take_along_axis(value, order, axis=1)
        others = vectors[close]
        between = others @ others.transpose(0, 2, 1)
        taken = np.zeros(close.shape, dtype=bool)
        for k in range(choice):
            # A vector that is nearer to one already linked can be reached through that one.
            hidden = (taken & (between[:, k] > value[:, k, None])).any(axis=1)
            taken[:, k] = ~hidden & (taken.sum(axis=1) < most // 2)
        taken[:, : min(4, choice)] = True
        row, k = np.nonzero(taken)
        chosen.append(np.column_stack([own[row], close[row, k]]))
    pairs = np.concatenate(chosen)
    pairs = np.unique(np.concatenate([pairs, pairs[:, ::-1]]), axis=0)
    value = np.einsum("ij,ij->i", vectors[pairs[:, 0]], vectors[pairs[:, 1]])
    pairs = pairs[np.lexsort((-value, pairs[:, 0]))]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    pairs, place = pairs[place < most], place[place < most]
    links = np.full((n, most), -1, np.int32)
    links[pairs[:, 0], place] = pairs[:, 1]
    return links


def build_graph(vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Members and links of every level, from the lowest up; links count within the level."""
    vectors = _levelled(vectors)
    draw = mix(np.arange(1, len(vectors) + 1, dtype=np.uint64)) / 2.0**64
    levels, links, members = [], [], np.arange(len(vectors), dtype=np.int32)
    while True:
        levels.append(members)
        links.append(_linked(vectors[members], LINKS if links else 2 * LINKS))
        above = members[draw[members] < float(LINKS) ** -len(levels)]
        if len(members) <= BEAM or not len(above):
            return levels, links
        members = above


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], links: list[np.ndarray],
                 queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Places of the vectors found nearest to each query; -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    found = np.broadcast_to(levels[-1][:beam], (len(queries), min(beam, len(levels[-1])))).astype(np.int64)
    for members, near in zip(levels[::-1], links[::-1]):
        inner = np.full(len(vectors), -1, np.int64)
        inner[members] = np.arange(len(members))
        own = vectors[members]
        view = np.full((len(queries), beam), -1, np.int64)
        view[:, : found.shape[1]] = np.where(found >= 0, inner[found], -1)
        value = np.where(view >= 0, np.einsum("bkd,bd->bk", own[view], queries), -np.inf)
        seen = np.zeros((len(queries), len(members) + 1), dtype=bool)
        seen[rows, view] = True
        open_ = view >= 0
        active = np.arange(len(queries))
        while len(active):
            here = np.arange(len(active))[:, None]
            rank = np.where(open_[active], value[active], -np.inf)
            best = np.argpartition(-rank, STEP - 1, axis=1)[:, :STEP]
            going = np.take_along_axis(rank, best, axis=1) > -np.inf
            open_[active[:, None], best] = False
            step = near[np.where(going, view[active[:, None], best], 0)]
            step = np.where(going[:, :, None], step, -1).reshape(len(active), -1).astype(np.int64)
            step.sort(axis=1)
            new = (step >= 0) & ~seen[active[:, None], step]
            new[:, 1:] &= step[:, 1:] != step[:, :-1]
            seen[active[:, None], step] = True
            reached = np.where(new, np.einsum("bkd,bd->bk", own[step], queries[active]), -np.inf)
            all_value = np.concatenate([value[active], reached], axis=1)
            top = np.argpartition(-all_value, beam - 1, axis=1)[:, :beam]
            all_view = np.concatenate([view[active], np.where(new, step, -1)], axis=1)
            all_open = np.concatenate([open_[active], new], axis=1)
            value[active] = all_value[here, top]
            view[active] = np.where(value[active] > -np.inf, all_view[here, top], -1)
            open_[active] = all_open[here, top] & (view[active] >= 0)
            active = active[open_[active].any(axis=1)]
        found = np.where(view >= 0, members[view], -1)
    return found


def _index(key: tuple, table: pa.Table) -> pa.Table:
    size = key[0].as_py()
    ids = table.column("vec_id").to_numpy()
    column = table.column("embedding").combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, size)
    # One vector for an id: the first in byte order where rows with an id disagree.
    raw = [v.tobytes() for v in vectors]
    order = sorted(range(len(ids)), key=lambda i: (ids[i], raw[i]))
    keep = [i for k, i in enumerate(order) if not k or ids[i] != ids[order[k - 1]]]
    ids, raw = ids[keep], [raw[i] for i in keep]
    names: dict[bytes, int] = {}
    kinds = np.array([names.setdefault(r, len(names)) for r in raw], np.int32)
    distinct = np.frombuffer(b"".join(names), np.float32).reshape(-1, size)
    levels, links = build_graph(distinct)
    return pa.Table.from_pylist([{
        "size": size, "shard": key[1].as_py(), "ids": ids.tobytes(), "vectors": distinct.tobytes(),
        "kinds": kinds.tobytes(), "levels": [x.tobytes() for x in levels], "links": [x.tobytes() for x in links],
    }], pa.schema([("size", pa.int32()), ("shard", pa.int64()), *[(n, pa.binary()) for n in ("ids", "vectors", "kinds")],
                   *[(n, pa.list_(pa.binary())) for n in ("levels", "links")]]))


def _queries(every: int):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, kinds = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["kinds"], np.int32)
                vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["size"])
                mine = np.flatnonzero(ids % every == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(mine), row["size"], np.int32)), pa.array(ids[mine]),
                     pa.array([vectors[k].tobytes() for k in kinds[mine]], pa.binary())],
                    ["size", "query_id", "query"])

    return pick


def _search(count: int):
    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not shard.num_rows or not block.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        row = shard.slice(0, 1).to_pylist()[0]
        size = row["size"]
        ids, kinds = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["kinds"], np.int32)
        vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, size)
        levels = [np.frombuffer(x, np.int32) for x in row["levels"]]
        links = [np.frombuffer(x, np.int32).reshape(len(m), -1) for x, m in zip(row["links"], levels)]
        own = block.column("query_id").to_numpy()
        queries = np.frombuffer(b"".join(block.column("query").to_pylist()), np.float32).reshape(-1, size)
        found = search_graph(vectors, levels, links, queries, max(BEAM, 2 * count))
        query, place = np.nonzero(found >= 0)
        kind = found[query, place]
        score = np.einsum("ij,ij->i", vectors[kind].astype(np.float64), queries[query].astype(np.float64))
        # Equal vectors are one in the graph; each stands for its smallest ids.
        order = np.argsort(kinds, kind="stable")
        first = np.searchsorted(kinds[order], np.arange(len(vectors) + 1))
        held = np.minimum(np.diff(first)[kind], count + 1)
        at = np.repeat(np.arange(len(kind)), held)
        member = order[first[kind[at]] + np.arange(len(at)) - np.repeat(np.cumsum(held) - held, held)]
        query, vec_id, score = own[query[at]], ids[member], score[at]
        other = query != vec_id
        query, vec_id, score = query[other], vec_id[other], score[other]
        order = np.lexsort((vec_id, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < count]
        return pa.table([pa.array(query[order]), pa.array(vec_id[order]), pa.array(score[order])], names)

    return search


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard of ``vec_id, embedding`` with its vectors and graph.

    Rows with a NULL id, or whose vector is NULL, empty, zero or holds a NULL or non-finite
    component, take no part. Vectors of different lengths go to different shards.
    """
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    clean = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(usable)
    shards = max(1, -(-clean.count() // SHARD_VECTORS))
    return stored(clean.groupBy(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
                  .applyInArrow(_index, INDEX), "vector-index")


def nearest_neighbours(vectors: DataFrame, count: int = 20, every: int = 20) -> DataFrame:
    """The ``count`` nearest vectors found for each ``vec_id`` divisible by ``every``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the largest inner products, in
    double precision, equal ones by the smaller id. A query does not find itself.
    """
    index = build_index(vectors)
    queries = stored(index.select("size", "ids", "vectors", "kinds")
                     .mapInArrow(_queries(every), "size int, query_id long, query binary"), "vector-queries")
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    shards = index.select("size", F.col("shard").alias("asked_shard"))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).join(shards, "size")
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = spread.groupBy("size", "shard", "block").cogroup(
        asked.groupBy("size", "asked_shard", "block")).applyInArrow(
        _search(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"))
