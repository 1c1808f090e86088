"""Recall and exact scores of the neighbour search against all inner products."""

import numpy as np
import pytest

from fairway.llm import neighbours
from fairway.llm.neighbours import embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, query_id string"


def exact(vectors, count, every):
    ids = np.array(sorted(vectors))
    all_ = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for i in ids[ids % every == 0]:
        score = all_ @ np.array(vectors[i], np.float32).astype(float)
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != i][:count]
        out[i] = [(ids[k], score[k]) for k in order]
    return out


def compare(rows, want):
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == want.keys()
    assert all(len(got[q]) == len(want[q]) for q in want)
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / max(1, len(want[q])) for q in want])


def test_recall_on_clusters_of_uneven_length(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    vectors = {i: list(map(float, (centres[i % 12] + 0.5 * rng.normal(size=24)) * rng.uniform(0.5, 2)))
               for i in range(2000)}
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    assert compare(nearest_neighbours(frame).collect(), exact(vectors, 20, 20)) > 0.95


def test_equal_vectors_and_odd_rows(spark):
    vectors = {i: [1.0, float(i % 3), 0.5] for i in range(90)}
    odd = [(100, None), (120, [0.0, 0.0, 0.0]), (140, [1.0, None, 1.0]), (160, [1.0, float("nan"), 1.0]),
           (180, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (200, []), (20, vectors[20])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], SCHEMA)
    want = exact(vectors, 20, 20)
    got = nearest_neighbours(frame).collect()
    assert compare(got, want) == 1.0
    for r in got:
        assert (r.vec_id, pytest.approx(r.score)) == want[r.query_id][r.rank - 1]
    assert nearest_neighbours(frame.where("vec_id = 20")).count() == 0
    assert nearest_neighbours(frame.limit(0)).count() == 0


def test_recall_on_stored_embeddings(spark, sf001):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    assert compare(embedding_neighbours(spark, sf001).collect(), exact(vectors, 20, 20)) > 0.95
