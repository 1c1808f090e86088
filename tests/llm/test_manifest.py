"""Merkle proofs against a tree built level by level in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairway.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root over ``leaves`` and each leaf's siblings as (left, right), from the leaf up."""
    paths, level, above = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(above):
            run = at - at % 3
            paths[leaf].append(("".join(level[run:at]), "".join(level[at + 1:run + 3])))
        level = ["".join(level[i:i + 3]) for i in range(0, len(level), 3)]
        level, above = [sha(x) for x in level], [at // 3 for at in above]
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 6])
def test_layout_holds_every_node_once(levels):
    place = manifest.addresses(levels)
    assert [len(p) for p in place] == [3**k for k in range(levels)]
    assert sorted(np.concatenate(place)) == list(range(sum(map(len, place))))
    if levels > 2:  # the subtrees under the upper half lie one after another
        lower = place[levels // 2]
        assert len(set(np.diff(lower))) == 1 and lower[0] == sum(3**k for k in range(levels // 2))


def proofs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, leaf string, tree string")
    leaf = manifest.row_hash(["doc_id", "source", "text"])
    out = manifest.merkle_proofs(frame, "source", "doc_id", leaf, ["doc_id", "source", F.col("tree").alias("root")])
    return out.withColumn("folded", manifest.fold(F.col("leaf"), F.col("siblings"))).collect()


def test_equals_plain_trees(spark):
    # Sources of sizes around full trees and blocks, texts with odd letters, NULLs and repeated rows.
    sizes = {None: 1, "a": 3, "b": 4, "Z": 9, "é": 10, "": 244, "big": 800}
    rows = [(i, source, None if i % 7 == 0 else f"tëxt {i}\n", "x", "y") for source, n in sizes.items() for i in range(n)]
    rows += [(5, "b", "same", "x", "y")] * 3 + [(None, "b", None, "x", "y")]
    want, subroots = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((r[0] is not None, r[0] or 0, row_hash(*r[:3])) for r in rows if r[1] == source))
        top, paths = plain_tree([leaf for *_, leaf in own])
        subroots.append(top)
        want[source] = sorted((leaf, top, path) for (*_, leaf), path in zip(own, paths))
    root, upper = plain_tree(subroots)
    got = proofs(spark, rows)
    assert len(got) == len(rows) and {r.root for r in got} == {r.folded for r in got} == {root}
    assert {r.row.root for r in got} == {"y"}
    for (source, expected), above in zip(want.items(), upper):
        mine = sorted((r.leaf, r.subroot, [tuple(s) for s in r.siblings]) for r in got if r.row.source == source)
        assert mine == [(leaf, top, path + above) for leaf, top, path in expected]


def test_lone_row_and_empty_table(spark):
    (only,) = proofs(spark, [(7, "s", "t", "x", "y")])
    assert only.leaf == only.subroot == only.root == row_hash(7, "s", "t") and only.siblings == []
    frame = spark.createDataFrame([], "doc_id long, source string")
    assert manifest.merkle_proofs(frame, "source", "doc_id", manifest.row_hash(["doc_id"]), ["doc_id"]).count() == 0
