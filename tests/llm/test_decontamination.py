"""Benchmark copies: alignment against a plain table, and planted copies of many kinds."""

import random

import numpy as np

from fairway.llm.decontamination import CHANGE, MATCH, align, find_benchmark_copies


def plain_alignment(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1))
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            step = MATCH if a[i - 1] == b[j - 1] else -CHANGE
            table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] - CHANGE, table[i, j - 1] - CHANGE)
    return table.max()


def test_alignment_equals_plain_table():
    rng = np.random.default_rng(1)
    pairs = [(rng.integers(1, 6, rng.integers(1, 20)), rng.integers(1, 6, rng.integers(1, 30))) for _ in range(60)]
    got = align([a for a, _ in pairs], [b for _, b in pairs])
    assert np.allclose(got, [plain_alignment(a, b) for a, b in pairs])


def test_finds_exact_and_edited_copies_only(spark):
    """All texts are made up from random words."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60

    def text(n):
        return rng.choices(vocabulary, k=n)

    items = {i: text(rng.randint(15, 60)) for i in range(30)}
    docs, planted = {}, set()
    for d in range(300):
        words = text(rng.randint(0, 300))
        if d % 3 == 0:
            i = rng.randrange(30)
            copy = list(items[i])
            if d % 2:
                for k in range(rng.randrange(6), len(copy), 6):
                    copy[k] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = copy
            planted.add((d, i))
        docs[d] = " ".join(words)
    docs[300] = ", ".join(items[3]).upper()
    planted.add((300, 3))
    rows = [(d, t, "x") for d, t in docs.items()] + [(400, None, "x"), (401, "", "x"), (300, docs[300], "x")]
    benchmark = [(i, " ".join(w), 1) for i, w in items.items()] + [(98, None, 1), (99, "", 1)]
    found = find_benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string, ngrams string"),
                                  spark.createDataFrame(benchmark, "item_id long, text string, doc_id int"))
    got = [(r.doc_id, r.item_id) for r in found.collect()]
    assert sorted(got) == sorted(planted)


def test_finds_an_edited_copy_however_often_it_occurs(spark):
    """Made-up words; one document has the item as it is, twenty have it with every fifth word changed."""
    item = [f"w{i}" for i in range(40)]
    edited = ["changed" if i % 5 == 4 else w for i, w in enumerate(item)]
    rows = [(0, " ".join(item)), *[(d, f"own{d} " * (d % 3) + " ".join(edited)) for d in range(1, 21)]]
    found = find_benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"),
                                  spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"))
    # Of the edited copy, 32 words match and 7 changed ones lie between them.
    assert sorted((r.doc_id, r.score) for r in found.collect()) == [(0, 40.0), *[(d, 28.5) for d in range(1, 21)]]


def test_finds_a_short_item_by_its_only_unchanged_run(spark):
    """Made-up words: of eight, two are changed, and three in a row stand unchanged only once."""
    found = find_benchmark_copies(
        spark.createDataFrame([(1, "x a b new d e f other h x"), (2, "x a b new d e x f h")], "doc_id long, text string"),
        spark.createDataFrame([(5, "a b c d e f g h")], "item_id long, text string"))
    assert [(r.doc_id, r.score) for r in found.collect()] == [(1, 5.0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_copies(docs, items).count() == 1
    assert find_benchmark_copies(docs.limit(0), items).count() == 0
    assert find_benchmark_copies(docs, items.limit(0)).count() == 0
