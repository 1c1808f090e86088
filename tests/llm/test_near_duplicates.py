"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

import pytest

from fairway.llm import near_duplicates
from fairway.llm.components import connected_components
from fairway.llm.near_duplicates import find_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, size, per_cent):
    sets = {}
    for doc, text in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc), find(doc) == doc) for doc in docs}


def corpus(rng):
    """Made-up documents: exact copies, near copies of near copies, one shared passage."""
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=30)
    texts = []
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.randint(1, 200))
        if rng.random() < 0.4:
            base = passage + base[:40]
        texts.append(base)
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            base = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(base)
    big = rng.choices(vocabulary, k=120)
    for _ in range(120):
        copy = list(big)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        texts.append(copy)
    rows = [" ".join(t) for t in texts]
    rows += [None, "", " \n ", "one", "ONE", "one two", "one two\tTHREE", "one two three"]
    rng.shuffle(rows)
    return list(enumerate(rows, 1))


@pytest.mark.parametrize("node_documents", [1000, 12])
def test_equals_all_pairs(spark, monkeypatch, node_documents):
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", node_documents)
    rows = corpus(random.Random(node_documents))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = find_near_duplicates(frame, 3, 0.85).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows, 3, 85)


def test_repeated_rows_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"),
                                   (1, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in find_near_duplicates(frame).collect())
    assert got == [(0, None, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert find_near_duplicates(frame.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 4), (4, 9), (9, 5), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 4: 4, 5: 4, 9: 4}
