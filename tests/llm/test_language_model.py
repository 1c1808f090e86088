"""The automaton against a plain left-to-right walk, and probabilities that add up."""

import glob
import math
import os
import random
import re
import tempfile
import time
from collections import Counter
from contextlib import suppress

import pytest

from fairway.llm.language_model import FAILURE, document_log_probabilities, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Plain:
    """Backoff model of one to three words in dictionaries."""

    def __init__(self, texts):
        self.n = Counter()
        for t in texts:
            for k in (1, 2, 3):
                self.n.update(zip(*[t[i:] for i in range(k)]))
        self.words = {g[0] for g in self.n if len(g) == 1}
        self.total = sum(n for g, n in self.n.items() if len(g) == 1)

    def share(self, word):
        return (self.n.get((word,), 0) + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def probability(self, state, word):
        if not state:
            return self.share(word)
        if state not in self.n:
            return self.probability(state[1:], word)
        seen = self.n[(*state, word)] / self.n[state]
        return (1 - FAILURE) * seen + FAILURE * self.probability(state[1:], word)


def tokens(text):
    return [w.lower() for w in WORD.findall(text or "")] + [None]


@pytest.mark.parametrize("piece_bytes", [1 << 22, 60])
def test_equals_plain_walk(spark, piece_bytes):
    """All n-grams count, in one piece of the texts or in many."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("aAbcdefghijkl", weights=range(1, 14), k=rng.randint(0, 12))), i % 4 > 0)
            for i in range(60)]
    rows += [(90, None, True), (91, "", False), (92, "zzz a zzz", False), (93, "a b", None), (94, rows[1][1], True)]
    frame = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, learn boolean, rest double")
    learnt = [tokens(t) for _, t, learn in rows if learn]
    total = sum(map(len, learnt))
    model = Plain(learnt)
    for state in [(), ("a",), ("b", "c"), ("l", "k")]:
        assert sum(model.probability(state, w) for w in [*model.words, "unknown"]) == pytest.approx(1)
    got = {r.doc_id: r for r in score_texts(frame, frame.learn, piece_bytes=piece_bytes).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        own, r = tokens(text), got[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in model.words for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(model.share(w)) for w in own))
        want = sum(math.log10(model.probability(tuple(own[max(0, i - 2):i]), w)) for i, w in enumerate(own))
        assert r.score == pytest.approx(want)


def test_hashes_leave_the_disk_once_counted(spark):
    """Shuffle files of the n-grams are many times the texts, so they may not wait for a garbage collection."""
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())

    def shuffled():
        found = {}
        for path in glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                found[path] = os.path.getsize(path)
        return found

    def left():
        return sum(size for path, size in shuffled().items() if path not in before)

    frame = spark.createDataFrame([(i, f"a b c{i}") for i in range(40)], "doc_id long, text string")
    before = shuffled()
    scored = score_texts(frame, frame.doc_id > 5, piece_bytes=60)
    until = time.time() + 10
    # The sums over all pieces, a few bytes a task, may still be there.
    while left() >= 2000 and time.time() < until:
        time.sleep(0.1)
    assert left() < 2000
    assert scored.count() == 40


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(frame, frame.doc_id > 5).first().n_known == 0
    assert score_texts(frame.limit(0), frame.doc_id > 0).count() == 0


def test_held_out_documents_gain(spark, sf001):
    rows = document_log_probabilities(spark, sf001).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
