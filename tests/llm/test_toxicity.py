"""Toxicity scores on held-out labels and on odd rows."""

import random

import numpy as np
import pyarrow as pa

from fairway.llm.toxicity import (document_toxicity, fit_toxicity, letter_ngrams, with_toxicity)
from fairway.llm.words import split_words
from tests.conftest import data_root


def test_letter_ngrams_end_at_every_letter():
    codes, owner = letter_ngrams(split_words(pa.array(["Ab longword"])), np.array([0, 1]))
    texts = [int(c).to_bytes(8, "big").lstrip(b"\0") for c in codes]
    assert texts[:3] == [b"a", b"ab", b"ab\x01"]
    assert texts[-1] == b"gword\x01" and list(np.bincount(owner)) == [3, 9]


def test_learns_inflected_insults_and_spares_others(spark):
    """Made-up words: those that start with "grx" mark the toxic documents."""
    rng = random.Random(3)
    plain = ["".join(rng.choices(["la", "no", "ti", "re", "mu", "so"], k=rng.randint(1, 4))) for _ in range(300)]

    def text(toxic, n):
        words = rng.choices(plain, k=n)
        for _ in range(toxic * max(1, n // 25)):
            words[rng.randrange(n)] = "grx" + rng.choice(plain)
        return " ".join(words)

    rows = [(i, text(i % 5 == 0, rng.randint(10, 200)), int(i % 5 == 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.where("doc_id < 700"), frame.where("doc_id < 700"))
    docs = spark.createDataFrame([(*r, "x") for r in rows[700:]] + [(None, None, None, "x"), (1, "", 0, "x")],
                                 "doc_id long, text string, toxic int, ratio string")
    scored = with_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "toxicity"]
    got = scored.collect()
    assert len(got) == 202 and all(0 <= r.toxicity <= 1 for r in got)
    right = [(r.toxicity >= 0.5) == bool(r.toxic) for r in got]
    assert np.mean(right) > 0.97


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    assert all(r.toxicity < 0.5 for r in with_toxicity(docs, fit_toxicity(docs, labels)).collect())
    assert with_toxicity(docs.limit(0), fit_toxicity(docs, labels)).count() == 0


def test_held_out_documents(spark):
    """A model that calls nothing toxic would be right on most documents, so both kinds are counted."""
    root = data_root("sf0.1")
    scored = document_toxicity(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) >= 0.6
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) <= 0.02
