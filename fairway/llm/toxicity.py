"""Scoring documents for toxicity with two class-conditional letter models.

One model describes the words of toxic documents and one those of ordinary documents. Both
predict the next letter of a word from the letters before it and fall back to one shared
Kneser-Ney model, so an expression seen once or twice weighs little and an inflected form
of a known insult still tells. Most words of a toxic document are ordinary, so each word is
taken to be toxic language with a small chance only. A document's log-likelihood ratio and
its length enter a logistic curve, fitted on documents as models that have not seen them
see them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.words import Words, distinct_in_rows, slices, split_words, text_slices

#: Labelled rows that the models are fitted on at most, in expectation.
SAMPLE_ROWS = 40_000
ORDER = 6
DISCOUNT = 0.75
#: Weight of the shared model in each class, in observations of a context.
SHARED_COUNTS = 64.0
#: Chance that a word of a toxic document is toxic language.
TOXIC_WORDS = 0.02
#: Parts of the labelled sample; the curve sees each part through letters of the others.
FOLDS = 4

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_WORD_END = np.uint64(1)


def letter_ngrams(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` letters at each letter of the chosen words and at their end.

    A code holds one letter a byte, the newest lowest; letters before the word are zero.
    Also returns the place in ``which`` that each code belongs to.
    """
    start, size = words.start[which], words.end[which] - words.start[which] + 1
    owner = np.repeat(np.arange(len(which)), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    letters = np.append(_LOWER[words.data], np.uint64(0))[start[owner] + place]
    letters[place == size[owner] - 1] = _WORD_END
    codes = letters.copy()
    for k in range(1, ORDER):
        earlier = np.zeros_like(letters)
        earlier[k:] = letters[:-k]
        earlier[place < k] = 0
        codes |= earlier << np.uint64(8 * k)
    return codes, owner


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One example of each distinct word, and the (row, word) pairs that occur."""
    _, example, place = np.unique(words.hash, return_index=True, return_inverse=True)
    row, which = distinct_in_rows(words.row, place.astype(np.uint64))
    return example, row, which.astype(np.int64)


class LetterEvidence(NamedTuple):
    """Log-likelihood ratio, toxic to ordinary, of each letter n-gram seen in the sample.

    For any other n-gram both classes fall back to the shared model, so it has no say.
    """

    ngrams: np.ndarray
    ratio: np.ndarray

    def of_codes(self, codes: np.ndarray) -> np.ndarray:
        return _looked_up(self.ngrams, self.ratio, codes, 0.0)

    def of_rows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log-likelihood ratio over its distinct words, and how many it has."""
        words = split_words(column)
        if not len(words.hash):
            return np.zeros(len(column)), np.zeros(len(column))
        example, row, which = distinct_words(words)
        codes, owner = letter_ngrams(words, example)
        ratio = np.bincount(owner, self.of_codes(codes), len(example))
        ratio = np.log1p(TOXIC_WORDS * np.expm1(np.minimum(ratio, 30)))
        return np.bincount(row, ratio[which], len(column)), np.bincount(row, minlength=len(column))


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(other, wanted.shape).astype(float)
    slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[slot] == wanted, values[slot], other)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    found, place = np.unique(keys, return_inverse=True)
    return found, *[np.bincount(place, v, len(found)) for v in values]


def fit_letters(codes: np.ndarray, counts: list[np.ndarray]) -> LetterEvidence:
    """Fit from the distinct n-grams and their counts in toxic and in ordinary documents."""
    order = np.argsort(codes)
    codes, counts = codes[order], [c[order].astype(float) for c in counts]
    # The shared model. Below the full length, an n-gram counts once for each letter that
    # has stood before it.
    shared = np.full(len(codes), 1 / 256)
    for length in range(1, ORDER + 1):
        grams, kinds = codes, counts[0] + counts[1]
        if length < ORDER:
            longer = np.unique(codes & _lowest(length + 1))
            grams, kinds = _summed(longer & _lowest(length), np.ones(len(longer)))
        context, total, followers = _summed(grams >> np.uint64(8), kinds, np.ones(len(grams)))
        own = codes & _lowest(length)
        n = _looked_up(context, total, own >> np.uint64(8), 1.0)
        spread = DISCOUNT * _looked_up(context, followers, own >> np.uint64(8), 1.0) / n
        shared = np.maximum(_looked_up(grams, kinds, own, 0.0) - DISCOUNT, 0) / n + spread * shared
    logs = []
    for count in counts:
        context, total = _summed(codes >> np.uint64(8), count)
        n = _looked_up(context, total, codes >> np.uint64(8), 0.0)
        logs.append(np.log((count + SHARED_COUNTS * shared) / (n + SHARED_COUNTS)))
    return LetterEvidence(codes, logs[0] - logs[1])


def _lowest(length: int) -> np.uint64:
    return np.uint64((1 << (8 * length)) - 1)


def features(ratio: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the logistic curve sees: evidence against length, both as logarithms."""
    return np.column_stack([np.ones(len(ratio)), np.log(np.maximum(ratio, 0) + 0.1), np.log1p(words)])


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton's method with a light prior."""
    weights, prior = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior,
                               x.T @ (p - toxic) + prior @ weights)
        weights = weights - np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-9:
            break
    return weights


class ToxicityModel(NamedTuple):
    evidence: LetterEvidence
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of each text to be toxic."""
        parts = [self.evidence.of_rows(column.slice(a, b - a)) for a, b in text_slices(column)]
        ratio, words = [np.concatenate(x) for x in zip(*parts)] if parts else (np.zeros(0),) * 2
        return 1 / (1 + np.exp(-np.clip(features(ratio, words) @ self.weights, -40, 40)))


def _by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in slices(batches):
        for fold in range(FOLDS):
            part = batch.filter(pc.equal(batch.column("fold"), fold))
            if part.num_rows:
                yield fold, part


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and ordinary documents have each letter n-gram, once a distinct word."""
    for fold, batch in _by_fold(batches):
        words = split_words(batch.column("text"))
        if not len(words.hash):
            continue
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(float)
        example, row, which = distinct_words(words)
        codes, owner = letter_ngrams(words, example)
        in_toxic = np.bincount(which, toxic[row], len(example))
        in_all = np.bincount(which, minlength=len(example))
        codes, bad, every = _summed(codes, in_toxic[owner], in_all[owner])
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes.view(np.int64)), pa.array(np.full(len(codes), fold, np.int32)),
             pa.array(bad.astype(np.int64)), pa.array((every - bad).astype(np.int64))],
            ["code", "fold", "toxic", "ordinary"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the ``text`` of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks.

    Of more than ``sample_rows`` labelled documents, about that many are drawn by a hash of
    their id. A document with several labels is toxic if one says so; rows with a NULL id or
    label are left out. Without toxic labels every score is low.
    """
    marked = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    share = min(1.0, sample_rows / max(1, marked.count()))
    sample = (
        marked.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)))
        .where(F.col("draw") < share * 1_000_000)
        .select("doc_id", "toxic", (F.col("draw") % FOLDS).cast("int").alias("fold"))
    )
    # At most about ``sample_rows`` short rows, so they go to the texts and not the texts to them.
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("text", "toxic", "fold"))
    kinds = [(name, fold) for name in ("toxic", "ordinary") for fold in range(FOLDS)]
    counted = (
        texts.mapInArrow(_count_letters, "code long, fold int, toxic long, ordinary long")
        .groupBy("code")
        .agg(*[F.sum(F.when(F.col("fold") == fold, F.col(name)).otherwise(0)).alias(f"{name}_{fold}")
               for name, fold in kinds], F.sum(F.col("toxic") + F.col("ordinary")).alias("documents"))
        .where("documents > 1").drop("documents").toArrow()
    )
    codes = counted.column("code").to_numpy().view(np.uint64)
    toxic, ordinary = [[counted.column(f"{name}_{fold}").to_numpy() for fold in range(FOLDS)]
                       for name in ("toxic", "ordinary")]

    def letters_without(fold: int | None) -> LetterEvidence:
        counts = [np.sum([c for k, c in enumerate(parts) if k != fold], axis=0)
                  for parts in (toxic, ordinary)]
        seen = counts[0] + counts[1] > 0
        return fit_letters(codes[seen], [c[seen] for c in counts])

    shared = docs.sparkSession.sparkContext.broadcast([letters_without(k) for k in range(FOLDS)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in _by_fold(batches):
            ratio, words = shared.value[fold].of_rows(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(ratio), pa.array(words.astype(float)),
                                              batch.column("toxic")], ["ratio", "words", "toxic"])

    seen = texts.mapInArrow(weigh, "ratio double, words double, toxic int").toArrow()
    # One ordinary text without words keeps the fit defined when nothing is labelled.
    ratio, words, marks = [np.append(seen.column(i).to_numpy(), 0.0) for i in range(3)]
    return ToxicityModel(letters_without(None), fit_curve(features(ratio, words), marks))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``toxicity``: the probability that ``text`` is toxic.

    NULL and empty texts get the score of a text without words. All rows and columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text))

    return docs.withColumn("toxicity", toxicity(F.col("text").cast("string")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the fit."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
