"""Finding benchmark items that training documents contain, whole or edited.

Word n-grams of the benchmark are looked for in every document. Runs of hits become
passages; a passage is held against every item with which it shares an n-gram, unless too few
of the item's words are in it. Smith-Waterman alignment of the two word sequences then tells
a copy with changed, added or missing words from text that shares a few phrases. Passages
that read the same are aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.storage import stored
from fairway.llm.words import NOT_ALPHANUMERIC, Words, shingles, slices, split_words
from fairway.operators.joins import join_side_table

NGRAM = 3
#: Words between hits of one passage at most, and words taken along on either side.
MARGIN = 40
#: Alignment: points for an equal word; cost of another word, or of one too many or few.
MATCH, CHANGE = 1.0, 0.5
#: An item is found when the alignment has this share of its words' points, or so many.
SIMILARITY = 0.5
LONG_MATCH = 50

FILTER_BITS = 24
#: Cells of alignment tables computed at once.
CELLS = 1 << 20


def _short(hashes: np.ndarray) -> np.ndarray:
    """Word codes for alignment; zero is left for padding."""
    return np.maximum((hashes >> np.uint64(32)).astype(np.uint32), 1)


def _ngrams(words: Words) -> np.ndarray:
    """Hash of the n-gram that starts at each word; zero where the text ends before it does."""
    found = np.zeros(len(words.hash), np.uint64)
    if len(found):
        last = words.first_of_row()[words.row + 1]
        whole = np.arange(len(found)) + NGRAM <= last
        row, hashes = shingles(words, NGRAM)
        long = np.diff(words.first_of_row())[row] >= NGRAM
        found[whole] = hashes[long]
    return found


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), NOT_ALPHANUMERIC)
        grams, first, codes = _ngrams(words), words.first_of_row(), _short(words.hash)
        spans = list(zip(first[:-1], first[1:]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"),
             pa.array([codes[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([np.unique(g[g != 0]).view(np.int64) for a, b in spans for g in [grams[a:b]]],
                      pa.list_(pa.int64()))],
            ["item_id", "item_words", "ngrams"])


def _hit_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds a bit for every benchmark n-gram."""
    rows = (
        seeds.select(F.shiftrightunsigned("ngram", 64 - FILTER_BITS).cast("int").alias("bit"))
        .groupBy((F.col("bit") / 32).cast("int").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 32))").alias("bits")).toArrow()
    )
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint32)
    return bits


def _passages(words: Words, bits: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(row, first word, end, n-grams) around every run of hits."""
    grams = _ngrams(words)
    bit = grams >> np.uint64(64 - FILTER_BITS)
    hits = np.flatnonzero((grams != 0) & ((bits[bit >> np.uint64(5)] >> (bit % 32).astype(np.uint32)) & 1 > 0))
    if not len(hits):
        return
    new = (np.diff(words.row[hits]) > 0) | (np.diff(hits) > MARGIN)
    starts = np.append(0, np.flatnonzero(new) + 1)
    first = words.first_of_row()
    for a, b in zip(starts, np.append(starts[1:], len(hits))):
        row = words.row[hits[a]]
        yield (int(row), int(max(first[row], hits[a] - MARGIN)),
               int(min(first[row + 1], hits[b - 1] + NGRAM + MARGIN)), np.unique(grams[hits[a:b]]))


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of word-code pairs, all tables advanced a row at a time."""
    def padded(arrays: list[np.ndarray], fill: int) -> np.ndarray:
        out = np.full((len(arrays), max(map(len, arrays))), fill, np.int64)
        for row, values in zip(out, arrays):
            row[: len(values)] = values
        return out

    item, passage = padded(items, -1), padded(passages, -2)
    slope = CHANGE * np.arange(passage.shape[1] + 1)
    above = np.zeros((len(items), passage.shape[1] + 1))
    best = np.zeros(len(items))
    for word in item.T:
        row = np.maximum(above - CHANGE, 0)
        step = np.where(passage == word[:, None], MATCH, -CHANGE)
        np.maximum(row[:, 1:], above[:, :-1] + step, out=row[:, 1:])
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        best = np.maximum(best, above.max(axis=1))
    return best


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, passages = [[np.frombuffer(x, np.uint32) for x in batch.column(name).to_pylist()]
                           for name in ("item_words", "passage")]
        # No alignment has more points than the item has words that are in the passage.
        hopeful = np.flatnonzero([MATCH * np.isin(i, p).sum() >= min(SIMILARITY * len(i), LONG_MATCH)
                                  for i, p in zip(items, passages)])
        order = hopeful[np.argsort([len(passages[k]) for k in hopeful])]
        scores, at = np.zeros(len(items)), 0
        while at < len(order):
            to = at + 1
            while to < len(order) and (to + 1 - at) * len(passages[order[to]]) <= CELLS:
                to += 1
            some = order[at:to]
            scores[some] = align([items[i] for i in some], [passages[i] for i in some])
            at = to
        yield pa.RecordBatch.from_arrays(
            [batch.column("passage"), batch.column("item_id"),
             pa.array([len(i) for i in items], pa.int32()), pa.array(scores)],
            ["passage", "item_id", "item_length", "score"])


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other columns are
    ignored. Returns ``doc_id, item_id, item_length`` (in words), the alignment's ``score``
    and ``similarity`` (score per word of the item), one row a pair. Letter case and ASCII
    punctuation don't count. Items of fewer than three words have no n-gram to be found by;
    NULL and empty texts match nothing; repeated rows give one pair; a NULL ``doc_id`` is
    reported as NULL.
    """
    items = stored(benchmark.select("item_id", "text").dropDuplicates()
                   .mapInArrow(_items, "item_id long, item_words binary, ngrams array<long>"), "items")
    seeds = items.select("item_id", F.explode("ngrams").alias("ngram"))
    bits = docs.sparkSession.sparkContext.broadcast(_hit_filter(seeds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC)
            found = list(_passages(words, bits.value))
            codes = _short(words.hash)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(number, number + len(found)), pa.int64()),
                 batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                 pa.array([codes[a:b].tobytes() for _, a, b, _ in found], pa.binary()),
                 pa.array([g.view(np.int64) for *_, g in found], pa.list_(pa.int64()))],
                ["place", "doc_id", "passage", "ngrams"])
            number += len(found)

    passages = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(search, "place long, doc_id long, passage binary, ngrams array<long>"), "passages")
    different = stored(passages.drop("doc_id").dropDuplicates(["passage"]), "different-passages")
    hits = different.select("place", F.explode("ngrams").alias("ngram"))
    pairs = join_side_table(hits, seeds, "ngram", "inner").select("place", "item_id").distinct()
    sides = join_side_table(pairs.join(different.drop("ngrams"), "place"),
                            items.drop("ngrams"), "item_id", "inner")
    copies = (
        sides.select("item_id", "item_words", "passage")
        .mapInArrow(_aligned, "passage binary, item_id long, item_length int, score double")
        .where((F.col("score") >= SIMILARITY * F.col("item_length")) | (F.col("score") >= LONG_MATCH))
    )
    return (
        join_side_table(passages.select("doc_id", "passage"), copies, "passage", "inner")
        .groupBy("doc_id", "item_id", "item_length").agg(F.max("score").alias("score"))
        .withColumn("similarity", F.col("score") / F.col("item_length"))
    )


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items, and how closely."""
    return find_benchmark_copies(spark.read.parquet(f"{root}/documents.parquet"),
                                 spark.read.parquet(f"{root}/benchmark.parquet"))
