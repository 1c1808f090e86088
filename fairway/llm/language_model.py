"""Log-probabilities of texts under a weighted backoff automaton of word n-grams.

States are the word sequences that the training texts hold. From a state, an arc for each
word seen next carries its probability, and a failure arc leads to the sequence without its
first word, at a fixed weight; below all states lies the plain word distribution. An arc
counts the failure path as well, so all probabilities add up to one and follow from counts
alone. Every n-gram has its arc, however rare it is.

No table of the automaton is built. Texts lie in pieces that one task can hold. Each piece
sends its distinct n-grams, once each, to the tasks that add up their counts, and gets the
totals back in the order in which it sent them. A word that every text has is thus one row
a piece. N-grams of one length are counted after those of another, so that the disks hold
the hashes of one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.storage import stored
from fairway.llm.words import mix, slices, split_words

ORDER = 3
#: Weight of a failure arc.
FAILURE = 0.6
#: Bytes of text in a piece, or one longer text. Larger pieces send a common n-gram less often.
PIECE_BYTES = 1 << 22
#: Bytes of a piece that are split into words at once.
SPLIT_BYTES = 1 << 20
#: The token that ends every text.
END = np.uint64(0x2545F4914F6CDD1D)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class Tokens(NamedTuple):
    """Tokens of consecutive texts: text number, hash, and place in the text."""

    row: np.ndarray
    hash: np.ndarray
    place: np.ndarray


def text_tokens(column: pa.Array) -> Tokens:
    """The words of every text, each text closed by ``END``."""
    words = split_words(column)
    last = words.first_of_row()[1:]
    hashes = np.insert(words.hash, last, END)
    row = np.insert(words.row, last, np.arange(len(column)))
    return Tokens(row, hashes, np.arange(len(row)) - np.searchsorted(row, row))


def piece_tokens(rows: pa.RecordBatch) -> Tokens:
    """The tokens of a whole piece, split a part at a time to save memory."""
    parts, first = [Tokens(*[np.zeros(0, t) for t in (np.int64, np.uint64, np.int64)])], 0
    for part in slices([rows], limit=SPLIT_BYTES):
        row, hashes, place = text_tokens(part.column("text"))
        parts.append(Tokens(row + first, hashes, place))
        first += part.num_rows
    return Tokens(*map(np.concatenate, zip(*parts)))


def sequences(tokens: Tokens, length: int) -> np.ndarray:
    """Hash of the ``length`` tokens that end at each one; zero where the text is too young."""
    joined = tokens.hash.copy()
    for k in range(1, length):
        earlier = np.zeros_like(joined)
        earlier[k:] = tokens.hash[:-k]
        joined = mix(joined + earlier * _FACTOR)
    joined[tokens.place < length - 1] = 0
    return joined


def distinct_sequences(tokens: Tokens, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different sequences in order of their hashes, which of the tokens end one, and which one."""
    ends = np.flatnonzero(tokens.place >= length - 1)
    grams, which = np.unique(sequences(tokens, length)[ends], return_inverse=True)
    return grams, ends, which


def word_share(count, tokens: int, words: int):
    """Share of a word in the plain distribution; one unknown word has a share as well."""
    return (count + 0.5) / (tokens + 0.5 * (words + 1))


def walk(place: np.ndarray, counts: list[np.ndarray], share: np.ndarray, failure: float = FAILURE) -> np.ndarray:
    """Probability of each token after the state that the tokens before it lead to.

    ``counts[k]`` says how often the ``k + 1`` tokens that end at each one occur in training,
    and ``share`` is the plain distribution. The state before a token is the longest known
    sequence there, so the steps of all tokens are taken at once, from short states to long.
    """
    chance = share
    for length in range(1, len(counts)):
        # Each text has an end token, so what follows a state adds up to the state's own count.
        state = np.append(0, counts[length - 1][:-1])
        known = (place >= length) & (state > 0)
        arc = (1 - failure) * counts[length] / np.maximum(state, 1) + failure * chance
        chance = np.where(known, arc, chance)
    return chance


def _packed(piece_bytes: int):
    """Each piece of the texts as one numbered, compressed row, so that it stays together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, limit=piece_bytes), TaskContext.get().partitionId() << 32):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])],
                                             ["piece", "texts"])

    return pack


def _unpacked(texts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of a column of lists."""
    return table.column(column).combine_chunks().flatten().to_numpy()


def _split(values: np.ndarray) -> dict[str, np.ndarray]:
    """Counts as a byte and what is above it, nearly always zero, so that they compress well."""
    return {"few": (values & 0xFF).astype(np.uint8).view(np.int8), "more": values >> 8}


def _joined(table: pa.Table) -> np.ndarray:
    return (_flat(table, "more") << 8) + _flat(table, "few").view(np.uint8)


def _steps(grams: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Ordered hashes as distances from one to the next, whose upper bits are zero mostly."""
    step = np.diff(grams, prepend=np.uint64(0))
    step[starts] = grams[starts]
    return {"low": step.view(np.int32)[::2], "middle": step.view(np.int16)[2::4], "high": step.view(np.int16)[3::4]}


def _from_steps(table: pa.Table) -> np.ndarray:
    low = _flat(table, "low")
    step = np.empty(len(low), np.uint64)
    step.view(np.int32)[::2] = low
    step.view(np.int16)[2::4], step.view(np.int16)[3::4] = _flat(table, "middle"), _flat(table, "high")
    sizes = table.column("low").combine_chunks().value_lengths().to_numpy()
    sums = np.append(np.uint64(0), np.cumsum(step, dtype=np.uint64))
    return sums[1:] - np.repeat(sums[np.cumsum(sizes) - sizes], sizes)


ASKED = ("shard int, piece long, low array<int>, middle array<short>, high array<short>, "
         "few array<tinyint>, more array<long>")
TOTALS = "piece long, shard int, few array<tinyint>, more array<long>, tokens long, different long"


def _asked(length: int, shards: int):
    """The n-grams of one length in each piece and their counts in its training texts, dealt out by hash."""
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in zip(batch.column("piece").to_pylist(), batch.column("texts")):
                rows = _unpacked(texts)
                tokens = piece_tokens(rows)
                learnt = rows.column("training").to_numpy(zero_copy_only=False)[tokens.row]
                grams, ends, which = distinct_sequences(tokens, length)
                n = np.bincount(which, learnt[ends], len(grams)).astype(np.int64)
                offsets = np.concatenate([[0], np.searchsorted(grams, bounds), [len(grams)]]).astype(np.int32)
                shard = np.flatnonzero(np.diff(offsets)).astype(np.int32)
                starts = offsets[shard]
                ends_at = pa.array(np.append(starts, np.int32(len(grams))))
                lists = {name: pa.ListArray.from_arrays(ends_at, pa.array(np.ascontiguousarray(values)))
                         for name, values in (_steps(grams, starts) | _split(n)).items()}
                yield pa.RecordBatch.from_pydict({"shard": shard, "piece": np.full(len(shard), piece), **lists})

    return ask


def _totals(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
    """Counts over all pieces for each list of n-grams, and one row with sums over all n-grams."""
    different, which = np.unique(_from_steps(asked), return_inverse=True)
    n = np.bincount(which, _joined(asked), len(different)).astype(np.int64)
    sizes = asked.column("low").combine_chunks().value_lengths().to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes), [len(which)]]).astype(np.int32))
    rows = asked.num_rows
    return pa.table({
        "piece": pa.array([*asked.column("piece").to_pylist(), None], pa.int64()),
        "shard": np.full(rows + 1, key[0].as_py(), np.int32),
        **{name: pa.ListArray.from_arrays(offsets, pa.array(values)) for name, values in _split(n[which]).items()},
        "tokens": pa.array([None] * rows + [int(n.sum())], pa.int64()),
        "different": pa.array([None] * rows + [int((n > 0).sum())], pa.int64())})


def score_texts(docs: DataFrame, training: Column, order: int = ORDER, failure: float = FAILURE,
                piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Score every whole text of ``doc_id, text``, learning from the rows where ``training`` holds.

    Returns a row per row: ``doc_id, training, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (log10 probability under the plain word distribution) and
    ``score`` (under the automaton). A NULL or empty text is its end token alone; a row for
    which ``training`` is NULL is not learnt from; repeated rows count each. An empty table
    gives no rows, and without training texts all words are unknown. ``piece_bytes`` has no
    influence on the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    pieces = stored(texts.mapInArrow(_packed(piece_bytes), "piece long, texts binary"), "pieces")
    # As many shards as pieces: a shard has about as many n-grams to add up as a piece holds.
    shards = max(pieces.count(), 1)
    by_length = [
        stored(pieces.mapInArrow(_asked(length, shards), ASKED).groupBy("shard").applyInArrow(_totals, TOTALS),
               f"totals-{length}", drop_shuffles=True).withColumn("length", F.lit(length))
        for length in range(1, order + 1)]
    totals = reduce(DataFrame.union, by_length)
    n_tokens, n_words = by_length[0].where("piece is null").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()

    def score(piece: pa.Table, totals: pa.Table) -> pa.Table:
        rows = _unpacked(piece.column("texts")[0])
        totals = totals.sort_by([("length", "ascending"), ("shard", "ascending")])
        tokens, counts = piece_tokens(rows), []
        for length in range(1, order + 1):
            _, ends, which = distinct_sequences(tokens, length)
            own = totals.filter(pc.equal(totals.column("length"), length))
            count = np.zeros(len(tokens.hash), np.int64)
            count[ends] = _joined(own)[which] if len(ends) else 0
            counts.append(count)
        share = word_share(counts[0], n_tokens, n_words)

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.row, values, rows.num_rows)

        return pa.table({
            "doc_id": rows.column("doc_id"), "training": rows.column("training"),
            "n_tokens": summed(np.ones(len(share))).astype(np.int64),
            "n_known": summed(counts[0] > 0).astype(np.int64),
            "train_tokens": np.full(rows.num_rows, n_tokens), "base_score": summed(np.log10(share)),
            "score": summed(np.log10(walk(tokens.place, counts, share, failure)))})

    return pieces.groupBy("piece").cogroup(
        totals.where("piece is not null").drop("tokens", "different").groupBy("piece")
    ).applyInArrow(score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double")


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of the model."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs, ~held_out).withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
