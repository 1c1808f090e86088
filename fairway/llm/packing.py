"""Packing tokenised documents into training sequences of a fixed length.

Every task packs its documents online with a bounded number of open windows: a document
goes to the fullest window that still has room for it; when none has, the fullest one is
topped up with the document's head and leaves, and the rest is placed anew. What the
windows hold when a task ends is packed again by ever fewer tasks, so only the very last
sequence can stay short; it is cut at powers of two, lengths that batch without padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.storage import stored
from fairway.llm.words import SPACE, mix, slices, span_hashes, text_bytes

WINDOW = 2048
OPEN_WINDOWS = 16
END_ID = 1
#: Tasks whose leftover windows one task packs again.
MERGED_TASKS = 32
#: Distinct pieces of text whose ids a worker remembers.
REMEMBERED = 1 << 21

PIECES = ("doc_id long, start long, length long, doc_tokens long, token_ids binary, "
          "sequence_id long, offset long")

_CASED = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


class PieceTokenizer:
    """Token ids of whole texts from the ids of their distinct space-separated pieces.

    A byte-level BPE never joins a word with the space after it, so a text may be cut
    before a single space and around a single line feed. Each distinct piece is encoded
    once and looked up from then on.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start: at row starts and at the cuts that leave all ids as they are."""
        n = len(data)
        start = np.zeros(n + 1, dtype=bool)
        start[offsets] = True
        if n > 2:
            # Other white space has a last byte of 0x80 or more after C2, E1, E2 or E3.
            wide = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
            odd = SPACE[data] | ((data >= 0x1C) & (data <= 0x1F))
            before = ~odd
            before[1:] &= ~wide[:-1]
            before[2:] &= ~wide[:-2]
            after = ~odd & ~wide
            alone = np.zeros(n, dtype=bool)
            alone[1:-1] = before[:-2] & after[2:]
            start[:-1] |= alone & ((data == 0x20) | (data == 0x0A))
            start[1:] |= alone & (data == 0x0A)
        return np.flatnonzero(start[:-1])

    def learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray,
              end: np.ndarray) -> None:
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start, end)]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))
        at = len(self.pool) + np.cumsum(size) - size
        self.pool = np.concatenate([self.pool, flat])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.at = np.concatenate([self.at, at])[order]
        self.size = np.concatenate([self.size, size])[order]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of every text; NULL has none."""
        data, offsets = text_bytes(column)
        start = self.cuts(data, offsets)
        if not len(start):
            return [np.zeros(0, np.uint32)] * len(column)
        end = np.append(start[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, start, end, _CASED),
                                         return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        slot = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = slot < len(self.known)
        new[inside] = self.known[slot[inside]] != hashes[inside]
        if new.any():
            self.learn(hashes[new], data, start[first[new]], end[first[new]])
            slot = np.searchsorted(self.known, hashes)
        size = self.size[slot][which]
        ends = np.cumsum(size)
        place = np.arange(ends[-1]) + np.repeat(self.at[slot][which] - (ends - size), size)
        ids = self.pool[place]
        bounds = np.append(0, ends)[np.searchsorted(start, offsets)]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer, which keeps what it has learned from task to task."""
    return PieceTokenizer(path)


class Packer:
    """Open windows of one task; ``closed`` and ``rest`` collect rows of ``PIECES``."""

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.most, self.next_id = window, open_windows, first_id
        self.open: list[tuple[int, list]] = []
        self.closed: list[tuple] = []

    def close(self, pieces: list) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.closed.append((doc, start, len(ids), total, ids.tobytes(), self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids) >= self.window:
            self.close([(doc, start, total, ids[: self.window])])
            start, ids = start + self.window, ids[self.window :]
        while len(ids):
            fitting = [k for k, (used, _) in enumerate(self.open) if used + len(ids) <= self.window]
            if fitting:
                best = max(fitting, key=lambda k: self.open[k][0])
                room = len(ids)
            elif len(self.open) < self.most:
                self.open.append((0, []))
                continue
            else:
                best = max(range(len(self.open)), key=lambda k: self.open[k][0])
                room = self.window - self.open[best][0]
            used, pieces = self.open[best]
            pieces.append((doc, start, total, ids[:room]))
            self.open[best] = (used + room, pieces)
            start, ids = start + room, ids[room:]
            if self.open[best][0] == self.window:
                self.close(self.open.pop(best)[1])

    def rest(self) -> list[tuple]:
        """Pieces of windows still open, without a sequence."""
        return [(doc, start, len(ids), total, ids.tobytes(), None, None)
                for _, pieces in self.open for doc, start, total, ids in pieces]

    def finish(self) -> None:
        """Close all windows: full ones, then one for each power of two in what is left."""
        pieces = [p for _, held in sorted(self.open, key=lambda x: -x[0]) for p in held]
        left = sum(len(p[3]) for p in pieces)
        self.open = []
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1))
            left -= room
            taken = []
            while room:
                doc, start, total, ids = pieces.pop(0)
                taken.append((doc, start, total, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, total, ids[room:]))
                room -= len(taken[-1][3])
            self.close(taken)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in PIECES.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _first_id(turn: int) -> int:
    return (turn << 56) + (TaskContext.get().partitionId() << 32)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``doc_id, text`` and pack every token into sequences of at most ``window``.

    Returns one row per piece: the document, where the piece starts in its ids, its length,
    the document's ids in all (``end_id`` closes each document), the ids as little-endian
    32-bit numbers, and the sequence with the piece's offset there. A NULL or empty text
    is its end id alone; repeated rows are packed once each; a NULL ``doc_id`` stays NULL;
    other columns are ignored; an empty table gives no rows. ``window`` is a power of two.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_path)
        packer = Packer(window, open_windows, _first_id(0))
        for batch in slices(batches):
            for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                tokenizer.encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id))
                packer.add(doc, 0, len(ids), ids)
            yield _rows(packer.closed)
            packer.closed = []
        yield _rows(packer.rest())

    def again(turn: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(window, open_windows, _first_id(turn))
            for batch in batches:
                for row in batch.to_pylist():
                    packer.add(row["doc_id"], row["start"], row["doc_tokens"],
                               np.frombuffer(row["token_ids"], np.uint32))
                yield _rows(packer.closed)
                packer.closed = []
            if last:
                packer.finish()
            yield _rows(packer.closed + packer.rest())

        return pack

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tasks = max(1, texts.rdd.getNumPartitions())
    done = stored(texts.mapInArrow(first, PIECES), "packed")
    packed, turn = done.where("sequence_id is not null"), 0
    while True:
        tasks, turn = -(-tasks // MERGED_TASKS), turn + 1
        rest = done.where("sequence_id is null").repartition(tasks)
        done = stored(rest.mapInArrow(again(turn, tasks == 1), PIECES), "packed-rest")
        packed = packed.unionByName(done.where("sequence_id is not null"))
        if tasks == 1:
            return packed


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
