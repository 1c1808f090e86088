"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than ASCII white space, compared with A-Z lower-cased.
Splitting and hashing work on the column's UTF-8 bytes as they lie in Arrow, so a task
spends no Python object on a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text taken at once; the working arrays take about thirty times as much.
SLICE_BYTES = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII characters other than letters and digits part words where punctuation may differ.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_FACTOR = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so different values stay different)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _letter_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
    values[65:91] = values[97:123]
    return values


LETTERS = _letter_values()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        n = max(n, SLICE_BYTES + 1)
        for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
            steps = np.full(n, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Words(NamedTuple):
    """Words of consecutive rows: row number, byte range in ``data``, and hash of each."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    n_rows: int

    def first_of_row(self) -> np.ndarray:
        """Index of each row's first word; one more entry at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offset in them; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs of rows with at most ``limit`` bytes of text (or one row)."""
    _, offsets = text_bytes(column)
    at, n = 0, len(column)
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their text column."""
    for batch in batches:
        for at, to in text_slices(batch.column(text), limit):
            yield batch.slice(at, to - at)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                values: np.ndarray = LETTERS) -> np.ndarray:
    """64-bit hashes of byte ranges that depend on their bytes only, not on their place."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def split_words(column: pa.Array, breaks: np.ndarray = SPACE) -> Words:
    """The words of every row, in order; ``breaks`` marks the bytes that part them."""
    data, offsets = text_bytes(column)
    solid = ~breaks[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = np.flatnonzero(np.diff(offsets))
    heads, tails = offsets[filled], offsets[filled + 1] - 1
    first[heads] = solid[heads]
    last[tails] = solid[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, row, start, end, span_hashes(data, start, end), len(offsets) - 1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a shorter text is one run."""
    n, first = len(words.hash), words.first_of_row()
    count = np.diff(first)
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        part = np.zeros(n, dtype=np.uint64)
        part[: n - k] = words.hash[k:]
        if k:
            last = first[words.row + 1]
            part[np.arange(n) + k >= last] = 0
        joined = mix(joined * np.uint64(_FACTOR) + part)
    place = np.arange(n) - first[words.row]
    whole = place <= np.maximum(count[words.row] - size, 0)
    return words.row[whole], joined[whole]


def distinct_in_rows(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, sorted."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]
