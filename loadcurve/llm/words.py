"""Vectorized text primitives over Arrow string columns.

Tasks receive Arrow batches; these helpers view a slice of a string column as
one byte array and find words, hash them and hash runs of them with numpy, so no
Python object is made per word.  Words are runs of anything but space, tab and
the line controls 0x0A to 0x0D.  All of these are single bytes in UTF-8, hence a
byte-level scan is exact.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on about this much text at a time: numpy temporaries take some thirty
# times as much memory, and a worker has to live beside its executor's heap.
SLICE_BYTES = 1 << 20

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[off[0]:off[-1]], off - off[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``size`` bytes of text or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(block)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, and the first word of each text."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # length: texts + 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes and length."""
        length = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        h = mix((eight[self.start] & _LOW_BYTES[np.minimum(length, 8)]) + _BASE)
        left, at = np.flatnonzero(length > 8), 8
        while len(left):
            rest = length[left] - at
            part = eight[self.start[left] + at] & _LOW_BYTES[np.minimum(rest, 8)]
            h[left] = mix((h[left] ^ part) * _BASE + np.uint64(at))
            left, at = left[rest > 8], at + 8
        return mix(h + length.astype(np.uint64))


def find_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, offsets, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` symbols, indexed by the run's start.

    Runs of doubling lengths are combined, so the cost grows with the logarithm
    of ``length``.  Runs may span texts; callers drop those.
    """
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done, piece, size, power = None, 0, symbols.astype(np.uint64), 1, int(_BASE)
    while True:
        if length & size:
            part = piece[done:done + n]
            total = part.copy() if total is None else total * np.uint64(power) + part
            done += size
        if done == length:
            return mix(total)
        piece = piece[:-size] * np.uint64(power) + piece[size:]
        size, power = 2 * size, power * power % (1 << 64)


def range_hashes(symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range ``[start, end)`` of symbols, equal for equal content anywhere."""
    powers, inverse = _powers(len(symbols).bit_length())
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * powers[:len(symbols)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + mix((end - start).astype(np.uint64)))


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, ``2 ** bits`` of each."""
    both = []
    for factor in (_BASE, _BASE_INVERSE):
        powers = np.full(1 << bits, factor)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Concatenation of ``start[i], start[i] + 1, ...`` with ``count[i]`` members each."""
    count = np.asarray(count, dtype=np.int64)
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(np.asarray(start, dtype=np.int64) - before, count)


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in some range ``[start, end)``."""
    depth = np.zeros(size + 1, dtype=np.int64)
    depth += np.bincount(start, minlength=size + 1)
    depth -= np.bincount(end, minlength=size + 1)
    return np.cumsum(depth[:-1]) > 0
