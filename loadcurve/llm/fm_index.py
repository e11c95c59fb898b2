"""A compressed full-text index over a sequence of symbols.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet tree:
one bit vector per bit of the symbols, packed into machine words with a running
count of ones.  Backward search extends a pattern to the left with two rank queries
per symbol.  All methods take arrays, so many patterns advance together.
"""

from __future__ import annotations

import numpy as np

from loadcurve.llm.suffixes import suffix_array


class BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of ``symbols`` (from 0 to ``alphabet`` - 1), each occurrence with a weight."""

    def __init__(self, symbols: np.ndarray, alphabet: int, weights: np.ndarray) -> None:
        order = suffix_array(symbols)
        row = symbols[order - 1]
        self.weight = np.concatenate([[0], np.cumsum(weights[order])])
        self.levels = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (row >> bit) & 1
            zeros = len(row) - int(ones.sum())
            self.levels.append((bit, zeros, BitVector(ones)))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))[:-1]])
        every = np.arange(alphabet)
        self.shift = smaller - self._descend(every, np.zeros(alphabet, dtype=np.int64))
        self.size = len(symbols)

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, vector in self.levels:
            rank = vector.rank(at)
            at = np.where((symbol >> bit) & 1 == 1, zeros + rank, at - rank)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the patterns that put ``symbol`` before those of rows ``low`` to ``high``."""
        ends = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        ends += np.concatenate([self.shift[symbol]] * 2)
        return ends[:len(symbol)], ends[len(symbol):]

    def longest_matches(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray,
                        least: int = 2) -> np.ndarray:
        """For each range, where its longest suffix with at least ``least`` occurrences starts.

        Ranges are extended from ``end`` to the left, down to ``start`` at most.
        """
        out = end.copy()
        alive = np.flatnonzero(end > start)
        low = np.zeros(len(alive), dtype=np.int64)
        high = np.full(len(alive), self.size, dtype=np.int64)
        while len(alive):
            low, high = self.extend(symbols[out[alive] - 1], low, high)
            enough = self.weight[high] - self.weight[low] >= least
            alive, low, high = alive[enough], low[enough], high[enough]
            out[alive] -= 1
            more = out[alive] > start[alive]
            alive, low, high = alive[more], low[more], high[more]
        return out


def repeated_windows(index: FMIndex, symbols: np.ndarray, start: np.ndarray, count: np.ndarray,
                     length: int) -> np.ndarray:
    """Mark every position where a window of ``length`` symbols starts that occurs twice.

    ``start`` and ``count`` give ranges of window starts.  One backward search settles
    many of them: if it reaches below its own window, all windows on the way repeat;
    if it breaks off inside, all windows over the break do not.
    """
    found = np.zeros(len(symbols), dtype=bool)
    low, high, turn = start, start + count - 1, 0
    while len(low):
        # First from the right end, then from the left, then by halves.
        at = high if turn == 0 else low if turn == 1 else (low + high) // 2
        reached = index.longest_matches(symbols, low, at + length)
        good = reached <= at
        marks = np.zeros(len(symbols) + 1, dtype=np.int64)
        np.add.at(marks, reached[good], 1)
        np.add.at(marks, at[good] + 1, -1)
        found |= np.cumsum(marks[:-1]) > 0
        left_high = np.where(good, reached, at) - 1
        right_low = np.where(good, at + 1, reached)
        low, high = np.concatenate([low, right_low]), np.concatenate([left_high, high])
        some = low <= high
        low, high, turn = low[some], high[some], turn + 1
    return found
