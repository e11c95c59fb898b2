"""Suffix sorting by the difference-cover method, on numpy arrays.

Suffixes that start at positions 1 and 2 modulo 3 are sorted first: their leading
triples of symbols get names in sorted order, and while names repeat, the sequence
of names is sorted in the same way.  The other suffixes follow from one symbol and
the rank of a sorted suffix, and both lists are merged by comparing short keys
(Kärkkäinen, Sanders, Burkhardt: "Linear Work Suffix Array Construction", 2006).
"""

from __future__ import annotations

import numpy as np


def _names(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense ranks of tuples of non-negative integers, and how many differ."""
    key, span = columns[0].astype(np.int64), int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if span * width >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            span = int(key.max(initial=0)) + 1
        key, span = key * width + column, span * width
    order = np.argsort(key)
    ordered = key[order]
    fresh = np.concatenate([[0], (ordered[1:] != ordered[:-1]).astype(np.int64)])[:len(key)]
    rank = np.cumsum(fresh)
    out = np.empty(len(key), dtype=np.int64)
    out[order] = rank
    return out, int(rank[-1]) + 1 if len(key) else 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (non-negative integers) in sorted order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    # Zero ends the text and sorts first; a suffix at position n keeps the samples complete.
    text = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(4, dtype=np.int64)])
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([ones, twos])
    names, different = _names(text[sample], text[sample + 1], text[sample + 2])
    if different < len(sample):
        # A zero between the halves keeps names of one from running on into the other.
        joined = np.concatenate([names[:len(ones)] + 1, [0], names[len(ones):] + 1])
        order = suffix_array(joined)
        rank_joined = np.empty(len(joined), dtype=np.int64)
        rank_joined[order] = np.arange(len(joined))
        names = np.concatenate([rank_joined[:len(ones)], rank_joined[len(ones) + 1:]])
        names -= names > rank_joined[len(ones)]
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sample] = names + 1
    size = int(rank.max()) + 1

    wide = int(text.max()) + 1
    pair = _names(text[:-1], text[1:])[0] if wide * wide * size >= 1 << 62 else text[:-1] * wide + text[1:]
    # Sample positions in sorted order, and from them those of each kind.
    sorted_sample = np.empty(len(sample), dtype=np.int64)
    sorted_sample[names] = sample
    sorted_sample = sorted_sample[sorted_sample < n]
    first = sorted_sample % 3 == 1
    ones, twos = sorted_sample[first], sorted_sample[~first]
    one_key, two_key = text[ones] * size + rank[ones + 1], pair[twos] * size + rank[twos + 2]
    zeros, zero_key = np.arange(0, n, 3), text[0:n:3] * size + rank[1:n + 1:3]
    order = np.argsort(zero_key)
    zeros, zero_key = zeros[order], zero_key[order]
    # A suffix's place in the merged list is its place in its own plus those before it in others.
    zero_pair = pair[zeros] * size + rank[zeros + 2]
    before_zero = np.searchsorted(one_key, zero_key) + np.searchsorted(two_key, zero_pair)
    out = np.empty(n, dtype=np.int64)
    at = np.arange(len(zeros)) + before_zero
    out[at] = zeros
    free = np.ones(n, dtype=bool)
    free[at] = False
    out[free] = sorted_sample
    return out


def equal_prefix_groups(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Number the groups of neighbouring ``starts`` whose next ``length`` bytes are equal.

    ``starts`` come in suffix order, so all equal prefixes are neighbours.  Bytes are
    compared eight at a time, and only for pairs that agree so far.
    """
    eight = np.ndarray((max(0, len(data) - 7),), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    same = np.arange(len(starts) - 1)
    for offset in [*range(0, length - 8, 8), length - 8]:
        same = same[eight[starts[same] + offset] == eight[starts[same + 1] + offset]]
    new = np.ones(len(starts), dtype=np.int64)
    new[same + 1] = 0
    return np.cumsum(new) - 1
