"""A compressed full-text index: the Burrows-Wheeler transform in a wavelet matrix.

The symbols of a text are hashes of overlapping word groups, and the symbol after
a group is the one that starts where it ends. A backward search of a few steps
then covers a passage of many words, at any alignment.
"""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit vector, packed, that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class FMIndex:
    """Backward search over sequences of ``symbols`` in which place i is followed by i + ``step``.

    A symbol of 0 ends a sequence; every sequence needs ``step`` of them behind it.
    Suffixes are sorted by their first ``depth`` symbols (a power of two), then by
    place, so searches of up to that length are exact.
    """

    def __init__(self, symbols: np.ndarray, step: int, depth: int):
        self.depth = depth
        ranks, reach = symbols.astype(np.int64), step
        while depth > 1:
            following = np.zeros_like(ranks)
            following[:-reach] = ranks[reach:]
            following[symbols == 0] = 0
            ranks = np.unique(ranks * (int(ranks.max()) + 1) + following, return_inverse=True)[1]
            reach, depth = reach * 2, depth // 2
        self.places = np.argsort(ranks, kind="stable")
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        before = np.zeros_like(symbols)
        before[step:] = symbols[:-step]
        self.levels = []
        column = before[self.places]
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append((bit, BitRank(ones)))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        every = np.arange(len(self.first) - 1)
        self.base = self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, ranks in self.levels:
            ones = ranks.ones(places)
            places = np.where((symbols >> bit) & 1, ranks.zeros + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with a symbol followed by those in low to high."""
        start = self.first[symbols] - self.base[symbols]
        return start + self._descend(symbols, low), start + self._descend(symbols, high)
