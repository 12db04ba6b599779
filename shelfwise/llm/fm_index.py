"""A compressed full-text index over a sequence of numbers.

``FMIndex`` keeps the Burrows-Wheeler transform of the sequence in a wavelet
tree, one bit for each symbol and level, with a count for every 64 bits.  Backward
search finds all occurrences of a pattern with two ranks for each of its symbols,
here for many patterns at once.
"""

from __future__ import annotations

import numpy as np


class RankedBits:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word, bit = positions >> 6, (positions & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletTree:
    """Ranks of any symbol in a sequence of numbers below ``symbols``, levels stored one after the other."""

    def __init__(self, sequence: np.ndarray, symbols: int) -> None:
        self.levels: list[tuple[int, RankedBits, int]] = []
        for level in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bits = (sequence >> level) & 1
            self.levels.append((level, RankedBits(bits), int(len(bits) - bits.sum())))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])

    def rank(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol stands before ``low`` and before ``high``."""
        start = np.zeros(len(symbols), np.int64)
        for level, bits, zeros in self.levels:
            one = ((symbols >> level) & 1).astype(bool)
            ranks = [bits.rank(p) for p in (start, low, high)]
            start, low, high = (np.where(one, zeros + r, p - r) for r, p in zip(ranks, (start, low, high), strict=True))
        return low - start, high - start


def suffix_order(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` symbols."""
    rank = sequence.astype(np.int64) + 1
    length = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-length or None] = rank[length:]
        pair = rank * (int(rank.max()) + 1) + following
        order = np.argsort(pair, kind="stable")
        length *= 2
        if length >= depth or length >= len(rank):
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(pair[order], prepend=-1) != 0)


class FMIndex:
    """Occurrences of patterns of up to ``depth`` numbers in a sequence of numbers from 1 to ``symbols - 1``."""

    def __init__(self, sequence: np.ndarray, symbols: int, depth: int) -> None:
        closed = np.append(sequence, 0)  # a symbol below all others ends the sequence
        order = suffix_order(closed, depth)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(closed, minlength=symbols))])
        self.tree = WaveletTree(closed[order - 1], symbols)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval of sorted suffixes that begin with each row of ``patterns``.

        Patterns found only once are given up early; their interval has at most one element.
        """
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in reversed(range(patterns.shape[1] - 1)):
            going = np.flatnonzero(high - low > 1)
            symbol = patterns[going, column]
            below, upto = self.tree.rank(symbol, low[going], high[going])
            low[going], high[going] = self.first[symbol] + below, self.first[symbol] + upto
        return low, high
