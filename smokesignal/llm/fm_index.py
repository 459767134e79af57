"""Compressed full-text index of a sequence of integer symbols.

The index is the Burrows-Wheeler transform of the sequence in a wavelet matrix
of packed bits.  Backward search finds the interval of suffixes that start
with a pattern, for many patterns at once.  Equal patterns, and only those,
have equal intervals, so an interval also names the repeated passage.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """Packed bits with a running count per 64-bit block."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.blocks).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        block = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class FmIndex:
    """Index over symbols from 0; patterns may have at most ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = symbols
        order = self._sorted_suffixes(symbols, depth)
        last = symbols[order - 1]
        counts = np.bincount(symbols)
        self.first = np.cumsum(counts) - counts
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, _Bits(ones), int(len(ones) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        everyone = np.arange(len(counts))
        self.bottom = self._descend(everyone, np.zeros(len(counts), np.int64))

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
        """Suffix positions in the order of their first ``depth`` symbols."""
        rank, step = symbols.astype(np.int64), 1
        while step < depth:
            following = np.zeros(len(rank), np.int64)
            following[:-step] = rank[step:] + 1
            _, rank = np.unique(rank * (len(rank) + rank.max() + 2) + following, return_inverse=True)
            step *= 2
        return np.argsort(rank, kind="stable")

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(place)
            place = np.where((symbol >> bit) & 1, zeros + ones, place - ones)
        return place

    def _extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self._descend(symbol, place) - self.bottom[symbol]

    def repeated(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which passages of ``length`` symbols at ``starts`` occur more than once.

        Returns the numbers of those starts and the interval that names each
        passage.  The search drops a passage once its interval is unique.
        """
        number = np.arange(len(starts))
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.symbols), np.int64)
        for place in range(length - 1, -1, -1):
            symbol = self.symbols[starts[number] + place]
            low, high = self._extend(symbol, low), self._extend(symbol, high)
            several = high - low > 1
            number, low, high = number[several], low[several], high[several]
        return number, low
