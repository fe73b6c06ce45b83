"""A compressed full-text index over a sequence of numbers, searched for many patterns at once.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet matrix: one row of
bits per binary digit of the alphabet, packed into 64-bit words with a running count. Backward
search narrows the range of suffixes that begin with a pattern, one symbol at a time from its
end; here every step is taken for all patterns together.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class FMIndex:
    """Index of ``symbols`` (integers from 0), exact for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        rank = symbols.astype(np.int64)
        size = 1
        while True:
            # Order suffixes by twice as many of their symbols as before.
            after = np.zeros(n, np.int64)
            after[:max(0, n - size)] = rank[size:] + 1
            key = rank * (max(n, int(rank.max(initial=0))) + 2) + after
            order = np.argsort(key, kind="stable")
            ranked = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
            size *= 2
            if size >= depth:
                break
        transformed = symbols[order - 1]
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.bits, self.counts, self.zeros = [], [], []
        row = transformed
        for level in range(self.levels - 1, -1, -1):
            bit = (row >> level & 1).astype(bool)
            packed = np.packbits(np.concatenate((bit, np.zeros(64 - n % 64, bool))), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)))[:-1].astype(np.int32))
            self.zeros.append(int(n - bit.sum()))
            row = np.concatenate((row[~bit], row[bit]))
        # Where the suffixes of each symbol begin, less where its last matrix row begins.
        alphabet = np.arange(int(symbols.max(initial=0)) + 1)
        begins = np.searchsorted(np.sort(symbols), alphabet)
        self.base = begins - self._descend(alphabet, np.zeros(len(alphabet), np.int64))
        self.size = n

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for i, level in enumerate(range(self.levels - 1, -1, -1)):
            word = at >> 6
            below = (_ONE << (at & 63).astype(np.uint64)) - _ONE
            ones = self.counts[i][word] + np.bitwise_count(self.bits[i][word] & below)
            at = np.where(symbol >> level & 1, self.zeros[i] + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes after one more symbol in front of each pattern."""
        both = self.base[np.concatenate((symbol, symbol))] + self._descend(
            np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        return both[:len(symbol)], both[len(symbol):]


def repeated_windows(index: FMIndex, symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` symbols, given by their starts in ``symbols``, occur twice or more.

    The match before each window's end grows until it is long enough or unique.
    """
    found = np.zeros(len(starts), bool)
    window = np.arange(len(starts))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.size, np.int64)
    for k in range(size - 1, -1, -1):
        low, high = index.extend(symbols[starts[window] + k], low, high)
        going = high - low > 1
        window, low, high = window[going], low[going], high[going]
        if not len(window):
            return found
    found[window] = True
    return found
