"""A bounded memory of the ids of words that a Python worker has already encoded."""

from __future__ import annotations

import numpy as np

MOST = 1 << 19


class Memo:
    """Sorted word hashes, each with its run of ids in one long array."""

    def __init__(self):
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that aren't known yet."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep new hashes, given in ascending order, with their runs of ids."""
        if self.used + len(ids) > len(self.ids):
            grown = np.zeros((self.used + len(ids)) * 5 // 4, np.int32)
            grown[:self.used] = self.ids[:self.used]
            self.ids = grown
        self.ids[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, self.used + np.cumsum(lengths) - lengths)
        self.length = np.insert(self.length, at, lengths)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(ids)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the run of ids of known hashes."""
        at = np.searchsorted(self.hashes, hashes)
        return self.start[at], self.length[at]

    def trim(self) -> None:
        """Start anew once the memory is full."""
        if len(self.hashes) > MOST:
            self._clear()
