"""Vectorised look-ups in large sets of 64-bit keys."""

from __future__ import annotations

import numpy as np

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Lookup:
    """Open-addressing table from different 64-bit keys to their index."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys, self.index = np.full(1 << bits, _FREE), np.zeros(1 << bits, np.int32)
        left, place = np.arange(len(keys)), self._place(keys)
        while len(left):
            free = self.keys[place] == _FREE
            self.keys[place[free]] = keys[left[free]]
            done = self.keys[place] == keys[left]
            self.index[place[done]] = left[done]
            left, place = left[~done], (place[~done] + 1) & self.mask

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key; every key must be in the table."""
        keys = keys.astype(np.uint64)
        place = self._place(keys)
        wrong = np.flatnonzero(self.keys[place] != keys)
        while len(wrong):
            place[wrong] = (place[wrong] + 1) & self.mask
            wrong = wrong[self.keys[place[wrong]] != keys[wrong]]
        return self.index[place]
