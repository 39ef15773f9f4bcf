"""A cuckoo filter over 64-bit keys, held in one byte string.

Each key leaves a 32-bit mark in one of two buckets of four slots. Marks can be
taken out again, which a Bloom filter does not allow. A look-up may be wrong
for about one absent key in half a billion and is never wrong for a present one.
"""

from __future__ import annotations

import numpy as np

from semtab.llm.flat import mix

SLOTS = 4
_KICKS = 500


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter for about ``keys`` keys: a power of two of buckets, at most 80 % full."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, keys) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds ``keys``; doubled in size until all of them fit."""
        made, room = cls.sized(len(keys)), max(1, len(keys))
        while not made.insert(keys):
            room *= 2
            made = cls.sized(room)
        return made

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code = mix(keys.astype(np.uint64))
        mark = (code >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        first = (code & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, first ^ self._step(mark)

    def _step(self, mark: np.ndarray) -> np.ndarray:
        return (mix(mark) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; false if they do not all fit (the filter is then to be built anew, larger)."""
        table, rng = self.table, np.random.default_rng(len(keys))
        for mark, *places in zip(*self._places(keys), strict=True):
            at = places[0] if (table[places[0]] == 0).any() else places[1]
            for _ in range(_KICKS):
                free = np.flatnonzero(table[at] == 0)
                if len(free):
                    table[at, free[0]] = mark
                    break
                out = rng.integers(SLOTS)
                mark, table[at, out] = table[at, out], mark
                at ^= int(self._step(np.array([mark]))[0])
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted, one mark for each."""
        for mark, *places in zip(*self._places(keys), strict=True):
            for at in places:
                hit = np.flatnonzero(self.table[at] == mark)
                if len(hit):
                    self.table[at, hit[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)
