"""Suffix order of many short contexts, compared through prefix hashes.

The common extension of two suffixes comes from a binary search over the hashes
of their beginnings, so one comparison takes a logarithmic number of steps.
"""

from __future__ import annotations

import numpy as np

from semtab.llm.flat import Prefix


class Contexts:
    """Byte strings end to end, each with an anchor: suffixes start, and left extensions end, at the anchors."""

    def __init__(self, data: np.ndarray, at: np.ndarray, anchor: np.ndarray):
        self.data, self.low, self.high, self.anchor = data, at[:-1], at[1:], anchor
        self.hash, self.whole = Prefix(data), data.tobytes()

    def _longest(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), most.copy()
        x, y = self.anchor[a], self.anchor[b]
        while (low < high).any():
            middle = (low + high + 1) >> 1
            ends = (x, x + middle, y, y + middle) if forward else (x - middle, x, y - middle, y)
            same = self.hash.of(ends[0], ends[1]) == self.hash.of(ends[2], ends[3])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal bytes from the anchors of contexts a and b on."""
        return self._longest(a, b, np.minimum(self.high[a] - self.anchor[a], self.high[b] - self.anchor[b]), True)

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal bytes before the anchors."""
        return self._longest(a, b, np.minimum(self.anchor[a] - self.low[a], self.anchor[b] - self.low[b]), False)

    def verified(self, a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the extensions that the hashes found equal are the same bytes."""
        x, y, size = (self.anchor[a] - left).tolist(), (self.anchor[b] - left).tolist(), (left + right).tolist()
        return np.fromiter((self.whole[i:i + n] == self.whole[j:j + n] for i, j, n in zip(x, y, size, strict=True)), bool, len(size))

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix of a comes before that of b; a shorter one comes before its extensions."""
        same = self.right(a, b)
        x, y = self.anchor[a] + same, self.anchor[b] + same
        end_a, end_b = x >= self.high[a], y >= self.high[b]
        last = len(self.data) - 1
        return np.where(end_a | end_b, end_a & ~end_b, self.data[np.minimum(x, last)] < self.data[np.minimum(y, last)])

    def order(self, group: np.ndarray) -> np.ndarray:
        """Contexts sorted by suffix inside their groups (``group`` is sorted), by merging runs of doubling width."""
        order = np.arange(len(group))
        first = np.searchsorted(group, group)
        last = np.searchsorted(group, group, side="right")
        width = 1
        while True:
            place = np.arange(len(group)) - first
            pair = first + place // (2 * width) * (2 * width)
            middle, end = np.minimum(pair + width, last), np.minimum(pair + 2 * width, last)
            busy = np.flatnonzero(end > middle)
            if not len(busy):
                return order
            behind = busy >= middle[busy]  # elements of the second run go after equal ones of the first
            low, high = np.where(behind, pair[busy], middle[busy]), np.where(behind, middle[busy], end[busy])
            start = low.copy()
            while (low < high).any():
                on = np.flatnonzero(low < high)
                probe = (low[on] + high[on]) >> 1
                mine, other = order[busy[on]], order[probe]
                before = np.where(behind[on], ~self.less(mine, other), self.less(other, mine))
                low[on], high[on] = np.where(before, probe + 1, low[on]), np.where(before, high[on], probe)
            own = busy - np.where(behind, middle[busy], pair[busy])
            merged = order.copy()
            merged[pair[busy] + own + low - start] = order[busy]
            order, width = merged, 2 * width
