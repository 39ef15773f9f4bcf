"""An FM-index over a sequence of word numbers: suffix order, wavelet ranks, sampled positions.

Word 0 separates: no phrase contains it, and every separator counts as different
from all others, ordered by position. That keeps suffix comparisons short, since
they end at the next separator.
"""

from __future__ import annotations

import numpy as np


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by sorting on twice as many words in each round."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    sorted_ = words[order]
    first = np.searchsorted(sorted_, sorted_)  # suffixes with equal first words share a rank
    first[sorted_ == 0] = np.arange(np.count_nonzero(words == 0))
    rank = np.empty(n, np.int64)
    rank[order] = first
    live, seen = order[sorted_ != 0], 1
    while len(live):
        key = rank[live] << 32 | rank[live + seen]
        by = np.argsort(key)
        live, key = live[by], key[by]
        group, place = key >> 32, np.arange(len(live))
        start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], place, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        rank[live] = group + np.maximum.accumulate(np.where(new, place, 0)) - start
        live = live[~(new & np.r_[new[1:], True])]
        seen *= 2
    order[rank] = np.arange(n)
    return order


class Bits:
    """A bit string with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class Wavelet:
    """Wavelet tree, level by level: counts of any word before a position, and the word at a position."""

    def __init__(self, words: np.ndarray, largest: int):
        self.levels, self.zeros = [], []
        for shift in range(int(largest).bit_length() - 1, -1, -1):
            bits = (words >> shift & 1).astype(bool)
            self.levels.append(Bits(bits))
            words = np.concatenate([words[~bits], words[bits]])
            self.zeros.append(int(len(bits) - np.count_nonzero(bits)))
        self.begin = self._down(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _down(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (bits, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            ones = bits.ones(at)
            at = np.where(word >> (len(self.levels) - 1 - level) & 1, zeros + ones, at - ones)
        return at

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``word`` stands before position ``at``."""
        return self._down(word, at) - self.begin[word]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word at each position, and how often it stands before."""
        word = np.zeros(len(at), np.int64)
        for bits, zeros in zip(self.levels, self.zeros, strict=True):
            one, ones = bits.get(at), bits.ones(at)
            word = word << 1 | one
            at = np.where(one, zeros + ones, at - ones)
        return word, at - self.begin[word]


class FMIndex:
    """Index of ``words`` (0 to ``largest``, ending in 0), with every ``sample``-th suffix position kept."""

    def __init__(self, words: np.ndarray, largest: int, sample: int = 8):
        order = suffix_order(words)
        before = np.r_[0, words[:-1]][order]  # the word before each suffix
        self.tree = Wavelet(before, largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        # Suffixes after a separator are kept as well: walks to a kept position never cross one.
        kept = (order % sample == 0) | (before == 0)
        self.kept, self.positions = Bits(kept), order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; row i holds its words in the first ``lengths[i]`` columns."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        for step in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= step) & (low < high))
            word = phrases[on, lengths[on] - step]
            low[on] = self.first[word] + self.tree.rank(word, low[on])
            high[on] = self.first[word] + self.tree.rank(word, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by stepping back in the text to the next kept one."""
        found, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            kept = self.kept.get(rows)
            found[open_[kept]] = self.positions[self.kept.ones(rows[kept])] + steps
            open_, rows = open_[~kept], rows[~kept]
            word, rank = self.tree.access(rows)
            rows = self.first[word] + rank
            steps += 1
        return found
