"""Batches of texts as flat byte arrays, with vectorised word, line and hash helpers.

The Python steps of this package work on all bytes of a batch at once: an Arrow
text column already holds its texts end to end, so words, lines and their hashes
come from a few numpy passes instead of a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that count as white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes of words after lower-casing: digits, a-z and every byte of a non-ASCII character.
WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Each byte with A-Z lower-cased.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one value always gives the same result)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(b)) for b in _BASES]


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (plus the end). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        sizes = np.diff(texts(batch.column(batch.schema.get_field_index(text)))[1])
        run = np.cumsum(sizes) // most
        cuts = np.flatnonzero(np.diff(run)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def spans(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true bytes; runs end where texts end."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(inside)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = at[1:][at[1:] > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def owners(start: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The text in which each position lies."""
    return np.searchsorted(at, start, side="right") - 1


def _powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get(which)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16) + n // 4
        made = []
        for base in (_BASES[which] | 1, pow(_BASES[which] | 1, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        have = _POWERS[which] = (made[0], made[1])
    return have


class Prefix:
    """Polynomial prefix hashes of a byte array: the hash of any span in constant time."""

    def __init__(self, data: np.ndarray, which: int = 0):
        power, self.inverse = _powers(len(data) + 1, which)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[which][data] * power[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans ``[start, end)``; equal bytes give equal hashes wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, which: int = 0, stretch: int = 1 << 19) -> np.ndarray:
    """Hash of every span. Prefix hashes take many times the room of the bytes, so spans are hashed one ``stretch`` of data at a time."""
    out = np.empty(len(start), np.uint64)
    cuts = (np.flatnonzero(np.diff(start // stretch)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(start)], strict=True):
        if b > a:
            low, high = start[a:b].min(), end[a:b].max()
            out[a:b] = Prefix(data[low:high], which).of(start[a:b] - low, end[a:b] - low)
    return mix(out + (end - start).astype(np.uint64))


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """A list column with ``counts[i]`` of the values in row i, in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
