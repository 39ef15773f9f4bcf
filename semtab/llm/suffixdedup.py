"""Removal of long byte strings that occur more than once, in any document.

A string of a given length is repeated if it also starts elsewhere. Every such
window is filed under its anchor, the short run of bytes in it with the smallest
hash, so equal windows always meet. All windows with one anchor form a
context, somewhat longer than a window.

1. Anchors found once in the corpus are done with: their windows are unique.
2. Equal contexts (by 128-bit hash) are repeated as a whole; they are only counted.
3. Different contexts with the same anchor are sorted by suffix, and the common
   extensions of near neighbours give the repeated strings inside them.
4. Where an anchor has very many different contexts, its windows are filed anew
   in narrower ranges, under longer common strings, until the groups are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.flat import SPACE, Prefix, lists, mix, owners, pieces, spans, texts
from semtab.llm.nearjoin import _groups
from semtab.llm.rowplace import file_key, row_in_file
from semtab.llm.stored import discard, stored
from semtab.llm.suffixsort import Contexts
from semtab.session import read_table


class Window(NamedTuple):
    """Bytes of a repeated string that counts, and of the anchors that equal ones share."""

    length: int = 400
    anchor: int = 100

    @property
    def ranges(self) -> tuple[int, ...]:
        """Windows that can share an anchor, and the narrower ranges for crowded anchors."""
        return self.length - self.anchor + 1, 43, 7, 1


#: Repeated passages of more than so many words are also reported where they are shorter than what is removed.
PASSAGE_WORDS = 50
#: The shortest repeated string that is looked at for them: four bytes a word, its space included.
PASSAGE = Window(4 * PASSAGE_WORDS, 60)
#: Different contexts that one task compares for an anchor.
CROWD = 4096
_PLACE = "key bigint, context1 bigint, context2 bigint, file bigint, at bigint, start int, size int, top int"
_POSITION = 28
#: Bytes of text that a task hashes at a time.
_PIECE = 1 << 18


def _filed(batch: pa.RecordBatch, prefix: tuple[Prefix, Prefix], doc: np.ndarray, base: np.ndarray, start: np.ndarray, count: np.ndarray,
           anchor: np.ndarray, reach: int, length: int) -> pa.RecordBatch:
    """Rows for runs of ``count`` windows from ``start``; ``reach``: windows that may be filed under one key."""
    top = anchor - start  # the first window starts so many bytes before the anchor
    cell = (top - count + 1) // reach
    common = prefix[0].of(anchor - cell * reach, np.maximum(anchor - (cell + 1) * reach + 1 + length, anchor - cell * reach))
    end = start + count - 1 + length
    return pa.RecordBatch.from_arrays([
        pa.array(mix(common + cell.astype(np.uint64) * np.uint64(7)).view(np.int64)),
        *[pa.array(mix(p.of(start, end) + top.astype(np.uint64)).view(np.int64)) for p in prefix],
        batch.column("file").take(pa.array(doc)), batch.column("at").take(pa.array(doc)),
        pa.array(start - base, pa.int32()), pa.array(end - start, pa.int32()), pa.array(top, pa.int32())],
        [c.split(" ")[0] for c in _PLACE.split(", ")])


def _anchors(batches: Iterator[pa.RecordBatch], window: Window) -> Iterator[pa.RecordBatch]:
    """All windows of all texts, as runs that share an anchor."""
    for batch in pieces(batches, "text", _PIECE):
        data, at = texts(batch.column("text"))
        if len(data) < window.length:
            continue
        prefix = Prefix(data), Prefix(data, 1)
        places = np.arange(len(data) - window.anchor + 1)
        value = mix(prefix[0].of(places, places + window.anchor)) >> np.uint64(_POSITION) << np.uint64(_POSITION) | places.astype(np.uint64)
        # Smallest value in each stretch of a range, from minima to both sides inside blocks of that size.
        wide = window.ranges[0]
        padded = np.full(-(-len(value) // wide) * wide + wide, np.uint64(0xFFFFFFFFFFFFFFFF))
        padded[:len(value)] = value
        rows = padded.reshape(-1, wide)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(data) - window.length + 1
        anchor = (np.minimum(back[:windows], ahead[wide - 1:wide - 1 + windows]) & np.uint64((1 << _POSITION) - 1)).astype(np.int64)
        inside = np.zeros(len(data) + 1, np.int64)
        long = np.diff(at) >= window.length
        np.add.at(inside, at[:-1][long], 1)
        np.add.at(inside, at[1:][long] - window.length + 1, -1)
        valid = np.flatnonzero(np.cumsum(inside)[:windows])
        if not len(valid):
            continue
        anchor = anchor[valid]
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1] + 1)])
        count, start = np.diff(np.append(first, len(valid))), valid[first]
        doc = owners(start, at)
        yield _filed(batch, prefix, doc, at[doc], start, count, anchor[first], wide, window.length)


def _narrower(batches: Iterator[pa.RecordBatch], reach: int, length: int) -> Iterator[pa.RecordBatch]:
    """Contexts cut into runs of at most ``reach`` windows, aligned at the anchor."""
    for batch in pieces(batches, "text", _PIECE):
        data, at = texts(batch.column("text"))
        spot, doc = batch.column("spots").flatten(), np.repeat(np.arange(len(batch)), batch.column("spots").value_lengths().to_numpy())
        start, size, top = (spot.field(n).to_numpy().astype(np.int64) for n in ("start", "size", "top"))
        low = top - (size - length)  # distances of windows from the anchor: low to top
        cells = top // reach - low // reach + 1
        which = np.repeat(np.arange(len(start)), cells)
        cell = (low // reach)[which] + np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
        near, far = np.maximum(low[which], cell * reach), np.minimum(top[which], (cell + 1) * reach - 1)
        anchor = (at[doc] + start + top)[which]
        yield _filed(batch, (Prefix(data), Prefix(data, 1)), doc[which], at[doc[which]], anchor - far, far - near + 1, anchor, reach, length)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed contexts."""
    for batch in pieces(batches, "text", _PIECE):
        data, at = texts(batch.column("text"))
        spot, doc = batch.column("spots").flatten(), np.repeat(np.arange(len(batch)), batch.column("spots").value_lengths().to_numpy())
        whole, start, size = data.tobytes(), (at[doc] + spot.field("start").to_numpy()).tolist(), spot.field("size").to_pylist()
        yield pa.RecordBatch.from_arrays([
            spot.field("key"), batch.column("file").take(pa.array(doc)), batch.column("at").take(pa.array(doc)), spot.field("start"), spot.field("top"),
            pa.array([whole[a:a + n] for a, n in zip(start, size, strict=True)], pa.binary())], ["key", "file", "at", "start", "top", "bytes"])


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of different contexts with one key, from suffix order and common extensions."""
    for table in _groups(batches, ["key"]):
        held = table.column("bytes").to_pylist()
        data, at = np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])
        contexts = Contexts(data, at, at[:-1] + table.column("top").to_numpy())
        key, top = table.column("key").to_numpy(), table.column("top").to_numpy()
        order = contexts.order(np.searchsorted(key, key))
        edge = np.zeros(len(data) + 1, np.int64)
        left_of = np.arange(len(order) - 1)
        left_of = left_of[key[order[left_of]] == key[order[left_of + 1]]]
        near = np.zeros(len(order), np.int64)
        near[left_of] = contexts.right(order[left_of], order[left_of + 1])
        same, apart = near[left_of], 1
        while len(left_of):
            a, b = order[left_of], order[left_of + apart]
            before = contexts.left(a, b)
            long = np.flatnonzero(before + same >= length)
            long = long[contexts.verified(a[long], b[long], before[long], same[long])]
            for x in (a[long], b[long]):
                np.add.at(edge, contexts.anchor[x] - before[long], 1)
                np.add.at(edge, contexts.anchor[x] + same[long], -1)
            # On to the next neighbour, as long as enough of the suffix can be equal.
            apart += 1
            stay = left_of + apart < len(order)
            left_of, same = left_of[stay], np.minimum(same[stay], near[left_of[stay] + apart - 1])
            stay = (same > 0) & (same + top[order[left_of]] >= length) & (key[order[left_of]] == key[order[left_of + apart]])
            left_of, same = left_of[stay], same[stay]
        covered = np.r_[False, np.cumsum(edge)[:-1] > 0, False]
        change = np.flatnonzero(covered[1:] != covered[:-1])
        start, end = change[::2], change[1::2]
        # A covered stretch may run on into the next context.
        first, last = owners(start, at), owners(end - 1, at)
        pieces_ = last - first + 1
        which = np.repeat(np.arange(len(start)), pieces_)
        context = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(pieces_) - pieces_, pieces_)
        start, end = np.maximum(start[which], at[context]), np.minimum(end[which], at[context + 1])
        shift = table.column("start").to_numpy()[context] - at[context]
        yield pa.RecordBatch.from_arrays([
            pa.array(table.column("file").to_numpy()[context]), pa.array(table.column("at").to_numpy()[context]),
            pa.array(start + shift, pa.int32()), pa.array(end + shift, pa.int32())], ["file", "at", "start", "end"])


def _covered(spans_: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes the listed ranges of each text cover, and the start and end of every covered run."""
    doc, flat = np.repeat(np.arange(len(at) - 1), spans_.value_lengths().fill_null(0).to_numpy()), spans_.flatten()
    edge = np.zeros(at[-1] + 1, np.int64)
    np.add.at(edge, at[doc] + flat.field("start").to_numpy(), 1)
    np.add.at(edge, at[doc] + flat.field("end").to_numpy(), -1)
    inside = np.cumsum(edge)[:-1] > 0
    return inside, *spans(inside, at)


def _listed(start: np.ndarray, end: np.ndarray, at: np.ndarray) -> pa.Array:
    owner = owners(start, at)
    runs = pa.StructArray.from_arrays([pa.array(start - at[owner], pa.int32()), pa.array(end - at[owner], pa.int32())], ["start", "end"])
    return lists(np.bincount(owner, minlength=len(at) - 1), runs)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", _PIECE):
        data, at = texts(batch.column("text"))
        gone, *removed = _covered(batch.column("repeats"), at)
        left = np.concatenate([[0], np.cumsum(~gone)])[at]
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
        _, start, end = _covered(batch.column("passages"), at)
        words = np.concatenate([[0], np.cumsum(np.bincount(spans(~SPACE[data], at)[0], minlength=len(data)))])
        long = words[end] - words[start] > PASSAGE_WORDS
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.diff(at)), _listed(*removed, at), _listed(start[long], end[long], at),
                                          kept.cast(pa.binary())], ["doc", "n_bytes", "removed", "passages", "kept_bytes"])


def _with_text(rows: DataFrame, spots: DataFrame) -> DataFrame:
    """The texts that hold any of the contexts ``spots``, each with the list of its own."""
    listed = spots.groupBy("file", "at").agg(F.collect_list(F.struct("key", "start", "size", "top")).alias("spots"))
    return rows.select("file", "at", "text").join(listed, ["file", "at"])


def find_repeats(rows: DataFrame, window: Window, crowd: int = CROWD) -> DataFrame:
    """Byte ranges covered by strings of ``window.length`` bytes that also start elsewhere: ``file``, ``at`` and a list of them.

    ``rows`` has ``file``, ``at`` and ``text``. The result is stored; what led to it is removed.
    """
    filed = stored(rows.select("file", "at", "text").mapInArrow(lambda b: _anchors(b, window), _PLACE), "anchors")
    repeats, used = [], [filed]
    for level, reach in enumerate(window.ranges):
        shared = filed.join(filed.groupBy("key").count().where("count > 1").select("key"), "key")
        shared = stored(shared, "shared-anchors")
        discard(used.pop())
        contexts = shared.groupBy("key", "context1", "context2").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("file", "at", "start", "size", "top")).alias("one"))
        contexts = stored(contexts, "contexts")
        again = contexts.where("n > 1").select("key", "context1", "context2")
        repeats.append(shared.join(again, ["key", "context1", "context2"]).select("file", "at", "start", (F.col("start") + F.col("size")).alias("end")))
        crowds = contexts.groupBy("key").count().where("count > 1")
        several = contexts.join(crowds, "key").select("key", "one.*", (F.col("count") > crowd).alias("crowded"))
        several = stored(several, "different-contexts")
        used = [shared, contexts, several, *used]
        pieces_ = _with_text(rows, several.where("not crowded")).mapInArrow(_cut_out, "key bigint, file bigint, at bigint, start int, top int, bytes binary")
        repeats.append(pieces_.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _compare(b, window.length), "file bigint, at bigint, start int, end int"))
        if reach == 1 or not several.where("crowded").limit(1).count():
            break
        narrow = window.ranges[level + 1]
        filed = stored(_with_text(rows, several.where("crowded")).mapInArrow(lambda b, n=narrow: _narrower(b, n, window.length), _PLACE), "anchors")
        used.append(filed)
    found = repeats[0]
    for part in repeats[1:]:
        found = found.union(part)
    found = stored(found.groupBy("file", "at").agg(F.collect_list(F.struct("start", "end")).alias("repeats")), "repeats")
    discard(*used)
    return found


def remove_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Every row of ``docs`` without ``text``, with ``n_bytes``, ``removed``, ``passages`` and ``kept_bytes``.

    ``removed`` lists the byte ranges of the text (UTF-8) covered by strings of 400
    bytes that also start elsewhere, in the same document or another; all is judged
    on the texts as given. ``kept_bytes`` is the rest; cuts may fall inside a
    character. ``passages`` lists repeated stretches of more than ``PASSAGE_WORDS``
    words, many of which are shorter than 400 bytes and are kept. ``docs`` must read
    Parquet files directly. Null texts are empty, repeated rows repeat each other, and
    columns already named like the new ones are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_bytes", "removed", "passages", "kept_bytes", text.lower())]
    rows = docs.select(file_key().alias("file"), row_in_file().alias("at"), F.col(text).alias("text"),
                       F.struct(F.lit(0), *[F.col(f"`{c}`") for c in columns]).alias("doc"))
    found, passages = find_repeats(rows, Window(), crowd), find_repeats(rows, PASSAGE, crowd).withColumnRenamed("repeats", "passages")
    kind = rows.schema["doc"].dataType.simpleString()
    listed = "array<struct<start:int,end:int>>"
    both = found.join(passages, ["file", "at"], "full")
    out = rows.join(both, ["file", "at"], "left").select("doc", "text", "repeats", "passages").mapInArrow(
        _without, f"doc {kind}, n_bytes bigint, removed {listed}, passages {listed}, kept_bytes binary")
    return out.select(*[F.col(f"doc.`{c}`").alias(c) for c in columns], "n_bytes", "removed", "passages", "kept_bytes")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its bytes, the bytes and stretches removed as repeated, and a hash of what is left."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept_bytes", 256).alias("kept_sha256"), F.size("passages").cast("bigint").alias("n_passages"))
