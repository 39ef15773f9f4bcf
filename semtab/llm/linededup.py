"""Reversible removal of lines that many documents share.

The state is two tables. ``counts`` holds, exactly, in how many documents each
line occurs; ``filters`` holds one cuckoo filter per shard of the lines at or
above the limit. Adding or deleting documents changes the counts, and only
lines that cross the limit are inserted into or deleted from their filter, so
a deletion brings back what an earlier addition had made common.

To clean documents, their lines meet the filter of their shard; the few that
it lets through are confirmed against the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.cuckoo import CuckooFilter
from semtab.llm.flat import LOWER, SPACE, hashes, lists, owners, pieces, texts
from semtab.llm.stored import stored
from semtab.session import read_table

_KEYS = "t1 bigint, t2 bigint, key1 bigint, key2 bigint, lines array<int>"


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and different line: 128-bit key of the trimmed, lower-cased line and its positions."""
    for batch in pieces(batches, "text"):
        data, at = texts(batch.column("text"))
        # Lines as spans between line feeds; every text has one line more than line feeds.
        feeds = np.flatnonzero(data == 10)
        doc = owners(feeds, at)
        begin = np.concatenate([at[:-1], feeds + 1])
        end = np.concatenate([feeds, at[1:]])
        owner = np.concatenate([np.arange(len(at) - 1), doc])
        begin = begin[np.argsort(owner, kind="stable")]
        end = end[np.argsort(np.concatenate([doc, np.arange(len(at) - 1)]), kind="stable")]
        owner = np.sort(owner)
        number = np.arange(len(owner)) - np.searchsorted(owner, owner)
        solid = np.flatnonzero(~SPACE[data])
        low, high = np.searchsorted(solid, begin), np.searchsorted(solid, end)
        full = high > low
        low, high, owner, number = low[full], high[full], owner[full], number[full]
        start, stop = (solid[low], solid[high - 1] + 1) if len(solid) else (low, high)
        lower = LOWER[data]
        one, two = hashes(lower, start, stop), hashes(lower, start, stop, 1)
        order = np.lexsort((number, two, one, owner))
        owner, one, two, number = owner[order], one[order], two[order], number[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        at_new = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays([
            batch.column("t1").take(pa.array(owner[at_new])), batch.column("t2").take(pa.array(owner[at_new])),
            pa.array(one[at_new].view(np.int64)), pa.array(two[at_new].view(np.int64)),
            lists(np.diff(np.append(at_new, len(owner))), pa.array(number, pa.int32()))], ["t1", "t2", "key1", "key2", "lines"])


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """Different lines of every document, by the 128-bit hash of the document's text."""
    return docs.select(F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"),
                       F.col(text).alias("text")).mapInArrow(_line_keys, _KEYS)


@dataclass
class LineIndex:
    """``counts``: key1, key2, shard, n_docs. ``filters``: shard, filter."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int


def _new_filters(key: tuple, old: pa.Table, lines: pa.Table) -> pa.Table:
    """The shard's filter after lines crossed the limit: changed in place, or built anew when it has none or is full."""
    keys, was, now = (lines.column(c).to_numpy() for c in ("key1", "was", "now"))
    made = CuckooFilter.load(old.column("filter")[0].as_py()) if len(old) else None
    if made is not None:
        made.delete(keys[was & ~now])
    if made is None or now.sum() > 0.9 * made.table.size or not made.insert(keys[now & ~was]):
        made = CuckooFilter.of(keys[now])
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([made.dump()], pa.binary())})


def _changed(spark: SparkSession, index: LineIndex | None, docs: DataFrame, sign: int, text: str,
             min_docs: int, shards: int) -> LineIndex:
    delta = _keyed(docs, text).groupBy("key1", "key2").agg((sign * F.count(F.lit(1))).alias("more"))
    shard = F.pmod("key2", F.lit(shards)).cast("int").alias("shard")
    merged = delta.select("key1", "key2", F.lit(0).cast("bigint").alias("had"), "more")
    if index is not None:
        merged = (index.counts.select("key1", "key2", F.col("n_docs").alias("had"), F.lit(0).cast("bigint").alias("more"))
                  .union(merged).groupBy("key1", "key2").agg(F.sum("had").alias("had"), F.sum("more").alias("more")))
    counts = stored(merged.select("key1", "key2", shard, "had", (F.col("had") + F.col("more")).alias("n_docs"))
                    .where("n_docs > 0 or had > 0"), "line-counts")
    crossing = counts.select("shard", "key1", (F.col("had") >= min_docs).alias("was"),
                             (F.col("n_docs") >= min_docs).alias("now")).where("was or now")
    old = index.filters if index is not None else spark.createDataFrame([], "shard int, filter binary")
    filters = stored(old.groupBy("shard").cogroup(crossing.groupBy("shard"))
                     .applyInArrow(_new_filters, "shard int, filter binary"), "line-filters")
    return LineIndex(counts.where("n_docs > 0").drop("had"), filters, min_docs, shards)


def build_index(docs: DataFrame, min_docs: int = 10, shards: int = 64, text: str = "text") -> LineIndex:
    """Index all lines of ``docs``; lines in at least ``min_docs`` documents count as common.

    Each row is a document, repeated rows too. More ``shards`` keep each filter small.
    """
    return _changed(docs.sparkSession, None, docs, 1, text, min_docs, shards)


def add_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    return _changed(docs.sparkSession, index, docs, 1, text, index.min_docs, index.shards)


def delete_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    """Take documents out again that were added before."""
    return _changed(docs.sparkSession, index, docs, -1, text, index.min_docs, index.shards)


def _let_through(key: tuple, lines: pa.Table, filters: pa.Table) -> pa.Table:
    """The lines of one shard that its filter holds."""
    if not len(filters) or not len(lines):
        return lines.slice(0, 0).drop_columns(["shard", "part"])
    held = CuckooFilter.load(filters.column("filter")[0].as_py())
    return lines.filter(pa.array(held.contains(lines.column("key1").to_numpy()))).drop_columns(["shard", "part"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild texts without the listed lines."""
    for batch in batches:
        kept = []
        for text, drop in zip(batch.column("__text").to_pylist(), batch.column("__drop").to_pylist(), strict=True):
            if drop:
                gone = set(drop)
                text = "\n".join(x for i, x in enumerate((text or "").split("\n")) if i not in gone)
            kept.append(text or "")
        yield batch.drop_columns(["__text", "__drop"]).append_column("__text", pa.array(kept, pa.string()))


def drop_common_lines(docs: DataFrame, index: LineIndex, text: str = "text", part_lines: int = 1_000_000) -> DataFrame:
    """``docs`` with every common line removed from ``text``, and the counts ``n_lines`` and ``n_dropped``.

    A text is split at each line feed; a null or empty text is one empty line and
    stays empty. Lines are compared without white space at both ends and with A-Z
    lower-cased; lines of white space alone always stay. ``part_lines`` bounds how
    many lines of a shard one task tests. Columns already named like the new ones are replaced.
    """
    parts = index.counts.groupBy("shard").agg(F.ceil(F.sum("n_docs") / part_lines).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # one row per shard
    lines = (_keyed(docs, text).dropDuplicates(["t1", "t2", "key1", "key2"])  # copies are tested once
             .withColumn("shard", F.pmod("key2", F.lit(index.shards)).cast("int")).join(parts, "shard")
             .withColumn("part", F.pmod("t1", "parts").cast("int")).drop("parts"))
    filters = index.filters.join(parts, "shard").select("shard", "filter", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    maybe = lines.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(_let_through, _KEYS)
    common = index.counts.where(F.col("n_docs") >= index.min_docs).select("key1", "key2")
    drops = (stored(maybe, "common-lines").join(common, ["key1", "key2"])
             .groupBy("t1", "t2").agg(F.flatten(F.collect_list("lines")).alias("__drop")))
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.select(*[F.col(f"`{c}`") for c in columns if c != text], F.col(text).alias("__text"),
                        (F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1).cast("bigint").alias("n_lines"),
                        F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"))
            .join(drops, ["t1", "t2"], "left").drop("t1", "t2")
            .withColumn("n_dropped", F.coalesce(F.size("__drop"), F.lit(0)).cast("bigint")))
    schema = rows.drop("__text", "__drop").withColumn("__text", F.lit("")).schema
    return rows.mapInArrow(_cut, schema).select(*[F.col("__text").alias(text) if c == text else F.col(f"`{c}`") for c in columns],
                                                "n_lines", "n_dropped")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines found in at least ten documents: counts of lines and hash of the text left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs, build_index(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
