"""Exact copies found by naming: equal texts, and only they, end up with equal integers.

Texts without white space are cut into blocks of fixed size. All different
blocks are sorted and numbered; then adjacent numbers are paired, the pairs
sorted and numbered again, until one number is left for each text. Numbers come
from comparing whole contents, never from hashes, so two texts cannot collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.flat import SPACE, pieces, texts
from semtab.llm.stored import stored
from semtab.session import materialize, read_table

BLOCK = 4096
#: Bytes of different blocks that a task remembers before it starts afresh.
_REMEMBERED = 64 << 20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block. Content stands only where a task meets it first; later ones refer to that place."""
    seen: dict[bytes, tuple[int, int]] = {}
    size = 0
    for batch in pieces(batches, "text"):
        data, at = texts(batch.column("text"))
        solid = ~SPACE[data]
        packed, ends = data[solid].tobytes(), np.concatenate([[0], np.cumsum(solid)])[at].tolist()
        ids = batch.column("row").to_pylist()
        owner, place, content, same, digest, count = [], [], [], [], [], []
        for i, row in enumerate(ids):
            text = packed[ends[i]:ends[i + 1]]
            many = max(1, -(-len(text) // BLOCK))
            for k in range(many):
                block = text[k * BLOCK:(k + 1) * BLOCK]
                here = (row, k)
                first = seen.setdefault(block, here)
                if first == here:
                    size += len(block)
                owner.append(i)
                place.append(here)
                same.append(first)
                content.append(block if first == here else None)
                digest.append(None if k else hashlib.sha256(text).hexdigest())
                count.append(many)
        if size > _REMEMBERED:
            seen, size = {}, 0
        first_row = pa.array([i if d else None for i, d in zip(owner, digest, strict=True)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([x[i] for x in where], pa.int64()) for where in (place, same) for i in (0, 1)), pa.array(content, pa.binary()), pa.array(count, pa.int32()),
             pa.array(digest, pa.string()), batch.column("doc").take(first_row)], ["row", "at", "same_row", "same_at", "block", "blocks", "sha", "doc"])


def _numbered(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``name``: equal keys get one integer, in sort order within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            names = []
            for key in zip(*[batch.column(k).to_pylist() for k in keys], strict=True):
                if key != last:
                    name, last = name + 1, key
                names.append(name)
            yield batch.drop_columns(keys if keys == ["block"] else []).append_column("name", pa.array(names, pa.int64()))

    ordered = df.repartition(*keys).sortWithinPartitions(*keys)
    kept = df.drop("block").withColumn("name", F.lit(0).cast("bigint"))
    return ordered.mapInArrow(run, kept.schema)


def group_copies(docs: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` without ``text``, with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without white space; null counts as
    empty. Of equal texts the row with the most characters stays, then the one
    with the smallest id (null last); of repeated rows exactly one is ``kept``.
    ``text_sha256`` is the hash of the text without white space. Columns already
    named like the new ones are replaced.
    """
    new = ("keep_id", "group_size", "kept", "text_sha256", text.lower())
    columns = [c for c in docs.columns if c.lower() not in new]
    chars = F.length(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in columns], chars.alias("__chars")).alias("doc"))
    doc_type = rows.schema["doc"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(_blocks, f"row bigint, at bigint, same_row bigint, same_at bigint, block binary, blocks int, sha string, doc {doc_type}"), "text-blocks")

    names = _numbered(blocks.where("block is not null").select(F.col("row").alias("same_row"), F.col("at").alias("same_at"), "block"), ["block"])
    parts = blocks.select("row", "at", "same_row", "same_at", "blocks").join(names, ["same_row", "same_at"]).select("row", "at", "blocks", "name")
    one, more = parts.where("blocks = 1").select("row", "blocks", "name"), materialize(parts.where("blocks > 1"))
    finished = [materialize(one)]
    while more.limit(1).count():
        pairs = more.groupBy("row", "blocks", F.shiftright("at", 1).alias("at")).agg(
            F.min(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"), F.coalesce(F.min(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"))
        pairs = materialize(pairs)
        named = _numbered(pairs.select("a", "b").distinct(), ["a", "b"])
        joined = pairs.join(named, ["a", "b"]).select("row", "at", "blocks", "name")
        joined = materialize(joined)
        last = F.col("blocks") <= 1 << len(finished)  # one name is left
        finished.append(joined.where(last).select("row", "blocks", "name"))
        more = joined.where(~last)
    identity = finished[0]
    for part in finished[1:]:
        identity = identity.union(part)

    known = blocks.where("sha is not null").select("row", "sha", "doc").join(identity, "row")
    known = materialize(known)
    order = F.struct(-F.col("doc.__chars"), F.col(f"doc.`{ident}`").isNull(), F.col(f"doc.`{ident}`").alias("id"), F.col("row").alias("row"))
    groups = known.groupBy("blocks", "name").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("stays"))
    return known.join(groups, ["blocks", "name"]).select(
        *[F.col(f"doc.`{c}`").alias(c) for c in columns], F.col("stays.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, the size of the group and a hash of the text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
