"""Histogram sort of documents into shards of equal bytes.

Every document gets a 63-bit sort key from its text and id. The job counts the
exact bytes below many candidate boundaries, looks again with finer candidates
only where a cell of the histogram is still too heavy, and takes as shard limits
the boundaries that meet the tolerance. Only then do the documents move, once.

Equal texts are neighbours in key order, so copies share a shard unless their
group is itself too heavy for one cell; then the id part of the key splits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from semtab.session import materialize, read_table

#: Key bits from the text, key bits from the id, and bits that each look at the histogram adds.
TEXT_BITS, ID_BITS, LOOK_BITS = 42, 21, 13
KEY_BITS = TEXT_BITS + ID_BITS


def sort_key(text: str, ident: str) -> Column:
    """High bits from the text, low bits from the id: a non-negative bigint."""
    high = F.shiftright(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 64 - TEXT_BITS).bitwiseAND((1 << TEXT_BITS) - 1)
    low = F.xxhash64(F.lit(1), F.col(ident)).bitwiseAND((1 << ID_BITS) - 1)
    return F.shiftleft(high, ID_BITS).bitwiseOR(low)


def _cell(key: Column, heavy: list[list[int]]) -> Column:
    """First key of the histogram cell that holds ``key``; ``heavy[i]``: cells split at look i + 1."""
    shift = KEY_BITS - LOOK_BITS
    cell = F.shiftleft(F.shiftright(key, shift), shift)
    for cells in heavy:
        finer = max(0, shift - LOOK_BITS)
        split = F.shiftright(key, shift).isin([c >> shift for c in cells])
        cell = F.when(split, F.shiftleft(F.shiftright(key, finer), finer)).otherwise(cell)
        shift = finer
    return cell


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.002,
                    text: str = "text", ident: str = "doc_id") -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    ``size`` is the text's UTF-8 bytes plus one; shards are equal in size within
    about ``tolerance`` of a shard on either side, or one document if that is more.
    Null texts weigh one byte; null ids are allowed; repeated rows are placed
    each for itself; columns already named like the new ones are replaced.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("bigint")
    keyed = materialize(docs.select(sort_key(text, ident).alias("__key"), size.alias("__size")))
    total = keyed.agg(F.sum("__size")).first()[0] or 0
    most = max(1, int(total / shards * tolerance))

    leaves: dict[int, tuple[int, int]] = {}
    heavy: list[list[int]] = []
    shift, open_rows = KEY_BITS, keyed
    while total:
        shift = max(0, shift - LOOK_BITS)
        cells = (open_rows.groupBy(F.shiftleft(F.shiftright("__key", shift), shift).alias("cell"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("__size").alias("bytes")).collect())
        leaves.update({r["cell"]: (r["rows"], r["bytes"]) for r in cells})
        split = [r["cell"] for r in cells if r["bytes"] > most and r["rows"] > 1] if shift else []
        if not split:
            break
        for c in split:
            del leaves[c]
        heavy.append(split)
        open_rows = open_rows.where(F.shiftright("__key", shift).isin([c >> shift for c in split]))

    limits, below, slots = [], 0, [0] * shards
    for cell, (rows, size_) in sorted(leaves.items()):
        shard = min(shards - 1, int((below + size_ / 2) * shards / total))
        limits.append((cell, shard, slots[shard]))
        slots[shard] += rows
        below += size_
    schema = StructType([StructField("__cell", LongType()), StructField("__shard", LongType()),
                         StructField("__before", LongType())])
    places = docs.sparkSession.createDataFrame(limits, schema)

    keep = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    placed = (docs.select(*[F.col(f"`{c}`") for c in keep], size.alias("__size"), sort_key(text, ident).alias("__key"))
              .withColumn("__cell", _cell(F.col("__key"), heavy))
              .join(F.broadcast(places), "__cell"))  # a row for each histogram cell: bounded by the tolerance
    rank = F.row_number().over(Window.partitionBy("__cell").orderBy("__key", ident))
    return placed.select(*[F.col(f"`{c}`") for c in keep], F.col("__size").alias("size"),
                         F.col("__shard").cast("int").alias("shard"),
                         (F.col("__before") + rank - 1).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal bytes: id, size, checksum of the text, shard and slot."""
    placed = shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
