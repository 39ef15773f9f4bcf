"""Row operators: stable row index, pages, row deletion, display text, examples.

The row index comes from where a row is stored: the files of a table in path
order, rows in file order. Parquet exposes a row's position inside its file
as ``_metadata.row_index``; adding the number of rows in all earlier files
gives a global, gap-free index without a single-partition window over the
rows. Only the per-file counts (one row per file) pass through a window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semtab.functions import cut_label, display_text, strip_blanks
from semtab.session import materialize

_FILE = "__row_file"
_POS = "__row_pos"


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Prefix ``df`` with a 0-based index in stored order.

    ``df`` must read files directly (a scan of a Parquet table, optionally
    with column selection) so the per-file positions are available.
    Running it twice over the same files gives the same numbering.
    """
    cols = df.columns
    located = df.select("*", F.col("_metadata.file_path").alias(_FILE),
                        F.col("_metadata.row_index").alias(_POS))
    per_file = located.groupBy(_FILE).agg(F.count(F.lit(1)).alias("__file_rows"))
    before = Window.orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        _FILE, F.coalesce(F.sum("__file_rows").over(before), F.lit(0)).alias("__file_offset"))
    # One row per file, and the driver lists all files anyway: the rows stay where they are.
    return (located.join(F.broadcast(offsets), _FILE)
            .select((F.col("__file_offset") + F.col(_POS)).alias(name), *cols))


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Prefix ``df`` with a gap-free number from 1 in the order of the columns ``order``.

    Rows are range-partitioned and sorted in their partitions; only one row for
    each partition, with its size, passes through a window.
    """
    cols, keys = df.columns, [F.col(f"`{c}`") for c in order]
    placed = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id()))
    parts = placed.groupBy(F.shiftright("__at", 33).alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("__part", (F.coalesce(F.sum("__rows").over(before), F.lit(0)) + 1).alias("__offset"))
    within = F.col("__at") - F.shiftleft("__part", 33)
    return (placed.withColumn("__part", F.shiftright("__at", 33)).join(F.broadcast(offsets), "__part")  # a row for each partition
            .select((F.col("__offset") + within).alias(name), *cols))


def file_places(df: DataFrame) -> DataFrame:
    """Where each file of a table stands in stored order: ``file``, ``first`` (its first row's index) and ``rows``.

    The counts come from the files' footers. Stored once, the result serves every
    later page of a table that does not change.
    """
    per_file = df.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return per_file.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), "rows")


def rows_between(df: DataFrame, low: int, high: int, name: str = "row_index", places: DataFrame | None = None) -> DataFrame:
    """Rows ``low`` to ``high`` - 1 in stored order, with their index, read from the files that hold them and no others.

    ``df`` must read files directly. ``places`` is its ``file_places``, worked out here if not given.
    """
    places = file_places(df) if places is None else places
    hit = places.where((F.col("first") < high) & (F.col("first") + F.col("rows") > low))
    picked = [(r["file"], r["first"]) for r in hit.collect()]  # no more files than rows asked for
    index = (F.col("__first") + F.col(_POS)).alias(name)
    if not picked:
        return df.limit(0).select(F.lit(0).cast("bigint").alias(name), *df.columns)
    # Spark leaves out files by a filter on their path before it reads anything.
    located = (df.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_POS))
               .where(F.col(_FILE).isin([f for f, _ in picked])))
    firsts = df.sparkSession.createDataFrame(picked, f"{_FILE} string, __first bigint")
    return located.join(F.broadcast(firsts), _FILE).select(index, *df.columns).where((F.col(name) >= low) & (F.col(name) < high))


def head_by_position(df: DataFrame, n: int, name: str = "row_index") -> DataFrame:
    """The first ``n`` rows in stored order, with their row index, reading few files."""
    return rows_between(df, 0, n, name)


def page_by_position(df: DataFrame, number: int, size: int = 50, name: str = "row_index", places: DataFrame | None = None) -> DataFrame:
    """One page of a stored table; only the files that hold it are read. The number is clamped to the existing pages."""
    places = file_places(df) if places is None else places
    total = places.agg(F.sum("rows")).first()[0] or 0
    number = min(max(number, 0), page_count(total, size) - 1)
    return rows_between(df, number * size, number * size + size, name, places)


def page_count(n_rows: int, size: int) -> int:
    """Number of pages of ``size`` rows; at least one."""
    if size < 1:
        raise ValueError("page size must be at least 1")
    return max(1, math.ceil(n_rows / size))


def page(df: DataFrame, number: int, size: int = 50, index: str = "row_index") -> DataFrame:
    """Rows ``[number*size, number*size+size)`` of an indexed table.

    The page number is clamped to the existing pages, as a viewer does.
    """
    n = df.count()
    last = page_count(n, size) - 1
    number = min(max(number, 0), last)
    lo = number * size
    return df.where((F.col(index) >= lo) & (F.col(index) < lo + size))


def page_counts(counts: DataFrame, sizes: Sequence[int] = (10, 25, 50, 100, 200)) -> DataFrame:
    """Pages and rows on the last page per page size.

    ``counts`` has ``table_name`` and ``n_rows``; one output row per table and size.
    """
    s = F.explode(F.array(*[F.lit(int(x)) for x in sizes])).alias("page_size")
    out = counts.select("table_name", s, "n_rows")
    total = F.ceil(F.col("n_rows") / F.col("page_size")).cast("bigint")
    return out.select(
        "table_name", "page_size", "n_rows", total.alias("total_pages"),
        F.when(F.col("n_rows") == 0, F.lit(0).cast("bigint"))
        .otherwise(F.col("n_rows") - (total - 1) * F.col("page_size")).alias("last_page_rows"))


def delete_rows(df: DataFrame, positions: Sequence[int] | DataFrame, index: str = "row_index") -> DataFrame:
    """Drop rows at the given positions and renumber the rest without gaps.

    ``positions`` is a list or, for any number of them, a table with one column.
    Positions outside the table, nulls and repeated ones are ignored. Deleted
    positions become one bitmap for each stretch of 32,768 rows; a row's new index
    is the old one less the bits before it: those of earlier stretches, summed over
    a row for each stretch, and those in its own.
    """
    if not isinstance(positions, DataFrame):
        positions = df.sparkSession.createDataFrame([(int(p),) for p in positions], "position bigint")
    at = F.col(positions.columns[0]).cast("bigint")
    gone = positions.select((at + 1).alias("at")).where("at > 0")  # bitmaps count from 1
    bitmaps = gone.groupBy(F.bitmap_bucket_number("at").alias("__stretch")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("__gone"))
    earlier = Window.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = bitmaps.select("__stretch", F.coalesce(F.sum(F.bitmap_count("__gone")).over(earlier), F.lit(0)).alias("__before"))
    stretches = bitmaps.join(counts, "__stretch")
    # A stretch without deletions takes the count of the last one before it.
    starts = (df.select(F.bitmap_bucket_number(F.col(index) + 1).alias("__stretch")).distinct().join(stretches, "__stretch", "full")
              .withColumn("__until", F.col("__before") + F.bitmap_count("__gone")))
    last = F.coalesce(F.last("__until", ignorenulls=True).over(earlier), F.lit(0))
    starts = starts.select("__stretch", "__gone", last.alias("__before"))
    bit = F.bitmap_bit_position(F.col(index) + 1).cast("int")
    byte = F.floor(bit / 8).cast("int")
    own = F.conv(F.hex(F.substring("__gone", byte + 1, F.lit(1))), 16, 10).cast("int")
    shift = F.when(F.col("__gone").isNull(), 0).otherwise(
        F.bitmap_count(F.substring("__gone", F.lit(1), byte)) + F.bit_count(own.bitwiseAND(F.expr("shiftleft(1, __bit) - 1"))))
    rest = [c for c in df.columns if c != index]
    placed = df.withColumn("__stretch", F.bitmap_bucket_number(F.col(index) + 1)).join(starts, "__stretch").withColumn("__bit", bit % 8)
    kept = F.col("__gone").isNull() | (own.bitwiseAND(F.expr("shiftleft(1, __bit)")) == 0)
    return placed.where(kept).select((F.col(index) - F.col("__before") - shift).cast("bigint").alias(index), *rest)


def to_display(df: DataFrame) -> DataFrame:
    """Every cell as text, null as empty text, as a table viewer shows it."""
    return df.select(*[display_text(F.col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def drop_column(df: DataFrame, position: int) -> DataFrame:
    """Drop the column at ``position`` (from 0); out of range leaves ``df`` as is.

    The column's semantic type lives in its own field metadata and goes with it.
    """
    if position < 0 or position >= len(df.columns):
        return df
    name = df.columns[position]
    return df.select(*[F.col(c) for i, c in enumerate(df.columns) if i != position and c != name])


def examples(df: DataFrame, per_column: int = 5, max_len: int = 30, seed: int = 17) -> DataFrame:
    """Up to ``per_column`` sample values of every column, repeatable.

    Values are trimmed; blanks are skipped. Rows are chosen by a hash of the
    whole row, the column name and a seed, so the same data always gives the
    same examples, and the top-k per column is taken map-side before any
    shuffle.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    stacked = df.select(row_hash.alias("__h"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns])).alias("__kv"))
    vals = (stacked.select("__h", "__kv.column_name", strip_blanks(F.col("__kv.value")).alias("value"))
            .where(F.col("value").isNotNull() & (F.col("value") != "")))
    order = F.xxhash64("__h", "column_name")
    w = Window.partitionBy("column_name").orderBy(order, "value")
    picked = vals.withColumn("__k", F.row_number().over(w)).where(F.col("__k") <= per_column)
    return picked.select("column_name", cut_label(F.col("value"), max_len).alias("example"))


def describe_table(df: DataFrame, source: str = "", fmt: str = "", relation: str = "") -> DataFrame:
    """Dataset info in one row: loaded, rows, columns, file, format, relation.

    A table counts as loaded when it has at least one row and one column.
    """
    n = df.count()
    cols = len(df.columns)
    return df.sparkSession.createDataFrame(
        [(n > 0 and cols > 0, n, cols, source, fmt, relation)],
        "loaded boolean, n_rows bigint, n_columns int, source string, format string, relation string")
