"""Ordered scans over files stored as lines, without one task per file.

Rebuilding a file from its lines needs facts that depend on every earlier
line: is this line inside a quoted cell, which record does it belong to.
A window over a whole file would put a big file on one task. These helpers
run the scan in two levels instead: lines are cut into blocks of consecutive
line numbers; a window inside each block computes the answer for every
possible block start; for files of several blocks, one small row per block is
then scanned per file, and the block results are joined back. A block never
holds more than ``block_size`` lines, and the per-file scan sees one row per
block. Most files have a single block, which needs nothing from others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 18


def _block(order: str, block_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(block_size)).cast("bigint")


def _in_blocks(df: DataFrame, part: str, order: str, block_size: int) -> DataFrame:
    """``df`` with each row's block, dealt out by block.

    Without that, rows that a join has gathered by file would stay together, and a
    long file would be scanned by one task.
    """
    placed = df.withColumn("__blk", _block(order, block_size))
    return placed.where(F.col(part).isNotNull() & F.col("__blk").isNotNull()).repartition(part, "__blk")


def _scan_blocks(d: DataFrame, part: str, order: str, f0: str, f1: str, counted: str | None) -> DataFrame:
    """States and counts of every row for both states that its block may start in, and those of the block's last row."""
    blk = "__blk"
    w = Window.partitionBy(part, blk).orderBy(order)
    incl = w.rowsBetween(Window.unboundedPreceding, 0)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    c0, c1 = F.col(f0), F.col(f1)
    const = c0 == c1
    flip = (c0 == 1) & (c1 == 0)
    d = d.withColumn("__fl_in", F.sum(flip.cast("int")).over(incl))
    d = d.withColumn("__lc_val", F.last(F.when(const, c0), ignorenulls=True).over(excl)) \
         .withColumn("__lc_fl", F.last(F.when(const, F.col("__fl_in")), ignorenulls=True).over(excl))
    fl_ex = F.col("__fl_in") - flip.cast("int")
    for s in (0, 1):
        before = F.when(F.col("__lc_val").isNull(), (F.lit(s) + fl_ex) % 2) \
            .otherwise((F.col("__lc_val") + fl_ex - F.col("__lc_fl")) % 2)
        d = d.withColumn(f"__b{s}", before.cast("int"))
        d = d.withColumn(f"__a{s}", F.when(F.col(f"__b{s}") == 0, c0).otherwise(c1).cast("int"))
    if counted:
        for s in (0, 1):
            flag = F.when(F.col(f"__b{s}") == 0, F.col(counted)).otherwise(F.col(counted + "_1"))
            d = d.withColumn(f"__n{s}", F.sum(flag.cast("int")).over(incl))
    else:
        d = d.withColumn("__n0", F.lit(0)).withColumn("__n1", F.lit(0))
    return d.withColumn("__last", F.last(F.struct("__a0", "__a1", "__n0", "__n1")).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))


def two_state_scan(df: DataFrame, part: str, order: str, f0: str, f1: str,
                   counted: str | None = None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Run a two-state machine over ordered rows of each ``part``.

    Every row carries its transition: ``f0`` is the state after the row when
    the state before it is 0, ``f1`` when it is 1. Each part starts in state
    0. Adds ``state_before`` and ``state_after``; and when ``counted`` names a
    boolean expression column evaluated as ``counted`` for state 0 and
    ``counted + '_1'`` for state 1, adds ``running`` — the number of earlier
    or current rows of the part where the flag, for the row's actual state,
    is true. Also adds ``part_end_state`` and ``part_total`` (the final state
    and count of the part).
    """
    blk = "__blk"
    d = _scan_blocks(_in_blocks(df, part, order, block_size), part, order, f0, f1, counted)
    number = _block(order, block_size)
    several = df.groupBy(part).agg((F.min(number) != F.max(number)).alias("__several")).where("__several").select(part)
    blocks = (_scan_blocks(_in_blocks(df.join(several, part, "left_semi"), part, order, block_size), part, order, f0, f1, counted)
              .groupBy(part, blk).agg(F.first("__last").alias("__last")).select(
                  part, blk, F.col("__last.__a0").alias("e0"), F.col("__last.__a1").alias("e1"),
                  F.col("__last.__n0").alias("n0"), F.col("__last.__n1").alias("n1")))
    wb = Window.partitionBy(part).orderBy(blk)
    b_incl = wb.rowsBetween(Window.unboundedPreceding, 0)
    b_excl = wb.rowsBetween(Window.unboundedPreceding, -1)
    b_all = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    e0, e1 = F.col("e0"), F.col("e1")
    bconst = e0 == e1
    bflip = (e0 == 1) & (e1 == 0)
    blocks = blocks.withColumn("__bfl_in", F.sum(bflip.cast("int")).over(b_incl))
    blocks = blocks.withColumn("__blc_val", F.last(F.when(bconst, e0), ignorenulls=True).over(b_excl)) \
                   .withColumn("__blc_fl", F.last(F.when(bconst, F.col("__bfl_in")), ignorenulls=True).over(b_excl))
    bfl_ex = F.col("__bfl_in") - bflip.cast("int")
    bstart = F.when(F.col("__blc_val").isNull(), bfl_ex % 2) \
        .otherwise((F.col("__blc_val") + bfl_ex - F.col("__blc_fl")) % 2)
    blocks = blocks.withColumn("__bstart", bstart.cast("int"))
    blocks = blocks.withColumn("__bn", F.when(F.col("__bstart") == 0, F.col("n0")).otherwise(F.col("n1")))
    blocks = blocks.withColumn("__bend", F.when(F.col("__bstart") == 0, e0).otherwise(e1))
    blocks = blocks.select(
        part, blk, "__bstart",
        F.coalesce(F.sum("__bn").over(b_excl), F.lit(0)).alias("__boff"),
        F.last("__bend").over(b_all).alias("part_end_state"),
        F.sum("__bn").over(b_all).alias("part_total"))
    # A file's only block starts in state 0, with nothing before it.
    j = d.join(blocks, [part, blk], "left").withColumns({
        "__boff": F.coalesce("__boff", F.lit(0)), "part_end_state": F.coalesce("part_end_state", "__last.__a0"),
        "part_total": F.coalesce("part_total", "__last.__n0").cast("bigint")})
    s0 = F.coalesce("__bstart", F.lit(0)) == 0
    out = j.withColumn("state_before", F.when(s0, F.col("__b0")).otherwise(F.col("__b1"))) \
           .withColumn("state_after", F.when(s0, F.col("__a0")).otherwise(F.col("__a1")))
    if counted:
        out = out.withColumn("running", F.col("__boff") + F.when(s0, F.col("__n0")).otherwise(F.col("__n1")))
    drop = [c for c in out.columns if c.startswith("__")]
    return out.drop(*drop)


def running_count(df: DataFrame, part: str, order: str, flag: str, out: str,
                  block_size: int = BLOCK_SIZE) -> DataFrame:
    """Number of rows of the part up to and including this one where ``flag`` holds.

    Two-level: a window inside blocks of ``block_size`` consecutive order
    values, plus per-block offsets from a scan over one row per block.
    """
    blk = "__blk"
    d = _in_blocks(df, part, order, block_size)
    w = Window.partitionBy(part, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__in", F.sum(F.col(flag).cast("int")).over(w))
    blocks = d.groupBy(part, blk).agg(F.sum(F.col(flag).cast("int")).alias("__bn"))
    wb = Window.partitionBy(part).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(part, blk, F.sum("__bn").over(wb).alias("__off")).where("__off > 0")  # first blocks have nothing before them
    return d.join(blocks, [part, blk], "left").withColumn(out, F.coalesce("__off", F.lit(0)) + F.col("__in")) \
            .drop(blk, "__in", "__off")
