"""Merge by time: every primary row with the version of its partner in force at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semtab.operators.merge import resolve
from semtab.operators.typing import comparable
from semtab.session import materialize


def merge_as_of(left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str,
                suffixes: tuple[str, str] = ("_base1", "_base2")) -> DataFrame:
    """Every ``left`` row once, with the latest ``right`` row of its key that is not later than it.

    Of several partners with that same time, the first in the order of their other
    columns is taken, nulls first. A row without a key, a time or a partner gets
    nulls. Columns are named as in a left merge.

    Both tables are put in one order of key and time, cut into even ranges. In each
    range the latest version is carried forward; where a key goes on from one range
    to the next, so does its version. A key with any share of all rows is therefore
    spread over many tasks, and no row meets more than one version.
    """
    plan = resolve(left, right, on, "left", None, suffixes)
    rest = [c for c in right.columns if c not in (on, right_time)]
    known = right.select(comparable(right, on).alias("key"), F.col(right_time).alias("time"), F.struct(right_time, *rest).alias("version"))
    versions = (known.where("key is not null and time is not null").groupBy("key", "time").agg(F.min("version").alias("version"))
                .select("key", "time", F.lit(0).alias("side"), F.lit(0).cast("bigint").alias("tie"), "version"))
    asked = left.select(comparable(left, on).alias("key"), F.col(left_time).alias("time"), F.lit(1).alias("side"),
                        F.monotonically_increasing_id().alias("tie"), F.struct(*left.columns).alias("row"))
    order = ["key", "time", "side", "tie"]  # a version comes before the rows of its own moment
    placed = materialize(asked.unionByName(versions, allowMissingColumns=True).repartitionByRange(*order)
                         .withColumn("part", F.spark_partition_id()))

    so_far = Window.partitionBy("part", "key").orderBy("time", "side").rowsBetween(Window.unboundedPreceding, 0)
    filled = placed.withColumn("found", F.last("version", ignorenulls=True).over(so_far)).where("side = 1")

    # Keys that go on from one range into the next: no more than there are ranges.
    ranges = placed.where("key is not null").groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    cut = ranges.withColumn("before", F.lag("high").over(Window.orderBy("part"))).where("before = low").select(F.col("low").alias("key")).distinct()
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.join(F.broadcast(cut), "key").groupBy("key", "part")
               .agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("time"))).alias("last"))
               .select("key", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    merged = filled.join(F.broadcast(carried), ["key", "part"], "left").withColumn("found", F.coalesce("found", "carried"))

    keys = [F.col(f"row.{c}") for c in plan.left_keys]
    own = [F.col(f"row.{c}").alias(plan.left_out[c]) for c in left.columns if c not in plan.left_keys]
    partner = [F.col(f"found.{c}").alias(n) for c, n in plan.right_out.items()]
    return merged.select(*keys, *own, *partner)
