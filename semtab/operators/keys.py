"""Join-key discovery: which columns of two tables share values.

Every column of each table is stacked into (column, kind, value) rows with
values in a comparable text form (numbers as numbers, dates as instants),
reduced to distinct rows, and the two sides are joined on (kind, value).
After the distinct step a value appears at most once per column, so the
join is bounded by the number of column pairs per value, whatever the skew.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semtab.operators.merge import key_counts
from semtab.schema import DATE, NOMINAL, NUMERIC, STRING, types_compatible

_KIND = {NUMERIC: "number", DATE: "time", STRING: "text", NOMINAL: "text"}


def comparable_text(df: DataFrame, name: str, sem: str) -> Column:
    """Value of a column in a text form that compares as its semantic type.

    Numbers compare by value (19 equals 19.0; NaN is null), dates by instant,
    text exactly.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if sem == NUMERIC:
        if isinstance(dtype, T.IntegralType):
            return c.cast("string")
        if isinstance(dtype, T.BooleanType):
            return c.cast("int").cast("string")
        x = c.cast("double")
        whole = (x == F.floor(x)) & (F.abs(x) < 9.0e18)
        return F.when(F.isnan(x), F.lit(None)).when(whole, x.cast("bigint").cast("string")) \
            .otherwise(x.cast("string"))
    if sem == DATE:
        return c.cast("timestamp_ntz").cast("string")
    return c.cast("string")


def _distinct_values(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = [c for c in df.columns if c in types]
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(_KIND[types[c]]).alias("kind"),
                      comparable_text(df, c, types[c]).alias("v")) for c in cols]
    return (df.select(F.explode(F.array(*items)).alias("kv")).select("kv.*")
            .where(F.col("v").isNotNull()).distinct())


def key_candidates(left: DataFrame, right: DataFrame, left_types: dict[str, str],
                   right_types: dict[str, str]) -> DataFrame:
    """Shared distinct values of every type-compatible column pair.

    Rows: left_column, right_column, left_type, right_type, left_distinct,
    right_distinct, shared, left_share, right_share. Pairs sharing nothing
    are listed with zero.
    """
    spark = left.sparkSession
    lv = _distinct_values(left, left_types)
    rv = _distinct_values(right, right_types)
    ld = lv.groupBy("column_name").agg(F.count(F.lit(1)).alias("left_distinct")) \
        .withColumnRenamed("column_name", "left_column")
    rd = rv.groupBy("column_name").agg(F.count(F.lit(1)).alias("right_distinct")) \
        .withColumnRenamed("column_name", "right_column")
    shared = (lv.withColumnRenamed("column_name", "left_column")
              .join(rv.withColumnRenamed("column_name", "right_column"), ["kind", "v"])
              .groupBy("left_column", "right_column").agg(F.count(F.lit(1)).alias("shared")))
    pairs = [(a, b, left_types[a], right_types[b])
             for a in left.columns if a in left_types
             for b in right.columns if b in right_types
             if types_compatible(left_types[a], right_types[b])]
    pair_df = spark.createDataFrame(
        pairs, "left_column string, right_column string, left_type string, right_type string")
    out = (pair_df.join(shared, ["left_column", "right_column"], "left")
           .join(ld, "left_column", "left").join(rd, "right_column", "left"))
    ldist = F.coalesce(F.col("left_distinct"), F.lit(0)).cast("bigint")
    rdist = F.coalesce(F.col("right_distinct"), F.lit(0)).cast("bigint")
    sh = F.coalesce(F.col("shared"), F.lit(0)).cast("bigint")
    return out.select("left_column", "right_column", "left_type", "right_type",
                      ldist.alias("left_distinct"), rdist.alias("right_distinct"), sh.alias("shared"),
                      F.when(ldist > 0, sh / ldist).alias("left_share"),
                      F.when(rdist > 0, sh / rdist).alias("right_share"))


def normal_name(text: str | None) -> str | None:
    """Unicode NFC, outer blanks removed, inner white space runs as one space, lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def _normal_name_udf():
    # built in a closure so the worker receives the code itself and needs
    # no import of this package
    def normalise(s: pd.Series) -> pd.Series:
        import unicodedata as ud

        return s.map(lambda v: " ".join(ud.normalize("NFC", v).split()).lower(),
                     na_action="ignore")

    return F.pandas_udf(normalise, T.StringType())


normal_name_udf = _normal_name_udf()


def _overlap_counts(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    j = (a.select("k", F.lit(True).alias("l"))
         .join(b.select("k", F.lit(True).alias("r")), "k", "full"))
    r = j.agg(F.count("l").alias("a"), F.count("r").alias("b"),
              F.count_if(F.col("l") & F.col("r")).alias("s")).first()
    return r.a, r.b, r.s


def value_overlap(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> dict[str, int]:
    """Distinct values of two text columns and how many they share.

    Counted exactly and after ``normal_name``; names whose normal form is
    empty are left out of the normal-form counts. The Python normaliser runs
    once per distinct value, in Arrow batches.
    """
    a = left.select(F.col(left_col).alias("k")).where(F.col("k").isNotNull()).distinct()
    b = right.select(F.col(right_col).alias("k")).where(F.col("k").isNotNull()).distinct()
    la, rb, s = _overlap_counts(a, b)

    def norm(d: DataFrame) -> DataFrame:
        return d.select(normal_name_udf("k").alias("k")).where(F.col("k") != "").distinct()

    ln, rn, sn = _overlap_counts(norm(a), norm(b))
    return {"left_names": la, "right_names": rb, "shared_exact": s,
            "left_norm": ln, "right_norm": rn, "shared_norm": sn}


def keyed_join_size(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Size of an inner merge on one key and the part due to null keys.

    Computed from per-key row counts of each side, so common and null keys
    cost one row each instead of the product of their rows; the result is
    exact.
    """
    a = key_counts(left, [left_key], "a")
    b = key_counts(right, [right_key], "b").withColumnRenamed("__k0", "__m0")
    j = a.join(b, F.col("__k0").eqNullSafe(F.col("__m0")))
    return j.agg(
        F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0)).cast("bigint").alias("estimated_rows"),
        F.coalesce(F.sum(F.when(F.col("__k0").isNull(), F.col("a") * F.col("b"))), F.lit(0))
        .cast("bigint").alias("null_pairs"))
