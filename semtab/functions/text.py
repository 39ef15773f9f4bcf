"""Text helpers: null tokens, display text, labels and edge formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts a CSV reader takes as missing values (besides the empty cell).
CSV_NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                   "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN",
                   "-1.#IND", "-1.#QNAN"]

# Null tokens counted by the data quality report.
QUALITY_NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None",
                       "<NA>", "#N/A", "-NaN", "-nan"]


def null_if_token(c: Column, tokens: list[str] = CSV_NULL_TOKENS) -> Column:
    """Empty text and missing-value tokens become null."""
    return F.when((c != "") & ~c.isin(tokens), c)


def cut_label(c: Column, limit: int) -> Column:
    """Text longer than ``limit`` becomes its first ``limit - 3`` characters and '...'."""
    return F.when(F.char_length(c) > limit,
                  F.concat(F.substring(c, 1, limit - 3), F.lit("..."))).otherwise(c)


def format_edge(v: Column) -> Column:
    """Bin edge as label text.

    Near-integers print as integers (halves as the even one); other values with two decimals, trailing
    zeros and a trailing point removed.
    """
    r = F.bround(v, 0)
    near = F.abs(v - r) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(r)
    two = F.format_string("%.2f", F.bround(v, 2))
    trimmed = F.regexp_replace(F.regexp_replace(two, "0+$", ""), r"\.$", "")
    # a small negative value rounds to zero but keeps its sign, as printf does
    trimmed = F.when((v < 0) & (trimmed == "0"), F.lit("-0")).otherwise(trimmed)
    return F.when(near, r.cast("bigint").cast("string")).otherwise(trimmed)


def two_decimals(v: Column) -> Column:
    """Two decimals; a small negative value keeps its sign (-0.00)."""
    text = F.format_string("%.2f", F.bround(v, 2))
    return F.when((v < 0) & ~text.startswith("-"), F.concat(F.lit("-"), text)).otherwise(text)


def display_text(c: Column, dtype: T.DataType) -> Column:
    """A cell as display text; null becomes empty text.

    Doubles print their shortest round-trip digits (plain notation between
    1e-4 and 1e16, whole values with '.0', NaN as NaN); timestamps print their
    fraction of a second only when it is not zero.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        x = c.cast("double")
        # shortest digits in plain notation for 1e-4 <= |x| < 1e16, as a decimal
        # cast keeps them; trailing zeros go, a whole value keeps ".0"
        digits = F.regexp_replace(x.cast("decimal(38,22)").cast("string"), "0+$", "")
        plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
        in_range = (F.abs(x) >= 1e-4) & (F.abs(x) < 1e16)
        text = F.when(F.isnan(x), F.lit("NaN")).when(in_range, plain).otherwise(x.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))
