"""Number recognition and parsing as Spark column expressions.

All rules run as built-in expressions (regular expressions and casts), so
they stay inside whole-stage code generation. Spark's own string-to-double
cast accepts forms such as ``1d`` and ``1f``; the patterns below guard the
cast so only plain decimal numbers get through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point and digits on at least
# one side, optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# The patterns below take outer white space themselves: cells are matched as they are, without a trimmed copy.
_NUMBER = {comma: rf"[+-]?(?:[0-9]+(?:{point}[0-9]*)?|{point}[0-9]+)(?:[eE][+-]?[0-9]+)?" for comma, point in ((False, r"\."), (True, "[.,]"))}
# Infinity written as inf or infinity in any case, optional sign.
_INFINITY = r"[+-]?(?i:inf(?:inity)?)"
# Optional sign, digits only.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Spellings of true and false a CSV reader takes as booleans.
BOOLEAN_TEXTS = ["True", "False", "true", "false", "TRUE", "FALSE"]


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_number(c: Column, decimal_comma: bool = False, allow_inf: bool = True) -> Column:
    """True when the text is a plain number; null stays null."""
    form = _NUMBER[decimal_comma] + (f"|{_INFINITY}" if allow_inf else "")
    return c.cast("string").rlike(rf"^\s*(?:{form})\s*$")


def parse_number(c: Column, decimal_comma: bool = True, allow_inf: bool = True) -> Column:
    """Text to double: trim, optionally commas to points, then a guarded cast.

    Text that is not a plain number becomes null; so does null.
    """
    v = c.cast("string")
    plain = F.replace(v, F.lit(","), F.lit(".")) if decimal_comma else v
    out = F.when(v.rlike(rf"^\s*{_NUMBER[decimal_comma]}\s*$"), plain.try_cast("double"))  # the cast trims
    if allow_inf:
        inf = F.when(v.contains("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
        out = out.when(v.rlike(rf"^\s*{_INFINITY}\s*$"), inf)
    return out


def is_integer_text(c: Column) -> Column:
    """Digits with an optional sign that fit a 64-bit integer."""
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()  # the cast trims


def is_boolean_text(c: Column) -> Column:
    return c.isin(BOOLEAN_TEXTS)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values are kept."""
    return F.when(~F.isnan(c), c)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
