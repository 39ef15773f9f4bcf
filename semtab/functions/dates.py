"""Date recognition and parsing as Spark column expressions.

A value parses with a format when it has the format's exact shape and names
a real calendar date and time. One regular expression checks the shape; the
parts are cut out by their place and assembled with
``try_make_timestamp_ntz``, which yields null for impossible dates (31 April,
29 February of a common year) and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from semtab.functions.numbers import strip_blanks

# Date formats tried when checking whether text can become a Date, in order.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "MM/dd/yyyy"]

# Shape of each format: a pattern and the place (first character, length) of each date part
# (y year, M month, d day, H hour, m minute, s second with fraction).
_TIME = {"H": (12, 2), "m": (15, 2)}
_DAY = {"y": (1, 4), "M": (6, 2), "d": (9, 2)}
_SHAPES = {
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", _DAY),
    "yyyy-MM-dd HH:mm:ss": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", _DAY | _TIME | {"s": (18, 2)}),
    "dd/MM/yyyy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", {"d": (1, 2), "M": (4, 2), "y": (7, 4)}),
    "MM/dd/yyyy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", {"M": (1, 2), "d": (4, 2), "y": (7, 4)}),
    "yyyy-MM-dd HH:mm:ss.SSSSSS": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$", _DAY | _TIME | {"s": (18, 9)}),
    "yyyy-MM-dd'T'HH:mm:ss": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", _DAY | _TIME | {"s": (18, 2)}),
}
# What \s matches.
_BLANKS = " \t\n\x0b\f\r"


def supported_format(fmt: str) -> bool:
    return fmt in _SHAPES


def parse_date(c: Column, fmt: str, trim: bool = True) -> Column:
    """Text to TIMESTAMP_NTZ by one format; null when it does not parse."""
    if fmt not in _SHAPES:
        v = strip_blanks(c) if trim else c
        return F.try_to_timestamp(v, F.lit(fmt)).cast("timestamp_ntz")
    pattern, places = _SHAPES[fmt]
    text = c
    if trim:
        pattern, text = rf"^\s*{pattern[1:-1]}\s*$", F.btrim(c, F.lit(_BLANKS))
    parts = {name: F.substring(text, *place).try_cast("decimal(16,6)" if name == "s" else "int") for name, place in places.items()}
    zero = F.lit(0)
    ts = F.try_make_timestamp_ntz(
        parts["y"], parts["M"], parts["d"],
        parts.get("H", zero), parts.get("m", zero), parts.get("s", zero.cast("decimal(16,6)")))
    return F.when(c.rlike(pattern), ts)


def parses_as_date(c: Column, fmt: str) -> Column:
    return parse_date(c, fmt).isNotNull()


def fits_format(c: Column, fmt: Column) -> Column:
    """True where text is a date in the row's own format ``fmt``; a null format fits nothing."""
    test = F.try_to_timestamp(strip_blanks(c), fmt).isNotNull()
    for known in _SHAPES:
        test = F.when(fmt == known, parse_date(c, known).isNotNull()).otherwise(test)
    return F.coalesce(test, F.lit(False))
