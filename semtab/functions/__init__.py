"""Scalar column expressions shared by the operators."""

from semtab.functions.dates import DATE_FORMATS, parse_date, parses_as_date
from semtab.functions.numbers import (
    finite,
    is_boolean_text,
    is_integer_text,
    is_number,
    nan_to_null,
    parse_number,
    strip_blanks,
)
from semtab.functions.text import (
    CSV_NULL_TOKENS,
    QUALITY_NULL_TOKENS,
    cut_label,
    display_text,
    format_edge,
    null_if_token,
    two_decimals,
)

__all__ = [
    "DATE_FORMATS", "parse_date", "parses_as_date", "finite", "is_boolean_text",
    "is_integer_text", "is_number", "nan_to_null", "parse_number", "strip_blanks",
    "CSV_NULL_TOKENS", "QUALITY_NULL_TOKENS", "cut_label", "display_text",
    "format_edge", "null_if_token", "two_decimals",
]
