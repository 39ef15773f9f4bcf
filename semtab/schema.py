"""Semantic types and their place in Spark schema metadata.

A column's semantic type lives in ``StructField.metadata['sem_type']``; a
Nominal column may also carry its value list under ``'domain'``. Metadata
follows a column through ``select``, ``filter`` and renames, so the type
travels with the data without a side table.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SemType = Literal["Numeric", "String", "Nominal", "Date"]

NUMERIC: SemType = "Numeric"
STRING: SemType = "String"
NOMINAL: SemType = "Nominal"
DATE: SemType = "Date"
SEM_TYPES = (NUMERIC, STRING, NOMINAL, DATE)

# A text column is Nominal when it has at most this many distinct values
# and they make up less than this share of all rows.
NOMINAL_MAX_DISTINCT = 10
NOMINAL_MAX_RATIO = 0.1
# Largest value list written into an ARFF nominal declaration.
NOMINAL_DOMAIN_CAP = 50


def storage_sem_type(dtype: T.DataType) -> SemType | None:
    """Semantic type implied by the stored type alone, or None for text."""
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return NUMERIC
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DATE
    if isinstance(dtype, T.StringType):
        return None
    return STRING


def normalise_type_name(name: str | None) -> SemType | None:
    """Map a user's type text (any case, outer blanks) to a semantic type."""
    if name is None:
        return None
    key = name.strip().lower()
    return {"numeric": NUMERIC, "string": STRING, "nominal": NOMINAL,
            "date": DATE, "relational": STRING}.get(key)


def key_family(dtype: T.DataType) -> str:
    """Comparison family of a join key; keys of different families never join."""
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    return dtype.simpleString()


def types_compatible(a: str | None, b: str | None) -> bool:
    """Two semantic types may be mapped onto each other in a merge."""
    if a is None or b is None:
        return True
    return a == b or {a, b} == {STRING, NOMINAL}


def sem_types(df: DataFrame) -> dict[str, str]:
    """Semantic types recorded in the schema metadata, by column name."""
    return {f.name: f.metadata["sem_type"] for f in df.schema.fields
            if "sem_type" in f.metadata}


def with_sem_types(df: DataFrame, types: dict[str, str],
                   domains: dict[str, list[str]] | None = None) -> DataFrame:
    """Record semantic types (and nominal domains) in the schema metadata.

    Only the metadata changes; values stay as they are, so a later
    ``apply_types`` decides how text becomes numbers or dates.
    """
    domains = domains or {}
    for name, sem in types.items():
        if name not in df.columns:
            continue
        meta = {"sem_type": sem}
        if name in domains:
            meta["domain"] = list(domains[name])
        df = df.withMetadata(name, meta)
    return df
