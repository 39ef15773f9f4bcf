"""Comparison helpers for tests: rows as multisets with float tolerance."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duck_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, other_rows, digits: int = 9) -> None:
    a = as_multiset([tuple(r) for r in spark_rows], digits)
    b = as_multiset(other_rows, digits)
    missing, extra = b - a, a - b
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
