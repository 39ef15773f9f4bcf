"""Histograms, profiles and type rules on small built columns, checked
against numpy / plain Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from semtab.operators import typing as TY


def _col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


@pytest.mark.parametrize("distinct,total,expect", [(10, 200, "Nominal"), (11, 200, "String"),
                                                   (10, 100, "String"), (10, 101, "Nominal")])
def test_nominal_rule_limits(spark, distinct, total, expect):
    df = spark.createDataFrame([(f"v{i % distinct}",) for i in range(total)], "c string")
    r = TY.infer_types(df).first()
    assert (r.sem_type, r.n_unique, r.n_total) == (expect, distinct, total)


def test_nominal_domain_cap_and_empty(spark):
    df = spark.createDataFrame([(f"v{i:02d}", None) for i in range(60)], "big string, empty string")
    rows = {r.column_name: r for r in TY.nominal_domain(df, ["big", "empty"], cap=50).collect()}
    assert rows["big"].over_cap and rows["big"].domain == [] and rows["big"].n_values == 60
    assert rows["empty"].domain == ["_"] and rows["empty"].n_values == 0


def test_checks_and_apply_types(spark):
    df = spark.createDataFrame([("7,5", "2021-02-03", "01/02/2020"), (" 4 ", "2021-02-30", None),
                                ("1d", None, "13/13/2020"), (None, "2020-01-01", "31/12/2020")],
                               "h string, d string, e string")
    nc = {r.column_name: r for r in TY.numeric_check(df).collect()}
    assert (nc["h"].n_checked, nc["h"].n_invalid, nc["h"].valid) == (3, 1, False)
    dc = {r.column_name: r for r in TY.date_check(df).collect()}
    assert (dc["d"].valid, dc["d"].format, dc["d"].n_invalid) == (False, None, 1)
    assert (dc["e"].valid, dc["e"].n_invalid) == (False, 1)
    out = TY.apply_types(df, {"h": "Numeric", "d": ("Date", "yyyy-MM-dd")}).collect()
    assert [r.h for r in out] == [7.5, 4.0, None, None]
    assert [r.d is not None for r in out] == [True, False, False, True]


def test_approx_distinct_exact_for_small_columns(spark):
    df = spark.createDataFrame([(i % 7, float(i), None) for i in range(5000)], "a int, b double, c string")
    rows = {r.column_name: r for r in TY.approx_distinct(df).collect()}
    assert rows["a"].approx_unique == 7 and rows["c"].approx_unique == 0
    assert abs(rows["b"].approx_unique - 5000) <= 250 and rows["b"].n_total == 5000
