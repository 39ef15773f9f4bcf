"""Student-table jobs against brute-force pandas / numpy versions over the
same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from semtab.plans import students as S
from semtab.streaming import jobs as J

NUMBER = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?inf(?:inity)?$", re.I)


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _num(v, comma=True, inf=True):
    if v is None:
        return None
    t = v.strip()
    if comma:
        t = t.replace(",", ".")
    if NUMBER.match(t):
        return float(t)
    if inf and INF.match(t):
        return -math.inf if t.startswith("-") else math.inf
    return None


def _hist(values, bins):
    values = np.asarray([v for v in values if v is not None and np.isfinite(v)], dtype=float)
    if len(values) == 0:
        return []
    lo, hi = values.min(), values.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, _ = np.histogram(values, bins=bins, range=(lo, hi))
    return list(counts)


def test_stacked_bars(spark, folder):
    df = _pd(folder, "student_records").dropna(subset=["course", "outcome"])
    totals = df.groupby("course").size().reset_index(name="n").sort_values(["n", "course"], ascending=[False, True])
    kept = list(totals.course[:10])
    outcomes = sorted(df.outcome.unique())
    counts = df.groupby(["course", "outcome"]).size()
    want = {(c, i + 1, o, j, int(counts.get((c, o), 0))) for i, c in enumerate(kept) for j, o in enumerate(outcomes)}
    got = {tuple(r) for r in S.stacked_bars(spark, folder).collect()}
    assert got == want


def test_bin_max_and_typed_histogram(spark, folder):
    rec = _pd(folder, "student_records")
    plain = max(_hist(rec.age, 10) or [1])
    stacked = max(_hist(rec.dropna(subset=["course"]).age, 10) or [1])
    r = S.bin_max(spark, folder).first()
    assert (r.plain_max, r.stacked_max) == (max(plain, 1), max(stacked, 1))
    hours = [_num(v) for v in _pd(folder, "study_habits").study_hours_week]
    got = [r.n for r in S.typed_histogram(spark, folder).orderBy("bin").collect()]
    assert got == _hist(hours, 25)


def test_histograms_all_numeric(spark, folder):
    got = {}
    for r in S.histograms_all_numeric(spark, folder).orderBy("table_name", "column_name", "bin").collect():
        got.setdefault((r.table_name, r.column_name), []).append(r.n)
    want = {}
    for table, cols in (("student_records", ["student_id", "age", "semester"]),
                        ("study_habits", ["student_id", "age"])):
        df = _pd(folder, table)
        for c in cols:
            counts = _hist([None if pd.isna(v) else float(v) for v in df[c]], 10)
            if counts:
                want[(table, c)] = counts
    assert got == want


def test_column_stats_numeric(spark, folder):
    rec, hab = _pd(folder, "student_records"), _pd(folder, "study_habits")
    series = {("student_records", "age"): (rec.age.notna(), rec.age),
              ("student_records", "semester"): (rec.semester.notna(), rec.semester.astype(float)),
              ("study_habits", "age"): (hab.age.notna(), hab.age.astype(float)),
              ("study_habits", "study_hours_week"): (hab.study_hours_week.notna(),
                                                     pd.Series([_num(v) for v in hab.study_hours_week],
                                                               dtype=float))}
    got = {(r.table_name, r.column_name): r for r in S.column_stats_numeric(spark, folder).collect()}
    for key, (present, values) in series.items():
        r = got[key]
        v = values.dropna()
        assert (r.n_values, r.n_nulls) == (int(present.sum()), int((~present).sum())), key
        assert r.min == v.min() and r.max == v.max() and r.median == v.median(), key
        if np.isfinite(v).all():
            assert r.mean == pytest.approx(v.mean()) and r.std == pytest.approx(v.std()), key


def test_data_quality_report(spark, folder):
    hab = _pd(folder, "study_habits")
    tokens = {"NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "-NaN", "-nan"}
    date = re.compile(r"^(\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})$")

    def real_date(t):
        for fmt, shape in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}")):
            if re.fullmatch(shape, t):
                try:
                    dt.datetime.strptime(t, fmt)
                    return True
                except ValueError:
                    pass
        return False

    got = {r.column_name: tuple(r)[1:] for r in S.data_quality_report(spark, folder).collect()}
    for c in [c for c in hab.columns if hab[c].dtype == object]:
        vals = [None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in hab[c]]
        nn = [v for v in vals if v is not None]
        want = (len(vals), len(vals) - len(nn), sum(v.strip() == "" for v in nn), sum(v in tokens for v in nn),
                sum(v != v.strip() for v in nn), sum(_num(v) is not None for v in nn),
                sum(bool(date.match(v.strip())) and real_date(v.strip()) for v in nn))
        assert got[c] == want, c


def test_valid_types(spark, folder):
    got = {}
    for r in S.valid_types(spark, folder).collect():
        got.setdefault(r.column_name, set()).add(r.allowed_type)
    assert got["student_id"] == got["age"] == {"Numeric", "String", "Nominal"}
    assert got["recorded_at"] == {"Date", "String"}
    for c in ("last_exam", "registered_on"):
        assert "Date" in got[c]
    assert "Date" not in got["name"] and "Nominal" not in got["name"]
    for c in ("in_project", "attends_events"):
        assert got[c] == {"Nominal", "String"}  # yes/no answers are not numbers


def test_merge_check(spark, folder):
    rec, hab = _pd(folder, "student_records"), _pd(folder, "study_habits")
    n = min(10000, len(rec), len(hab))
    a = set(rec.student_id.dropna().head(n).astype("int64"))
    b = set(hab.student_id.dropna().head(n).astype("int64"))
    common = len(a & b)
    got = {r.join_kind: r for r in S.merge_check(spark, folder).collect()}
    assert got["inner"].estimated_rows == int(common * len(rec) / max(1, n))
    assert got["outer"].estimated_rows == len(rec) + len(hab) - common
    assert got["cross"].estimated_rows == len(rec) * len(hab)
    assert got["inner"].primary_unique == rec.student_id.nunique()
    assert got["inner"].secondary_unique == hab.student_id.nunique()
    assert got["inner"].common_in_sample == common and got["inner"].sample_n == n


def test_stream_profile(spark, folder):
    hab = _pd(folder, "study_habits").dropna(subset=["performance"])
    hab = hab.assign(h=[_num(v) for v in hab.study_hours_week])
    got = {r.performance: r for r in J.stream_profile(spark, folder).collect()}
    for perf, g in hab.groupby("performance"):
        r, h = got[perf], g.h.dropna()
        assert (r.n_rows, r.n_hours) == (len(g), len(h))
        assert r.min_hours == h.min() and r.max_hours == h.max()
        if np.isfinite(h).all():
            assert r.mean_hours == pytest.approx(h.mean())


def test_approx_distinct_counts_within_bounds(spark, folder):
    got = {(r.table_name, r.column_name): (r.approx_unique, r.n_total)
           for r in S.approx_distinct_counts(spark, folder).collect()}
    for table in ("student_records", "study_habits"):
        df = _pd(folder, table)
        for c in df.columns:
            exact = df[c].dropna().nunique()
            approx, total = got[(table, c)]
            assert total == len(df)
            if exact <= 10:
                assert approx == exact, (table, c)
            else:
                assert abs(approx - exact) <= 0.05 * exact, (table, c)
