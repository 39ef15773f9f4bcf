"""Upload jobs against plain-Python versions built from the loaded cells
(which other tests check against the csv module) and the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pytest

from semtab.plans import uploads as U

NUMBER = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?inf(?:inity)?$", re.I)
INTEGER = re.compile(r"^[+-]?[0-9]+$")


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _is_num(v, comma=False, inf=True):
    t = v.strip()
    if comma:
        t = t.replace(",", ".")
    return bool(NUMBER.match(t) or (inf and INF.match(t)))


def _cells(spark, folder):
    cols = defaultdict(list)
    for r in U.csv_ingest(spark, folder).collect():
        cols[(r.file_id, r.column_name)].append((r.value, r.sem_type))
    return cols


def test_infer_physical(spark, folder):
    want = {}
    for key, cells in _cells(spark, folder).items():
        vals = [v for v, _ in cells if v is not None]
        if not vals:
            t = "double"
        elif all(INTEGER.match(v.strip()) and -2**63 <= int(v.strip()) < 2**63 for v in vals):
            t = "bigint"
        elif all(_is_num(v) for v in vals):
            t = "double"
        elif all(v in ("True", "False", "true", "false", "TRUE", "FALSE") for v in vals):
            t = "boolean"
        else:
            t = "string"
        want[key] = t
    got = {(r.file_id, r.column_name): r.physical_type for r in U.infer_physical(spark, folder).collect()}
    assert got == want


def test_file_column_profiles(spark, folder):
    got = {(r.file_id, r.column_name): r for r in U.file_column_profiles(spark, folder).collect()}
    for key, cells in _cells(spark, folder).items():
        r = got[key]
        vals = [v for v, _ in cells if v is not None]
        counts = Counter(vals)
        mode = min(counts, key=lambda v: (-counts[v], v)) if counts else None
        assert (r.sem_type, r.n_values, r.n_nulls, r.n_unique, r.mode) == \
            (cells[0][1], len(vals), len(cells) - len(vals), len(counts), mode), key
        if r.sem_type == "Numeric":
            nums = [float(v.strip()) if NUMBER.match(v.strip()) else
                    (-math.inf if v.strip().startswith("-") else math.inf) if INF.match(v.strip()) else None
                    for v in vals]
            nums = [x for x in nums if x is not None]
            if nums:
                assert (r.min, r.max) == (min(nums), max(nums)), key
                if all(math.isfinite(x) for x in nums):
                    assert r.mean == pytest.approx(sum(nums) / len(nums)), key


def _latest_rows(folder):
    tc = pd.read_parquet(os.path.join(folder, "type_choices.parquet"))
    tc = tc.assign(t=tc.chosen_type.str.strip()).sort_values(["file_id", "column_name", "chosen_at", "t"],
                                                            ascending=[True, True, False, True])
    latest = tc.groupby(["file_id", "column_name"]).head(1)
    kinds = {"numeric": "Numeric", "string": "String", "nominal": "Nominal", "date": "Date"}
    return {(r.file_id, r.column_name): kinds.get(r.t.lower(), "Unknown") for r in latest.itertuples()}


def _date_fails(vals, fmt, shape):
    bad = 0
    for v in vals:
        t = v.strip()
        try:
            ok = bool(re.fullmatch(shape, t)) and dt.datetime.strptime(t, fmt) is not None
        except ValueError:
            ok = False
        bad += not ok
    return bad


def test_type_choice_apply(spark, folder):
    cells = _cells(spark, folder)
    formats = [("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
               ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}"), ("%m/%d/%Y", r"\d{2}/\d{2}/\d{4}")]
    want = {}
    for key, kind in _latest_rows(folder).items():
        if key not in cells:
            continue
        vals = [v for v, _ in cells[key] if v is not None]
        if kind == "Numeric":
            bad = sum(not _is_num(v, comma=True) for v in vals)
        elif kind == "Date":
            bad = min(_date_fails(vals, f, s) for f, s in formats)
        else:
            bad = 0
        want[key] = (kind, bad == 0, bad)
    got = {(r.file_id, r.column_name): (r.chosen_type, r.valid, r.n_invalid)
           for r in U.type_choice_apply(spark, folder).collect()}
    assert got == want


def test_csv_to_arff_attributes(spark, folder):
    cells = _cells(spark, folder)
    latest = _latest_rows(folder)
    rows = U.csv_to_arff_convert(spark, folder).collect()
    got = {(r.file_id, r.attribute): (r.arff_type, list(r.domain)) for r in rows}
    lost = {(r.file_id, r.attribute): r.n_lost for r in rows}
    for key, cs in cells.items():
        vals = [v for v, _ in cs if v is not None]
        kind = latest.get(key)
        dom = sorted(set(vals))
        if kind == "Numeric":
            want = ("NUMERIC", [])
        elif kind == "Date":
            want = ("DATE", [])
        elif kind == "Nominal":
            want = ("NOMINAL", dom) if 0 < len(dom) <= 50 else ("STRING", [])
        elif kind is not None:
            want = ("STRING", [])
        else:
            want = ("NUMERIC", []) if all(_is_num(v, inf=False) for v in vals) else ("STRING", [])
        assert got[key] == want, key
        if want[0] != "DATE":
            assert lost[key] == (sum(not _is_num(v, comma=True, inf=False) for v in vals) if want[0] == "NUMERIC" else 0), key


def test_converted_dates_are_all_kept(spark, tmp_path):
    lines = ["seen,born,due", "2024-01-05 10:30:00,01/02/2024,2024-03-01", "2024-01-06,12/25/2024,31/12/2024", "07/01/2024,11/30/2023,2024-03-02", "soon,2024-05-06,"]
    now = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "dates.csv", now, ",", True)], "file_id bigint, file_name string, uploaded_at timestamp, sep_choice string, header_choice boolean") \
        .write.parquet(str(tmp_path / "source_files.parquet"))
    spark.createDataFrame([(1, i, t) for i, t in enumerate(lines, 1)], "file_id bigint, line_no bigint, text string").write.parquet(str(tmp_path / "file_lines.parquet"))
    spark.createDataFrame([(1, c, "Date", now) for c in ("seen", "born", "due")], "file_id bigint, column_name string, chosen_type string, chosen_at timestamp") \
        .write.parquet(str(tmp_path / "type_choices.parquet"))
    assert {r.attribute: r.n_lost for r in U.csv_to_arff_convert(spark, str(tmp_path)).collect()} == {"seen": 1, "born": 0, "due": 0}
    newest = max(Path(spark.conf.get("spark.checkpoint.dir")).glob("csv_to_arff-*"), key=os.path.getmtime)
    text = [x for part in sorted(newest.glob("file_id=1/part-*")) for x in part.read_text().splitlines()]
    assert text[1:4] == ["@attribute 'seen' DATE 'yyyy-MM-dd HH:mm:ss'", "@attribute 'born' DATE 'MM/dd/yyyy'", "@attribute 'due' DATE 'yyyy-MM-dd'"]
    assert text[5:] == ["'2024-01-05 10:30:00','01/02/2024','2024-03-01'", "'2024-01-06 00:00:00','12/25/2024','2024-12-31'",
                        "'2024-01-07 00:00:00','11/30/2023','2024-03-02'", "?,'05/06/2024',?"]


def test_arff_to_csv_lines(spark, folder):
    attrs = defaultdict(list)
    for r in U.arff_header_schema(spark, folder).orderBy("file_id", "position").collect():
        attrs[r.file_id].append(r.attribute)
    recs = defaultdict(dict)
    for r in U.arff_ingest(spark, folder).collect():
        recs[(r.file_id, r.record_no)][r.attribute] = r.value

    def cell(v):
        if v is None:
            return ""
        return '"' + v.replace('"', '""') + '"' if re.search(r'[,"\r\n]', v) else v

    want = {}
    for fid, names in attrs.items():
        want[(fid, 0)] = ",".join(cell(n) for n in names)
    for (fid, no), values in recs.items():
        want[(fid, no)] = ",".join(cell(values[n]) for n in attrs[fid])
    got = {(r.file_id, r.line_no): r.text for r in U.arff_to_csv_convert(spark, folder).collect()}
    assert got == want


def test_typed_arff_export_attributes(spark, folder):
    hab = pd.read_parquet(os.path.join(folder, "study_habits.parquet"))
    got = {r.attribute: (r.position, r.arff_type, list(r.domain)) for r in U.typed_arff_export(spark, folder).collect()}
    for i, c in enumerate(hab.columns, start=1):
        if c in ("in_project", "attends_events", "performance"):
            dom = sorted(set(hab[c].dropna()))
            want = (i, "NOMINAL", dom) if len(dom) <= 50 else (i, "STRING", [])
        elif c in ("student_id", "age", "study_hours_week"):
            want = (i, "NUMERIC", [])
        elif c in ("last_exam", "registered_on", "recorded_at"):
            want = (i, "DATE", [])
        else:
            want = (i, "STRING", [])
        assert got[c] == want, c


def test_round_trip_laws(spark, folder):
    from pyspark.sql import functions as F

    habits = spark.read.parquet(os.path.join(folder, "study_habits.parquet"))
    habits = habits.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                             for c, t in habits.dtypes])
    back = U.csv_roundtrip(spark, folder)
    assert back.exceptAll(habits).count() == 0 and habits.exceptAll(back).count() == 0
    records = spark.read.parquet(os.path.join(folder, "student_records.parquet"))
    records = records.withColumn("age", F.when(~F.isnan("age"), F.col("age")))
    back = U.arff_roundtrip(spark, folder)
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0


def _number(v, comma):
    if v is None or not _is_num(v, comma):
        return None
    return float(v.strip().replace(",", ".") if comma else v.strip())


def test_file_column_medians(spark, folder):
    want = {}
    for key, cells in _cells(spark, folder).items():
        if cells[0][1] == "Numeric":
            x = pd.Series([n for n in (_number(v, False) for v, _ in cells) if n is not None], dtype=float)
            want[key] = (len(x), x.median(), x.std()) if len(x) else (0, None, None)
    got = {(r.file_id, r.column_name): r for r in U.file_column_medians(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (n, median, std) in want.items():
        assert got[key].n_numbers == n
        assert (got[key].median is None) == (n == 0) and (got[key].std is None) == (n < 2)
        if n:
            assert got[key].median == pytest.approx(median, nan_ok=True)
        if n > 1:
            assert got[key].std == pytest.approx(std, nan_ok=True, rel=1e-6, abs=1e-9)


def test_file_chart_data(spark, folder):
    chosen = {(r.file_id, r.column_name) for r in U.type_choice_latest(spark, folder).collect() if r.chosen_type == "Numeric"}
    got = defaultdict(list)
    for r in U.file_chart_data(spark, folder).orderBy("bar").collect():
        got[(r.file_id, r.column_name)].append((r.is_numeric, r.bar, r.label, r.n))
    charted = set()
    for key, cells in _cells(spark, folder).items():
        values = [v for v, _ in cells if v is not None]
        numeric = cells[0][1] == "Numeric"
        x = [float(v.lower() == "true") if numeric and v.lower() in ("true", "false") else _number(v, True) for v in values]
        x = [n for n in x if n is not None and math.isfinite(n)]
        if numeric or (key in chosen and x):
            assert [b[:2] for b in got[key]] == ([(True, i) for i in range(1, 11)] if x else [])
            if x:
                low, high = (min(x), max(x)) if min(x) < max(x) else (x[0] - 0.5, x[0] + 0.5)
                edges = [low + i * ((high - low) / 10) for i in range(10)]
                bins = Counter(max(i for i, e in enumerate(edges, 1) if e <= n) for n in x)
                assert [b[3] for b in got[key]] == [bins[i] for i in range(1, 11)]
        else:
            top = sorted(Counter(values).items(), key=lambda c: (-c[1], c[0]))[:10]
            assert got[key] == [(False, i, v if len(v) <= 20 else v[:17] + "...", n) for i, (v, n) in enumerate(top, 1)]
        if got[key]:
            charted.add(key)
    assert {k for k, v in got.items() if v} == charted


def test_grade_sheet_merge(spark, folder):
    students = defaultdict(list)
    for r in spark.read.parquet(os.path.join(folder, "student_records.parquet")).collect():
        students[r.student_id].append((r.name, r.course, r.semester, r.updated_at))
    sheets = defaultdict(dict)
    for r in U.csv_ingest(spark, folder).collect():
        sheets[(r.file_id, r.record_no)][r.column_name] = r.value
    for r in U.arff_ingest(spark, folder).collect():
        sheets[(r.file_id, r.record_no)][r.attribute] = r.value
    want = Counter()
    for (file, record), cells in sheets.items():
        if "student_id" in cells and "grade" in cells:
            number = (cells["student_id"] or "").strip()
            number = int(number) if INTEGER.match(number) and -2**63 <= int(number) < 2**63 else None
            for student in students.get(number) or [(None,) * 4]:
                want[(file, record, number, cells.get("subject"), _number(cells["grade"], True), cells.get("exam_date"), *student)] += 1
    got = U.grade_sheet_merge(spark, folder).select(
        "file_id", "record_no", "student_id", "subject", "grade", "exam_date", "name", "course", "semester", "updated_at")
    assert Counter(tuple(r) for r in got.collect()) == want and want


def test_grade_sheets_are_read_once_for_their_merge(spark, tiny, monkeypatch):
    """The merge looks at the sheets' records several times; it must find them stored."""
    seen, merge = [], U.M.merge
    monkeypatch.setattr(U.M, "merge", lambda left, *rest: seen.append(left) or merge(left, *rest))
    U.grade_sheet_merge(spark, tiny)
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "Join" not in plan
