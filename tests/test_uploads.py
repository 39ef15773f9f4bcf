"""Upload jobs on the stored test tables, against plain-Python readings of
the same files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from semtab.functions import CSV_NULL_TOKENS
from semtab.plans import uploads as U


def _files(folder):
    files = pq.read_table(os.path.join(folder, "source_files.parquet")).to_pylist()
    lines = defaultdict(dict)
    for r in pq.read_table(os.path.join(folder, "file_lines.parquet")).to_pylist():
        lines[r["file_id"]][r["line_no"]] = r["text"]
    return files, lines


def _unique(header: list[str]) -> list[str]:
    """Header cells as column names: empty ones numbered by place, repeated ones by number."""
    names, header = [], [c or f"Unnamed: {i}" for i, c in enumerate(header)]
    for c in header:
        name, k = c, 0
        while name in names or (k and name in header):
            k += 1
            name = f"{c}.{k}"
        names.append(name)
    return names


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_csv_cells_match_csv_module(spark, request, which):
    folder = request.getfixturevalue(which)
    cells = U.csv_ingest(spark, folder).collect()
    dialect = {r.file_id: (r.delimiter, r.has_header) for r in U.csv_dialect(spark, folder).collect()}
    got = defaultdict(set)
    for r in cells:
        got[r.file_id].add((r.record_no, r.column_name, r.value))
    files, lines = _files(folder)
    checked = 0
    for f in files:
        if not f["file_name"].lower().endswith(".csv") or f["file_id"] not in lines:
            continue
        texts = [lines[f["file_id"]][k].rstrip("\r") for k in sorted(lines[f["file_id"]])]
        texts[0] = texts[0].lstrip("﻿")
        body = "\n".join(texts)
        if body.count('"') % 2:
            continue  # a file left inside a quote is covered by the unit tests
        delim, header = dialect[f["file_id"]]
        rows = [r for r in csv.reader(io.StringIO(body), delimiter=delim) if r]
        names = _unique(rows[0]) if header else [f"Coluna_{i}" for i in range(len(rows[0]))]
        want = set()
        for no, r in enumerate(rows[1:] if header else rows, start=1):
            if len(r) > len(names):
                continue
            for i, n in enumerate(names):
                v = r[i] if i < len(r) else None
                want.add((no, n, None if v in (None, "") or v in CSV_NULL_TOKENS else v))
        assert got[f["file_id"]] == want, f["file_name"]
        checked += 1
    assert checked > 3


def test_inventory_counts_lines_and_formats(spark, tiny):
    inv = {r.file_id: r for r in U.file_inventory(spark, tiny).collect()}
    files, lines = _files(tiny)
    for f in files:
        r = inv[f["file_id"]]
        assert r.n_lines == len(lines.get(f["file_id"], {}))
        name = f["file_name"].lower()
        assert r.format == ("csv" if name.endswith(".csv") else "arff" if name.endswith(".arff") else "other")
        if r.format == "other":
            assert r.n_columns is None and r.n_rows is None and r.relation is None


def test_type_choice_latest_is_one_row_per_named_column(spark, tiny):
    rows = U.type_choice_latest(spark, tiny).collect()
    assert len({(r.file_id, r.column_name) for r in rows}) == len(rows)
    assert all(r.n_choices >= 1 for r in rows)


def _arff_cells(line: str):
    """Brute-force cut of one ARFF data line into values (``?`` as None); None if malformed."""
    out, i, n = [], 0, len(line)
    while True:
        while i < n and line[i] in " \t":
            i += 1
        if i < n and line[i] in "'\"":
            q, j, buf = line[i], i + 1, []
            while j < n and line[j] != q:
                if line[j] == "\\" and j + 1 < n:
                    nxt = line[j + 1]
                    buf.append({"n": "\n", "r": "\r", "t": "\t"}.get(nxt, nxt))
                    j += 2
                else:
                    buf.append(line[j])
                    j += 1
            if j >= n:
                return None
            val, i = "".join(buf), j + 1
            while i < n and line[i] in " \t":
                i += 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            raw = line[i:j].strip(" \t")
            val = None if raw == "?" else raw
            i = j
        out.append(val)
        if i >= n:
            return out
        i += 1


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_arff_cells_match_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    cells = U.arff_ingest(spark, folder).collect()
    got = defaultdict(set)
    for r in cells:
        got[r.file_id].add((r.record_no, r.attribute, r.value))
    schema = defaultdict(list)
    for r in U.arff_header_schema(spark, folder).orderBy("file_id", "position").collect():
        schema[r.file_id].append(r)
    files, lines = _files(folder)
    checked = 0
    for f in files:
        if not f["file_name"].lower().endswith(".arff") or f["file_id"] not in schema:
            continue
        texts = [lines[f["file_id"]][k].rstrip("\r") for k in sorted(lines[f["file_id"]])]
        body = [t for t in texts if t.strip() and not t.strip().startswith("%")]
        start = next(i for i, t in enumerate(body) if t.strip().lower().startswith("@data"))
        attrs = schema[f["file_id"]]
        want = set()
        for no, t in enumerate(body[start + 1:], start=1):
            vals = None if t.strip().startswith("{") else _arff_cells(t)
            if vals is None or len(vals) != len(attrs):
                continue
            ok = True
            for a, v in zip(attrs, vals):
                if v is None:
                    continue
                if a.declared_type == "Numeric" and not NUMBER.match(v):
                    ok = False
                if a.declared_type == "Nominal" and v not in a.domain:
                    ok = False
                if a.declared_type == "Date" and not _date_ok(v, a.date_format):
                    ok = False
            if ok:
                want |= {(no, a.attribute, v) for a, v in zip(attrs, vals)}
        assert got[f["file_id"]] == want, f["file_name"]
        checked += 1
    assert checked > 0


NUMBER = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def _date_ok(v: str, fmt: str | None) -> bool:
    py = {"yyyy-MM-dd": "%Y-%m-%d", "dd/MM/yyyy": "%d/%m/%Y", "MM/dd/yyyy": "%m/%d/%Y",
          "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S", None: "%Y-%m-%dT%H:%M:%S"}[fmt]
    shape = {"%Y-%m-%d": r"\d{4}-\d{2}-\d{2}", "%d/%m/%Y": r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y": r"\d{2}/\d{2}/\d{4}",
             "%Y-%m-%d %H:%M:%S": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
             "%Y-%m-%dT%H:%M:%S": r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"}[py]
    if not re.fullmatch(shape, v.strip()):
        return False
    try:
        dt.datetime.strptime(v.strip(), py)
        return True
    except ValueError:
        return False


def test_quarantined_records_are_not_loaded(spark, odd):
    csv_q = {(r.file_id, r.record_no) for r in U.csv_quarantine(spark, odd).collect()}
    csv_ok = {(r.file_id, r.record_no) for r in U.csv_ingest(spark, odd).select("file_id", "record_no").collect()}
    assert csv_q and not csv_q & csv_ok
    arff_q = U.arff_quarantine(spark, odd).collect()
    arff_ok = {(r.file_id, r.record_no) for r in U.arff_ingest(spark, odd).select("file_id", "record_no").collect()}
    assert arff_q and not {(r.file_id, r.record_no) for r in arff_q} & arff_ok
    assert {r.reason for r in arff_q} <= {"sparse record", "bad quoting", "cell count differs from attributes",
                                          "value breaks its declaration", "no attributes"}
