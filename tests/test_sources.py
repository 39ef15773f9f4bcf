"""CSV and ARFF files stored as lines, and CSV / ARFF folder round trips.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from semtab.functions import CSV_NULL_TOKENS
from semtab.sources import files as FS
from semtab.sources.csv_lines import file_lines_of, load_csv_lines, split_cells
from semtab.sources.scan import running_count, two_state_scan

FILES_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, sep_choice string, header_choice boolean"
LINES_SCHEMA = "file_id bigint, line_no bigint, text string"

CSV_A = ["﻿name,age,note", 'ana,20,"hello, world"', 'bob,NA,"multi', 'line ""quoted"" text"', "",
         "carl,31,plain\r", "dan,40", "eve,41,x,y", " fay ,?,None"]
CSV_B = ["1;2;3", "4;;6", "7;8;9"]
CSV_C = ["a,b", "1,2", '3,"open', "4,5", "6,7"]


def _catalogue(spark, files, lines):
    now = dt.datetime(2024, 1, 1)
    f = spark.createDataFrame([(i, n, now, s, h) for i, n, s, h in files], FILES_SCHEMA)
    rows = []
    for fid, texts in lines.items():
        for i, t in enumerate(texts):
            rows.append((fid, (i + 1) * 10, t))  # line numbers with gaps
    rows = list(reversed(rows)) + [rows[2]]  # out of order, one line delivered twice
    return f, spark.createDataFrame(rows, LINES_SCHEMA)


def _python_cells(texts, delim, header):
    """Brute-force reading of a complete file with the csv module."""
    text = "\n".join(t.rstrip("\r") for t in texts).lstrip("﻿")
    rows = [r for r in csv.reader(io.StringIO(text), delimiter=delim) if r]
    names = rows[0] if header else [f"Coluna_{i}" for i in range(len(rows[0]))]
    body = rows[1:] if header else rows
    out, bad = set(), []
    for no, r in enumerate(body, start=1):
        if len(r) > len(names):
            bad.append(no)
            continue
        for i, n in enumerate(names):
            v = r[i] if i < len(r) else None
            out.add((no, n, None if v is None or v == "" or v in CSV_NULL_TOKENS else v))
    return out, bad


def test_csv_files_from_lines_match_csv_module(spark):
    files, lines = _catalogue(spark, [(1, "a.csv", ",", True), (2, "B.CSV", ";", False),
                                      (3, "c.csv", ",", True), (4, "d.txt", None, None)],
                              {1: CSV_A, 2: CSV_B, 3: CSV_C, 4: ["x,y"]})
    load = load_csv_lines(files, lines)
    cells = load.cells.collect()
    for fid, texts, delim, header in ((1, CSV_A, ",", True), (2, CSV_B, ";", False)):
        want, bad = _python_cells(texts, delim, header)
        got = {(r.record_no, r.column_name, r.value) for r in cells if r.file_id == fid}
        assert got == want, fid
        q = {r.record_no for r in load.quarantine.where(F.col("file_id") == fid).collect()}
        assert q == set(bad)
    # the open quote swallows the rest of its file: only the first record loads
    got_c = {(r.record_no, r.column_name, r.value) for r in cells if r.file_id == 3}
    assert got_c == {(1, "a", "1"), (1, "b", "2")}
    q3 = load.quarantine.where(F.col("file_id") == 3).collect()
    assert [(r.line_no, r.reason) for r in q3] == [(30, "unclosed quote")]
    assert not [r for r in cells if r.file_id == 4]


def test_dialect_sniffing(spark):
    files, lines = _catalogue(spark, [(1, "semi.csv", None, None), (2, "head.csv", None, None),
                                      (3, "tabs.csv", "tab", None)],
                              {1: ["1;2;x", "3;4;y", "5;6;z"], 2: ["id,score", "1,2.5", "2,NA", "3,4"],
                               3: ["a\tb", "c\td"]})
    load = load_csv_lines(files, lines)
    got = {r.file_id: (r.delimiter, r.has_header) for r in load.dialect.collect()}
    assert got == {1: (";", False), 2: (",", True), 3: ("\t", True)}


ARFF = ["% made-up export", "@RELATION 'class list'", "", "@attribute name string",
        "@attribute 'age' NUMERIC", "@attribute course {law, 'computer science'}",
        "@attribute day date \"yyyy-MM-dd\"", "@data", "'O\\'Neil, Ann',20,law,2021-02-03",
        "bob,?,'computer science',?", "{0 x,2 y}", "carl,abc,law,2021-01-01", "dan,30,art,2021-01-01",
        "eve,31,law,2021-02-30", "fay,32,law", "  gil , 1e3 , law , 2020-12-31  "]


def test_csv_folder_round_trip(spark):
    # made-up comments with separators, quotes, tabs, newlines and outer blanks
    rows = [(1, "a, b", 'say "hi"', dt.datetime(2020, 1, 2, 3, 4, 5, 678901)),
            (2, "line1\nline2", "\ttab ", dt.datetime(2021, 5, 6)),
            (3, None, "", None), (3, None, "", None)]
    df = spark.createDataFrame(rows, "id bigint, t string, u string, ts timestamp_ntz")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "out.csv")
    FS.write_csv(df, path)
    back = FS.read_csv(spark, path, df.schema).collect()
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(want, key=repr)


def test_arff_folder_round_trip(spark):
    rows = [(1, "O'Neil, Ann\t\\x", 20.0, "law", dt.datetime(2020, 1, 2, 3, 4, 5, 678901)),
            (2, " blank ", float("nan"), None, None), (2, " blank ", float("nan"), None, None),
            (3, "multi\nline", 1e-5, "computer science", dt.datetime(1999, 12, 31))]
    df = spark.createDataFrame(rows, "id bigint, name string, age double, course string, at timestamp_ntz")
    attrs = FS.arff_attributes(df, {"id": "Numeric", "name": "String", "age": "Numeric",
                                    "course": "Nominal", "at": "Date"},
                               {"course": ["computer science", "law"]})
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "out.arff")
    FS.write_arff(df, path, "people", attrs)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        assert fh.read().startswith("@relation 'people'")
    back = FS.read_arff(spark, path, df.schema).collect()
    want = [(i, n, None if a != a else a, c, t) for i, n, a, c, t in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(want, key=repr)
    relation, header = FS.read_arff_header(spark, path)
    assert relation == "people" and [a.arff_type for a in header] == ["NUMERIC", "STRING", "NUMERIC",
                                                                    "NOMINAL", "DATE"]


def test_a_long_file_is_dealt_out_by_block_before_its_scan(spark):
    """Lines that a join gathered by file are dealt out again; states and counts run on from block to block."""
    session = spark.newSession()
    for name, value in (("spark.sql.adaptive.enabled", "false"), ("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.shuffle.partitions", "8")):
        session.conf.set(name, value)
    # Made up: lines 5 and 25 flip the state of file 1, which has 40 lines; file 2 has three.
    rows = [(f, i, int(f == 1 and i in (5, 25)), int(not (f == 1 and i in (5, 25)))) for f, n in ((1, 40), (2, 3)) for i in range(n)]
    lines = session.createDataFrame(rows, "f bigint, i bigint, f0 int, f1 int").selectExpr("*", "true as one", "false as one_1")
    files = session.createDataFrame([(1, "a"), (2, "b")], "f bigint, name string")
    for got in (two_state_scan(lines.join(files, "f"), "f", "i", "f0", "f1", "one", block_size=10),
                running_count(lines.join(files, "f"), "f", "i", "one", "running", block_size=10)):
        plan = got._jdf.queryExecution().executedPlan().toString()
        # What stands below each window over the rows of a block: the rows must have been dealt out by block.
        below = [dealt[0] for x in re.split(r"Window .*\], \[f#\d+L, __blk#\d+L\], ", plan)[1:] if (dealt := re.search(r"hashpartitioning\([^)]*", x))]
        assert below and all("__blk" in x for x in below)
        found = got.collect()
        assert len(found) == 43
        if "state_after" in got.columns:
            assert all(r["state_after"] == int(r["f"] == 1 and 5 <= r["i"] < 25) for r in found)
            assert {(r["f"], r["part_end_state"], r["part_total"]) for r in found} == {(1, 0, 20), (2, 0, 3)}
        else:
            assert all(r["running"] == r["i"] + 1 for r in found)


def test_arff_lines_are_cut_into_cells_once(spark):
    """Leaving out bad records must not cut every line a second time."""
    path = os.path.join(tempfile.mkdtemp(), "a.arff")
    df = spark.createDataFrame([("it's", 1.5, dt.datetime(2024, 2, 29, 12)), ("a\\b, c", None, None), ("?", 2.0, None)],
                               "t string, x double, d timestamp_ntz")
    types = {"t": "String", "x": "Numeric", "d": "Date"}
    FS.write_arff(df, path, "r", FS.arff_attributes(df, types))
    back = FS.read_arff(spark, path, df.schema)
    assert back._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert sorted(back.collect()) == sorted(df.collect())


def test_lines_of_other_files_are_left_out_before_repeated_ones(spark):
    files, lines = _catalogue(spark, [(1, "a.csv", None, None), (2, "b.arff", None, None)], {1: ["a", "1", "2"], 2: ["@data"]})
    clean = file_lines_of(files, lines, ".csv")
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [") < plan.index("Join LeftSemi")
    assert sorted(r.text for r in clean.collect()) == ["1", "2", "a"]


def test_missing_values_are_found_once(spark):
    """Reading loaded records must not look for null tokens again; short records are filled up with nulls."""
    files, lines = _catalogue(spark, [(1, "a.csv", None, None)], {1: ["NA,b,c", 'N/A,"x, ""y""",1', "u,NULL", "v,,3"]})
    load = load_csv_lines(files, lines)
    for df in (load.records, load.cells):
        assert "N/A" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert [r["values"] for r in load.records.orderBy("record_no").collect()] == [[None, 'x, "y"', "1"], ["u", None, None], ["v", None, "3"]]
    assert [r.column_name for r in load.columns.orderBy("position").collect()] == ["NA", "b", "c"]


@pytest.mark.parametrize("delimiter", [",", "\t", ";", "|", ":", " "])
def test_records_without_quotes_are_cut_like_others(spark, delimiter):
    texts = ["", "a", "a,b", ",", "a,,b,,", ",a", '"a,b",c', 'a"b,c']
    want = [[""], ["a"], ["a", "b"], ["", ""], ["a", "", "b", "", ""], ["", "a"], [f'"a{delimiter}b"', "c"], ['a"b', "c"]]
    rows = spark.createDataFrame([(i, t.replace(",", delimiter), delimiter) for i, t in enumerate(texts)], "i int, t string, d string")
    assert [r.c for r in rows.select("i", split_cells(rows.t, rows.d).alias("c")).orderBy("i").collect()] == want
