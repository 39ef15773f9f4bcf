"""Real files: written whole by many tasks, loaded by extension, and the exports that use them."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from semtab.operators import merge as M
from semtab.plans import exports, uploads
from semtab.session import new_run_dir, read_table


@pytest.fixture
def small_ranges(spark):
    """Cut files into ranges of a few kilobytes, so that one file is read by many tasks."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k, v in zip(before, ("4096", "0"), strict=True):
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _latest(spark, label: str) -> str:
    """The folder of the newest run of a job."""
    return max(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{label}-*")), key=os.path.getmtime) + "/files"


def _rows(df) -> Counter:
    return Counter(tuple(map(repr, r)) for r in df.collect())


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_uploads_load_from_disk_as_from_lines(spark, request, name):
    folder = request.getfixturevalue(name)
    csv_cells = uploads.csv_ingest(spark, folder).select("file_id", F.lit("csv"), "record_no", "column_name", "value", "sem_type")
    arff_cells = uploads.arff_ingest(spark, folder).select("file_id", F.lit("arff"), "record_no", "attribute", "value", "declared_type")
    assert _rows(uploads.upload_files_load(spark, folder)) == _rows(csv_cells.unionByName(arff_cells.toDF(*csv_cells.columns)))
    assert len(glob.glob(_latest(spark, "upload_files_load") + "/*/*")) == read_table(spark, folder, "source_files").count()


def test_numbers_get_points_and_other_texts_stay(spark, tmp_path):
    _uploads(tmp_path, spark, "marks.csv", ["name;mark", 'a;"7,5"', "b; 4 ", "c;1d", "d;", 'e;-inf', '"x,""y""";"1,2,3"', ";"], [(1, "mark", "numeric ")])
    got = [r["text"] for r in exports.csv_typed_save(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert got == ["name,mark", "a,7.5", "b,4", "c,1d", "d,", "e,-inf", '"x,""y""","1,2,3"', ","]


def _uploads(folder, spark, name: str, lines: list[str], choices: list[tuple]) -> None:
    """Tables of one uploaded file and the type choices for its columns."""
    now = dt.datetime(2024, 1, 1)
    tables = {
        "source_files": ([(1, name, now, None, None)], "file_id bigint, file_name string, uploaded_at timestamp, sep_choice string, header_choice boolean"),
        "file_lines": ([(1, i, t) for i, t in enumerate(lines)], "file_id bigint, line_no bigint, text string"),
        "type_choices": ([(*c, now) for c in choices], "file_id bigint, column_name string, chosen_type string, chosen_at timestamp")}
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{table}.parquet"))


def _grouped(pairs) -> dict:
    out = defaultdict(set)
    for a, b in pairs:
        out[a].add(b)
    return out


def test_ordered_merge_is_saved_as_one_file(spark, tiny):
    merged = exports.merge_ordered_export(spark, tiny)
    rows = [tuple(r) for r in merged.orderBy("row_no").collect()]
    left, right = (read_table(spark, tiny, t).collect() for t in ("student_records", "study_habits"))
    partners = defaultdict(list)
    for r in right:
        partners[r["student_id"]].append(tuple(r)[1:])
    width = len(merged.columns) - 1 - len(left[0])
    want = [tuple(a) + b for a in left for b in partners.get(a["student_id"], [(None,) * width])]
    assert [r[0] for r in rows] == list(range(1, len(want) + 1))
    assert [tuple(map(repr, r[1:])) for r in rows] == [tuple(map(repr, r)) for r in want]
    files = glob.glob(_latest(spark, "merge_ordered_export") + "/*")
    with open(*files, newline="", encoding="utf-8") as f:
        header, *records = csv.reader(f)
    assert header == merged.columns[1:]
    assert [(r[0], r[1], r[-2]) for r in records] == [(str(r[0]), r[1] or "", r[-2] or "") for r in want]


@pytest.mark.parametrize("how", ["inner", "right", "outer"])
def test_merge_order(spark, how):
    folder = new_run_dir(spark, "order")
    a = [(3, "a"), (1, "b"), (None, "c"), (3, "d")]
    b = [(3, "w"), (2, "x"), (3, "y"), (1, "z"), (None, "u")]
    for name, rows in (("a", a), ("b", b)):
        spark.createDataFrame(rows, f"k int, {name} string").coalesce(1).write.parquet(f"{folder}/{name}")
    got = [tuple(r)[1:] for r in M.ordered_merge(spark.read.parquet(f"{folder}/a"), spark.read.parquet(f"{folder}/b"), "k", how).orderBy("row_no").collect()]
    inner = [(k, x, y) for k, x in a for q, y in b if k == q]
    by_right = [(q, x, y) for q, y in b for x in [x for k, x in a if k == q] or [None]]
    by_key = sorted([*inner, (2, None, "x")], key=lambda r: (r[0] is not None, r[0] or 0, "abcd".find(r[1] or "e"), "wxyzu".find(r[2])))
    assert got == {"inner": inner, "right": by_right, "outer": by_key}[how]
