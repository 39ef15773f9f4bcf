"""Files that readers get wrong when they judge them by their first lines. All content is made up."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from semtab.functions import CSV_NULL_TOKENS
from semtab.operators import rows as R
from semtab.plans import students, uploads
from semtab.sources import files as FS
from semtab.sources.csv_lines import CANDIDATE_DELIMITERS, column_names, load_csv_lines
from semtab.streaming import jobs


def test_quoted_newline_late_in_a_file(spark, tmp_path):
    rows = [f"{i},word {i}" for i in range(2000)]
    rows[1500] = '1500,"two\nlines"'
    (tmp_path / "late.csv").write_text("id,note\n" + "\n".join(rows))
    df = FS.load_csv(spark, str(tmp_path / "late.csv"))
    assert df.count() == 2000 and dict(df.dtypes)["id"] == "bigint"
    assert df.where("id = 1500").first()["note"] == "two\nlines"


def test_arff_records_that_look_like_header_lines(spark, tmp_path):
    (tmp_path / "at.arff").write_text("@relation r\n@attribute who string\n@attribute n numeric\n@data\n@ana,1\nbob,2\n@data,3\n")
    assert {(r.who, r.n) for r in FS.read_arff(spark, str(tmp_path / "at.arff")).collect()} == {("@ana", 1), ("bob", 2), ("@data", 3)}


@pytest.mark.parametrize("cap", [50, None])
def test_saved_arff_reads_back(spark, tmp_path, cap):
    df = spark.range(2000).select("id", F.when(F.col("id") % 2 == 0, "yes").otherwise("no").alias("answer"))
    path = str(tmp_path / "out.arff")
    FS.save(df, path, cap=cap)
    assert sorted((int(r.id), r.answer) for r in FS.load(spark, path).collect()) == [tuple(r) for r in df.collect()]


def test_header_names(spark):
    names = lambda cells: spark.createDataFrame([(cells,)], "c array<string>").select(column_names(F.col("c"))).first()[0]
    assert names(["no", "no", "", "no.1", "no"]) == ["no", "no.2", "Unnamed: 2", "no.1", "no.3"]


def _sniffed(text: list[str], sep: str | None, header: bool | None) -> tuple[str, bool]:
    """Dialect by a plain reading of the file's lines."""
    sample, used = [], 0
    for i, line in enumerate(text):
        used += len(line) + 1
        if used > 8192 and not (i == len(text) - 1 and used - 1 <= 8192):
            break
        sample.append(line)
    if sep is None:
        best = (0, ",")
        for d in CANDIDATE_DELIMITERS:
            counts = ["".join(x.split('"')[::2] if x.count('"') % 2 == 0 else [*x.split('"')[:-1:2], '"' + x.split('"')[-1]]).count(d) for x in sample]
            most = max((counts.count(n) for n in set(counts) if n), default=0)
            best = (most, d) if most > best[0] else best
        sep = best[1]
    sep = {"tab": "\t", "espaço": " "}.get(sep, sep)
    if header is None:
        def number(x: str) -> bool:
            try:
                return bool(float(x)) or True
            except ValueError:
                return False

        cells = [next(csv.reader(io.StringIO(x), delimiter=sep), []) for x in sample]
        votes = []
        for k in range(max(map(len, cells), default=0)):
            body = [r[k] for r in cells[1:] if len(r) > k and r[k] != "" and r[k] not in CSV_NULL_TOKENS]
            if body and all(map(number, body)):
                votes.append(len(cells[0]) > k and number(cells[0][k]))
        header = not (votes and all(votes))
    return sep, header


def test_dialects_by_a_plain_reading(spark, tiny):
    files = spark.read.parquet(os.path.join(tiny, "source_files.parquet")).where("lower(file_name) like '%.csv'").collect()
    lines: dict[int, dict[int, str]] = {}
    for r in spark.read.parquet(os.path.join(tiny, "file_lines.parquet")).collect():
        lines.setdefault(r.file_id, {})[r.line_no] = r.text.removesuffix("\r")
    got = {r.file_id: (r.delimiter, r.has_header) for r in uploads.csv_dialect(spark, tiny).collect()}
    for f in files:
        text = [t for _, t in sorted(lines.get(f.file_id, {}).items())]
        text[:1] = [t.removeprefix("﻿") for t in text[:1]]
        assert got[f.file_id] == _sniffed(text, f.sep_choice, f.header_choice), f.file_id


def test_converted_arff_reads_back(spark, tiny, monkeypatch):
    written = []
    keep = uploads._write_per_file
    monkeypatch.setattr(uploads, "_write_per_file", lambda lines, path, *a: (written.append(path), keep(lines, path, *a)))
    attributes = uploads.csv_to_arff_convert(spark, tiny)
    records = uploads.csv_ingest(spark, tiny).groupBy("file_id").agg(F.count_distinct("record_no").alias("n")).collect()
    assert attributes.count()
    for r in records[:12]:
        good, bad = FS.read_arff(spark, f"{written[0]}/file_id={r.file_id}", with_quarantine=True)
        assert bad.count() == 0 and good.count() == r.n, r.file_id


def _tables(spark, source: str, folder, rows: int) -> str:
    for name in ("student_records", "study_habits"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).limit(rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_empty_tables_keep_their_columns(spark, tiny, tmp_path):
    empty = _tables(spark, tiny, tmp_path, 0)
    assert students.page_count(spark, empty).where("n_rows = 0 and last_page_rows = 0").count() == 10
    assert students.column_stats_numeric(spark, empty).where("n_values = 0").count() == 4
    assert students.column_stats_text(spark, empty).count() == students.column_stats_text(spark, tiny).count()
    assert students.approx_quantiles(spark, empty).count() == 3
    assert students.nominal_domain(spark, empty).count() == 0
    assert [r.loaded for r in students.describe_table(spark, empty).collect()] == [False, False]
    assert students.describe_table(spark, tiny).where("loaded and relation = table_name").count() == 2


def test_conversions(spark, tiny):
    got = {(r.column_name, r.new_type): (r.valid, r.n_invalid) for r in students.validate_conversion(spark, tiny).where("table_name = 'student_records'").collect()}
    records = spark.read.parquet(os.path.join(tiny, "student_records.parquet"))
    assert got["age", "Numeric"] == (True, 0) and got["name", "Nominal"] == (True, 0)
    assert got["age", "Date"] == (False, records.where("age is not null and not isnan(age)").count())
    assert got["updated_at", "Numeric"] == (False, records.count())


def test_row_index_leaves_rows_in_place(spark, tiny):
    df = R.with_row_index(spark.read.parquet(os.path.join(tiny, "student_records.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stream_drops_cells_of_a_file_that_lost_them(spark, tiny, tmp_path):
    """The second delivery opens a quote before all other lines, so the file has no cells left."""
    table = str(tmp_path / "file_lines.parquet")
    kind = "file_id bigint, line_no bigint, text string"
    spark.createDataFrame([(1, 10, "a,b"), (1, 20, "1,2"), (2, 10, "c"), (2, 20, "x")], kind).write.parquet(table)
    files = spark.read.parquet(os.path.join(tiny, "source_files.parquet")).limit(2).collect()
    named = [(i + 1, f"{i}.csv", f.uploaded_at, ",", True) for i, f in enumerate(files)]
    spark.createDataFrame(named, spark.read.parquet(os.path.join(tiny, "source_files.parquet")).schema).write.parquet(str(tmp_path / "source_files.parquet"))
    both = lambda: (sorted(map(str, jobs.stream_file_ingest(spark, str(tmp_path)).collect())), sorted(map(str, uploads.csv_ingest(spark, str(tmp_path)).collect())))
    streamed, batch = both()
    assert streamed == batch and len(batch) == 3
    spark.createDataFrame([(1, 5, '"open')], kind).write.mode("append").parquet(table)
    streamed, batch = both()
    assert streamed == batch and len(batch) == 1


def test_column_names_are_worked_out_once(spark):
    """What reads the columns of loaded files reads stored names; it doesn't build them again."""
    files = spark.createDataFrame([(1, "a.csv", None, None)], "file_id bigint, file_name string, sep_choice string, header_choice boolean")
    lines = spark.createDataFrame([(1, 1, "n,n,"), (1, 2, "1, 2 ,x")], "file_id bigint, line_no bigint, text string")
    columns = load_csv_lines(files, lines).columns
    assert [r.column_name for r in columns.orderBy("position").collect()] == ["n", "n.1", "Unnamed: 2"]
    assert "array_distinct" not in columns._jdf.queryExecution().optimizedPlan().toString()
