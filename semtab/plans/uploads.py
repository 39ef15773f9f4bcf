"""Jobs over uploaded files and the sinks: load, profile, convert, export.

Uploaded files are stored as a catalogue (``source_files``) and their text
lines (``file_lines``); users' type choices live in ``type_choices``. Jobs
that save files write below the session's work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from semtab.functions import (DATE_FORMATS, cut_label, format_edge, is_boolean_text, is_integer_text, is_number, parse_date,
                              parse_number, strip_blanks)
from semtab.operators import histogram as H
from semtab.operators import merge as M
from semtab.operators import profile as P
from semtab.operators import typing as TY
from semtab.schema import DATE, NOMINAL, NOMINAL_DOMAIN_CAP, NUMERIC, STRING, storage_sem_type
from semtab.session import materialize, new_run_dir, read_table
from semtab.sources import files as FS
from semtab.sources.arff_lines import load_arff_lines
from semtab.sources.csv_lines import column_types, dialects, file_lines_of, load_csv_lines, physical_types
from semtab.sources.folders import load_folder, own_path, write_files


def _catalogue(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "source_files"), read_table(spark, folder, "file_lines")


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- loading

def csv_dialect(spark: SparkSession, folder: str) -> DataFrame:
    """Delimiter and header flag of every uploaded CSV file."""
    files, lines = _catalogue(spark, folder)
    return dialects(files, file_lines_of(files, lines, ".csv"))


def _csv_cells_typed(spark: SparkSession, folder: str):
    files, lines = _catalogue(spark, folder)
    load = load_csv_lines(files, lines)
    types = column_types(load.cells, load.records).select("file_id", "column_name", "sem_type")
    return load, load.cells.join(types, ["file_id", "column_name"])


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every CSV file as one typed long table.

    Writes the cell table, the quarantined records (file, line, reason) and
    the files that could not be read, and returns the cell table read back.
    """
    load, cells = _csv_cells_typed(spark, folder)
    out = new_run_dir(spark, "csv_ingest")
    load.quarantine.write.parquet(os.path.join(out, "quarantine"))
    load.problems.write.parquet(os.path.join(out, "problems"))
    return _save(cells.select("file_id", "record_no", "column_name", "value", "sem_type"),
                 os.path.join(out, "cells"))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records that were not loaded: file, first line, record number and reason.

    Reasons: an unclosed quote (the record runs to the end of its file) or
    more cells than the file has columns.
    """
    files, lines = _catalogue(spark, folder)
    return load_csv_lines(files, lines).quarantine.select("file_id", "line_no", "record_no", "reason")


def arff_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """ARFF records that were not loaded: file, line, record number and reason.

    Reasons: a sparse record, bad quoting, a cell count unlike the attribute
    count, or a value that breaks its declared type or value list.
    """
    files, lines = _catalogue(spark, folder)
    return load_arff_lines(files, lines).quarantine.select("file_id", "line_no", "record_no", "reason")


def infer_physical(spark: SparkSession, folder: str) -> DataFrame:
    """Physical type of every column of every loaded CSV file."""
    files, lines = _catalogue(spark, folder)
    return physical_types(load_csv_lines(files, lines).cells)


def file_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of every CSV file, written as a table and read back."""
    files, lines = _catalogue(spark, folder)
    load = load_csv_lines(files, lines)
    keys, n = ["file_id", "column_name"], F.col("n")
    # Equal cells are counted first: types and summaries need each value once, and only their few rows are joined.
    values = materialize(P.value_counts(load.cells, keys))
    x = parse_number(F.col("value"), decimal_comma=False, allow_inf=True)
    stats = values.select(*keys, "n", x.alias("x")).where("x is not null").groupBy(*keys).agg(
        F.min("x").alias("min"), F.max("x").alias("max"), (F.sum(F.col("x") * n) / F.sum(n)).alias("mean"))
    types = column_types(values, load.records).select(*keys, "sem_type")
    numbers = types.where(F.col("sem_type") == NUMERIC).select(*keys).join(stats, keys)
    out = (types.join(P.text_profile(values, keys, count="n"), keys).join(numbers, keys, "left")
           .select(*keys, "sem_type", "n_values", "n_nulls", "n_unique", "mode", "min", "max", "mean"))
    return _save(out, new_run_dir(spark, "file_column_profiles"))


def file_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and sample standard deviation of every Numeric column of every CSV file.

    True/false cells are no numbers; a column without numbers has nulls. An
    infinite value counts, and leaves no standard deviation (NaN).
    """
    _, cells = _csv_cells_typed(spark, folder)
    keys = ["file_id", "column_name"]
    numbers = materialize(cells.where(F.col("sem_type") == NUMERIC).select(
        *keys, parse_number(F.col("value"), decimal_comma=False, allow_inf=True).alias("x")))
    return P.numeric_profile(numbers, keys, "x").select(
        *keys, F.col("n_values").alias("n_numbers"), "min", "max", "mean", "median", "std")


def file_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """The chart of every column of every CSV file: ten bins of its numbers, or its ten most frequent texts.

    A column is charted by its numbers if it is Numeric, or if its user chose
    Numeric and it holds a finite number. True counts as 1 and false as 0.
    The chart table is written and read back.
    """
    files, lines = _catalogue(spark, folder)
    load = load_csv_lines(files, lines)
    keys, v = ["file_id", "column_name"], F.col("value")
    # Equal cells are counted first: each value is typed, joined and placed once.
    values = materialize(P.value_counts(load.cells.where(v.isNotNull()), keys))
    number = parse_number(v)
    finite = F.when(F.abs(number) != float("inf"), number)
    chosen = latest_choices(read_table(spark, folder, "type_choices")).where(F.col("chosen_type") == NUMERIC)
    numeric = F.col("sem_type") == NUMERIC
    kinds = (column_types(values, load.records).select(*keys, numeric.alias("numeric"))
             .join(values.groupBy(*keys).agg(F.count(finite).alias("numbers")), keys)
             .join(chosen.select(*keys, F.lit(True).alias("chosen")), keys, "left")
             .select(*keys, "numeric", (F.col("numeric") | (F.col("chosen").isNotNull() & (F.col("numbers") > 0))).alias("is_numeric")))
    values = materialize(values.join(kinds, keys))
    x = F.when(F.col("numeric") & is_boolean_text(v), (F.lower(v) == "true").cast("double")).otherwise(finite)
    bins = H.histograms(values.where("is_numeric").select(*keys, "n", x.alias("x")), keys, "x", count="n").select(
        *keys, F.lit(True).alias("is_numeric"), F.col("bin").alias("bar"),
        F.concat(format_edge(F.col("lower")), F.lit("–"), format_edge(F.col("upper"))).alias("label"), "n")
    counts = values.where("not is_numeric").select(*keys, "value", "n")
    # A ranked window with a limit keeps ten rows of each column before the shuffle.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "value"))
    texts = counts.withColumn("bar", place).where("bar <= 10").select(
        *keys, F.lit(False).alias("is_numeric"), "bar", cut_label(v, 20).alias("label"), "n")
    return _save(bins.unionByName(texts), new_run_dir(spark, "file_chart_data"))


def whole_number(text: Column) -> Column:
    """Text as a 64-bit whole number, else null; a plus sign, leading zeros and outer blanks don't matter."""
    return F.when(is_integer_text(text), strip_blanks(text).try_cast("bigint"))


def records_with(spark: SparkSession, folder: str, needed: Sequence[str], extras: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Records of all uploaded files, CSV and ARFF, that have the columns ``needed``, and their quarantined records.

    Gives ``file_id``, ``record_no`` and the named cells as text; null where a file
    lacks one of ``extras``.
    """
    files, lines = _catalogue(spark, folder)
    csv, arff = load_csv_lines(files, lines), load_arff_lines(files, lines)
    names, rows, bad = [*needed, *extras], [], []
    for load, columns in ((csv, csv.columns), (arff, arff.attributes.withColumnRenamed("attribute", "column_name"))):
        places = columns.groupBy("file_id").agg(*[F.min(F.when(F.col("column_name") == c, F.col("position"))).alias(f"at_{c}") for c in names])
        places = places.where(" and ".join(f"at_{c} is not null" for c in needed))
        rows.append(load.records.join(places, "file_id").select(
            "file_id", "record_no", *[F.get("values", F.col(f"at_{c}") - 1).alias(c) for c in names]))
        bad.append(load.quarantine.join(places, "file_id", "left_semi"))
    return rows[0].unionByName(rows[1]), bad[0].unionByName(bad[1])


#: Columns that make a file a grade sheet, and those that it may have.
SHEET_COLUMNS, SHEET_EXTRAS = ("student_id", "grade"), ("subject", "exam_date")


def grade_sheet_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the uploaded grade sheets, CSV or ARFF, with the student's records.

    Grade sheets are files with the columns ``student_id`` and ``grade``. A
    record without a known student is kept, with nulls. The merged table and
    the sheets' quarantined records are written; the table is read back.
    """
    sheet, quarantine = records_with(spark, folder, SHEET_COLUMNS, SHEET_EXTRAS)
    out = new_run_dir(spark, "grade_sheet_merge")
    quarantine.write.parquet(os.path.join(out, "quarantine"))
    # The merge reads the sheets' records more than once.
    sheet = materialize(sheet.select("file_id", "record_no", whole_number(F.col("student_id")).alias("student_id"), "subject",
                                     parse_number(F.col("grade")).alias("grade"), "exam_date"))
    students = read_table(spark, folder, "student_records").where("student_id is not null")  # a record without an id has no student
    merged = M.merge(sheet, students, "student_id", "left")
    return _save(merged.select(*sheet.columns, *[c for c in students.columns if c != "student_id"]), os.path.join(out, "merged"))


def arff_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every ARFF file with its declared type; bad records quarantined."""
    files, lines = _catalogue(spark, folder)
    load = load_arff_lines(files, lines)
    out = new_run_dir(spark, "arff_ingest")
    load.quarantine.write.parquet(os.path.join(out, "quarantine"))
    load.problems.write.parquet(os.path.join(out, "problems"))
    load.relations.write.parquet(os.path.join(out, "relations"))
    return _save(load.cells, os.path.join(out, "cells"))


def arff_header_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Relation and declared attributes of every uploaded ARFF file."""
    files, lines = _catalogue(spark, folder)
    load = load_arff_lines(files, lines)
    return load.attributes.join(load.relations, "file_id", "left").select(
        "file_id", "relation", "position", "attribute", "declared_type", "domain", "date_format")


def upload_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload written out as a real file, then all files loaded from disk by their extension.

    Each file lies in a folder of its own under the last part of its name.
    Quarantined records and the files that were not loaded are written beside
    the cell table, which is read back.
    """
    files, lines = _catalogue(spark, folder)
    paths = files.select("file_id", own_path(F.col("file_id"), F.col("file_name")).alias("path"))
    run = new_run_dir(spark, "upload_files_load")
    stored = paths.join(lines.dropDuplicates(["file_id", "line_no"]), "file_id", "left")
    write_files(stored.select("path", F.coalesce("line_no", F.lit(0)).alias("line_no"), "text"), os.path.join(run, "files"))
    own_folder = F.regexp_extract("path", r"/([0-9]+)/[^/]*$", 1).cast("bigint")
    load = load_folder(spark, os.path.join(run, "files"), own_folder, files)
    load.quarantine.write.parquet(os.path.join(run, "quarantine"))
    load.problems.write.parquet(os.path.join(run, "problems"))
    return _save(load.cells, os.path.join(run, "cells"))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded file: format, line count, and columns and rows as loaded."""
    files, lines = _catalogue(spark, folder)
    name = F.lower(F.col("file_name"))
    fmt = F.when(name.endswith(".csv"), "csv").when(name.endswith(".arff"), "arff").otherwise("other")
    n_lines = lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("n_lines"))
    csv = load_csv_lines(files, lines)
    csv_cols = csv.columns.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("c_cols"))
    csv_rows = csv.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("c_rows"))
    arff = load_arff_lines(files, lines)
    a_cols = arff.attributes.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("a_cols"))
    a_rows = arff.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("a_rows"))
    base = files.select("file_id", "file_name", fmt.alias("format"))
    j = (base.join(n_lines, "file_id", "left").join(csv_cols, "file_id", "left")
         .join(csv_rows, "file_id", "left").join(a_cols, "file_id", "left")
         .join(a_rows, "file_id", "left").join(arff.relations, "file_id", "left"))
    is_csv, is_arff = F.col("format") == "csv", F.col("format") == "arff"
    stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    return j.select(
        "file_id", "file_name", "format", F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"),
        F.when(is_csv, F.coalesce(F.col("c_cols"), F.lit(0)))
        .when(is_arff, F.coalesce(F.col("a_cols"), F.lit(0))).cast("int").alias("n_columns"),
        F.when(is_csv, F.coalesce(F.col("c_rows"), F.lit(0)))
        .when(is_arff, F.coalesce(F.col("a_rows"), F.lit(0))).cast("bigint").alias("n_rows"),
        F.when(is_csv, stem).when(is_arff, F.col("relation")).alias("relation"))


# ---------------------------------------------------------------- type choices

def _latest(rows: DataFrame, keys: list[str], time: str, tie: str) -> DataFrame:
    """Per group, the row with the latest ``time``; equal times: smallest ``tie``.

    Two partial aggregates and a join instead of a window over each group, so
    a group holding a third of all rows is still split across tasks.
    """
    last = rows.groupBy(*keys).agg(F.max(time).alias("__t"), F.count(F.lit(1)).alias("__n"))
    at_last = rows.join(last, keys).where(F.col(time) == F.col("__t"))
    return at_last.groupBy(*keys).agg(F.min(tie).alias(tie), F.first("__t").alias(time),
                                      F.first("__n").alias("__n"))


def latest_choices(choices: DataFrame) -> DataFrame:
    """The choice in force per (file, column): latest time, then smallest type.

    Type text is trimmed and read ignoring case; Relational counts as String;
    empty choices are ignored; other text is kept trimmed. ``n_choices``
    counts the non-empty choices of the pair.
    """
    t = F.trim(F.col("chosen_type"))
    low = F.lower(t)
    norm = (F.when(low == "numeric", "Numeric").when(low == "string", "String")
            .when(low == "nominal", "Nominal").when(low == "date", "Date")
            .when(low == "relational", "String").otherwise(t))
    c = choices.select("file_id", "column_name", norm.alias("chosen_type"), "chosen_at") \
        .where(F.col("chosen_type") != "")
    return _latest(c, ["file_id", "column_name"], "chosen_at", "chosen_type") \
        .withColumnRenamed("__n", "n_choices")


def latest_choice_rows(choices: DataFrame) -> DataFrame:
    """The latest choice row per (file, column), whatever its text.

    Unlike ``latest_choices`` nothing is dropped or renamed: the type text is
    trimmed and read ignoring case as Numeric, String, Nominal or Date, and
    anything else (empty text included) is Unknown. Equal latest times are
    broken by the smallest trimmed text, so runs repeat.
    """
    c = choices.select("file_id", "column_name", F.trim(F.col("chosen_type")).alias("__text"), "chosen_at")
    low = F.lower(F.col("__text"))
    kind = (F.when(low == "numeric", "Numeric").when(low == "string", "String")
            .when(low == "nominal", "Nominal").when(low == "date", "Date").otherwise("Unknown"))
    return _latest(c, ["file_id", "column_name"], "chosen_at", "__text") \
        .select("file_id", "column_name", kind.alias("chosen_type"))


def type_choice_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The type choice in force for each file column, with the number of choices."""
    choices = read_table(spark, folder, "type_choices")
    return latest_choices(choices).select("file_id", "column_name", "chosen_type", "chosen_at", "n_choices")


def type_choice_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Check every CSV column's latest type choice against the column's values.

    Numeric needs every value to be a number once commas become points;
    Date needs one format to parse every value. Rejected choices are written
    beside the result; the column keeps its inferred type. Files without any
    choice are not loaded.
    """
    files, lines = _catalogue(spark, folder)
    picked = materialize(latest_choice_rows(read_table(spark, folder, "type_choices")))
    load = load_csv_lines(files.join(picked, "file_id", "left_semi"), lines)
    v = F.col("value")
    fails = [F.count_if(v.isNotNull() & parse_date(v, f).isNull()).alias(f"d{i}") for i, f in enumerate(DATE_FORMATS)]
    stats = load.cells.join(picked, ["file_id", "column_name"]).groupBy("file_id", "column_name", "chosen_type").agg(
        F.count_if(v.isNotNull() & ~is_number(v, decimal_comma=True)).alias("num_bad"), *fails)
    d = [F.col(f"d{i}") for i in range(len(DATE_FORMATS))]
    best = F.least(*d)
    n_invalid = (F.when(F.col("chosen_type") == NUMERIC, F.col("num_bad"))
                 .when(F.col("chosen_type") == DATE, best).otherwise(F.lit(0))).cast("bigint")
    out = stats.select("file_id", "column_name", "chosen_type", (n_invalid == 0).alias("valid"),
                       n_invalid.alias("n_invalid"))
    # choices naming a column that exists but has no loaded cell still get a row
    cols = load.columns.select("file_id", "column_name").distinct()
    empty = (picked.join(cols, ["file_id", "column_name"])
             .join(out.select("file_id", "column_name"), ["file_id", "column_name"], "left_anti")
             .select("file_id", "column_name", "chosen_type", F.lit(True).alias("valid"),
                     F.lit(0).cast("bigint").alias("n_invalid")))
    result = _save(out.unionByName(empty), new_run_dir(spark, "type_choice_apply"))
    return result


# ---------------------------------------------------------------- conversions

def csv_quote(c: Column) -> Column:
    """A value as a CSV cell: quoted, inner quotes doubled, when it holds , " CR or LF."""
    needs = c.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def _write_per_file(lines: DataFrame, path: str, fmt: str = "text") -> None:
    """Write (file_id, line_no, text) as one folder per file, parts in line order."""
    (lines.repartitionByRange("file_id", "line_no").sortWithinPartitions("file_id", "line_no")
     .select("file_id", F.col("text").alias("value")).write.partitionBy("file_id").text(path))


def arff_to_csv_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Every ARFF file as CSV lines: a header of attribute names, one line per loaded record."""
    files, lines = _catalogue(spark, folder)
    load = load_arff_lines(files, lines)
    names = load.attributes.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "attribute"))).alias("a"))
    header = names.select("file_id", F.lit(0).cast("bigint").alias("line_no"),
                          F.array_join(F.transform("a", lambda x: csv_quote(x["attribute"])), ",").alias("text"))
    body = load.records.select(
        "file_id", F.col("record_no").alias("line_no"),
        F.array_join(F.transform("values", lambda v: F.coalesce(csv_quote(v), F.lit(""))), ",",
                     "").alias("text"))
    out = header.unionByName(body)
    run = new_run_dir(spark, "arff_to_csv")
    _write_per_file(out, run)
    return out


def _csv_arff_attributes(spark: SparkSession, folder: str):
    files, lines = _catalogue(spark, folder)
    load = load_csv_lines(files, lines)
    choices = latest_choice_rows(read_table(spark, folder, "type_choices")) \
        .select("file_id", "column_name", F.col("chosen_type").alias("choice"))
    v = F.col("value")
    per_col = load.cells.groupBy("file_id", "column_name").agg(
        F.count_if(v.isNotNull() & ~is_number(v, allow_inf=False)).alias("not_num"),
        F.count_if(v.isNotNull() & ~is_number(v, decimal_comma=True, allow_inf=False)).alias("no_number"))
    distinct = load.cells.where(v.isNotNull()).select("file_id", "column_name", "value").distinct()
    sizes = distinct.groupBy("file_id", "column_name").agg(F.count(F.lit(1)).alias("n_dom"))
    small = distinct.join(sizes.where(F.col("n_dom") <= NOMINAL_DOMAIN_CAP), ["file_id", "column_name"])
    domains = small.groupBy("file_id", "column_name").agg(F.array_sort(F.collect_list("value")).alias("dom"))
    j = (load.columns.join(choices, ["file_id", "column_name"], "left")
         .join(per_col, ["file_id", "column_name"], "left").join(sizes, ["file_id", "column_name"], "left")
         .join(domains, ["file_id", "column_name"], "left"))
    ch = F.col("choice")
    nominal_ok = F.coalesce(F.col("n_dom"), F.lit(0)).between(1, NOMINAL_DOMAIN_CAP)
    arff_type = (F.when(ch == NUMERIC, "NUMERIC").when(ch == DATE, "DATE")
                 .when((ch == NOMINAL) & nominal_ok, "NOMINAL")
                 .when(ch.isNotNull(), "STRING")
                 .when(F.coalesce(F.col("not_num"), F.lit(0)) == 0, "NUMERIC").otherwise("STRING"))
    rel = files.select("file_id", F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "").alias("relation"))
    attrs = j.join(rel, "file_id").select(
        "file_id", "relation", "position", F.col("column_name").alias("attribute"), arff_type.alias("arff_type"),
        F.when(arff_type == "NOMINAL", F.coalesce(F.col("dom"), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("domain"),
        F.when(arff_type == "NUMERIC", F.coalesce("no_number", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_lost"))
    return load, attrs


def _declared_format(counts: list[Column]) -> Column:
    """Format for a Date column, from the number of cells that each of ``DATE_FORMATS`` reads.

    One with a time where any cell has one, else the format that reads most cells.
    """
    timed = [i for i, f in enumerate(DATE_FORMATS) if "HH" in f]
    best = F.lit(DATE_FORMATS[0])
    for i, f in enumerate(DATE_FORMATS[1:], 1):
        best = F.when(counts[i] > F.greatest(F.lit(0), *counts[:i]), F.lit(f)).otherwise(best)
    for i in timed:
        best = F.when(counts[i] > 0, F.lit(DATE_FORMATS[i])).otherwise(best)
    return best


def _date_as(v: Column, fmt: Column, month_first: Column) -> Column:
    """A date in any of ``DATE_FORMATS`` as text in the format ``fmt``; null if it is none.

    A cell that ``fmt`` reads stays as it is. ``month_first`` decides between day
    and month where both orders are possible.
    """
    read = {f: parse_date(v, f) for f in DATE_FORMATS}
    day, month = read["dd/MM/yyyy"], read["MM/dd/yyyy"]
    slashed = F.when(month_first, F.coalesce(month, day)).otherwise(F.coalesce(day, month))
    text = F.coalesce(read["yyyy-MM-dd"], read["yyyy-MM-dd HH:mm:ss"], slashed).cast("string")  # yyyy-MM-dd HH:mm:ss
    y, m, d = F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2)
    written = {"yyyy-MM-dd": F.substring(text, 1, 10), "yyyy-MM-dd HH:mm:ss": text,
               "dd/MM/yyyy": F.concat_ws("/", d, m, y), "MM/dd/yyyy": F.concat_ws("/", m, d, y)}
    out = F.lit(None).cast("string")
    for f in DATE_FORMATS:
        out = F.when(fmt == f, F.when(read[f].isNotNull(), strip_blanks(v)).when(text.isNotNull(), written[f])).otherwise(out)
    return out


def csv_to_arff_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file as an ARFF file; attributes from the latest type choice or the values.

    Returns the attribute table; the ARFF files are written one folder per
    source file, header first. ``n_lost`` counts the cells of an attribute that its
    type can't hold, which are written as ``?``. Outer spaces of Nominal values are
    not written, as readers drop them from value lists.
    """
    load, attrs = _csv_arff_attributes(spark, folder)
    attrs = _save(attrs, new_run_dir(spark, "csv_to_arff_attributes"))
    # A Date column declares one format; dates in other formats are rewritten in it.
    dates = attrs.where("arff_type = 'DATE'").select("file_id", F.col("attribute").alias("column_name"))
    fits = load.cells.join(dates, ["file_id", "column_name"]).groupBy("file_id", F.col("column_name").alias("attribute")).agg(
        *[F.count(parse_date(F.col("value"), f)).alias(f"n{i}") for i, f in enumerate(DATE_FORMATS)],
        (F.count("value") - F.count(F.coalesce(*[parse_date(F.col("value"), f) for f in DATE_FORMATS]))).alias("no_date"))
    n = [F.col(f"n{i}") for i in range(len(DATE_FORMATS))]
    month_first = n[DATE_FORMATS.index("MM/dd/yyyy")] > n[DATE_FORMATS.index("dd/MM/yyyy")]
    attrs_f = materialize(attrs.join(fits.select("file_id", "attribute", _declared_format(n).alias("fmt"), month_first.alias("month_first"), "no_date"),
                                     ["file_id", "attribute"], "left").na.fill({"fmt": DATE_FORMATS[0], "month_first": False})
                          .withColumn("n_lost", F.coalesce("no_date", "n_lost")))
    spec = (F.when(F.col("arff_type") == "DATE", F.concat(F.lit("DATE "), FS.quoted(F.col("fmt"))))
            .when(F.col("arff_type") == "NOMINAL",
                   F.concat(F.lit("{"), F.array_join(F.array_distinct(F.transform("domain", lambda v: FS.quoted(F.trim(v)))), ","), F.lit("}")))
            .otherwise(F.col("arff_type")))
    attr_lines = attrs_f.select("file_id", (F.col("position") - 1000000).cast("bigint").alias("line_no"),
                              F.concat(F.lit("@attribute "), FS.quoted(F.col("attribute")), F.lit(" "), spec).alias("text"))
    rel_lines = attrs.select("file_id", "relation").distinct().select(
        "file_id", F.lit(-2000000).cast("bigint").alias("line_no"),
        F.concat(F.lit("@relation "), FS.quoted(F.col("relation"))).alias("text"))
    data_mark = attrs.select("file_id").distinct().select(
        "file_id", F.lit(-1).cast("bigint").alias("line_no"), F.lit("@data").alias("text"))
    kinds = attrs_f.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "arff_type", "fmt", "month_first"))).alias("k"))

    def date_text(v: Column, k: Column) -> Column:
        return F.coalesce(FS.quoted(_date_as(v, k["fmt"], k["month_first"])), F.lit("?"))

    def number_text(v: Column) -> Column:
        plain = F.replace(strip_blanks(v), F.lit(","), F.lit("."))
        return F.when(is_number(plain, allow_inf=False), plain).otherwise(F.lit("?"))

    body = load.records.join(kinds, "file_id").select(
        "file_id", F.col("record_no").alias("line_no"),
        F.array_join(F.zip_with("values", "k", lambda v, k: F.when(v.isNull(), F.lit("?"))
                                .when(k["arff_type"] == "NUMERIC", number_text(v)).when(k["arff_type"] == "DATE", date_text(v, k))
                                .when(k["arff_type"] == "NOMINAL", FS.quoted(F.trim(v)))
                                .otherwise(FS.quoted(v))), ",").alias("text"))
    _write_per_file(rel_lines.unionByName(attr_lines).unionByName(data_mark).unionByName(body),
                    new_run_dir(spark, "csv_to_arff"))
    return attrs_f.select(attrs.columns)


# ---------------------------------------------------------------- exports of the student tables

HABITS_CHOICES = {"student_id": NUMERIC, "age": NUMERIC, "study_hours_week": NUMERIC,
                  "in_project": NOMINAL, "attends_events": NOMINAL, "performance": NOMINAL,
                  "last_exam": DATE, "registered_on": DATE, "recorded_at": DATE,
                  "name": STRING, "comment": STRING}
HABITS_DATE_FORMATS = {"last_exam": "yyyy-MM-dd", "registered_on": "dd/MM/yyyy"}


def typed_arff_export(spark: SparkSession, folder: str) -> DataFrame:
    """Save study_habits as ARFF with chosen types; report cells written as ``?``.

    Returns the declared attributes. The ARFF folder and a per-column count
    of cells that became ``?`` are written to the run folder.
    """
    df = read_table(spark, folder, "study_habits")
    nominal = [c for c, t in HABITS_CHOICES.items() if t == NOMINAL]
    dom = {r.column_name: (r.domain, r.over_cap) for r in TY.nominal_domain(df, nominal).collect()}
    attrs = []
    for c in df.columns:
        t = HABITS_CHOICES.get(c, STRING)
        if t == NOMINAL and not dom[c][1]:
            attrs.append(FS.ArffAttribute(c, "NOMINAL", list(dom[c][0])))
        elif t == NUMERIC:
            attrs.append(FS.ArffAttribute(c, "NUMERIC"))
        elif t == DATE:
            attrs.append(FS.ArffAttribute(c, "DATE", date_format=HABITS_DATE_FORMATS.get(c, FS.ARFF_DATE_FORMAT)))
        else:
            attrs.append(FS.ArffAttribute(c, "STRING"))
    run = new_run_dir(spark, "typed_arff_export")
    FS.write_arff(df, os.path.join(run, "study_habits.arff"), "study_habits", attrs)
    by = {a.name: a for a in attrs}
    lost = df.agg(*[F.count_if(F.col(f.name).isNotNull()
                               & (FS.encode_cell(F.col(f.name), f.dataType, by[f.name]) == "?")).alias(f.name)
                    for f in df.schema.fields])
    lost.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_unknown"))
                                     for c in df.columns])).alias("r")).select("r.*") \
        .write.parquet(os.path.join(run, "unknown_cells"))
    rows = [(i + 1, a.name, a.arff_type, a.domain if a.arff_type == "NOMINAL" else [])
            for i, a in enumerate(attrs)]
    return spark.createDataFrame(rows, "position int, attribute string, arff_type string, domain array<string>")


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write study_habits as CSV and read it back with its column types."""
    df = read_table(spark, folder, "study_habits")
    path = os.path.join(new_run_dir(spark, "csv_roundtrip"), "study_habits")
    FS.write_csv(df, path)
    return FS.read_csv(spark, path, df.schema)


def arff_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write student_records as ARFF with inferred attributes and read it back."""
    df = read_table(spark, folder, "student_records")
    types = TY.semantic_types(df)
    nominal = [c for c in df.columns if types[c] == NOMINAL]
    domains, over = {}, []
    if nominal:
        for r in TY.nominal_domain(df, nominal).collect():
            domains[r.column_name] = list(r.domain)
            if r.over_cap:
                over.append(r.column_name)
    attrs = FS.arff_attributes(df, types, domains, over)
    path = os.path.join(new_run_dir(spark, "arff_roundtrip"), "student_records.arff")
    FS.write_arff(df, path, "student_records", attrs)
    return FS.read_arff(spark, path, df.schema)


def merge_export(spark: SparkSession, folder: str) -> DataFrame:
    """Left merge of the student tables on student_id, saved as CSV and as ARFF.

    The merge is stored once as Parquet (cutting its lineage); both exports
    are written from it and read back, and their row counts are checked.
    """
    left, right = read_table(spark, folder, "student_records"), read_table(spark, folder, "study_habits")
    run = new_run_dir(spark, "merge_export")
    merged = _save(M.merge(left, right, "student_id", "left"), os.path.join(run, "merged"))
    csv_path, arff_path = os.path.join(run, "merged.csv"), os.path.join(run, "merged.arff")
    FS.write_csv(merged, csv_path)
    types = {f.name: storage_sem_type(f.dataType) or STRING for f in merged.schema.fields}
    FS.write_arff(merged, arff_path, "merged_dataset", FS.arff_attributes(merged, types))
    want_csv = fingerprint(_blank_as_null(merged))
    want_arff = fingerprint(_nan_as_null(merged))
    got_csv = fingerprint(_blank_as_null(FS.read_csv(spark, csv_path, merged.schema)))
    got_arff = fingerprint(_nan_as_null(FS.read_arff(spark, arff_path, merged.schema)))
    if want_csv != got_csv or want_arff != got_arff:
        raise RuntimeError(f"exports differ from the merge: CSV {got_csv} vs {want_csv}, "
                           f"ARFF {got_arff} vs {want_arff}")
    return merged


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and sum of 64-bit row hashes: equal for equal multisets of rows."""
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).alias("h")).first()
    return int(r.n), int(r.h)


def _blank_as_null(df: DataFrame) -> DataFrame:
    """Empty text as null, as a CSV file stores both."""
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields])


def _nan_as_null(df: DataFrame) -> DataFrame:
    """NaN as null, as an ARFF file stores both as ``?``."""
    return df.select(*[F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() in ("double", "float") else F.col(f.name)
                       for f in df.schema.fields])


# ---------------------------------------------------------------- reference SQL
# DuckDB statement stating what type_choice_latest returns, over the same table.

TYPE_CHOICE_LATEST_SQL = """
WITH c AS (
  SELECT file_id, column_name, chosen_at,
         CASE lower(trim(chosen_type)) WHEN 'numeric' THEN 'Numeric' WHEN 'string' THEN 'String'
              WHEN 'nominal' THEN 'Nominal' WHEN 'date' THEN 'Date' WHEN 'relational' THEN 'String'
              ELSE trim(chosen_type) END AS chosen_type
  FROM type_choices WHERE trim(chosen_type) <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id, column_name ORDER BY chosen_at DESC, chosen_type) AS k,
             count(*) OVER (PARTITION BY file_id, column_name) AS n_choices FROM c)
SELECT file_id, column_name, chosen_type, chosen_at, n_choices FROM r WHERE k = 1
"""
