"""Exports of uploads and merged tables as single files: one file each, not folders of parts.

Every job writes its files below the session's work folder, which must be a
mounted shared folder, and returns what it wrote as a table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.functions import DATE_FORMATS, is_number, parse_number, strip_blanks
from semtab.functions.dates import fits_format, parses_as_date
from semtab.operators import merge as M
from semtab.plans.uploads import csv_quote, latest_choices
from semtab.schema import DATE, NOMINAL, NUMERIC
from semtab.session import materialize, new_run_dir, read_table
from semtab.sources.arff_lines import load_arff_lines
from semtab.sources.csv_lines import column_types, load_csv_lines
from semtab.sources.files import csv_line, quoted
from semtab.sources.folders import own_path, write_files

#: Number of the line that starts an ARFF file's data; records follow, attributes come before.
_DATA_LINE = 1 << 31


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    choices = latest_choices(read_table(spark, folder, "type_choices")).select("file_id", "column_name", "chosen_type")
    return read_table(spark, folder, "source_files"), read_table(spark, folder, "file_lines"), choices


def _saved(files: DataFrame, lines: DataFrame, run: str) -> None:
    """Write ``lines`` (``file_id``, ``line_no``, ``text``), each file under its own name."""
    paths = files.select("file_id", own_path(F.col("file_id"), F.col("file_name")).alias("path"))
    write_files(lines.join(paths, "file_id").select("path", "line_no", "text"), os.path.join(run, "files"))


def _with_dots(value: Column) -> Column:
    """A number as text with a decimal point, without outer blanks."""
    return F.replace(strip_blanks(value), F.lit(","), F.lit("."))


def csv_typed_save(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded CSV file saved as a clean CSV file under its users' types, one file each.

    Numbers in Numeric columns get decimal points; a cell there that is no number
    stays exactly as it is, so that no typing error costs a value. Every saved file
    has a header line. Returns the lines written; quarantined records are stored
    beside the files.
    """
    files, lines, choices = _tables(spark, folder)
    load = load_csv_lines(files, lines)
    kinds = (load.columns.join(column_types(load.cells, load.records).select("file_id", "column_name", "sem_type"), ["file_id", "column_name"], "left")
             .join(choices, ["file_id", "column_name"], "left")
             .select("file_id", "position", "column_name", (F.coalesce("chosen_type", "sem_type", F.lit(NUMERIC)) == NUMERIC).alias("numeric")))
    layout = materialize(kinds.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "numeric"))).alias("columns")))

    def cell(value: Column, column: Column) -> Column:
        text = F.when(column["numeric"] & is_number(value, decimal_comma=True), _with_dots(value)).otherwise(value)
        return F.coalesce(csv_quote(text), F.lit(""))

    body = load.records.join(layout, "file_id").select(
        "file_id", F.col("record_no").alias("line_no"), F.array_join(F.zip_with("values", "columns", cell), ",").alias("text"))
    header = layout.select("file_id", F.lit(0).cast("bigint").alias("line_no"),
                           F.array_join(F.transform("columns", lambda c: csv_quote(c["column_name"])), ",").alias("text"))
    run = new_run_dir(spark, "csv_typed_save")
    saved = materialize(header.unionByName(body).withColumn("text", F.when(F.col("text") == "", '""').otherwise(F.col("text"))))
    _saved(files, saved, run)
    load.quarantine.write.parquet(os.path.join(run, "quarantine"))
    return saved


def arff_retyped_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded ARFF file saved under its users' latest type choices, one file each.

    Nominal attributes declare all their values, however many. A value that its
    attribute's new type can't hold is written as ``?`` and counted. Outer blanks
    of Nominal values are not written: in a value list they have no meaning, and a
    value with them would not be found there. Returns the attributes written.
    """
    files, lines, choices = _tables(spark, folder)
    load = load_arff_lines(files, lines)
    chosen = F.coalesce("chosen_type", "declared_type")
    kind = F.when(chosen == NUMERIC, "NUMERIC").when(chosen == DATE, "DATE").when(chosen == NOMINAL, "NOMINAL").otherwise("STRING")
    declared = materialize(load.attributes.join(choices.withColumnRenamed("column_name", "attribute"), ["file_id", "attribute"], "left")
                           .join(load.relations, "file_id", "left")
                           .select("file_id", F.coalesce(F.nullif("relation", F.lit("")), F.lit("dataset")).alias("relation"),
                                   "position", "attribute", kind.alias("arff_type"), "date_format"))

    cells = (load.records.select("file_id", F.posexplode("values").alias("place", "value")).where("value is not null")
             .withColumn("position", F.col("place") + 1).join(declared.select("file_id", "position", "arff_type", "date_format"), ["file_id", "position"]))
    v, is_date = F.col("value"), F.col("arff_type") == "DATE"
    misses = [F.count_if(is_date & ~parses_as_date(v, f)).alias(f"miss{i}") for i, f in enumerate(DATE_FORMATS)]
    counts = cells.groupBy("file_id", "position").agg(
        F.count_if((F.col("arff_type") == "NUMERIC") & ~_is_finite(v)).alias("no_number"),
        F.count_if(is_date & ~fits_format(v, F.col("date_format"))).alias("no_date"), *misses)
    values = (cells.where("arff_type = 'NOMINAL'").select("file_id", "position", "value").distinct()
              .groupBy("file_id", "position").agg(F.sort_array(F.collect_list("value")).alias("values")))
    missed = [F.coalesce(f"miss{i}", F.lit(0)) for i in range(len(DATE_FORMATS))]
    found = F.lit(DATE_FORMATS[-1])
    for i in reversed(range(len(DATE_FORMATS) - 1)):
        found = F.when(missed[i] == F.least(*missed), DATE_FORMATS[i]).otherwise(found)
    lost = (F.when(F.col("arff_type") == "NUMERIC", F.col("no_number"))
            .when(is_date, F.when(F.col("date_format").isNotNull(), F.col("no_date")).otherwise(F.least(*missed))))
    attributes = materialize(declared.join(counts, ["file_id", "position"], "left").join(values, ["file_id", "position"], "left").select(
        "file_id", "relation", "position", "attribute", "arff_type",
        F.when(F.col("arff_type") == "NOMINAL", F.coalesce("values", F.array(F.lit("_")))).otherwise(F.array().cast("array<string>")).alias("domain"),
        F.coalesce(lost, F.lit(0)).cast("bigint").alias("n_lost"), F.when(is_date, F.coalesce("date_format", found)).alias("format")))

    listed = F.array_join(F.transform(F.array_distinct(F.transform("domain", strip_spaces)), quoted), ",")
    spec = (F.when(is_date, F.concat(F.lit("DATE "), quoted(F.col("format"))))
            .when(F.col("arff_type") == "NOMINAL", F.concat(F.lit("{"), listed, F.lit("}"))).otherwise(F.col("arff_type")))
    number = lambda n: F.lit(n).cast("bigint").alias("line_no")
    head = attributes.select("file_id", F.col("position").cast("bigint").alias("line_no"),
                             F.concat(F.lit("@attribute "), quoted(F.col("attribute")), F.lit(" "), spec).alias("text"))
    relations = attributes.select("file_id", number(0), F.concat(F.lit("@relation "), quoted(F.col("relation"))).alias("text")).distinct()
    marks = attributes.select("file_id", number(_DATA_LINE), F.lit("@data").alias("text")).distinct()
    layout = attributes.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "arff_type", "format"))).alias("attrs"))

    def cell(value: Column, attr: Column) -> Column:
        text = (F.when(attr["arff_type"] == "NUMERIC", F.when(_is_finite(value), _with_dots(value)))
                .when(attr["arff_type"] == "DATE", F.when(fits_format(value, attr["format"]), quoted(strip_blanks(value))))
                .when(attr["arff_type"] == "NOMINAL", quoted(strip_spaces(value))).otherwise(quoted(value)))
        return F.coalesce(text, F.lit("?"))

    body = load.records.join(layout, "file_id").select("file_id", (F.col("record_no") + _DATA_LINE).alias("line_no"),
                                                       F.array_join(F.zip_with("values", "attrs", cell), ",").alias("text"))
    _saved(files, relations.unionByName(head).unionByName(marks).unionByName(body), new_run_dir(spark, "arff_retyped_export"))
    return attributes.drop("format")


def strip_spaces(value: Column) -> Column:
    """Text without outer spaces, as a reader takes the values of a value list."""
    return F.trim(value)


def _is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(parse_number(value)) < float("inf"), F.lit(False))


def merge_ordered_export(spark: SparkSession, folder: str) -> DataFrame:
    """student_records left-merged with study_habits in the order of its rows, saved as one CSV file.

    Rows are numbered from 1: by the student row's place in its table, then by that
    of the matching habits row. The file has one header and its records in this order.
    """
    merged = M.ordered_merge(read_table(spark, folder, "student_records"), read_table(spark, folder, "study_habits"), "student_id", "left")
    columns = [c for c in merged.columns if c != "row_no"]
    header = spark.createDataFrame([("merged.csv", 0, ",".join(columns))], "path string, line_no bigint, text string")
    lines = merged.select(F.lit("merged.csv").alias("path"), F.col("row_no").alias("line_no"), csv_line(columns).alias("text"))
    write_files(header.unionByName(lines), os.path.join(new_run_dir(spark, "merge_ordered_export"), "files"))
    return merged
