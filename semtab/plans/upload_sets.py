"""Jobs over all uploaded files at once: which of them belong together, and which can be merged."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.operators.profile import value_counts
from semtab.plans.uploads import records_with, whole_number
from semtab.session import materialize, new_run_dir, read_table
from semtab.sources.arff_lines import load_arff_lines
from semtab.sources.csv_lines import column_types, load_csv_lines

#: About as many records of a combined table are written together.
SLICE_RECORDS = 1 << 16


def upload_merge_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of uploaded files that share students, with the rows that merging them would match.

    Records are counted per file and student first, so that a frequent student
    costs one row for each file and the merge itself is never built.
    """
    records, _ = records_with(spark, folder, ["student_id"])
    students = materialize(records.select("file_id", whole_number(F.col("student_id")).alias("student_id")).where("student_id is not null")
                           .groupBy("file_id", "student_id").agg(F.count(F.lit(1)).alias("n")))
    a, b = (students.select("student_id", F.col("file_id").alias(f"file_id_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = (a.join(b, "student_id").where("file_id_a < file_id_b").groupBy("file_id_a", "file_id_b")
             .agg(F.count(F.lit(1)).alias("shared"), F.sum(F.col("n_a") * F.col("n_b")).alias("matched_rows")))
    for x in "ab":
        known = students.groupBy(F.col("file_id").alias(f"file_id_{x}")).agg(F.count(F.lit(1)).alias("known"))
        pairs = pairs.join(known, f"file_id_{x}").withColumn(f"share_{x}", F.col("shared") / F.col("known")).drop("known")
    return pairs.select("file_id_a", "file_id_b", "shared", "matched_rows", "share_a", "share_b")


def uploads_combine(spark: SparkSession, folder: str) -> DataFrame:
    """All uploaded files with the same columns combined into one table, and the type of each combined column.

    A layout is a set of column names, in any order; it is named by its smallest
    file. The records of a layout are stored below ``layout_id=<file>``, with
    their file, their number in it and their cells by column name. A combined
    column may get another type than it has in single files, since its type
    depends on all of its values; the files that differ are counted.
    """
    files, lines = read_table(spark, folder, "source_files"), read_table(spark, folder, "file_lines")
    csv, arff = load_csv_lines(files, lines), load_arff_lines(files, lines)
    attributes = arff.attributes.select("file_id", "position", F.col("attribute").alias("column_name"), F.col("declared_type").alias("own_type"))
    records = csv.records.unionByName(arff.records)

    sizes = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))
    loaded = csv.columns.unionByName(attributes.drop("own_type"))
    names = loaded.groupBy("file_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda c: c["column_name"]).alias("names"))
    # Where a file holds the columns of its layout is looked up once, not for each of its records.
    names = names.join(sizes, "file_id").withColumn("columns", F.array_sort(F.array_distinct("names")))
    names = materialize(names.withColumn("places", F.transform("columns", lambda c: (F.array_position("names", c) - 1).cast("int"))).drop("names"))
    layouts = materialize(names.groupBy("columns").agg(F.min("file_id").alias("layout_id"), F.count(F.lit(1)).alias("n_files"),
                                                       F.ceil(F.sum("n_records") / SLICE_RECORDS).alias("slices")))

    run = new_run_dir(spark, "uploads_combine")
    cells = F.map_from_arrays("columns", F.transform("places", lambda i: F.get("values", i)))
    placed = names.join(layouts, "columns").withColumn("slice", F.pmod(F.xxhash64("file_id"), F.col("slices")))
    # A large layout, and a long file in it, is written by many tasks; a small one by a single task, as one part.
    (records.join(placed, "file_id")
     .select("layout_id", "file_id", "record_no", cells.alias("cells"), "slice", F.floor(F.col("record_no") / SLICE_RECORDS).alias("block"))
     .repartition("layout_id", "slice", "block").drop("slice", "block").write.partitionBy("layout_id").parquet(os.path.join(run, "tables")))
    csv.quarantine.unionByName(arff.quarantine).write.parquet(os.path.join(run, "quarantine"))

    table = spark.read.schema("file_id bigint, record_no bigint, cells map<string, string>, layout_id bigint").parquet(os.path.join(run, "tables"))
    # Equal cells are counted first: the types of files and layouts need each value once.
    values = materialize(value_counts(table.select("layout_id", "file_id", F.explode("cells").alias("column_name", "value")),
                                      ["layout_id", "file_id", "column_name"]))
    types = column_types(values.select(F.col("layout_id").alias("file_id"), "column_name", "value"), table.select(F.col("layout_id").alias("file_id"))).select(
        F.col("file_id").alias("layout_id"), "column_name", "sem_type", F.col("n_total").alias("n_records"))
    filled = values.where("value is not null").groupBy("layout_id", "file_id", "column_name").agg(F.sum("n").alias("n"))
    columns = csv.columns.join(column_types(values.drop("layout_id"), csv.records), ["file_id", "column_name"]) \
        .select("file_id", "position", "column_name", F.col("sem_type").alias("own_type")).unionByName(attributes)
    own = columns.groupBy("file_id", "column_name").agg(F.min_by("own_type", "position").alias("own_type"))
    differing = (filled.join(own, ["file_id", "column_name"]).join(types, ["layout_id", "column_name"])
                 .groupBy("layout_id", "column_name").agg(F.sum("n").alias("n_values"), F.count_if(F.col("own_type") != F.col("sem_type")).alias("other")))
    return (types.join(layouts.select("layout_id", "n_files"), "layout_id").join(differing, ["layout_id", "column_name"], "left")
            .select("layout_id", "column_name", "sem_type", "n_files", "n_records", F.coalesce("n_values", F.lit(0)).alias("n_values"),
                    F.coalesce("other", F.lit(0)).alias("n_files_other_type")))
