"""Structured Streaming jobs: results kept current as rows arrive.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder below the session's work folder,
and runs with ``availableNow``: it processes what has arrived and stops. Run
again, it resumes from the checkpoint and processes only new files; after a
stop, a restart neither loses nor repeats input, because file sinks and
``foreachBatch`` writes keyed by batch id are idempotent.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semtab.functions import parse_number
from semtab.operators import merge as M
from semtab.operators.profile import rank_rows
from semtab.session import state_dir, table_path
from semtab.sources.csv_lines import column_types, load_csv_lines


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The last character is written as a one-letter glob class, which matches
    the same path but lets the source list it like a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of its Parquet files.

    A batch takes all files that wait, unless ``files_per_batch`` limits it: every
    batch has a cost of its own, and some jobs read stored rows again in each one.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


# Version of the state layout: a job whose stored state or outputs change
# shape gets a new folder instead of resuming from an incompatible one.
STATE_LAYOUT = 4


def _job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Stable folder of one job over one input folder: checkpoint and outputs."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:10]
    return state_dir(spark, f"{job}-v{STATE_LAYOUT}-{tag}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _summed_by_batch(rows: DataFrame, base: str, key: str, sums: list[Column]) -> DataFrame:
    """Aggregate each batch of the stream ``rows`` by ``key`` and return the aggregates of all batches, still to be combined.

    A batch leaves a few rows under its own number, so that one run again after a stop
    writes the same rows. Unlike stream state, which reports from each of its many
    partitions in every batch, this costs no more tasks than the batch needs.
    """
    out = os.path.join(base, "batches")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(key).agg(*sums).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    _run(rows.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start())
    return rows.sparkSession.read.parquet(out).drop("batch")


def stream_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of students per course over student_records read as a stream."""
    rows = read_stream(spark, folder, "student_records").select("course").where(F.col("course").isNotNull())
    counts = _summed_by_batch(rows, _job_dir(spark, "stream_class_counts", folder), "course", [F.count(F.lit(1)).alias("n")])
    result = counts.groupBy("course").agg(F.sum("n").alias("n")).withColumn("__all", F.lit(0))
    ranked = rank_rows(result, ["__all"], [F.desc("n"), F.col("course")])
    return ranked.select("course", "n", F.col("rank").cast("int").alias("rank"))


def stream_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Running statistics of weekly study hours per performance level."""
    hours = parse_number(F.col("study_hours_week"), decimal_comma=True, allow_inf=True)
    rows = read_stream(spark, folder, "study_habits").where(F.col("performance").isNotNull()).select("performance", hours.alias("h"))
    r = _summed_by_batch(rows, _job_dir(spark, "stream_profile", folder), "performance", [
        F.count(F.lit(1)).alias("n_rows"), F.count("h").alias("n_hours"), F.min("h").alias("min_hours"), F.max("h").alias("max_hours"),
        F.sum("h").alias("sum_hours")])
    return r.groupBy("performance").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_hours").alias("n_hours"), F.min("min_hours").alias("min_hours"),
        F.max("max_hours").alias("max_hours"), (F.sum("sum_hours") / F.sum("n_hours")).alias("mean_hours"))


def stream_enrich_habits(spark: SparkSession, folder: str, hot_rows: int = 5_000_000) -> DataFrame:
    """study_habits rows, as they arrive, merged with student_records on student_id.

    A stream-static join: each micro-batch of habits is joined to the records
    table, with record keys over ``hot_rows`` rows salted across tasks; the
    enriched rows go to a file sink whose log makes a replayed batch a no-op.
    """
    base = _job_dir(spark, "stream_enrich_habits", folder)
    out = os.path.join(base, "enriched")
    records = spark.read.parquet(table_path(folder, "student_records"))
    habits = read_stream(spark, folder, "study_habits")
    enriched = M.merge(records, habits, "student_id", "inner", hot_rows=hot_rows)
    _run(enriched.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start())
    return spark.read.parquet(out)


def merged_table_refresh(spark: SparkSession, folder: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stored inner merge of the student tables, kept current as rows are added.

    New rows of both tables arrive in one stream. A batch stores its new rows and
    merges them with the rows that both tables had before it, and with each other;
    rows that were there before never meet again. What is kept between runs are
    plain stored tables, no stream state. Everything is stored under the batch's
    number, so that a batch run again after a stop writes the same rows. ``state``
    names the job's folder; by default one below the work folder.
    """
    base = state or _job_dir(spark, "merged_table_refresh", folder)
    names = ("student_records", "study_habits")
    streams = [read_stream(spark, folder, n, files_per_batch) for n in names]
    rows = [s.select(F.struct(*s.columns).alias(n)) for n, s in zip(names, streams, strict=True)]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        old, new = [], []
        for name, table in zip(names, streams, strict=True):
            path = os.path.join(base, name)
            batch.where(F.col(name).isNotNull()).select(f"{name}.*").write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
            # Read by the job's own session: merges there split hot keys as they run.
            stored = spark.read.schema(T.StructType([*table.schema, T.StructField("batch", T.IntegerType())])).parquet(path)
            old.append(stored.where(F.col("batch") < batch_id).drop("batch"))
            new.append(stored.where(F.col("batch") == batch_id).drop("batch"))
        merged = M.merge(new[0], old[1].unionByName(new[1]), "student_id").unionByName(M.merge(old[0], new[1], "student_id"))
        merged.write.mode("overwrite").parquet(os.path.join(base, "merged", f"batch={batch_id}"))

    _run(rows[0].unionByName(rows[1], allowMissingColumns=True).writeStream.foreachBatch(refresh)
         .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start())
    return spark.read.parquet(os.path.join(base, "merged")).drop("batch")


def latest_rows(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Per ``key`` the row with the latest ``time``; of equal times, the first in the order of the other columns.

    Nulls come first. One aggregate that keeps a row per key, combined before the shuffle.
    """
    rest = [c for c in rows.columns if c not in (key, time)]
    age = F.lit(dt.datetime(1970, 1, 1)).cast(rows.schema[time].dataType) - F.col(time)  # smallest for the latest row
    best = rows.groupBy(key).agg(F.min(F.struct(age.alias("__age"), *rest, time)).alias("r"))
    return best.select(*[F.col(key) if c == key else F.col(f"r.{c}") for c in rows.columns])


def student_snapshot_refresh(spark: SparkSession, folder: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stored table of every student's latest record, kept current as rows arrive.

    Each batch is merged with the table that the batch before it left, and
    stored under its own number: a batch that is run again after a stop
    writes the same table. Late and repeated rows change nothing. ``state``
    names the job's folder; by default one below the work folder.
    """
    base = state or _job_dir(spark, "student_snapshot_refresh", folder)
    tables = os.path.join(base, "snapshot")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = latest_rows(batch, "student_id", "updated_at")
        if batch_id > 0:
            new = latest_rows(new.unionByName(spark.read.parquet(os.path.join(tables, f"batch={batch_id - 1}"))), "student_id", "updated_at")
        new.write.mode("overwrite").parquet(os.path.join(tables, f"batch={batch_id}"))

    _run(read_stream(spark, folder, "student_records", files_per_batch).writeStream.foreachBatch(refresh)
         .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start())
    stored = spark.read.parquet(tables)
    last = stored.agg(F.max("batch")).first()[0]
    return spark.read.parquet(os.path.join(tables, f"batch={last or 0}"))


def stream_file_ingest(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """File lines, as they arrive, loaded into the typed CSV cell table.

    Each micro-batch stores its lines under its batch id, partitioned by a
    hash bucket of the file (a replay rewrites the same folder). It then
    reloads the files it touched from the stored lines of their buckets only
    (partition pruning keeps the other buckets unread) and writes their cells
    under the same batch id. The cell table holds, for every file, the cells
    from the latest batch that touched it (none, if that batch left it without
    any), so repeated lines, out-of-order
    lines and restarts give the same cells.
    """
    base = _job_dir(spark, "stream_file_ingest", folder)
    lines_dir, cells_dir, touched_dir = (os.path.join(base, x) for x in ("lines", "cells", "touched"))
    files = spark.read.parquet(table_path(folder, "source_files"))
    bucket = F.pmod(F.xxhash64("file_id"), F.lit(buckets)).cast("int")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("file_bucket", bucket).write.mode("overwrite").partitionBy("file_bucket") \
            .parquet(os.path.join(lines_dir, f"batch={batch_id}"))
        touched = batch.select("file_id").distinct()
        hit = [r.b for r in touched.select(bucket.alias("b")).distinct().collect()]  # at most `buckets`
        stored = spark.read.parquet(lines_dir).where(F.col("file_bucket").isin(hit)) \
            .select("file_id", "line_no", "text")
        touched.write.mode("overwrite").parquet(os.path.join(touched_dir, f"batch={batch_id}"))
        load = load_csv_lines(files.join(touched, "file_id", "left_semi"),
                              stored.join(touched, "file_id", "left_semi"))
        types = column_types(load.cells, load.records).select("file_id", "column_name", "sem_type")
        cells = load.cells.join(types, ["file_id", "column_name"])
        cells.write.mode("overwrite").parquet(os.path.join(cells_dir, f"batch={batch_id}"))
        load.quarantine.write.mode("overwrite").parquet(os.path.join(base, "quarantine", f"batch={batch_id}"))

    lines = read_stream(spark, folder, "file_lines").select("file_id", "line_no", "text")
    _run(lines.writeStream.foreachBatch(ingest)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start())
    cells = spark.read.parquet(cells_dir)
    latest = spark.read.parquet(touched_dir).groupBy("file_id").agg(F.max("batch").alias("batch"))
    return cells.join(latest, ["file_id", "batch"]).select(
        "file_id", "record_no", "column_name", "value", "sem_type")
