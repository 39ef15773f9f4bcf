"""Row index, pages, deletes, display, examples; streaming jobs against batch;
plan shape checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from semtab.operators import merge as M
from semtab.operators import rows as R
from semtab.plans import students as S
from semtab.streaming import jobs as J


def _multi_file_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    df = spark.createDataFrame([(i, f"v{i % 7}") for i in range(300)], "id bigint, v string")
    df.repartition(5).write.parquet(path)
    return path


def test_row_index_follows_files_and_rows(spark):
    path = _multi_file_table(spark)
    got = [(r.row_index, r.id) for r in R.with_row_index(spark.read.parquet(path)).orderBy("row_index").collect()]
    want = []
    for name in sorted(p for p in os.listdir(path) if p.endswith(".parquet")):
        want += pq.read_table(os.path.join(path, name)).column("id").to_pylist()
    assert [i for i, _ in got] == list(range(300))
    assert [v for _, v in got] == want
    again = [(r.row_index, r.id) for r in R.with_row_index(spark.read.parquet(path)).orderBy("row_index").collect()]
    assert again == got


def test_page_delete_and_counts(spark):
    ix = R.with_row_index(spark.read.parquet(_multi_file_table(spark)))
    assert [r.row_index for r in R.page(ix, 2, 50).orderBy("row_index").collect()] == list(range(100, 150))
    assert [r.row_index for r in R.page(ix, 99, 200).collect()] == list(range(200, 300))  # clamped
    kept = R.delete_rows(ix, [0, 5, 299, 10**12]).orderBy("row_index").collect()
    assert [r.row_index for r in kept] == list(range(297))
    before = [r.id for r in ix.orderBy("row_index").collect()]
    assert [r.id for r in kept] == [v for i, v in enumerate(before) if i not in (0, 5, 299)]
    counts = spark.createDataFrame([("t", 0), ("u", 101)], "table_name string, n_rows bigint")
    rows = {(r.table_name, r.page_size): (r.total_pages, r.last_page_rows)
            for r in R.page_counts(counts).collect()}
    assert rows[("t", 10)] == (0, 0) and rows[("u", 25)] == (5, 1) and rows[("u", 200)] == (1, 101)


def test_display_text(spark):
    df = spark.createDataFrame([(1, 19.0, float("nan"), dt.datetime(2020, 1, 2, 3, 4, 5, 120000), None),
                                (2, 12345678.0, 0.5, dt.datetime(2020, 1, 2), "x")],
                               "a bigint, b double, c double, d timestamp_ntz, e string")
    got = [tuple(r) for r in R.to_display(df).orderBy("a").collect()]
    assert got == [("1", "19.0", "NaN", "2020-01-02 03:04:05.12", ""),
                   ("2", "12345678.0", "0.5", "2020-01-02 00:00:00", "x")]
    values = [0.1 + 0.2, 123456789.123, -2.5, 1e15 + 0.5, 0.00012345678901234567, 0.0, 7.0]
    nums = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r.x for r in R.to_display(nums).collect()] == [repr(v) for v in values]


def test_examples_repeat_and_come_from_the_column(spark):
    df = spark.createDataFrame([(f" v{i} ", "x" * (40 + i)) for i in range(50)] + [(" ", None)],
                               "a string, b string")
    one = sorted((r.column_name, r.example) for r in R.examples(df).collect())
    two = sorted((r.column_name, r.example) for r in R.examples(df).collect())
    assert one == two and len(one) == 10
    assert all(e.startswith("v") for c, e in one if c == "a")
    assert all(len(e) == 30 and e.endswith("...") for c, e in one if c == "b")


def test_drop_column_by_position(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert R.drop_column(df, 1).columns == ["x", "z"]
    assert R.drop_column(df, 5).columns == ["x", "y", "z"]


def test_streams_equal_batch_and_rerun_is_stable(spark, tiny):
    counts = {(r.course, r.n, r.rank) for r in J.stream_class_counts(spark, tiny).collect()}
    batch = {(r.value, r.n, r.rank) for r in S.class_counts(spark, tiny)
             .where((F.col("table_name") == "student_records") & (F.col("column_name") == "course")).collect()}
    assert counts == batch
    again = {(r.course, r.n, r.rank) for r in J.stream_class_counts(spark, tiny).collect()}
    assert again == counts
    enriched = J.stream_enrich_habits(spark, tiny)
    merged = S.merge_inner(spark, tiny)
    assert enriched.columns == merged.columns
    assert enriched.exceptAll(merged).count() == 0 and merged.exceptAll(enriched).count() == 0
    refreshed = J.merged_table_refresh(spark, tiny)
    assert refreshed.count() == merged.count()
    assert J.merged_table_refresh(spark, tiny).count() == merged.count()


def test_plans_stay_jvm_side_and_cartesian_free(spark, tiny):
    left = spark.read.parquet(os.path.join(tiny, "student_records.parquet"))
    right = spark.read.parquet(os.path.join(tiny, "study_habits.parquet"))
    for how in ("inner", "left", "right", "outer"):
        plan = M.merge(left, right, "student_id", how)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    scan = S.merge_inner(spark, tiny).select("student_id", "course")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<student_id:bigint,course:string>" in scan


def test_streamed_file_ingest_equals_batch_load(spark, tiny):
    from semtab.plans import uploads as U

    batch = U.csv_ingest(spark, tiny)
    streamed = J.stream_file_ingest(spark, tiny)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    again = J.stream_file_ingest(spark, tiny)
    assert again.exceptAll(batch).count() == 0 and again.count() == batch.count()


def test_stream_enrichment_with_hot_keys_equals_batch(spark, tiny):
    """Every record key counts as hot here, so all of them are salted."""
    batch = S.merge_inner(spark, tiny)
    records = spark.read.parquet(os.path.join(tiny, "student_records.parquet"))
    habits = J.read_stream(spark, tiny, "study_habits")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "o")
    q = (M.merge(records, habits, "student_id", "inner", hot_rows=1).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", out + "-ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stored_merge_follows_new_rows_and_survives_a_repeated_batch(spark):
    """Rows are added to either table or both; each run only sees the new ones, and a batch lost at its end is run again."""
    folder = tempfile.mkdtemp(prefix="run-")
    state = os.path.join(folder, "state")
    kinds = {"student_records": "student_id bigint, name string, age double", "study_habits": "student_id bigint, name string, hours string"}
    deliveries = [({"student_records": [(1, "a", 1.0), (1, "b", 2.0), (None, "n", None)], "study_habits": [(1, "x", "7"), (2, "y", None)]}),
                  ({"study_habits": [(1, "x", "7"), (None, "z", "1")]}), ({"student_records": [(2, "c", 0.0)]}),
                  ({"student_records": [(2, "d", 0.0), (1, "a", 1.0)], "study_habits": [(2, "w", "0"), (3, "v", "0")]})]
    tables = {name: os.path.join(folder, f"{name}.parquet") for name in kinds}
    for delivery in deliveries:
        for name, rows in delivery.items():
            spark.createDataFrame(rows, kinds[name]).coalesce(1).write.mode("append").parquet(tables[name])
        want = M.merge(*[spark.read.parquet(t) for t in tables.values()], "student_id")
        for run in range(3):
            got = J.merged_table_refresh(spark, folder, state=state)
            assert got.columns == want.columns and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
            if run == 1:  # as if the job had stopped before it noted the end of its last batch
                commits = os.path.join(state, "checkpoint", "commits")
                last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
                for name in (last, f".{last}.crc"):
                    if os.path.exists(os.path.join(commits, name)):
                        os.remove(os.path.join(commits, name))


def test_a_page_reads_only_the_files_that_hold_it(spark):
    path = _multi_file_table(spark)
    df = spark.read.parquet(path)
    places = R.file_places(df).checkpoint()
    every = {r.row_index: r.id for r in R.with_row_index(df).collect()}
    assert {r.row_index: r.id for r in R.page_by_position(df, 1, 100, places=places).collect()} == {i: every[i] for i in range(100, 200)}
    assert {r.row_index for r in R.page_by_position(df, 99, 90).collect()} == set(range(270, 300))
    files = sorted(places.collect(), key=lambda r: r["first"])
    for r in files[1:]:  # pages of the first file don't need the others
        os.remove(r["file"].removeprefix("file:").removeprefix("//"))
    assert {r.row_index: r.id for r in R.page_by_position(df, 1, 20, places=places).collect()} == {i: every[i] for i in range(20, 40)}
    assert R.page_by_position(df, 0, 5, places=places.limit(0)).count() == 0


def test_many_deletions_renumber_the_rest(spark):
    ix = spark.range(200_000).select(F.col("id").alias("row_index"), (F.col("id") * 2).alias("v"))
    gone = [p for p in range(0, 200_000) if (p // 40_000) % 2 == 0 and p % 3 or p in (32_767, 32_768, 99_999)]
    table = spark.createDataFrame([(p,) for p in [*gone, gone[0], -1, 10**15, None]], "p bigint")
    kept = [(r.row_index, r.v) for r in R.delete_rows(ix, table).orderBy("row_index").collect()]
    drop = set(gone)
    assert kept == list(enumerate(2 * p for p in range(200_000) if p not in drop))
    assert R.delete_rows(ix, []).count() == 200_000 and R.delete_rows(ix, ix.select("row_index")).count() == 0


def test_head_by_position_equals_first_rows_of_the_index(spark):
    path = _multi_file_table(spark)
    df = spark.read.parquet(path)
    for n in (0, 1, 59, 60, 61, 300, 1000):
        head = sorted((r.row_index, r.id) for r in R.head_by_position(df, n).collect())
        full = sorted((r.row_index, r.id) for r in R.with_row_index(df).where(F.col("row_index") < n).collect())
        assert head == full, n


def test_student_snapshot_with_late_and_repeated_rows(spark):
    """Three deliveries, the second with an older row, a repeated one and an equal time; the last run adds nothing."""
    kind = "student_id bigint, name string, age double, updated_at timestamp_ntz"
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    folder = tempfile.mkdtemp(prefix="run-")
    table, state = os.path.join(folder, "student_records.parquet"), os.path.join(folder, "state")
    deliveries = [
        ([(1, "ana", 20.0, day[2]), (2, "bo", None, day[1])], {(1, "ana", 20.0, day[2]), (2, "bo", None, day[1])}),
        ([(1, "ana", 19.0, day[0]), (2, "bo", None, day[1]), (2, "al", float("nan"), day[1]), (2, "al", 7.0, day[1])],
         {(1, "ana", 20.0, day[2]), (2, "al", 7.0, day[1])}),
        ([(1, None, None, day[4]), (3, "cy", 1.0, day[0])], {(1, None, None, day[4]), (2, "al", 7.0, day[1]), (3, "cy", 1.0, day[0])})]
    for rows, want in deliveries:
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(table)
        for _ in range(2):
            got = [tuple(r) for r in J.student_snapshot_refresh(spark, folder, state=state).collect()]
            assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("job", ["stream_file_ingest", "stream_enrich_habits", "stream_class_counts", "stream_profile"])
def test_a_stream_takes_all_waiting_files_at_once(spark, job):
    """Three files wait in every table; then one more arrives. Each run is one batch."""
    day, folder = dt.datetime(2024, 1, 1), tempfile.mkdtemp(prefix="run-")
    tables = {
        "source_files": ("file_id bigint, file_name string, uploaded_at timestamp_ntz, sep_choice string, header_choice boolean",
                         [(i, f"{i}.csv", day, ",", True) for i in range(3)]),
        "file_lines": ("file_id bigint, line_no bigint, text string", [(i % 3, i // 3, "a,b" if i < 3 else f"{i},x") for i in range(12)]),
        "student_records": ("student_id bigint, course string, updated_at timestamp_ntz", [(i, "law", day) for i in range(12)]),
        "study_habits": ("student_id bigint, performance string, study_hours_week string", [(i, "high", "7,5") for i in range(12)])}

    def add(parts: int) -> None:
        for name, (kind, rows) in tables.items():
            spark.createDataFrame(rows, kind).repartition(parts).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))

    add(3)
    for batches in (1, 2):
        assert getattr(J, job)(spark, folder).count() > 0
        commits = os.path.join(J._job_dir(spark, job, folder), "checkpoint", "commits")
        assert len([n for n in os.listdir(commits) if n.isdigit()]) == batches
        add(1)


def test_counts_and_profiles_add_up_over_batches_without_stream_state(spark):
    """Rows made up for the test arrive in two runs."""
    folder = tempfile.mkdtemp(prefix="run-")
    for run, n in ((1, 2), (2, 3)):
        spark.createDataFrame([(i, "law" if i else "art") for i in range(n)], "student_id bigint, course string") \
            .write.mode("append").parquet(os.path.join(folder, "student_records.parquet"))
        spark.createDataFrame([("high", f"{i + run},5") for i in range(n)] + [("low", "x")], "performance string, study_hours_week string") \
            .write.mode("append").parquet(os.path.join(folder, "study_habits.parquet"))
        counts, stats = J.stream_class_counts(spark, folder).collect(), J.stream_profile(spark, folder).collect()
    assert {tuple(r) for r in counts} == {("law", 3, 1), ("art", 2, 2)}
    assert {tuple(r) for r in stats} == {("high", 5, 5, 1.5, 4.5, 2.9), ("low", 2, 0, None, None, None)}
    for job in ("stream_class_counts", "stream_profile"):
        assert not os.path.exists(os.path.join(J._job_dir(spark, job, folder), "checkpoint", "state"))
