"""Jobs over the two student tables.

``student_records`` holds students as declared by an ARFF export (typed
columns); ``study_habits`` holds students as read from a CSV export, with
most cells still text. Each job takes a Spark session and the folder holding
the Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from semtab.functions import nan_to_null, parse_number
from semtab.operators import histogram as H
from semtab.operators import keys as K
from semtab.operators import merge as M
from semtab.operators import profile as P
from semtab.operators import rows as R
from semtab.operators import typing as TY
from semtab.operators.as_of import merge_as_of
from semtab.schema import DATE, NOMINAL, NUMERIC, STRING
from semtab.session import new_run_dir, read_table

RECORDS = "student_records"
HABITS = "study_habits"
KEY = "student_id"


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, RECORDS), read_table(spark, folder, HABITS)


# ---------------------------------------------------------------- merges

def merge_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner merge of records (primary) and habits (secondary) on student_id."""
    left, right = _tables(spark, folder)
    return M.merge(left, right, KEY, "inner")


def merge_right(spark: SparkSession, folder: str) -> DataFrame:
    """Right merge on student_id: every habits row kept, key from the habits side."""
    left, right = _tables(spark, folder)
    return M.merge(left, right, KEY, "right")


def merge_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer merge on student_id, key coalesced from both sides."""
    left, right = _tables(spark, folder)
    return M.merge(left, right, KEY, "outer")


def merge_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left merge on student_id: every records row kept."""
    left, right = _tables(spark, folder)
    return M.merge(left, right, KEY, "left")


def habits_merge_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every habits row with the student's record in force when the row was recorded."""
    records, habits = _tables(spark, folder)
    return merge_as_of(habits, records, KEY, "recorded_at", "updated_at")


def merge_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Inner merge on student_id and name, both null-safe, names compared exactly."""
    left, right = _tables(spark, folder)
    return M.merge(left, right, [KEY, "name"], "inner")


def merge_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Cross merge of region and nation: every pair of rows."""
    return M.merge(read_table(spark, folder, "region"), read_table(spark, folder, "nation"),
                   None, "cross")


def merge_size(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row counts of the inner, left, right and outer merges on student_id."""
    left, right = _tables(spark, folder)
    return M.merge_size(left, right, KEY)


def merge_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct key counts and sample-based size estimates per join kind."""
    left, right = _tables(spark, folder)
    return M.merge_check(left, right, R.with_row_index(left), R.with_row_index(right), KEY)


def merge_preview(spark: SparkSession, folder: str, rows: int = 100, shown: int = 10) -> DataFrame:
    """Inner merge of the first 100 rows of each side, first ten rows as text."""
    left, right = _tables(spark, folder)
    return M.merge_preview(R.head_by_position(left, rows), R.head_by_position(right, rows), KEY, "inner",
                           rows=rows, shown=shown)


def merged_outcome_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts per performance level over the inner merge, with shares."""
    left, right = _tables(spark, folder)
    # Rows are counted per key and class first, so the pairs of the merge are multiplied, never built.
    a = left.where("outcome is not null").groupBy(F.col(KEY).alias("a"), "outcome").agg(F.count(F.lit(1)).alias("n_a"))
    b = right.where("performance is not null").groupBy(F.col(KEY).alias("b"), "performance").agg(F.count(F.lit(1)).alias("n_b"))
    counts = a.join(b, a["a"].eqNullSafe(b["b"])).groupBy("performance", "outcome").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("n"))
    total = F.sum("n").over(Window.partitionBy("performance"))
    return counts.select("performance", "outcome", "n", (F.col("n") / total).alias("share"))


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Shared distinct values of every type-compatible column pair of the two tables."""
    left, right = _tables(spark, folder)
    return K.key_candidates(left, right, TY.semantic_types(left), TY.semantic_types(right))


def key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Student names shared by the two tables, exactly and after normalising."""
    left, right = _tables(spark, folder)
    c = K.value_overlap(left, right, "name", "name")
    cols = ["left_names", "right_names", "shared_exact", "left_norm", "right_norm", "shared_norm"]
    return spark.createDataFrame([tuple(c[k] for k in cols)], ", ".join(f"{k} bigint" for k in cols))


def approx_merge_size(spark: SparkSession, folder: str) -> DataFrame:
    """Size of an inner merge on name and the part due to null names."""
    left, right = _tables(spark, folder)
    return K.keyed_join_size(left, right, "name", "name")


# ---------------------------------------------------------------- histograms

def _ages(df: DataFrame) -> DataFrame:
    return df.select(nan_to_null(F.col("age").cast("double")).alias("age"))


def histogram_left(spark: SparkSession, folder: str) -> DataFrame:
    """Ten left-closed equal-width bins of age in student_records, with labels."""
    left, _ = _tables(spark, folder)
    return H.histogram(_ages(left), "age", 10, "left")


def histogram_right(spark: SparkSession, folder: str) -> DataFrame:
    """Ten right-closed bins of age in study_habits, as an interval cut gives."""
    _, right = _tables(spark, folder)
    return H.histogram(right, "age", 10, "right")


def stacked_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Age histogram of student_records stacked by course, top 12 courses apart."""
    left, _ = _tables(spark, folder)
    return H.stacked_histogram(left, "age", "course", 10, 12, "Other")


def stacked_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Course by outcome crosstab for the ten largest courses, long form."""
    left, _ = _tables(spark, folder)
    out = H.stacked_bars(left, "course", "outcome", 10)
    return out.select("course", F.col("row_rank").alias("course_rank"), "outcome",
                      F.col("pos").alias("outcome_pos"), "n")


def bin_max(spark: SparkSession, folder: str) -> DataFrame:
    """Axis maxima of the age charts: largest bin and largest stacked bin total."""
    plain = histogram_left(spark, folder).agg(F.max("n").alias("m"))
    stacked = (stacked_histogram(spark, folder).groupBy("bin").agg(F.sum("n").alias("t"))
               .agg(F.max("t").alias("m")))
    p, s = plain.first().m, stacked.first().m
    return spark.createDataFrame([(max(p or 0, 1), max(s or 0, 1))],
                                 "plain_max bigint, stacked_max bigint")


def typed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """25 bins of weekly study hours after typing the decimal-comma text as Numeric."""
    _, right = _tables(spark, folder)
    hours = right.select(parse_number(F.col("study_hours_week"), True, True).alias("h"))
    return H.histogram(hours, "h", 25, "left").select("bin", "lower", "upper", "label", "n")


def _numeric_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every Numeric column of both tables stacked as (table, column, x)."""
    parts = []
    for name in (RECORDS, HABITS):
        df = read_table(spark, folder, name)
        types = TY.semantic_types(df)
        cols = [c for c in df.columns if types[c] == NUMERIC]
        if cols:
            vals = {c: F.col(c).cast("double") for c in cols}
            parts.append(P.stack(df, cols, vals, value_name="x")
                         .select(F.lit(name).alias("table_name"), "column_name", "x"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histograms_all_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histograms of every Numeric column of both tables in one counting job."""
    long = _numeric_long(spark, folder)
    return H.histograms(long, ["table_name", "column_name"], "x", 10, "left")


# ---------------------------------------------------------------- profiles

def column_stats_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric columns, decimal-comma hours typed Numeric."""
    left, right = _tables(spark, folder)

    def part(df: DataFrame, table: str, cols: dict) -> DataFrame:
        items = [F.struct(F.lit(c).alias("column_name"), present.alias("present"), x.alias("x"))
                 for c, (present, x) in cols.items()]
        return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*items)).alias("kv")) \
            .select("table_name", "kv.*")

    age = nan_to_null(F.col("age"))
    a = part(left, RECORDS, {"age": (age.isNotNull(), age),
                             "semester": (F.col("semester").isNotNull(), F.col("semester").cast("double"))})
    hours = F.col("study_hours_week")
    b = part(right, HABITS, {"age": (F.col("age").isNotNull(), F.col("age").cast("double")),
                             "study_hours_week": (hours.isNotNull(), parse_number(hours, True, True))})
    columns = [(RECORDS, "age"), (RECORDS, "semester"), (HABITS, "age"), (HABITS, "study_hours_week")]
    return _every_column(P.numeric_profile(a.unionByName(b), ["table_name", "column_name"], "x", "present"), columns)


def _every_column(profile: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``profile`` with a row for each listed column, those of empty tables with counts of 0."""
    listed = profile.sparkSession.createDataFrame(columns, "table_name string, column_name string")
    counts = [c for c in profile.columns if c.startswith("n_")]
    return listed.join(profile, ["table_name", "column_name"], "left").na.fill(0, counts)


def _text_long(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for name in (RECORDS, HABITS):
        df = read_table(spark, folder, name)
        cols = TY.string_columns(df)
        parts.append(P.stack(df, cols).select(F.lit(name).alias("table_name"), "column_name", "value"))
    return parts[0].unionByName(parts[1])


def column_stats_text(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, exact distinct count and mode of every text column of both tables."""
    columns = [(name, c) for name in (RECORDS, HABITS) for c in TY.string_columns(read_table(spark, folder, name))]
    return _every_column(P.text_profile(_text_long(spark, folder), ["table_name", "column_name"]), columns)


CLASS_COLUMNS = {RECORDS: ["course", "uses_internet", "outcome"],
                 HABITS: ["in_project", "attends_events", "performance"]}


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class of the class-like columns of both tables, most frequent first."""
    parts = []
    for name, cols in CLASS_COLUMNS.items():
        df = read_table(spark, folder, name)
        parts.append(P.stack(df, cols).select(F.lit(name).alias("table_name"), "column_name", "value"))
    long = parts[0].unionByName(parts[1])
    return P.class_counts(long, ["table_name", "column_name"]).select(
        "table_name", "column_name", "value", "n", F.col("rank").cast("int"))


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent student names with display labels."""
    left, _ = _tables(spark, folder)
    return P.top_values(left, "name", 10, 20).select(F.col("rank").cast("int"), "value", "label", "n")


def distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent semester values as text labels."""
    left, _ = _tables(spark, folder)
    out = P.top_values(left.select(F.col("semester").cast("string").alias("semester")), "semester", 10, 20)
    return out.select(F.col("rank").cast("int"), "label", "n")


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles (rank error 1e-4) of the numeric student columns."""
    left, right = _tables(spark, folder)
    a = P.stack(left, ["age", "semester"], {"age": nan_to_null(F.col("age")),
                                            "semester": F.col("semester").cast("double")},
                value_name="x").select(F.lit(RECORDS).alias("table_name"), "column_name", "x")
    b = P.stack(right, ["age"], {"age": F.col("age").cast("double")}, value_name="x") \
        .select(F.lit(HABITS).alias("table_name"), "column_name", "x")
    q = _every_column(P.approx_quantiles(a.unionByName(b), ["table_name", "column_name"], "x"),
                      [(RECORDS, "age"), (RECORDS, "semester"), (HABITS, "age")])
    return q.select("table_name", "column_name", "n_values",
                    F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of every column, exact where there are few."""
    left, right = _tables(spark, folder)
    return TY.approx_distinct(left, RECORDS).unionByName(TY.approx_distinct(right, HABITS))


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic type of every column of both tables, with n_unique and n_total."""
    left, right = _tables(spark, folder)
    cols = ["table_name", "column_name", "sem_type", "n_unique", "n_total"]
    return TY.infer_types(left, RECORDS).select(*cols).unionByName(
        TY.infer_types(right, HABITS).select(*cols))


def nominal_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Value lists of the Nominal columns of both tables, sorted, capped at 50."""
    parts = []
    for name in (RECORDS, HABITS):
        df = read_table(spark, folder, name)
        types = TY.semantic_types(df)
        cols = [c for c in df.columns if types[c] == NOMINAL]
        # a table without Nominal columns gives the columns of the result and no rows
        parts.append(TY.nominal_domain(df, cols or df.columns[:1], 50, name).where(F.lit(bool(cols))))
    return parts[0].unionByName(parts[1])


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per column of both tables, written as a table and read back."""
    parts = [P.profile(read_table(spark, folder, name), name) for name in (RECORDS, HABITS)]
    out = parts[0].unionByName(parts[1])
    path = new_run_dir(spark, "profile_report")
    out.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- rows

def with_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """student_records numbered from 0 in stored order."""
    left, _ = _tables(spark, folder)
    return R.with_row_index(left)


def page(spark: SparkSession, folder: str, number: int = 120, size: int = 200) -> DataFrame:
    """One page of study_habits by stored position (page 120 of 200 rows, clamped)."""
    _, right = _tables(spark, folder)
    return R.page_by_position(right, number, size)


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and last-page rows of both tables for each offered page size."""
    left, right = _tables(spark, folder)
    counts = (left.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(RECORDS).alias("table_name"), "n_rows")
              .unionByName(right.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(HABITS).alias("table_name"), "n_rows")))
    return R.page_counts(counts).select("table_name", F.col("page_size").cast("int"), "n_rows",
                                        "total_pages", "last_page_rows")


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and relation name of both tables, and whether each holds anything."""
    parts = [R.describe_table(read_table(spark, folder, name), relation=name).select(
        F.lit(name).alias("table_name"), "loaded", "n_rows", "n_columns", "relation") for name in (RECORDS, HABITS)]
    return parts[0].unionByName(parts[1])


def validate_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every column of both tables can become Numeric, Date, String or Nominal, and how many values prevent it."""
    parts = []
    for name in (RECORDS, HABITS):
        df = read_table(spark, folder, name)
        for kind in (NUMERIC, DATE, STRING, NOMINAL):
            parts.append(TY.validate_conversion(df, dict.fromkeys(df.columns, kind)).select(
                F.lit(name).alias("table_name"), "column_name", F.col("requested_type").alias("new_type"), "valid", "n_invalid"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """study_habits without rows 0, 5, 1000 and 99999999999, renumbered."""
    _, right = _tables(spark, folder)
    return R.delete_rows(R.with_row_index(right), [0, 5, 1000, 99999999999])


def to_display(spark: SparkSession, folder: str) -> DataFrame:
    """Every student_records cell as display text, nulls as empty text."""
    left, _ = _tables(spark, folder)
    return R.to_display(left)


def examples(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five repeatable sample values per column of study_habits."""
    _, right = _tables(spark, folder)
    return R.examples(right, 5, 30)


def drop_column(spark: SparkSession, folder: str, position: int = 2) -> DataFrame:
    """student_records without the column at position 2 (age), typed columns kept."""
    left, _ = _tables(spark, folder)
    return R.drop_column(TY.typed(left), position)


# ---------------------------------------------------------------- type checks

def valid_types(spark: SparkSession, folder: str) -> DataFrame:
    """Types each study_habits column may be converted to."""
    _, right = _tables(spark, folder)
    return TY.valid_types(right, R.with_row_index(right))


def numeric_check(spark: SparkSession, folder: str) -> DataFrame:
    """Can each text column of study_habits become Numeric? Failing values counted."""
    _, right = _tables(spark, folder)
    return TY.numeric_check(right)


def date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Can each text column of study_habits become Date, and with which format?"""
    _, right = _tables(spark, folder)
    return TY.date_check(right)


HABIT_CHOICES = {"study_hours_week": NUMERIC, "last_exam": ("Date", "yyyy-MM-dd"),
                 "registered_on": ("Date", "dd/MM/yyyy")}


def apply_types(spark: SparkSession, folder: str) -> DataFrame:
    """study_habits with hours as numbers and exam and registration dates as timestamps."""
    _, right = _tables(spark, folder)
    return TY.apply_types(right, HABIT_CHOICES)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, null tokens, untrimmed values, numbers and dates per text column."""
    _, right = _tables(spark, folder)
    return TY.data_quality(right)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements stating what some jobs return, over the same tables
# registered as views by name; tests compare the jobs with them.

_MERGE_COLUMNS = """l.name AS name_base1, l.age AS age_base1, l.course, l.uses_internet, l.outcome,
    l.semester, l.enrolled_on, l.updated_at, r.name AS name_base2, r.age AS age_base2, r.in_project,
    r.study_hours_week, r.attends_events, r.performance, r.last_exam, r.registered_on, r.comment,
    r.recorded_at"""

MERGE_INNER_SQL = f"""
SELECT l.student_id, {_MERGE_COLUMNS}
FROM student_records l JOIN study_habits r ON l.student_id IS NOT DISTINCT FROM r.student_id
"""

MERGE_LEFT_SQL = f"""
SELECT l.student_id, {_MERGE_COLUMNS}
FROM student_records l LEFT JOIN study_habits r ON l.student_id IS NOT DISTINCT FROM r.student_id
"""

HABITS_MERGE_AS_OF_SQL = """
WITH versions AS (
  SELECT * FROM student_records
  QUALIFY row_number() OVER (PARTITION BY student_id, updated_at
                             ORDER BY name NULLS FIRST, age NULLS FIRST, course NULLS FIRST, uses_internet NULLS FIRST,
                                      outcome NULLS FIRST, semester NULLS FIRST, enrolled_on NULLS FIRST) = 1)
SELECT h.student_id, h.name AS name_base1, h.age AS age_base1, h.in_project, h.study_hours_week, h.attends_events, h.performance,
       h.last_exam, h.registered_on, h.comment, h.recorded_at, v.name AS name_base2, v.age AS age_base2, v.course, v.uses_internet,
       v.outcome, v.semester, v.enrolled_on, v.updated_at
FROM study_habits h ASOF LEFT JOIN versions v ON h.student_id = v.student_id AND h.recorded_at >= v.updated_at
"""

MERGE_RIGHT_SQL = f"""
SELECT r.student_id, {_MERGE_COLUMNS}
FROM student_records l RIGHT JOIN study_habits r ON l.student_id IS NOT DISTINCT FROM r.student_id
"""

MERGE_OUTER_SQL = f"""
SELECT coalesce(l.student_id, r.student_id) AS student_id, {_MERGE_COLUMNS}
FROM student_records l FULL JOIN study_habits r ON l.student_id IS NOT DISTINCT FROM r.student_id
"""

MERGE_MULTI_KEY_SQL = """
SELECT l.student_id, l.name, l.age AS age_base1, l.course, l.uses_internet, l.outcome, l.semester,
    l.enrolled_on, l.updated_at, r.age AS age_base2, r.in_project, r.study_hours_week,
    r.attends_events, r.performance, r.last_exam, r.registered_on, r.comment, r.recorded_at
FROM student_records l JOIN study_habits r
  ON l.student_id IS NOT DISTINCT FROM r.student_id AND l.name IS NOT DISTINCT FROM r.name
"""

MERGE_CROSS_SQL = """
SELECT r_regionkey, r_name, n_nationkey, n_name, n_regionkey FROM region CROSS JOIN nation
"""

MERGE_SIZE_SQL = """
WITH a AS (SELECT student_id AS k, count(*) AS n FROM student_records GROUP BY 1),
     b AS (SELECT student_id AS k, count(*) AS n FROM study_habits GROUP BY 1),
     j AS (SELECT a.n AS an, b.n AS bn FROM a FULL JOIN b ON a.k IS NOT DISTINCT FROM b.k),
     s AS (SELECT coalesce(sum(an * bn), 0) AS i,
                  coalesce(sum(CASE WHEN bn IS NULL THEN an END), 0) AS oa,
                  coalesce(sum(CASE WHEN an IS NULL THEN bn END), 0) AS ob FROM j)
SELECT CAST(i AS BIGINT) AS inner_rows, CAST(i + oa AS BIGINT) AS left_rows,
       CAST(i + ob AS BIGINT) AS right_rows, CAST(i + oa + ob AS BIGINT) AS outer_rows FROM s
"""

APPROX_MERGE_SIZE_SQL = """
WITH a AS (SELECT name AS k, count(*) AS n FROM student_records GROUP BY 1),
     b AS (SELECT name AS k, count(*) AS n FROM study_habits GROUP BY 1)
SELECT CAST(coalesce(sum(a.n * b.n), 0) AS BIGINT) AS estimated_rows,
       CAST(coalesce(sum(CASE WHEN a.k IS NULL THEN a.n * b.n END), 0) AS BIGINT) AS null_pairs
FROM a JOIN b ON a.k IS NOT DISTINCT FROM b.k
"""

MERGED_OUTCOME_CROSSTAB_SQL = """
WITH m AS (SELECT r.performance, l.outcome FROM student_records l JOIN study_habits r
           ON l.student_id IS NOT DISTINCT FROM r.student_id
           WHERE r.performance IS NOT NULL AND l.outcome IS NOT NULL),
     c AS (SELECT performance, outcome, count(*) AS n FROM m GROUP BY 1, 2)
SELECT performance, outcome, n, n / sum(n) OVER (PARTITION BY performance) AS share FROM c
"""

CLASS_COUNTS_SQL = """
WITH v AS (
  SELECT 'student_records' AS table_name, 'course' AS column_name, course AS value FROM student_records
  UNION ALL SELECT 'student_records', 'uses_internet', uses_internet FROM student_records
  UNION ALL SELECT 'student_records', 'outcome', outcome FROM student_records
  UNION ALL SELECT 'study_habits', 'in_project', in_project FROM study_habits
  UNION ALL SELECT 'study_habits', 'attends_events', attends_events FROM study_habits
  UNION ALL SELECT 'study_habits', 'performance', performance FROM study_habits),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT table_name, column_name, value, n,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
"""

TOP_VALUES_SQL = """
WITH c AS (SELECT name AS value, count(*) AS n FROM student_records WHERE name IS NOT NULL GROUP BY 1),
     t AS (SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS r FROM c)
SELECT CAST(r AS INTEGER) AS rank, value,
       CASE WHEN length(value) > 20 THEN substr(value, 1, 17) || '...' ELSE value END AS label, n
FROM t WHERE r <= 10
"""

DISTRIBUTION_SQL = """
WITH c AS (SELECT CAST(semester AS VARCHAR) AS v, count(*) AS n FROM student_records
           WHERE semester IS NOT NULL GROUP BY 1),
     t AS (SELECT v, n, row_number() OVER (ORDER BY n DESC, v) AS r FROM c)
SELECT CAST(r AS INTEGER) AS rank,
       CASE WHEN length(v) > 20 THEN substr(v, 1, 17) || '...' ELSE v END AS label, n
FROM t WHERE r <= 10
"""

PAGE_COUNT_SQL = """
WITH t AS (SELECT 'student_records' AS table_name, count(*) AS n_rows FROM student_records
           UNION ALL SELECT 'study_habits', count(*) FROM study_habits),
     s AS (SELECT * FROM (VALUES (10), (25), (50), (100), (200)) v(page_size))
SELECT table_name, CAST(page_size AS INTEGER) AS page_size, n_rows,
       CAST(ceil(n_rows / page_size) AS BIGINT) AS total_pages,
       CAST(CASE WHEN n_rows = 0 THEN 0 ELSE n_rows - (ceil(n_rows / page_size) - 1) * page_size END AS BIGINT)
         AS last_page_rows
FROM t, s
"""

HISTOGRAM_LEFT_SQL = """
WITH v AS (SELECT age AS x FROM student_records WHERE age IS NOT NULL AND NOT isnan(age)),
     r0 AS (SELECT min(x) AS a, max(x) AS b FROM v HAVING count(*) > 0),
     r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
                  CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM r0),
     e AS (SELECT i AS bin, (i - 1) * ((hi - lo) / 10) + lo AS lower,
                  CASE WHEN i = 10 THEN hi ELSE i * ((hi - lo) / 10) + lo END AS upper
           FROM r, range(1, 11) t(i)),
     f AS (SELECT bin, lower, upper,
                  (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 10 AND x <= upper))) AS n
           FROM e)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper, (lower + upper) / 2 AS center, upper - lower AS width,
       concat(CASE WHEN abs(lower - round(lower)) <= 1e-8 + 1e-5 * abs(round(lower))
                   THEN CAST(CAST(round(lower) AS BIGINT) AS VARCHAR)
                   ELSE rtrim(rtrim(printf('%.2f', lower), '0'), '.') END,
              '–',
              CASE WHEN abs(upper - round(upper)) <= 1e-8 + 1e-5 * abs(round(upper))
                   THEN CAST(CAST(round(upper) AS BIGINT) AS VARCHAR)
                   ELSE rtrim(rtrim(printf('%.2f', upper), '0'), '.') END) AS label,
       CAST(n AS BIGINT) AS n
FROM f
"""

INFER_TYPES_SQL = """
WITH t AS (SELECT count(*) AS n FROM student_records), h AS (SELECT count(*) AS n FROM study_habits),
u AS (
  SELECT 'student_records' AS table_name, 'student_id' AS column_name, 'Numeric' AS stored,
         (SELECT count(DISTINCT student_id) FROM student_records) AS n_unique, (SELECT n FROM t) AS n_total
  UNION ALL SELECT 'student_records', 'name', NULL, (SELECT count(DISTINCT name) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'student_records', 'age', 'Numeric',
         (SELECT count(DISTINCT CASE WHEN isnan(age) THEN NULL ELSE age END) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'student_records', 'course', NULL, (SELECT count(DISTINCT course) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'student_records', 'uses_internet', NULL, (SELECT count(DISTINCT uses_internet) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'student_records', 'outcome', NULL, (SELECT count(DISTINCT outcome) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'student_records', 'semester', 'Numeric', (SELECT count(DISTINCT semester) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'student_records', 'enrolled_on', 'Date', (SELECT count(DISTINCT enrolled_on) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'student_records', 'updated_at', 'Date', (SELECT count(DISTINCT updated_at) FROM student_records), (SELECT n FROM t)
  UNION ALL SELECT 'study_habits', 'student_id', 'Numeric', (SELECT count(DISTINCT student_id) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'name', NULL, (SELECT count(DISTINCT name) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'age', 'Numeric', (SELECT count(DISTINCT age) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'in_project', NULL, (SELECT count(DISTINCT in_project) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'study_hours_week', NULL, (SELECT count(DISTINCT study_hours_week) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'attends_events', NULL, (SELECT count(DISTINCT attends_events) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'performance', NULL, (SELECT count(DISTINCT performance) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'last_exam', NULL, (SELECT count(DISTINCT last_exam) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'registered_on', NULL, (SELECT count(DISTINCT registered_on) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'comment', NULL, (SELECT count(DISTINCT comment) FROM study_habits), (SELECT n FROM h)
  UNION ALL SELECT 'study_habits', 'recorded_at', 'Date', (SELECT count(DISTINCT recorded_at) FROM study_habits), (SELECT n FROM h))
SELECT table_name, column_name,
       coalesce(stored, CASE WHEN n_unique <= 10 AND n_total > 0 AND n_unique / n_total < 0.1
                             THEN 'Nominal' ELSE 'String' END) AS sem_type,
       CAST(n_unique AS BIGINT) AS n_unique, CAST(n_total AS BIGINT) AS n_total
FROM u
"""

COLUMN_STATS_TEXT_SQL = """
WITH v AS (
  SELECT 'student_records' AS table_name, 'name' AS column_name, name AS value FROM student_records
  UNION ALL SELECT 'student_records', 'course', course FROM student_records
  UNION ALL SELECT 'student_records', 'uses_internet', uses_internet FROM student_records
  UNION ALL SELECT 'student_records', 'outcome', outcome FROM student_records
  UNION ALL SELECT 'study_habits', 'name', name FROM study_habits
  UNION ALL SELECT 'study_habits', 'in_project', in_project FROM study_habits
  UNION ALL SELECT 'study_habits', 'study_hours_week', study_hours_week FROM study_habits
  UNION ALL SELECT 'study_habits', 'attends_events', attends_events FROM study_habits
  UNION ALL SELECT 'study_habits', 'performance', performance FROM study_habits
  UNION ALL SELECT 'study_habits', 'last_exam', last_exam FROM study_habits
  UNION ALL SELECT 'study_habits', 'registered_on', registered_on FROM study_habits
  UNION ALL SELECT 'study_habits', 'comment', comment FROM study_habits),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v GROUP BY 1, 2, 3),
m AS (SELECT table_name, column_name, value,
             row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) AS r
      FROM c WHERE value IS NOT NULL)
SELECT c.table_name, c.column_name,
       CAST(coalesce(sum(CASE WHEN c.value IS NOT NULL THEN n END), 0) AS BIGINT) AS n_values,
       CAST(coalesce(sum(CASE WHEN c.value IS NULL THEN n END), 0) AS BIGINT) AS n_nulls,
       CAST(count(c.value) AS BIGINT) AS n_unique,
       (SELECT m.value FROM m WHERE m.table_name = c.table_name AND m.column_name = c.column_name
        AND m.r = 1) AS mode
FROM c GROUP BY 1, 2
"""
