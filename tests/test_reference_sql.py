"""Jobs over the student tables against reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from semtab.plans import students as S

from .helpers import assert_same_rows, duck_rows

TABLES = ["student_records", "study_habits", "region", "nation"]

CASES = [
    (S.merge_inner, S.MERGE_INNER_SQL),
    (S.merge_left, S.MERGE_LEFT_SQL),
    (S.merge_right, S.MERGE_RIGHT_SQL),
    (S.merge_outer, S.MERGE_OUTER_SQL),
    (S.habits_merge_as_of, S.HABITS_MERGE_AS_OF_SQL),
    (S.merge_multi_key, S.MERGE_MULTI_KEY_SQL),
    (S.merge_cross, S.MERGE_CROSS_SQL),
    (S.merge_size, S.MERGE_SIZE_SQL),
    (S.approx_merge_size, S.APPROX_MERGE_SIZE_SQL),
    (S.merged_outcome_crosstab, S.MERGED_OUTCOME_CROSSTAB_SQL),
    (S.class_counts, S.CLASS_COUNTS_SQL),
    (S.top_values, S.TOP_VALUES_SQL),
    (S.distribution, S.DISTRIBUTION_SQL),
    (S.page_count, S.PAGE_COUNT_SQL),
    (S.histogram_left, S.HISTOGRAM_LEFT_SQL),
    (S.infer_types, S.INFER_TYPES_SQL),
    (S.column_stats_text, S.COLUMN_STATS_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tiny, job, sql):
    got = job(spark, tiny).collect()
    want = duck_rows(tiny, sql, TABLES)
    assert_same_rows(got, want)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    """The copy with nulls, repeated rows and repeated keys."""
    got = job(spark, odd).collect()
    want = duck_rows(odd, sql, TABLES)
    assert_same_rows(got, want)


def test_merge_columns_follow_table_order(spark, tiny):
    df = S.merge_inner(spark, tiny)
    assert df.columns[:3] == ["student_id", "name_base1", "age_base1"]
    assert df.columns[9:11] == ["name_base2", "age_base2"]
    assert dict(df.dtypes)["age_base2"] == "bigint"


def test_type_choice_latest_matches_sql(spark, odd):
    from semtab.plans import uploads as U

    got = U.type_choice_latest(spark, odd).collect()
    assert_same_rows(got, duck_rows(odd, U.TYPE_CHOICE_LATEST_SQL, ["type_choices"]))
