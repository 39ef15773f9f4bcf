"""Merges on small built tables with null keys, repeated keys and clashes,
checked against a brute-force pairing in plain Python."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest

from semtab.operators import keys as K
from semtab.operators import merge as M
from semtab.operators.as_of import merge_as_of
from semtab.plans import students

LEFT = [(1, "a", 1.0), (None, "b", 2.0), (2, "c", float("nan")), (2, "c", float("nan")), (7, None, 3.0)]
RIGHT = [(None, "x", 10), (2, "y", 20), (2, "z", 30), (9, "w", 40), (None, "v", 50)]


def _frames(spark):
    left = spark.createDataFrame(LEFT, "k bigint, name string, v double")
    right = spark.createDataFrame(RIGHT, "k bigint, name string, w bigint")
    return left, right


def _brute(how: str):
    out = []
    matched_r = set()
    for lrow in LEFT:
        hits = [(j, r) for j, r in enumerate(RIGHT) if r[0] == lrow[0]]  # None == None matches
        for j, r in hits:
            matched_r.add(j)
            out.append((lrow[0] if how != "right" else r[0], lrow[1], lrow[2], r[1], r[2]))
        if not hits and how in ("left", "outer"):
            out.append((lrow[0], lrow[1], lrow[2], None, None))
    if how in ("right", "outer"):
        for j, r in enumerate(RIGHT):
            if j not in matched_r:
                out.append((r[0], None, None, r[1], r[2]))
    return out


def _norm(rows):
    def key(v):
        return ("nan",) if isinstance(v, float) and v != v else (repr(v),)
    return sorted(tuple(key(x) for x in r) for r in rows)


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_null_safe_merge_matches_brute_force(spark, how):
    left, right = _frames(spark)
    got = M.merge(left, right, "k", how)
    assert got.columns == ["k", "name_base1", "v", "name_base2", "w"]
    assert _norm(got.collect()) == _norm(_brute(how))


def test_cross_merge_is_every_pair_with_suffixes(spark):
    left, right = _frames(spark)
    got = M.merge(left, right, None, "cross")
    assert got.columns == ["k_base1", "name_base1", "v", "k_base2", "name_base2", "w"]
    assert got.count() == len(LEFT) * len(RIGHT)
    assert _norm(got.collect()) == _norm([a + b for a, b in itertools.product(LEFT, RIGHT)])


def test_mapping_renames_secondary_key(spark):
    left, right = _frames(spark)
    right = right.withColumnRenamed("k", "sid")
    got = M.merge(left, right, "k", "inner", mapping={"sid": "k"})
    assert got.columns[0] == "k" and "sid" not in got.columns
    assert got.count() == len(_brute("inner"))


def test_merge_refuses_bad_requests(spark):
    left, right = _frames(spark)
    with pytest.raises(M.MergeError):
        M.merge(left, right.withColumn("k", right.k.cast("string")), "k")  # number against text
    with pytest.raises(M.MergeError):
        M.merge(left, right.withColumnRenamed("k", "sid").withColumn("k", right.w), "k",
                mapping={"sid": "k"})  # rename clash
    with pytest.raises(M.MergeError):
        M.merge(left.withColumn("name_base1", left.name), right, "k")  # suffix clash
    with pytest.raises(M.MergeError):
        M.merge(left, right, "k", "sideways")


def test_sizes_match_brute_force(spark):
    left, right = _frames(spark)
    r = M.merge_size(left, right, "k").first()
    assert (r.inner_rows, r.left_rows, r.right_rows, r.outer_rows) == tuple(
        len(_brute(h)) for h in ("inner", "left", "right", "outer"))
    s = K.keyed_join_size(left, right, "k", "k").first()
    assert s.estimated_rows == len(_brute("inner"))
    assert s.null_pairs == 2


def test_nan_keys_match_null_keys(spark):
    left = spark.createDataFrame([(float("nan"), 1), (None, 2), (1.5, 3)], "k double, a int")
    right = spark.createDataFrame([(None, 10), (1.5, 20)], "k double, b int")
    got = sorted((r.a, r.b) for r in M.merge(left, right, "k").collect())
    assert got == [(1, 10), (2, 10), (3, 20)]


def test_name_overlap_normalises_case_blanks_and_accents(spark):
    # made-up names; the accent is written composed on one side and decomposed on the other
    left = spark.createDataFrame([("José  Silva",), ("ana",), (None,), ("  ",)], "name string")
    right = spark.createDataFrame([(" josé silva ",), ("Ana",), ("ana",)], "name string")
    c = K.value_overlap(left, right, "name", "name")
    assert (c["left_names"], c["right_names"], c["shared_exact"]) == (3, 3, 1)
    assert (c["left_norm"], c["right_norm"], c["shared_norm"]) == (2, 2, 2)


def test_key_candidates_compare_numbers_by_value(spark):
    left = spark.createDataFrame([(19, "a"), (20, "b")], "id bigint, t string")
    right = spark.createDataFrame([(19.0, "a"), (21.0, "a")], "id double, t string")
    types = {"id": "Numeric", "t": "String"}
    rows = {(r.left_column, r.right_column): r for r in K.key_candidates(left, right, types, types).collect()}
    assert set(rows) == {("id", "id"), ("t", "t")}
    assert rows[("id", "id")].shared == 1 and rows[("id", "id")].left_share == 0.5
    assert rows[("t", "t")].shared == 1 and rows[("t", "t")].right_distinct == 1


def test_outer_merge_splits_hot_keys_without_changing_rows(spark):
    # key 2 and the null key are hot on both sides, key 5 only on the left, key 6 only on the right
    left_rows = [(2, f"l{i}") for i in range(40)] + [(None, f"n{i}") for i in range(12)] + \
                [(5, f"f{i}") for i in range(9)] + [(1, "one"), (3, "three")]
    right_rows = [(2, f"r{i}") for i in range(7)] + [(None, "rn")] + [(6, f"s{i}") for i in range(9)] + [(3, "t")]
    left = spark.createDataFrame(left_rows, "k bigint, a string")
    right = spark.createDataFrame(right_rows, "k bigint, b string")
    got = M.merge(left, right, "k", "outer", hot_rows=3)
    want = []
    for lk, la in left_rows:
        hits = [rb for rk, rb in right_rows if rk == lk]
        want += [(lk, la, rb) for rb in hits] or [(lk, la, None)]
    want += [(rk, None, rb) for rk, rb in right_rows if rk not in {k for k, _ in left_rows}]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    plain = M.merge(left, right, "k", "outer", hot_rows=10**9)
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


@pytest.mark.parametrize("how", ["left", "right"])
def test_one_sided_merge_splits_common_and_null_keys(spark, how):
    """One key and null hold most rows of both sides; the same rows come out as without splitting."""
    left = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 9 + [None] * 7 + [2, 3, 4])], "k int, a int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 8 + [5] * 6 + [None] * 6 + [3, 6])], "k int, b int")
    only_left, only_right = left.where("k is not null"), right.where("k is not null")
    for one, two in ((left, right), (only_left, right), (left, only_right)):
        got = [tuple(r) for r in M.merge(one, two, "k", how, hot_rows=3).collect()]
        a, b = one.collect(), two.collect()
        pairs = [(x.k, x.a, y.b) for x in a for y in b if x.k == y.k]
        alone = [(x.k, x.a, None) for x in a if x.k not in {y.k for y in b}] if how == "left" else \
            [(y.k, None, y.b) for y in b if y.k not in {x.k for x in a}]
        assert Counter(got) == Counter(pairs + alone)


def test_merge_preview_rows(spark, tiny):
    """Partners among the first 100 rows of both tables, in table order, every cell as text."""
    left, right = (spark.read.parquet(os.path.join(tiny, f"{t}.parquet")).limit(100).collect() for t in ("student_records", "study_habits"))
    pairs = [(a, b) for a in left for b in right if a["student_id"] == b["student_id"]][:10]
    got = students.merge_preview(spark, tiny).orderBy("row_no").collect()
    assert pairs and [r["row_no"] for r in got] == list(range(1, len(pairs) + 1))
    for r, (a, b) in zip(got, pairs, strict=True):
        assert (r["student_id"], r["name_base1"], r["course"], r["name_base2"], r["comment"]) == (
            str(a["student_id"]), a["name"] or "", a["course"] or "", b["name"] or "", b["comment"] or "")


@pytest.fixture
def even_ranges(spark):
    """Keep small partitions apart, so that small tables are cut into as many ranges as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_merge_as_of_takes_the_version_in_force(spark, even_ranges):
    """Frequent keys, copies, equal times, rows before every version, and keys that span many ranges."""
    left = [(k, t, f"row {i}") for i, (k, t) in enumerate(itertools.product([1, 1, 1, 2, 3, None], [*range(0, 400, 3), None]))]
    right = [(k, t, note) for k, t, note in itertools.product([1, 2, 9, None], [*range(50, 300, 40), None], ["b", "a", None, "a"])
             if note is not None or t == 90]  # only one moment has a version without a note
    got = merge_as_of(spark.createDataFrame(left, "k bigint, t int, note string").repartition(5),
                      spark.createDataFrame(right, "k bigint, since int, note string"), "k", "t", "since")
    assert got.columns == ["k", "t", "note_base1", "since", "note_base2"]
    want = []
    for k, t, note in left:
        known = [s for rk, s, _ in right if k is not None and rk == k and t is not None and s is not None and s <= t]
        since = max(known, default=None)
        want.append((k, t, note, since, None if since in (None, 90) else "a"))
    assert Counter(map(tuple, got.collect())) == Counter(want)
    none = merge_as_of(spark.createDataFrame(left, "k bigint, t int, note string").limit(0),
                       spark.createDataFrame(right, "k bigint, since int, note string"), "k", "t", "since")
    assert none.count() == 0
