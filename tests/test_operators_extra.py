"""Loading real CSV files, saving by extension, conversion checks, table
description and mapping checks. File contents are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from semtab.operators import merge as M
from semtab.operators import rows as R
from semtab.operators import typing as TY
from semtab.schema import sem_types
from semtab.sources import files as FS


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_load_csv_detects_dialect_and_types(spark):
    path = _write("﻿name;age;score;ok;note\r\nana;20;7.5;true;\"two\nlines\"\nbob;NA;1e3;false;x\n"
                  "carl;31;inf;TRUE;\n", "a.csv")
    df = FS.load_csv(spark, path)
    assert df.columns == ["name", "age", "score", "ok", "note"]
    assert dict(df.dtypes) == {"name": "string", "age": "bigint", "score": "double", "ok": "boolean",
                               "note": "string"}
    rows = sorted(df.collect(), key=lambda r: r.name)
    assert [r.age for r in rows] == [20, None, 31] and rows[0].note == "two\nlines"
    assert rows[2].score == float("inf")
    assert sem_types(df)["age"] == "Numeric" and sem_types(df)["name"] == "String"


def test_load_csv_without_header(spark):
    path = _write("1,2.5,x\n2,3.5,y\n3,,z\n", "b.csv")
    df = FS.load_csv(spark, path)
    assert df.columns == ["Coluna_0", "Coluna_1", "Coluna_2"]
    assert sorted(r.Coluna_0 for r in df.collect()) == [1, 2, 3]


def test_save_by_extension(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, t string")
    folder = tempfile.mkdtemp(prefix="run-")
    assert FS.save(df, os.path.join(folder, "out.csv")) == "csv"
    assert FS.save(df, os.path.join(folder, "out.data"), relation="r") == "arff"
    back = FS.read_arff(spark, os.path.join(folder, "out.data"), df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(1, "a"), (2, None)], key=repr)


def test_validate_conversion(spark):
    df = spark.createDataFrame([("7,5", "2020-01-01", 3), ("x", "2020-13-01", 4), (None, None, 5)],
                               "h string, d string, n bigint")
    got = {(r.column_name, r.requested_type): (r.valid, r.n_invalid) for r in TY.validate_conversion(
        df, {"h": "Numeric", "d": "Date", "n": "Date", "zz": "Numeric", "h2": "String"}).collect()}
    assert got[("h", "Numeric")] == (False, 1)
    assert got[("d", "Date")] == (False, 1)
    assert got[("n", "Date")] == (False, 3)  # a refused change counts all values
    assert got[("zz", "Numeric")] == (False, None)


def test_describe_and_mapping_checks(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, t string")
    d = R.describe_table(df, "f.csv", "csv", "f").first()
    assert (d.loaded, d.n_rows, d.n_columns) == (True, 1, 2)
    assert not R.describe_table(df.limit(0)).first().loaded
    left_t = {"idade": "Numeric", "nome": "String", "curso": "Nominal"}
    right_t = {"idade": "Numeric", "nome": "String", "escola": "Nominal"}
    assert M.check_mapping(left_t, right_t, {"escola": "nome"}) == []
    assert M.check_mapping(left_t, right_t, {"idade": "nome"})
    assert M.check_mapping(left_t, right_t, {"nope": "nome"})
    right = spark.createDataFrame([(1, "x")], "id bigint, u string")
    assert M.common_columns(df, right, {"u": "t"}) == ["id", "t"]


def test_fingerprint_ignores_order_and_sees_changes(spark):
    from semtab.plans.uploads import fingerprint

    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k bigint, v string")
    b = spark.createDataFrame([(2, None), (1, "x"), (2, None)], "k bigint, v string").repartition(3)
    c = spark.createDataFrame([(1, "x"), (2, None), (2, "y")], "k bigint, v string")
    assert fingerprint(a) == fingerprint(b) != fingerprint(c)


def test_semantic_types_equal_the_full_inference(spark):
    """Ten and eleven different values, too few rows for them, nulls only, all different, stored numbers and dates."""
    rows = spark.range(200).selectExpr(
        "cast(id % 10 as string) as ten", "cast(id % 11 as string) as eleven", "cast(null as string) as none", "cast(id as string) as every",
        "id as number", "timestamp'2024-01-01' as day", "if(id % 3 = 0, null, 'x') as `one value`")
    for table in (rows, rows.limit(60), rows.limit(0)):
        assert TY.semantic_types(table) == {r.column_name: r.sem_type for r in TY.infer_types(table).collect()}
    assert TY.semantic_types(rows)["ten"] == "Nominal" and TY.semantic_types(rows)["eleven"] == "String"
