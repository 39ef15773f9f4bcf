"""Jobs over all uploads at once against plain Python over the loaded cells."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

import pytest

from semtab.plans import upload_sets, uploads

from .test_upload_jobs import INTEGER, _is_num


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def loaded(spark, folder):
    """Per file, its records (number: cells by name) and its columns' own types."""
    records, types = defaultdict(lambda: defaultdict(dict)), defaultdict(dict)
    for rows in (uploads.csv_ingest(spark, folder).collect(), uploads.arff_ingest(spark, folder).collect()):
        for file, number, name, value, kind in rows:
            records[file][number][name] = value
            types[file][name] = kind
    return records, types


def test_merge_partners(spark, folder, loaded):
    students = {}
    for file, records in loaded[0].items():
        ids = [(cells.get("student_id") or "").strip() for cells in records.values()]
        students[file] = Counter(int(i) for i in ids if INTEGER.match(i) and -2**63 <= int(i) < 2**63)
    want = {}
    for a, mine in students.items():
        for b, theirs in students.items():
            both = mine.keys() & theirs.keys()
            if a < b and both:
                want[a, b] = (len(both), sum(mine[s] * theirs[s] for s in both), len(both) / len(mine), len(both) / len(theirs))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in upload_sets.upload_merge_partners(spark, folder).collect()}
    assert got == want and (want or not folder.endswith("odd"))


def _combined_type(values: list, n_records: int) -> str:
    filled = [v for v in values if v is not None]
    if all(_is_num(v) for v in filled) or all(v in ("True", "False", "true", "false", "TRUE", "FALSE") for v in filled):
        return "Numeric"
    return "Nominal" if len(set(filled)) <= 10 and len(set(filled)) / n_records < 0.1 else "String"


def test_files_with_the_same_columns_are_combined(spark, folder, loaded):
    records, types = loaded
    layouts = defaultdict(list)
    for file in sorted(records):
        layouts[frozenset(types[file])].append(file)
    want = {}
    for names, members in layouts.items():
        n_records = sum(len(records[f]) for f in members)
        for name in names:
            values = {f: [cells[name] for cells in records[f].values()] for f in members}
            kind = _combined_type(sum(values.values(), []), n_records)
            filled = {f: sum(v is not None for v in vs) for f, vs in values.items()}
            want[members[0], name] = (kind, len(members), n_records, sum(filled.values()),
                                      sum(n > 0 and types[f][name] != kind for f, n in filled.items()))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in upload_sets.uploads_combine(spark, folder).collect()}
    assert got == want and any(len(m) > 1 for m in layouts.values())

    newest = max(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "uploads_combine-*")), key=os.path.getmtime)
    stored = Counter((r.layout_id, r.file_id, r.record_no, tuple(sorted(r.cells.items()))) for r in spark.read.parquet(newest + "/tables").collect())
    assert stored == Counter((m[0], f, n, tuple(sorted(cells.items()))) for m in layouts.values() for f in m for n, cells in records[f].items())


def test_columns_are_typed_from_counted_cells(spark, tiny, monkeypatch):
    """Files and layouts are typed from their different cells, not from every cell again."""
    seen = []

    def column_types(cells, records):
        seen.append(cells)
        return typed(cells, records)

    typed = upload_sets.column_types
    monkeypatch.setattr(upload_sets, "column_types", column_types)
    upload_sets.uploads_combine(spark, tiny)
    _, of_files = seen
    assert of_files.count() == of_files.distinct().count()
