"""A small ARFF and a small CSV file about garden plots, loaded, typed and merged.

All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from semtab.operators import merge as M
from semtab.schema import sem_types
from semtab.sources import files as FS

SOILS = ["clay", "loam", "peat", "sand"]
PLOTS = 12


@pytest.fixture(scope="module")
def pair(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("plots")
    rows = [f"'plot {i}',{i * 2.5},{SOILS[i % 4]},'0{1 + i % 9}.04.2021'" for i in range(PLOTS)]
    (folder / "plots.arff").write_text("\n".join([
        "% made-up garden", "@relation plots", "@attribute plot string", "@attribute area numeric",
        "@attribute soil {clay,loam,peat,sand}", "@attribute sown date 'dd.MM.yyyy'", "@data", *rows]))
    rows = [f"plot {i};{i};{'high' if i % 3 else 'low'}" for i in range(PLOTS)]
    (folder / "harvest.csv").write_text("\n".join(["plot;area;yield", *rows]))
    return FS.load(spark, str(folder / "plots.arff")), FS.load(spark, str(folder / "harvest.csv"))


def test_types_and_domain(pair):
    plots, harvest = pair
    assert [sem_types(plots)[c] for c in plots.columns] == ["String", "Numeric", "Nominal", "Date"]
    assert plots.schema["soil"].metadata["domain"] == SOILS
    assert [sem_types(harvest)[c] for c in harvest.columns] == ["String", "Numeric", "String"]
    assert plots.where("sown is null").count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_on_name(pair, how):
    merged = M.merge(*pair, "plot", how)
    assert merged.count() == PLOTS
    assert Counter(merged.columns) == Counter(["plot", "area_base1", "soil", "sown", "area_base2", "yield"])


def test_cross_merge(pair):
    assert M.merge(*pair, None, "cross").count() == PLOTS**2


def test_mapping_rules(pair):
    types = [sem_types(df) for df in pair]
    assert M.check_mapping(*types, {"plot": "area"}) and not M.check_mapping(*types, {"plot": "soil"})
    assert M.common_columns(*pair, {"yield": "soil", "yield ": "sown", "plot": "none"}) == ["area", "plot", "soil"]
