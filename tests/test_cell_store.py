"""The cell store: versions, updates that can be repeated, and reading single countries."""

import os

import pytest

from gridlens.api import query
from gridlens.sources import Catalog
from gridlens.sources.catalog import Indicator
from gridlens.sources.cell_store import newest_version, read_store, store_cells, update_cells
from tests.test_plans import plan_text

SCHEMA = "cell_id long, iso3 string, maiz_h double, aez string"
ROWS = [(1, "QAA", 1.0, "dry"), (2, "QAA", None, None), (3, "QBB", float("nan"), ""), (4, "QBB", 4.0, "wet"), (5, "QCC", 5.0, "wet")]


@pytest.fixture
def store(spark, tmp_path):
    kinds = {"maiz_h": "continuous", "aez": "class"}
    catalog = Catalog([Indicator(c, kind, 0, None, None, None, None, None, True, False, False) for c, kind in kinds.items()])
    path = str(tmp_path / "store")
    store_cells(spark.createDataFrame(ROWS, SCHEMA), catalog, path)
    return path


def stored(spark, path):
    return {r.cell_id: (r.iso3, r.maiz_h, r.aez) for r in read_store(spark, path).collect()}


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(os.path.join(path, "cells")) for f in names if f.endswith(".parquet")}


def test_update_moves_cells_and_leaves_other_countries_alone(spark, store):
    before, old_files = stored(spark, store), files(store)
    assert before == {1: ("QAA", 1.0, "dry"), 2: ("QAA", None, None), 3: ("QBB", None, ""), 4: ("QBB", 4.0, "wet"), 5: ("QCC", 5.0, "wet")}
    release = spark.createDataFrame([(3, "QNEW", 30.0), (4, "QBB", None), (99, "QBB", 1.0), (None, "QBB", 1.0), (5, "QCC", 5.0)],
                                    "cell_id long, iso3 string, maiz_h double")
    done = update_cells(spark, store, release)
    after = before | {3: ("QNEW", 30.0, ""), 4: ("QBB", None, "wet")}
    assert stored(spark, store) == after
    assert (done.changed, done.countries) == (2, ["QBB", "QNEW"])
    assert sorted(map(tuple, done.unmatched.collect()), key=str) == [(99, "QBB", 1.0), (None, "QBB", 1.0)]
    new_files = files(store) - old_files
    assert old_files <= files(store) and {f.split("iso3=")[1][:4].strip("/") for f in new_files} == {"QBB", "QNEW"}

    again = update_cells(spark, store, release)
    assert again.changed == 0 and newest_version(spark, store).number == 2 and stored(spark, store) == after


def test_a_stopped_update_changes_nothing_and_can_be_repeated(spark, store, monkeypatch):
    before = stored(spark, store)
    release = spark.createDataFrame([(1, "QBB"), (2, "QBB")], "cell_id long, iso3 string")
    with monkeypatch.context() as patch:
        # The cells of the new version are written, but it is never published.
        patch.setattr("gridlens.sources.cell_store._publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_cells(spark, store, release)
    assert stored(spark, store) == before
    update_cells(spark, store, release)
    assert {r[0] for r in stored(spark, store).values()} == {"QBB", "QCC"}
    assert set(newest_version(spark, store).folders) == {"QBB", "QCC"}


def test_unclear_releases_raise(spark, store):
    twice = spark.createDataFrame([(1, 1.0), (1, 2.0)], "cell_id long, maiz_h double")
    with pytest.raises(ValueError, match="more than one row"):
        update_cells(spark, store, twice)
    with pytest.raises(ValueError, match="does not have"):
        update_cells(spark, store, twice.withColumnRenamed("maiz_h", "other"))


def test_requests_read_only_the_countries_they_name(spark, sf0001, tmp_path):
    from gridlens.plans.catalog_jobs import load_cell_table

    path = str(tmp_path / "cells")
    load_cell_table(spark, sf0001, path)
    found = query(spark, sf0001, ["maiz_h"], iso3=["QDB"], by=["adm1_name"], store=path)
    assert "PartitionFilters: [" in plan_text(found) and "iso3" in plan_text(found).split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(found.collect()) == sorted(query(spark, sf0001, ["maiz_h"], iso3=["QDB"], by=["adm1_name"]).collect())
