"""Catalog tree and data package against plain Python over the catalog table."""

import json
import os

import pyarrow.parquet as pq
import pytest

from gridlens.plans import catalog_jobs, export_jobs


@pytest.fixture(scope="module")
def catalog(sf001):
    return pq.read_table(os.path.join(sf001, "indicator_catalog.parquet")).to_pylist()


def nulls_first(v):
    return (v is not None, v.encode() if isinstance(v, str) else v)


def test_catalog_tree(spark, sf001, catalog):
    published = [r for r in catalog if r["published"]]
    want = {}
    for r in published:
        want.setdefault(r["cat1"], {}).setdefault(r["cat2"], []).append((r["var_label"], r["var_code"]))
    got = {row["cat1"]: row["subcategories"] for row in catalog_jobs.catalog_tree(spark, sf001).collect()}
    assert set(got) == set(want)
    for cat1, subs in got.items():
        assert [s["cat2"] for s in subs] == sorted(want[cat1], key=nulls_first)
        for s in subs:
            inds = [(i["label"], i["code"]) for i in s["indicators"]]
            assert inds == sorted(want[cat1][s["cat2"]], key=lambda t: (nulls_first(t[0]), nulls_first(t[1])))


def test_export_package(spark, sf001, catalog, tmp_path):
    folder = str(tmp_path / "package")
    got = {r["code"]: r.asDict() for r in export_jobs.export_package(spark, sf001, path=folder).collect()}
    by_code = {r["var_code"]: r for r in catalog}
    exported = ["iso3", "whea_h", "aez16_clas"]
    assert set(got) == {c for c in exported if c in by_code}
    for code, row in got.items():
        k = by_code[code]
        period = str(k["year"]) if k["year_end"] is None else f"{k['year']} - {k['year_end']}"
        assert row["label"] == k["var_label"] and row["description"] == k["var_desc"]
        assert row["rollup"] == k["agg_fun"] and row["period"] == period
        assert row["source"] == (k["sources"] if k["sources"] is not None else k["source_mini"])
        assert row["downloaded_on"] == "12/31/2026" and row["contact"] == k["owner"]
    manifest_dir = os.path.join(folder, "manifest")
    lines = [line for name in os.listdir(manifest_dir) if name.startswith("part-") and not name.endswith(".crc")
             for line in open(os.path.join(manifest_dir, name), encoding="utf-8").read().splitlines()]
    assert len(lines) == 1
    manifest = json.loads(lines[0])
    assert manifest["format"] == "csv" and manifest["mediatype"] == "text/csv"
    kinds = {c: ("string" if c in by_code and by_code[c]["type"].lower() == "class" else "numeric") for c in exported}
    assert [(f["name"], f["type"]) for f in manifest["fields"]] == [(c, kinds[c]) for c in exported]


def test_search_ignores_the_case_of_accented_letters(spark):
    from gridlens.operators.search import matches_any

    rows = spark.createDataFrame([("ÉLEVAGE",), ("élevage",), ("elevage",), (None,)], "label string")
    assert sorted(r[0] for r in rows.where(matches_any(["Élev"], ["label"])).collect()) == ["ÉLEVAGE", "élevage"]
