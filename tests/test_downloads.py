"""GeoTIFF tiles, country packages and the indicator browser against plain Python."""

import csv
import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridlens.plans import catalog_jobs, distribution_jobs, export_jobs
from gridlens.sinks import geotiff


@pytest.fixture(scope="module")
def cells(sf001):
    return pq.read_table(os.path.join(sf001, "grid_cells.parquet")).to_pandas()


@pytest.fixture(scope="module")
def catalog(sf001):
    return {r["var_code"]: r for r in pq.read_table(os.path.join(sf001, "indicator_catalog.parquet")).to_pylist()}


def listed(text):
    return [s.strip() for s in text.split("|") if s.strip()]


def test_an_image_holds_its_place_values_and_classes():
    pixels = np.arange(12, dtype=np.uint8).reshape(3, 4)
    image = geotiff.encode(pixels, 10.5, -3.25, 0.25, 255.0, [("dry", "#FF0080"), ("wét", None)])
    west, north, back = geotiff.decode(image)
    tags = geotiff.read_tags(image)
    assert (west, north) == (10.5, -3.25) and (back == pixels).all() and image[:4] == b"II*\0"
    assert json.loads(tags[geotiff.DESCRIPTION]) == ["dry", "wét"] and tags[geotiff.NODATA] == b"255"
    assert [tags[geotiff.COLOR_MAP][k * 256] for k in range(3)] == [65535, 0, 128 * 257]
    assert tags[geotiff.GEO_KEYS][-4:] == (2048, 0, 1, 4326) and tags[geotiff.PIXEL_SCALE][:2] == (0.25, 0.25)


def test_geotiff_tiles(spark, sf001, cells, catalog, tmp_path):
    labels = listed(catalog["aez16_clas"]["class_labels"])
    want = {}
    for c in cells[cells["iso3"].isin(["QDB", "QBZ", "QHX"])].sort_values("cell_id", ascending=False).itertuples():
        row, col = math.floor((90 - c.y) * 12), math.floor((c.x + 180) * 12)
        values = {"cass_y": -9999.0 if math.isnan(c.cass_y) else float(np.float32(c.cass_y)),
                  "aez16_clas": labels.index(c.aez16_clas) if c.aez16_clas in labels else 255}
        for layer, value in values.items():
            tile = want.setdefault((layer, row // 256, col // 256), np.full((256, 256), 255.0 if layer == "aez16_clas" else -9999.0))
            tile[row % 256, col % 256] = value
    path = str(tmp_path / "tiles")
    got = {(r["layer"], r["tile_row"], r["tile_col"]): r for r in export_jobs.export_raster_geotiff_tiles(spark, sf001, path=path).collect()}
    assert set(got) == set(want)
    for (layer, row, col), tile in want.items():
        found = got[layer, row, col]
        assert found["pixels"] == tile.ravel().tolist()
        assert (found["west"], found["north"]) == (pytest.approx(-180 + col * 256 / 12), pytest.approx(90 - row * 256 / 12))
    assert sorted(os.listdir(path)) == ["aez16_clas", "cass_y"]


def test_country_packages(spark, sf001, catalog, tmp_path):
    path = str(tmp_path / "packages")
    got = sorted(map(tuple, export_jobs.export_country_packages(spark, sf001, path=path).collect()), key=str)
    whole = spark.read.parquet(f"{sf001}/grid_cells.parquet")
    assert len(got) == whole.select("iso3", "adm2_code", "adm2_name").distinct().count()
    again = sorted(map(tuple, export_jobs.export_country_packages(spark, sf001, path=path).collect()), key=str)
    assert again == got

    def content(file):
        folder = f"{path}/iso3=QDB/file={file}"
        (name,) = [f for f in os.listdir(folder) if f.endswith(".txt")]
        return open(os.path.join(folder, name), encoding="utf-8", newline="")

    # A reader that knows nothing of Spark sees the same districts.
    with content("data.csv") as lines:
        rows = list(csv.DictReader(lines))
    expected = {(str(r[1]), r[2]): r[3] for r in again if r[0] == "QDB"}
    assert {(r["adm2_code"], r["adm2_name"]): float(r["whea_p"]) for r in rows} == expected
    with content("meta.csv") as lines:
        assert {r["code"]: r["unit"] for r in csv.DictReader(lines)} == {c: catalog[c]["unit"] or "" for c in rows[0] if c in catalog}
    with content("manifest.json") as lines:
        manifest = json.load(lines)
    assert manifest["path"] == "iso3=QDB/file=data.csv" and manifest["mediatype"] == "text/csv"
    assert [(f["name"], f["type"]) for f in manifest["fields"]] == [
        ("adm2_code", manifest["fields"][0]["type"]), ("adm2_name", "string"), ("whea_p", "numeric"), ("whea_y", "numeric"), ("aez16_clas", "string")]
    with content("readme.txt") as lines:
        assert "QDB" in (text := lines.read()) and "2026-12-31" in text


def test_indicator_browser(spark, sf001, cells, catalog):
    terms = ("Population", "cassava", "farming", "poverty", "cassava")
    tree = catalog_jobs.indicator_browser(spark, sf001, terms).collect()
    found = []
    for top in tree:
        for sub in top["subcategories"]:
            for item in sub["items"]:
                keys = [(i["label"], i["code"]) for i in item["indicators"]]
                assert keys == sorted(keys)
                found += [((top["cat1"], sub["cat2"], item["cat3"]), i["code"], i["legend"]) for i in item["indicators"]]
            names = [i["cat3"] for i in sub["items"]]
            assert names == sorted(names, key=lambda n: (n is not None, n or ""))
    match = lambda r: any(t.lower() in (r[f] or "").lower() for t in terms for f in ("var_code", "var_label", "cat1", "cat2", "cat3"))
    want = {c: (r["cat1"], r["cat2"], r["cat3"]) for c, r in catalog.items() if r["published"] and r["gen_raster"] and match(r)}
    assert {code: place for place, code, _ in found} == want and len(found) == len(want)
    for _, code, legend in found:
        breaks = [float(b) for b in listed(catalog[code]["class_breaks"] or "")]
        stops = [s["stop"] for s in legend]
        if breaks:
            assert stops[: len(breaks)] == breaks and [s["label"] for s in legend][:1] == listed(catalog[code]["class_labels"])[:1]
            top = cells[code].max() if code in cells and catalog[code]["type"] == "continuous" else -math.inf
            assert stops[len(breaks) :] == ([math.ceil(top)] if math.ceil(top) > breaks[-1] else []) if top > -math.inf else len(stops) == len(breaks)
        elif code in cells and cells[code].notna().any():
            assert stops == sorted(stops) and stops[-1] >= cells[code].max()
        else:
            assert stops == []


def test_legend_stops_from_the_catalog_and_from_values(spark, sf001, cells, catalog):
    found = {}
    for r in distribution_jobs.legend_stops(spark, sf001, layers=("elevation", "pn12_tot", "aez8_clas")).orderBy("position").collect():
        found.setdefault(r["code"], []).append((r["stop"], r["label"], r["color"]))
    row = catalog["elevation"]
    breaks, labels, colors = ([*listed(row[c])] for c in ("class_breaks", "class_labels", "class_colors"))
    want = [(float(b), name, color) for b, name, color in zip(breaks, labels, colors)]
    top = math.ceil(cells["elevation"].max())
    assert found["elevation"] == want + ([(top, None, colors[-1])] if top > want[-1][0] else [])
    values = cells["pn12_tot"].dropna()
    width = (values.max() - values.min()) / 8
    base = 10 ** math.floor(math.log10(width))
    step = base * (1 if width / base < 1.4 else 2 if width / base < 2.8 else 5 if width / base < 7 else 10)
    edges = [k * step for k in range(math.floor(values.min() / step), math.ceil(values.max() / step) + 1)][1:]
    edges += [math.ceil(values.max())] if math.ceil(values.max()) > edges[-1] else []
    assert found["pn12_tot"] == [(pytest.approx(e), None, None) for e in edges]
