"""Rasters, ASCII grids and approximate quantiles against brute-force versions in pandas."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridlens.plans import distribution_jobs, export_jobs

NODATA = -9999.0


@pytest.fixture(scope="module")
def cells(sf001):
    return pq.read_table(os.path.join(sf001, "grid_cells.parquet")).to_pandas()


@pytest.fixture(scope="module")
def labels(sf001):
    cat = pq.read_table(os.path.join(sf001, "indicator_catalog.parquet")).to_pandas().set_index("var_code")
    text = cat.loc["aez8_clas", "class_labels"]
    return [s.strip() for s in text.split("|") if s.strip()]


def lattice(df):
    return np.floor((90 - df["y"]) * 12).astype(int), np.floor((df["x"] + 180) * 12).astype(int)


def country(cells, code="QDB"):
    df = cells[cells["iso3"] == code].copy()
    df["row"], df["col"] = lattice(df)
    return df


def dense(df, values, fill):
    r0, r1, c0, c1 = df["row"].min(), df["row"].max(), df["col"].min(), df["col"].max()
    grid = np.full((r1 - r0 + 1, c1 - c0 + 1), fill, dtype=float)
    for r, c, v in zip(df["row"], df["col"], values):
        grid[r - r0, c - c0] = v
    return grid, r0, c0


def test_raster_tiles(spark, sf001, cells, labels, tmp_path):
    df = country(cells)
    got = {(r["band"], r["row"]): (r["col_min"], r["pixels"])
           for r in export_jobs.raster_tiles(spark, sf001, path=str(tmp_path / "tiles")).collect()}
    sorg = [NODATA if v is None or math.isnan(v) else float(np.float32(v)) for v in df["sorg_p"]]
    klass = [labels.index(v) if isinstance(v, str) and v in labels else 255 for v in df["aez8_clas"]]
    for band, values, fill in (("sorg_p", sorg, NODATA), ("aez8_clas", klass, 255)):
        grid, r0, c0 = dense(df, values, fill)
        for i, line in enumerate(grid):
            col_min, pixels = got[(band, r0 + i)]
            assert col_min == c0
            assert pixels == pytest.approx(list(line), rel=1e-6)
    assert len(got) == 2 * grid.shape[0]


def test_ascii_grid(spark, sf001, cells, tmp_path):
    df = country(cells)
    rows = sorted(export_jobs.export_ascii_grid(spark, sf001, path=str(tmp_path / "asc")).collect(),
                  key=lambda r: r["line_no"])
    text = [r["text"] for r in rows]
    grid, r0, c0 = dense(df, [NODATA if v is None or math.isnan(v) else v for v in df["sorg_p"]], NODATA)
    header = dict(line.split() for line in text[:6])
    assert int(header["ncols"]) == grid.shape[1] and int(header["nrows"]) == grid.shape[0]
    assert float(header["xllcorner"]) == pytest.approx(-180 + c0 / 12, abs=1e-9)
    assert float(header["yllcorner"]) == pytest.approx(90 - (r0 + grid.shape[0]) / 12, abs=1e-9)
    assert float(header["NODATA_value"]) == NODATA
    assert len(text) == 6 + grid.shape[0]
    for line, want in zip(text[6:], grid):
        assert [float(v) for v in line.split(" ")] == pytest.approx(list(want), rel=1e-9)


def test_approx_quantiles_within_rank_error(spark, sf001, cells):
    got = distribution_jobs.approx_quantiles(spark, sf001).collect()
    for r in got:
        values = cells[r["code"]].dropna().to_numpy()
        assert r["n_values"] == len(values)
        if not len(values):
            assert r["value"] is None
            continue
        assert r["value"] in set(values)
        # With tied values the value covers a range of ranks; one of them must be
        # within 1% of p.
        below, at_or_below = (values < r["value"]).mean(), (values <= r["value"]).mean()
        slack = 0.01 + 1 / len(values)
        assert below - slack <= r["p"] <= at_or_below + slack, (r, below, at_or_below)


def part_lines(folder, suffix):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-") and not name.endswith(".crc") and name.endswith(suffix):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    return lines


def test_csv_files_have_header_and_empty_missing_fields(spark, sf001, tmp_path):
    import csv

    folder = str(tmp_path / "csv")
    back = export_jobs.export_csv(spark, sf001, path=folder).collect()
    files = [n for n in os.listdir(folder) if n.startswith("part-") and n.endswith(".csv")]
    rows = []
    for name in files:
        with open(os.path.join(folder, name), newline="", encoding="utf-8") as fh:
            reader = list(csv.reader(fh))
            assert reader[0] == ["iso3", "adm0_name", "aez16_clas", "whea_h", "whea_y"]
            rows += reader[1:]
    assert len(rows) == len(back)
    # A missing zone or yield is an empty field, never a word such as null.
    assert all("null" not in (f.lower() for f in r) for r in rows)
    assert any(r[2] == "" for r in rows) == any(b["aez16_clas"] is None for b in back)


def test_json_lines_leave_out_missing_fields(spark, sf001, tmp_path):
    import json

    folder = str(tmp_path / "json")
    back = export_jobs.export_json(spark, sf001, path=folder).collect()
    objects = [json.loads(line) for line in part_lines(folder, ".json")]
    assert len(objects) == len(back)
    assert all(None not in obj.values() for obj in objects)
    assert sum("fs_2012_tx" not in obj for obj in objects) == sum(b["fs_2012_tx"] is None for b in back)


def test_geojson_features(spark, sf001, cells, tmp_path):
    import json

    folder = str(tmp_path / "geojson")
    back = export_jobs.export_geojson(spark, sf001, path=folder).collect()
    features = [json.loads(line) for line in part_lines(folder, "")]
    qdb = cells[cells["iso3"] == "QDB"]
    assert len(features) == len(back) == len(qdb)
    where = {int(r.cell_id): (r.x, r.y) for r in qdb.itertuples()}
    for f in features:
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert tuple(f["geometry"]["coordinates"]) == where[f["properties"]["cell_id"]]


def test_labelled_columns_carry_label_and_unit(spark, sf001, tmp_path):
    folder = str(tmp_path / "labelled")
    export_jobs.export_labelled(spark, sf001, path=folder).collect()
    cat = pq.read_table(os.path.join(sf001, "indicator_catalog.parquet")).to_pandas().set_index("var_code")
    schema = spark.read.parquet(folder).schema
    meta = {f.name: f.metadata for f in schema.fields}
    for code in ("cass_h", "elevation"):
        assert meta[code]["label"] == cat.loc[code, "var_label"]
        assert meta[code]["unit"] == cat.loc[code, "unit"]
    for name in ("iso3", "adm0_name", "adm1_name"):
        want = cat.loc[name, "var_label"] if name in cat.index else name
        assert meta[name]["label"] == want
    record = spark.read.json(os.path.join(folder, "_dataset")).first()
    assert record["label"] == "cass_h, elevation by province" and record["date"] == "2026-12-31"


def test_zone_grids_of_all_countries(spark, sf001, cells, tmp_path):
    catalog = pq.read_table(os.path.join(sf001, "indicator_catalog.parquet")).to_pandas().set_index("var_code")
    names = [s.strip() for s in catalog.loc["fs_2012_tx", "class_labels"].split("|") if s.strip()]
    df = cells.copy()
    df["row"], df["col"] = lattice(df)
    height, farming = {}, {}
    for zone, group in df.groupby(["iso3", "adm1_code"]):
        mean = group["elevation"].mean()
        height[zone] = NODATA if math.isnan(mean) else float(round(mean))
        classes = group["fs_2012_tx"].dropna().value_counts()
        top = min(classes[classes == classes.max()].index) if len(classes) else None
        farming[zone] = float(names.index(top)) if top in names else 255.0
    path = str(tmp_path / "grids")
    got = {(r["iso3"], r["layer"], r["row"]): (r["col_min"], r["pixels"]) for r in export_jobs.export_zone_grids(spark, sf001, path=path).collect()}
    want = {}
    for code, group in df.groupby("iso3"):
        zones = list(zip(group["iso3"], group["adm1_code"]))
        for layer, values, fill in (("elevation", height, NODATA), ("fs_2012_tx", farming, 255.0)):
            grid, r0, c0 = dense(group, [values[z] for z in zones], fill)
            want |= {(code, layer, r0 + i): (c0, list(line)) for i, line in enumerate(grid)}
    assert got == want
    header = spark.read.text(f"{path}/iso3=QDB/layer=fs_2012_tx").collect()[5]["value"]
    assert header == "NODATA_value 255"
    beside = [r["value"] for r in spark.read.text(f"{path}_classes/iso3=QDB/layer=fs_2012_tx").collect()]
    assert beside == [f"{k} {name}" for k, name in enumerate(names)]
    assert spark.read.text(f"{path}_georeference/iso3=QDB/layer=elevation").count() == 6


def test_two_cells_in_a_pixel_and_gaps(spark):
    from gridlens.sinks.raster import dense_rows
    from gridlens.sources.catalog import Catalog, Indicator

    kind = lambda code, type, labels: Indicator(code, type, 0, None, None, None, labels, None, True, False, True)
    catalog = Catalog([kind("v", "continuous", None), kind("c", "class", ("a", "b"))])
    at = lambda row, col: (-180 + (col + 0.5) / 12, 90 - (row + 0.5) / 12)
    rows = [(9, *at(5, 2), 9.0, "a"), (3, *at(5, 2), 3.0, "b"), (4, *at(5, 5), None, None), (1, *at(7, 3), 1.5, "other"), (2, *at(7, 4), 2.0, "a")]
    got = dense_rows(spark.createDataFrame(rows, "cell_id long, x double, y double, v double, c string"), catalog, ["v", "c"])
    assert {(r.band, r.row): r.pixels for r in got.collect()} == {
        ("v", 5): [3, NODATA, NODATA, NODATA], ("v", 6): [NODATA] * 4, ("v", 7): [NODATA, 1.5, 2, NODATA],
        ("c", 5): [1, 255, 255, 255], ("c", 6): [255] * 4, ("c", 7): [255, 255, 0, 255]}
    assert {r.col_min for r in got.collect()} == {2}


def test_csv_tells_empty_text_from_missing(spark, tmp_path):
    from gridlens.sinks.tables import write_csv

    rows = [(1, "", None), (2, None, 2.0), (3, ' a "b", c\nd ', 3.0), (4, '""', None)]
    assert sorted(map(tuple, write_csv(spark.createDataFrame(rows, "id int, t string, v double"), str(tmp_path / "csv")).collect())) == rows
