"""Requests that combine arguments, and inputs at the limits of what tables may hold."""

import csv
import glob

import pytest

from gridlens.api import query
from gridlens.functions.grid import DEFAULT_GRID
from gridlens.operators.legend import legend_stops
from gridlens.sinks.tables import write_csv
from gridlens.sources.catalog import Catalog, split_items

WHOLE = "POLYGON((-180 -90, 180 -90, 180 90, -180 90, -180 -90))"


def test_geometry_request_keeps_the_country_filter(spark, sf0001):
    rows = query(spark, sf0001, ["maiz_h"], iso3=["QDB"], wkt=WHOLE).collect()
    assert {r.iso3 for r in rows} == {"QDB"}


def test_far_points_lie_off_the_lattice(spark):
    rows = spark.createDataFrame([(1e12, -1e300), (-1e12, 1e12), (None, 0.0)], "x double, y double")
    found = rows.select(DEFAULT_GRID.col(rows.x), DEFAULT_GRID.row(rows.y)).collect()
    assert [tuple(r) for r in found] == [(4320, 2160), (-1, -1), (None, 1080)]


def test_list_items_lose_all_white_space_around_them(spark):
    row = spark.createDataFrame([("a |\tb \n| |c d",)], "s string")
    assert row.select(split_items(row.s)).first()[0] == ["a", "b", "c d"]


def test_csv_quotes_can_be_read_elsewhere(spark, tmp_path):
    text = 'say "hi", ok'
    write_csv(spark.createDataFrame([(text,)], "t string").coalesce(1), str(tmp_path / "out"))
    (part,) = glob.glob(str(tmp_path / "out" / "part-*"))
    with open(part, newline="") as file:
        assert list(csv.reader(file)) == [["t"], [text]]


def test_legend_lists_any_number_of_classes(spark, sf0001):
    catalog = Catalog.load(spark, sf0001)
    code = next(i.code for i in catalog if i.is_class and not i.breaks)
    cells = spark.range(12_000).selectExpr(f"lpad(id, 6, '0') AS {code}")
    stops = legend_stops(cells, catalog, [code]).orderBy("position").collect()
    assert [(s.position, s.label) for s in stops[::4000]] == [(0, "000000"), (4000, "004000"), (8000, "008000")]
