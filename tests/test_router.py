"""The request router sends each kind of request to the job that answers it."""

import pytest

from gridlens.api import query
from gridlens.operators.zonal import Classes
from gridlens.plans import geometry_jobs, zonal_jobs
from tests.compare import rows_of_spark


def same_rows(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b)
    return ca == cb and ra == rb


def test_table_request_is_the_zonal_summary(spark, sf001):
    got = query(spark, sf001, ["maiz_h", "cass_y", "bmi", "aez8_clas", "pn12_tot"], iso3=["QDB"],
                by=["adm1_name", "adm2_name"])
    assert same_rows(got, zonal_jobs.zonal_summary(spark, sf001))


def test_geometry_request_is_the_geometry_summary(spark, sf001):
    shapes = spark.read.parquet(f"{sf001}/query_shapes.parquet")
    got = query(spark, sf001, ["maiz_h", "maiz_p", "maiz_y", "pn12_tot", "aez5_clas"], wkt=shapes)
    assert same_rows(got, geometry_jobs.summary_by_geometry(spark, sf001))


def test_one_wkt_string(spark, sf001):
    # A box around the whole lattice selects every cell, each once.
    box = "POLYGON((-180 -90, 180 -90, 180 90, -180 90, -180 -90))"
    rows = query(spark, sf001, ["pn12_tot"], wkt=box).collect()
    n_cells = spark.read.parquet(f"{sf001}/grid_cells.parquet").count()
    assert sum(r["n_cells"] for r in rows) == n_cells
    assert {r["geom_id"] for r in rows} == {1}


def test_bad_requests_raise(spark, sf001):
    with pytest.raises(ValueError):
        query(spark, sf001, [])
    with pytest.raises(ValueError):
        query(spark, sf001, ["pn12_tot"], output="pdf")
    with pytest.raises(ValueError):
        query(spark, sf001, ["pn12_tot"], output="csv")


def test_plain_requests_return_cells(spark, sf0001, tmp_path):
    cells = zonal_jobs.select_layers(spark, sf0001).columns[:9]
    got = query(spark, sf0001, ["maiz_h", "aez5_clas"], iso3=["QDB"])
    assert got.columns == [*cells, "maiz_h", "aez5_clas"]
    stored = {r["cell_id"]: r["maiz_h"] for r in got.collect()}
    assert len(stored) == spark.read.parquet(f"{sf0001}/grid_cells.parquet").where("iso3 = 'QDB'").count() > 1
    features = query(spark, sf0001, ["maiz_h"], iso3=["QDB"], output="geojson", path=str(tmp_path / "points"))
    assert {r["cell_id"]: r["maiz_h"] for r in features.collect()} == stored
    table = query(spark, sf0001, ["maiz_h"], iso3=["QDB"], output="csv", path=str(tmp_path / "csv"))
    assert {r["cell_id"]: r["maiz_h"] for r in table.collect()} == stored
    one = query(spark, sf0001, ["maiz_h"], ids=list(stored)).collect()
    assert [r["maiz_h"] for r in one] == [pytest.approx(sum(v or 0 for v in stored.values()), abs=len(stored))]


def test_rasters_carry_zone_values(spark, sf0001, tmp_path):
    zones = {r["adm1_name"]: r["elevation"] for r in query(spark, sf0001, ["elevation"], iso3=["QDB"], by=["adm1_name"]).collect()}
    tiles = query(spark, sf0001, ["elevation"], iso3=["QDB"], by=["adm1_name"], output="raster", path=str(tmp_path / "tiles"))
    lines = query(spark, sf0001, ["elevation"], iso3=["QDB"], by=["adm1_name"], output="asc", path=str(tmp_path / "asc"))
    seen = {v for r in tiles.collect() for v in r["pixels"]} - {-9999.0}
    assert seen == {v for v in zones.values() if v is not None}
    assert {float(v) for r in lines.where("line_no > 6").collect() for v in r["text"].split(" ")} - {-9999.0} == seen


def test_geometries_are_split_by_intervals_and_filtered_by_classes(spark, sf001):
    box = "POLYGON((-180 -90, 180 -90, 180 90, -180 90, -180 -90))"
    by = ["elevation", Classes("aez5_clas", ["Humid"])]
    got = query(spark, sf001, ["maiz_h", "relief"], wkt=box, iso3=["QDB", "QHX"], by=by)
    assert got.columns == ["geom_id", "iso3", "elevation_bin", "n_cells", "maiz_h", "relief"]
    want = query(spark, sf001, ["maiz_h", "relief"], iso3=["QDB", "QHX"], by=by).drop("adm0_name")
    assert same_rows(got.drop("geom_id", "n_cells"), want)


def test_a_class_layer_as_zone_and_measure_is_returned_once(spark, sf0001):
    for collapse in (True, False):
        got = query(spark, sf0001, ["aez5_clas", "elevation"], by=["aez5_clas", "elevation"], collapse=collapse)
        assert got.columns[-3:] == ["aez5_clas", "elevation_bin", "elevation"]
        got.collect()
