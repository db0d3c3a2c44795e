"""Survey regions on the grid against a check of every cell and region in plain Python."""

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridlens.operators.survey import survey_to_grid
from gridlens.sources import read_cells, read_query_shapes
from tests.test_geometry import inside_part, parse_wkt


def test_each_cell_gets_its_smallest_region(spark, sf001, tmp_path):
    cells = pq.read_table(f"{sf001}/grid_cells.parquet", columns=["cell_id", "x", "y", "pn12_tot"]).to_pylist()
    # Made-up regions: one over everything that loses to all with a smaller id, one under another, one in the sea.
    box = "POLYGON((-180 -90, 180 -90, 180 90, -180 90, -180 -90))"
    extra = [(10**9, box), (10**9 + 1, box), (-5, "POLYGON((0.01 0.01, 0.02 0.01, 0.02 0.02, 0.01 0.01))"), (-6, "POLYGON EMPTY")]
    shapes = [(r["geom_id"], r["wkt"]) for r in pq.read_table(f"{sf001}/query_shapes.parquet").to_pylist()] + extra
    regions = {k: shape[1] for k, text in shapes if (shape := parse_wkt(text)) and "POLYGON" in shape[0]}
    want = {}
    for c in cells:
        region = min(k for k, parts in regions.items() if any(inside_part(c["x"], c["y"], p) for p in parts))
        people = c["pn12_tot"]
        want[c["cell_id"]] = (region, region % 7 * 1.5, None if people is None or math.isnan(people) else region % 7 * 1.5 / 100 * people)

    surveys = read_query_shapes(spark, sf001).select("geom_id", "wkt").union(spark.createDataFrame(extra, "geom_id long, wkt string"))
    surveys = surveys.withColumn("rate", F.pmod("geom_id", F.lit(7)) * F.lit(1.5))
    got = survey_to_grid(read_cells(spark, sf001), surveys, "rate", "pn12_tot", str(tmp_path / "empty")).collect()
    assert len(got) == len(cells) and {r.cell_id: (r.region_id, r.rate, r.poor) for r in got} == want
    empty = {r.region_id for r in spark.read.parquet(str(tmp_path / "empty")).collect()}
    assert empty == set(regions) - {region for region, _, _ in want.values()} and {-5, 10**9 + 1} <= empty


def test_cells_outside_all_regions_stay(spark, tmp_path):
    cells = spark.createDataFrame([(1, 10.04, 5.04, 100.0), (2, 50.04, 5.04, 100.0)], "cell_id long, x double, y double, people double")
    surveys = spark.createDataFrame([(1, "POLYGON((10 5, 11 5, 11 6, 10 6, 10 5))", 20.0)], "geom_id long, wkt string, rate double")
    got = survey_to_grid(cells, surveys, "rate", "people", str(tmp_path / "empty"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 20.0, 20.0), (2, None, None, None)]
