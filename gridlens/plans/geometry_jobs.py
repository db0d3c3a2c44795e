"""Geometry jobs: parse the requested shapes, select their cells, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import wkt
from gridlens.functions.grid import grid_index as lattice_index
from gridlens.operators import geometry as G
from gridlens.operators.filters import check_country_codes, filter_countries
from gridlens.operators.zonal import Classes
from gridlens.plans.common import cells_and_catalog
from gridlens.session import cut_lineage, work_path
from gridlens.sinks.tables import write_csv
from gridlens.sources.tables import read_cells, read_country_names, read_query_shapes


def _parsed(spark, data_dir):
    return parsed_shapes(spark, data_dir)


def parsed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested shapes parsed once and stored in the checkpoint folder.

    Parsing long rings is the costly step and every selection reads the
    parsed shapes several times (points, candidates, edges, vertices).
    """
    return cut_lineage(wkt.parse(read_query_shapes(spark, data_dir)))


def parse_geometries(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Type, size and extent of every requested geometry; invalid text written apart."""
    parsed = _parsed(spark, data_dir)
    parsed.where(~F.col("valid")).select("geom_id", "wkt").write.mode("overwrite") \
        .parquet(rejects_path or work_path(spark, "rejected_geometries"))
    return wkt.describe(parsed)


def grid_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lattice row and column of every cell, and the lattice centre."""
    return lattice_index(read_cells(spark, data_dir))


def cells_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell under each point of every valid point or multipoint."""
    return G.locate_points(G.point_rows(_parsed(spark, data_dir)), read_cells(spark, data_dir))


def _inside(spark, data_dir, kind):
    parsed = _parsed(spark, data_dir).where(F.col("geom_type") == kind)
    return G.cells_inside(parsed, read_cells(spark, data_dir))


def cells_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose centre is inside each valid polygon and outside its holes."""
    return _inside(spark, data_dir, "POLYGON").select("geom_id", "cell_id")


def cells_in_multipolygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose centre is inside some part of each valid multipolygon."""
    return _inside(spark, data_dir, "MULTIPOLYGON")


def cells_small_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells under the outer vertices of valid polygons that cover no cell centre."""
    return G.small_polygon_cells(_parsed(spark, data_dir), read_cells(spark, data_dir))


def geometry_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid geometry's cells, each once, with the rule that selected it."""
    return G.geometry_cells(_parsed(spark, data_dir), read_cells(spark, data_dir))


def summary_by_geometry(spark: SparkSession, data_dir: str,
                        indicators=("maiz_h", "maiz_p", "maiz_y", "pn12_tot", "aez5_clas")) -> DataFrame:
    """Indicators rolled up over each geometry's cells, one row per geometry and country."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    selection = G.geometry_cells(_parsed(spark, data_dir), cells)
    return G.summarise_selection(cells, catalog, selection, indicators)


def geometry_by_zone_summary(spark: SparkSession, data_dir: str,
                             indicators=("cass_h", "cass_y", "elevation")) -> DataFrame:
    """Indicators over each geometry's cells by country and agro-ecological zone."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    selection = G.geometry_cells(_parsed(spark, data_dir), cells)
    return G.summarise_selection(cells, catalog, selection, indicators, by=["aez8_clas"])


def geometry_interval_report(spark: SparkSession, data_dir: str, path: str | None = None,
                             countries=("QDB", "QHX", "QCU", "QBS", "QIS", "QDI"),
                             zones=("Humid", "Sub-Humid")) -> DataFrame:
    """Every geometry's cells in chosen countries and climate zones, by country and elevation interval, as CSV."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    check_country_codes(countries, read_country_names(spark, data_dir).select("iso3").unionByName(cells.select("iso3")))
    selection = G.geometry_cells(_parsed(spark, data_dir), cells)
    report = G.summarise_selection(filter_countries(cells, countries), catalog, selection, ["maiz_h", "lgp_avg", "fs_2012_tx"],
                                   by=[Classes("aez5_clas", zones), "elevation"], bin_labels=True)
    return write_csv(report.withColumnRenamed("elevation_label", "bin_label"), path or work_path(spark, "geometry_intervals"))
