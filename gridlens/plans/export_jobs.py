"""Export jobs: summaries and cells written as files, read back.

Outputs go to this application's checkpoint folder unless a path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.filters import filter_countries
from gridlens.operators.zonal import broadcast_zones, summarise
from gridlens.plans.common import cells_and_catalog
from gridlens.session import work_path
from gridlens.sinks import geotiff, package, raster, tables
from gridlens.sources.tables import read_table


def export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Wheat area and yield by farming zone of two countries, as a CSV folder."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    out = summarise(cells, catalog, ["whea_h", "whea_y"], by=["aez16_clas"], countries=["QDB", "QHX"])
    return tables.write_csv(out, path or work_path(spark, "export_csv"))


def export_json(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Population and weighted bmi by farming system, as JSON Lines without NULL fields."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    out = summarise(cells, catalog, ["pn12_tot", "bmi"], by=["fs_2012_tx"])
    return tables.write_json_lines(out, path or work_path(spark, "export_json"))


def export_geojson(spark: SparkSession, data_dir: str, path: str | None = None, country: str = "QDB") -> DataFrame:
    """One point feature per cell of a country with its zone's sorghum production."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    kept = filter_countries(cells, [country])
    zoned = broadcast_zones(kept, catalog, ["sorg_p"], by=["aez5_clas"], carry=("cell_id", "x", "y", "iso3"))
    back = tables.write_point_features(zoned, path or work_path(spark, "export_geojson"),
                                       ["cell_id", "iso3", "aez5_clas", "sorg_p"])
    return back.select("cell_id", "lon", "lat", "iso3", "aez5_clas", "sorg_p")


def export_labelled(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Province table of two countries with catalog labels and units on its columns."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    out = summarise(cells, catalog, ["cass_h", "elevation"], by=["adm1_name"], countries=["QDB", "QHX"])
    labels = {c: (catalog.get(c).label, catalog.get(c).unit) for c in out.columns if c in catalog}
    return tables.write_labelled(out, path or work_path(spark, "export_labelled"), labels,
                                 "cass_h, elevation by province", dt.date(2026, 12, 31))


def raster_tiles(spark: SparkSession, data_dir: str, path: str | None = None, country: str = "QDB") -> DataFrame:
    """Dense sorghum production and AEZ8 class bands over a country's extent."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return raster.raster_tiles(filter_countries(cells, [country]), catalog, ["sorg_p", "aez8_clas"],
                               path or work_path(spark, "raster_tiles"))


def export_ascii_grid(spark: SparkSession, data_dir: str, path: str | None = None, country: str = "QDB") -> DataFrame:
    """An ESRI ASCII grid of sorghum production over a country's extent."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return raster.ascii_grids(filter_countries(cells, [country]), catalog, ["sorg_p"],
                             path or work_path(spark, "ascii_grid"))


def export_package(spark: SparkSession, data_dir: str, path: str | None = None,
                   columns=("iso3", "whea_h", "aez16_clas"), fmt: str = "csv") -> DataFrame:
    """Metadata table and manifest for an exported extract."""
    base = path or work_path(spark, "export_package")
    return package.write_package(read_table(spark, data_dir, "indicator_catalog"), list(columns), fmt,
                                 f"{base.rstrip('/')}/data.{fmt}", base, dt.date(2026, 12, 31))


def export_zone_grids(spark: SparkSession, data_dir: str, path: str | None = None,
                      layers=("elevation", "fs_2012_tx")) -> DataFrame:
    """ASCII grids for every country in which each cell carries its province's value."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    zoned = broadcast_zones(cells, catalog, layers, by=["iso3", "adm1_code"])
    return raster.grid_rows(raster.ascii_grids(zoned, catalog, layers, path or work_path(spark, "zone_grids"), keys=["iso3"]))


def export_raster_geotiff_tiles(spark: SparkSession, data_dir: str, path: str | None = None,
                                countries=("QDB", "QBZ", "QHX"), layers=("cass_y", "aez16_clas")) -> DataFrame:
    """Layers of several countries as GeoTIFF tiles of 256 x 256 pixels for map servers."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return geotiff.write_geotiff_tiles(filter_countries(cells, countries), catalog, layers, path or work_path(spark, "tiles"))


def export_country_packages(spark: SparkSession, data_dir: str, path: str | None = None,
                            indicators=("whea_p", "whea_y", "aez16_clas")) -> DataFrame:
    """One download package for every country: its district table with metadata, manifest and read-me file."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    districts = summarise(cells, catalog, indicators, by=["iso3", "adm2_code", "adm2_name"])
    return package.write_packages(districts, read_table(spark, data_dir, "indicator_catalog"), "iso3",
                                  path or work_path(spark, "country_packages"), "districts of one country", dt.date(2026, 12, 31))
