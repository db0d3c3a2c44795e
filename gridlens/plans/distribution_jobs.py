"""Distribution, legend and map jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import distribution as D
from gridlens.operators import legend as L
from gridlens.operators.filters import UNASSIGNED_NAME, filter_countries
from gridlens.operators.zonal import summarise
from gridlens.plans.common import cells_and_catalog
from gridlens.sources.tables import read_cells


def describe_layers(spark: SparkSession, data_dir: str, codes=("bmi", "cass_y", "elevation", "pn12_tot")) -> DataFrame:
    """Count, missing count, min, quartiles, mean and max over all cells."""
    return D.describe(read_cells(spark, data_dir), list(codes))


def describe_by_zone(spark: SparkSession, data_dir: str, codes=("pn12_tot", "bmi", "maiz_y")) -> DataFrame:
    """The same statistics over province roll-ups of every country."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    zones = summarise(cells, catalog, codes, by=["iso3", "adm1_name"])
    return D.describe(zones, list(codes))


def approx_quantiles(spark: SparkSession, data_dir: str,
                     codes=("elevation", "tmp_mean", "pre_mean", "slope")) -> DataFrame:
    """Approximate deciles within a 1% rank error, with exact value counts."""
    return D.approx_quantiles(read_cells(spark, data_dir), list(codes), [k / 10 for k in range(1, 10)])


def histogram(spark: SparkSession, data_dir: str, codes=("bmi", "cass_y", "elevation")) -> DataFrame:
    """Counts in about thirty round-number bins per indicator."""
    return D.histogram(read_cells(spark, data_dir), list(codes), 30)


def histogram_by_zone(spark: SparkSession, data_dir: str, codes=("bmi", "cass_y", "elevation"),
                      zone: str = "iso3") -> DataFrame:
    """Per-country counts and shares in the same thirty-odd round-number bins, side by side."""
    return D.histogram_by_zone(read_cells(spark, data_dir), list(codes), zone, 30)


def boxplot_stats(spark: SparkSession, data_dir: str, codes=("elevation", "bmi", "soc_d5")) -> DataFrame:
    """Median, Tukey hinges and whiskers over all cells."""
    return D.boxplot(read_cells(spark, data_dir), list(codes))


def legend_stops(spark: SparkSession, data_dir: str,
                 layers=("soc_d5", "cass_v", "pn12_tot", "slope", "aez8_clas")) -> DataFrame:
    """Legend stops from catalog breaks or from the data."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return L.legend_stops(cells, catalog, list(layers))


def map_layer(spark: SparkSession, data_dir: str, country: str = "QDB",
              layers=("elevation", "aez16_clas")) -> DataFrame:
    """Map-ready cells of one country: ramp steps and class positions."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    kept = filter_countries(cells, [country]).where(F.col("adm1_name") != UNASSIGNED_NAME)
    return L.map_layer(kept, catalog, list(layers))


def encode_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class layers of every cell as catalog positions, 255 for no data."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return cells.select("cell_id", *[L.encode_class(c, catalog.get(c).labels).alias(name) for c, name in
                                     (("aez5_clas", "aez5_code"), ("aez8_clas", "aez8_code"),
                                      ("fs_2012_tx", "fs_2012_code"))])
