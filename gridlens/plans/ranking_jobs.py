"""Commodity ranking and similarity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import geometry as G
from gridlens.operators import ranking as R
from gridlens.operators import similarity as S
from gridlens.operators.analogues import analogues
from gridlens.operators.filters import UNASSIGNED_CODE, filter_countries
from gridlens.operators.zonal import summarise
from gridlens.plans.common import cells_and_catalog
from gridlens.plans.geometry_jobs import parsed_shapes
from gridlens.session import cut_lineage
from gridlens.sources.tables import read_cells


def unpivot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's published crop area, production and value totals as long rows."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return R.crop_totals(cells, catalog, ["iso3"]).select("iso3", "code", "measure", "crop", "value")


def rank_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crops ranked within each country by total area, production and value."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    ranked = R.rank_within(R.crop_totals(cells, catalog, ["iso3"]), ["iso3", "measure"])
    return ranked.select("iso3", "measure", "code", "crop", "value", "rank")


def top_commodities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest and k smallest crops per country and measure."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    out = R.top_and_bottom(R.crop_totals(cells, catalog, ["iso3"]), ["iso3", "measure"], k)
    return out.select("iso3", "measure", "side", "position", "code", "crop", "value")


def rank_commodities_by_zone(spark: SparkSession, data_dir: str, country: str = "QDB",
                             zone: str = "aez5_clas") -> DataFrame:
    """Crops ranked by harvested area within each agro-ecological zone of one country."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    totals = R.crop_totals(filter_countries(cells, [country]), catalog, ["iso3", zone], measures=("h",))
    return R.rank_within(totals, ["iso3", zone]).select("iso3", zone, "code", "crop", "value", "rank")


def rank_commodities_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crops ranked within every province of every country by total area, production and value."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    keys = ["iso3", "adm1_code"]
    ranked = R.rank_within(R.crop_totals(cells, catalog, keys), keys + ["measure"])
    return ranked.select(*keys, "measure", "code", "crop", "value", "rank")


def rank_commodities_by_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crops ranked by area and production within each geometry and country touched."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    selection = G.geometry_cells(parsed_shapes(spark, data_dir), cells)
    codes = R.product_codes(cells, catalog, ("h", "p"))
    selected = selection.select("geom_id", "cell_id").join(cells.select("cell_id", "iso3", *codes), "cell_id")
    # A geometry's cells meet before they become a row for each crop: the totals then need no further exchange.
    selected = selected.repartition("geom_id", "iso3")
    totals = R.crop_totals(selected, catalog, ["geom_id", "iso3"], measures=("h", "p"))
    ranked = R.rank_within(totals, ["geom_id", "iso3", "measure"])
    return ranked.select("geom_id", "iso3", "measure", "code", "value", "rank")


def _unit_values(spark, data_dir, country, unit, indicators):
    cells, catalog = cells_and_catalog(spark, data_dir)
    kept = filter_countries(cells, [country]).where(F.col(unit) != 0)
    # Kept, as the reference, the spread and the ranking each read the units.
    units = cut_lineage(summarise(kept, catalog, indicators, by=[unit]))
    ref = units.where(F.col(unit) > 0).agg(F.min(unit)).first()[0]
    return units, ref


DISTRICT_INDICATORS = ("lgp_avg", "gmia_v5", "cass_v")


def match_reference(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """Every district of a country with the reference district's values and same-class flag."""
    units, ref = _unit_values(spark, data_dir, country, "adm2_code", DISTRICT_INDICATORS + ("aez5_clas",))
    return S.attach_reference(units, "adm2_code", ref, DISTRICT_INDICATORS, ["aez5_clas"])


def standardize(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """District z-scores of several indicators across one country."""
    units, _ = _unit_values(spark, data_dir, country, "adm2_code", DISTRICT_INDICATORS)
    return S.standardize(units, "adm2_code", DISTRICT_INDICATORS)


def similar_units(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """Districts of a country ranked by likeness to a reference district."""
    units, ref = _unit_values(spark, data_dir, country, "adm2_code", DISTRICT_INDICATORS + ("aez5_clas",))
    return S.similarity_scores(units, "adm2_code", ref, DISTRICT_INDICATORS, ["aez5_clas"])


def similar_provinces(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """Provinces of a country ranked by likeness to a reference province."""
    numeric = ("pre_mean", "pn12_tot", "maiz_p")
    units, ref = _unit_values(spark, data_dir, country, "adm1_code", numeric + ("fs_2012_tx",))
    return S.similarity_scores(units, "adm1_code", ref, numeric, ["fs_2012_tx"])


def similar_cells(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """Assigned cells of a country ranked by likeness to a reference cell (stored values)."""
    cells = filter_countries(read_cells(spark, data_dir), [country]).where(F.col("adm1_code") != 0)
    units = cells.select("cell_id", "elevation", "pre_mean", "soc_d5", "fs_2012_tx")
    ref = units.agg(F.min("cell_id")).first()[0]
    return S.similarity_scores(units, "cell_id", ref, ("elevation", "pre_mean", "soc_d5"), ["fs_2012_tx"])


def province_analogues(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every province, the most alike provinces of other countries by climate, height and zone."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    numeric, classes = ["lgp_avg", "pre_mean", "elevation"], ["aez16_clas"]
    units = summarise(cells.where(F.col("adm1_code") != UNASSIGNED_CODE), catalog, numeric + classes, by=["iso3", "adm1_code"])
    return analogues(cut_lineage(units), ["iso3", "adm1_code"], "iso3", numeric, classes, k)
