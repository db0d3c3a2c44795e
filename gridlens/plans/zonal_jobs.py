"""Zonal summary jobs: roll-ups by zones, intervals, cell lists and rules.

Parameter defaults are example requests over the cell table; every job reads
the whole table and lets Spark prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import bins
from gridlens.functions.rollups import dominant, round_to_catalog as round_value
from gridlens.operators.audit import audit, crop_balances
from gridlens.operators.drilldown import drilldown
from gridlens.operators.filters import (
    check_country_codes,
    drop_unassigned as drop_unassigned_cells,
    filter_cell_ids as keep_cell_ids,
    filter_countries as keep_countries,
    select_layers as select_layer_columns,
)
from gridlens.operators.ordering import number_rows
from gridlens.operators.tables import long_rollup_table
from gridlens.operators.zonal import Breaks, Classes, broadcast_zones, summarise
from gridlens.plans.common import cells_and_catalog
from gridlens.session import work_path
from gridlens.sources.catalog import read_catalog
from gridlens.sources.tables import read_cell_picks, read_cells, read_country_names


def province_elevation_slice(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """Dominant zone, maize area and cassava yield by province and elevation band of one country."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return summarise(cells, catalog, ["aez5_clas", "maiz_h", "cass_y"],
                     by=["adm1_name", "elevation"], countries=[country])


def zonal_summary(spark: SparkSession, data_dir: str, country: str = "QDB",
                  zones=("adm1_name", "adm2_name"),
                  indicators=("maiz_h", "cass_y", "bmi", "aez8_clas", "pn12_tot")) -> DataFrame:
    """Indicators rolled up by province and district of one country."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return summarise(cells, catalog, indicators, by=list(zones), countries=[country])


def zonal_by_intervals(spark: SparkSession, data_dir: str,
                       indicators=("bana_h", "aez8_clas", "tmp_mean")) -> DataFrame:
    """Indicators by province crossed with catalog elevation intervals, all countries."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    out = summarise(cells, catalog, indicators, by=["elevation", "adm1_name"], bin_labels=True)
    return out.withColumnRenamed("elevation_label", "bin_label")


def _by_rule(spark, data_dir, keys, indicators, n_cells=False):
    cells, catalog = cells_and_catalog(spark, data_dir)
    return summarise(cells, catalog, indicators, by=list(keys), n_cells=n_cells)


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country totals of summed indicators; all-missing groups give 0."""
    return _by_rule(spark, data_dir, ["iso3"], ["pn12_tot", "gmia_v5", "maiz_h", "cott_i_h"], n_cells=True)


def agg_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province means of averaged indicators."""
    return _by_rule(spark, data_dir, ["iso3", "adm1_code"], ["elevation", "lgp_avg", "tmp_mean", "tt_20k"])


def agg_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country crop yields: summed production over summed area, times 1000."""
    return _by_rule(spark, data_dir, ["iso3"], ["maiz_y", "rice_y", "whea_y", "cass_y", "whea_i_y"])


def agg_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted health and poverty means by country."""
    return _by_rule(spark, data_dir, ["iso3"], ["bmi", "ftpov08_pt200"])


def agg_dominant(spark: SparkSession, data_dir: str,
                 layers=("aez5_clas", "aez16_clas", "fs_2012_tx")) -> DataFrame:
    """Most frequent class of each class layer per province."""
    cells = read_cells(spark, data_dir)
    return cells.groupBy("iso3", "adm1_code").agg(*[dominant(F.col(c)).alias(c) for c in layers])


def agg_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relief (elevation range), a custom catalog aggregate, by province name."""
    return _by_rule(spark, data_dir, ["iso3", "adm1_name"], ["relief"])


def _pick_list(spark, data_dir, nth: int) -> DataFrame:
    picks = read_cell_picks(spark, data_dir)
    ids = [r[0] for r in picks.select("pick_id").distinct().orderBy("pick_id").limit(nth).collect()]
    if len(ids) < nth:
        return picks.where(F.lit(False))
    return picks.where(F.col("pick_id") == ids[nth - 1])


def summary_of_cells(spark: SparkSession, data_dir: str,
                     indicators=("whea_h", "whea_y", "elevation", "fs_2012_tx")) -> DataFrame:
    """The first user cell list collapsed to one row of rolled-up indicators."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    ids = _pick_list(spark, data_dir, 1)
    return summarise(cells, catalog, indicators, ids=ids, n_cells=True)


def picks_summary(spark: SparkSession, data_dir: str,
                  indicators=("rice_h", "rice_p", "rice_y", "pn12_tot", "aez16_clas")) -> DataFrame:
    """Every user cell list rolled up at once, one row per list."""
    from gridlens.operators.zonal import summarise_lists

    cells, catalog = cells_and_catalog(spark, data_dir)
    return summarise_lists(cells, catalog, read_cell_picks(spark, data_dir), indicators)


def zonal_broadcast(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """Each cell of a country with its district's rolled-up values."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    cells = keep_countries(cells, [country])
    return broadcast_zones(cells, catalog, ["sorg_h", "sorg_y", "aez5_clas"], by=["iso3", "adm2_code"])


def filter_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row over cells in chosen classes of two class layers."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return summarise(cells, catalog, ["maiz_h", "cass_h", "pn12_tot"], n_cells=True,
                     by=[Classes("aez5_clas", ["Arid", "Semi-Arid"]),
                         Classes("fs_2012_tx", ["Agro-pastoral", "Pastoral"])])


def bin_custom_breaks(spark: SparkSession, data_dir: str, edges=(0, 5, 10, 15, 20, 25)) -> DataFrame:
    """Population and weighted bmi by farming zone crossed with given bmi intervals."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return summarise(cells, catalog, ["pn12_tot", "bmi"], n_cells=True,
                     by=["aez16_clas", Breaks("bmi", list(edges))])


def bin_equal_width(spark: SparkSession, data_dir: str, country: str = "QDB", layer: str = "bmi",
                    n: int = 5) -> DataFrame:
    """Population by five equal-width bmi intervals of one country."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    cells = keep_countries(cells, [country])
    stats = cells.agg(F.min(layer).alias("lo"), F.max(layer).alias("hi")).first()
    edges = bins.equal_width_edges(stats["lo"], stats["hi"], n) if stats["lo"] is not None else []
    out = summarise(cells, catalog, ["pn12_tot"], n_cells=True, by=[Breaks(layer, edges)])
    name = f"{layer}_bin"
    return out.select(name, bins.edge_of_bin(F.col(name), edges, upper=False).alias("lo"),
                      bins.edge_of_bin(F.col(name), edges, upper=True).alias("hi"), "n_cells", "pn12_tot")


def round_to_catalog(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """District means and sums at catalog precision; coordinates unrounded."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    cells = keep_countries(cells, [country])
    return summarise(cells, catalog, ["x", "y", "tmp_mean", "soc_d5", "slope", "pn12_tot"], by=["adm2_code"])


def ordered_output(spark: SparkSession, data_dir: str, countries=("QDB", "QHX")) -> DataFrame:
    """A province summary with its sort position (byte order, NULLs first)."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    out = summarise(cells, catalog, ["pn12_tot", "tmp_mean"], by=["adm1_name"], countries=list(countries))
    numbered = number_rows(out, ["iso3", "adm0_name", "adm1_name"])
    return numbered.select("position", "iso3", "adm0_name", "adm1_name", "pn12_tot", "tmp_mean")


def country_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published continuous indicator rolled up by country, as long rows."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return long_rollup_table(cells, catalog, ["iso3"], with_rollup=True)


def province_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published continuous indicator rolled up by province, as long rows."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return long_rollup_table(cells, catalog, ["iso3", "adm1_code"])


def monthly_climate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean precipitation, temperature and evapotranspiration per country."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    layers = [f"{v}_{m:02d}" for m in range(1, 13) for v in ("pre", "tmp", "pet")]
    wide = summarise(cells, catalog, layers, by=["iso3"])
    rows = [F.struct(F.lit(m).alias("month"), *[F.col(f"{v}_{m:02d}").alias(v) for v in ("pre", "tmp", "pet")])
            for m in range(1, 13)]
    return wide.select("iso3", F.inline(F.array(*rows)))


def select_layers(spark: SparkSession, data_dir: str, countries=("QDB", "QHX"),
                  indicators=("maiz_h", "cass_y", "maiz_h", "aez8_clas")) -> DataFrame:
    """Cell-level extract of two countries: identity columns and stored values."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return select_layer_columns(keep_countries(cells, list(countries)), catalog, indicators)


def filter_countries(spark: SparkSession, data_dir: str, countries=("QDB", "QHX")) -> DataFrame:
    """Cells of the listed countries; unknown codes raise."""
    cells = read_cells(spark, data_dir)
    known = read_country_names(spark, data_dir).select("iso3").unionByName(cells.select("iso3"))
    check_country_codes(countries, known)
    return keep_countries(cells, list(countries)).select("cell_id", "iso3", "adm0_name")


def filter_cell_ids(spark: SparkSession, data_dir: str, countries=("QHX",)) -> DataFrame:
    """Cells of the second user list; the list overrides the country filter."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    kept = keep_cell_ids(cells, _pick_list(spark, data_dir, 2))
    return kept.select("cell_id", "iso3", round_value(F.col("maiz_h"), catalog.get("maiz_h")).alias("maiz_h"))


def drop_unassigned(spark: SparkSession, data_dir: str, country: str = "QDB") -> DataFrame:
    """Cells of a country that belong to a province and a district."""
    cells = keep_countries(read_cells(spark, data_dir), [country])
    return drop_unassigned_cells(cells).select("cell_id", "adm1_code", "adm2_code")


def bin_catalog_breaks(spark: SparkSession, data_dir: str, layers=("elevation", "lgp_avg")) -> DataFrame:
    """Catalog interval of two continuous layers for every cell."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    return cells.select("cell_id", *[bins.interval_bin(F.col(c), catalog.get(c).integer_breaks()).alias(f"{c}_bin")
                                     for c in layers])


def bin_labels(spark: SparkSession, data_dir: str, layers=("elevation", "bmi", "lgp_avg", "tt_20k")) -> DataFrame:
    """Interval labels of the integer catalog breaks, computed from the catalog."""
    cat = read_catalog(spark, data_dir).where(F.col("code").isin(list(layers)))
    edges = F.array_sort(F.array_distinct(F.transform(
        "breaks", lambda b: F.when(b >= 0, F.floor(b)).otherwise(F.ceil(b)).cast("double"))))
    cat = cat.select("code", edges.alias("e")).where(F.size("e") >= 2)
    out = cat.select("code", "e", F.explode(F.sequence(F.lit(1), F.size("e") - 1)).alias("bin"))
    lo, hi = F.element_at("e", F.col("bin")), F.element_at("e", F.col("bin") + 1)
    label = F.concat(F.lit("("), lo.cast("bigint").cast("string"), F.lit(","), hi.cast("bigint").cast("string"), F.lit("]"))
    return out.select("code", F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"), label.alias("label"))


def admin_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maize, nutrition and climate zone of the region and of every country, province and district."""
    cells, catalog = cells_and_catalog(spark, data_dir)
    levels = {"country": ("iso3", "adm0_name"), "province": ("adm1_code", "adm1_name"), "district": ("adm2_code", "adm2_name")}
    return drilldown(cells, catalog, ["maiz_h", "maiz_y", "bmi", "aez8_clas"], levels)


def crop_balance_audit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each crop's totals against its irrigated and rainfed parts and its yield; failing cells are set apart."""
    cells = read_cells(spark, data_dir)
    found = audit(cells, crop_balances(cells.columns), path or work_path(spark, "failing_cells"))
    return found.withColumnRenamed("subject", "crop")
