"""Catalog jobs: search, listings, counts, trees, display records, metadata,
country lookup, coverage check and the stored cell table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import search as S
from gridlens.operators.legend import legend_stops
from gridlens.plans.common import cells_and_catalog
from gridlens.session import work_path
from gridlens.sources.catalog import Catalog, load_catalog as typed_catalog, read_catalog
from gridlens.sources.cell_store import TYPE_OF_KIND, store_cells
from gridlens.sources.tables import IDENTITY_COLUMNS, read_country_names, read_table


def _raw_catalog(spark, data_dir):
    return read_table(spark, data_dir, "indicator_catalog")


def search_indicators(spark: SparkSession, data_dir: str, terms=("yield", "^pre_")) -> DataFrame:
    """Published indicators whose code, label or categories match any term."""
    return S.search_records(_raw_catalog(spark, data_dir), terms)


def filter_catalog(spark: SparkSession, data_dir: str, terms=("rice", "temperature"),
                   version: str = "r2.5", raster_only: bool = True) -> DataFrame:
    """A search narrowed to one release and to indicators with a raster layer."""
    rows = S.search(_raw_catalog(spark, data_dir), terms, version=version, raster_only=raster_only)
    return rows.select(F.col("var_code").alias("code"), F.col("var_label").alias("label"), "version", "gen_raster")


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published indicator with its category, subcategory and item."""
    return S.category_listing(_raw_catalog(spark, data_dir))


def list_categories_matching(spark: SparkSession, data_dir: str, term: str = "irrigat") -> DataFrame:
    """Published indicators whose code or category names match a term (labels not searched)."""
    return S.category_listing(_raw_catalog(spark, data_dir), term)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators per category and subcategory, all and published."""
    return S.category_counts(_raw_catalog(spark, data_dir))


def catalog_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published indicators nested by category and subcategory."""
    return S.catalog_tree(_raw_catalog(spark, data_dir))


def indicator_browser(spark: SparkSession, data_dir: str, terms=("cassava", "population", "poverty", "farming")) -> DataFrame:
    """Mappable indicators that match any term, as a category tree with each one's map legend."""
    rows = _raw_catalog(spark, data_dir)
    cells, catalog = cells_and_catalog(spark, data_dir)
    codes = [r["var_code"] for r in S.search(rows, terms, raster_only=True).select("var_code").distinct().collect()]
    return S.indicator_browser(rows, terms, legend_stops(cells, catalog, codes))


def describe_indicators(spark: SparkSession, data_dir: str, base_url: str = "https://data.example.org/",
                        map_url: str = "https://maps.example.org/services/",
                        as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Display records of published indicators."""
    return S.display_records(_raw_catalog(spark, data_dir), base_url, map_url, as_of)


def layer_metadata(spark: SparkSession, data_dir: str,
                   columns=("iso3", "adm0_name", "adm1_name", "maiz_h", "cass_y", "bmi", "aez8_clas",
                            "relief", "ftpov08_gap230")) -> DataFrame:
    """Catalog metadata for every column of a summary result."""
    return S.column_metadata(spark, _raw_catalog(spark, data_dir), columns)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog records with break, label and colour lists split."""
    return typed_catalog(spark, data_dir)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes with their names, and whether cells carry the code."""
    names = read_country_names(spark, data_dir).select("iso3", "name").distinct()
    cells = read_table(spark, data_dir, "grid_cells")
    cell_names = cells.select("iso3", F.col("adm0_name").alias("name")).distinct()
    extra = cell_names.join(names.select("iso3"), "iso3", "left_anti")
    codes = cells.select("iso3").distinct().withColumn("has_cells", F.lit(True))
    out = names.unionByName(extra).join(codes, "iso3", "left")
    return out.select("iso3", "name", F.coalesce("has_cells", F.lit(False)).alias("has_cells"))


def check_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog codes missing from the cell table and cell columns missing from the catalog."""
    cat = _raw_catalog(spark, data_dir).select(F.col("var_code").alias("code"), "type", "published")
    schema = read_table(spark, data_dir, "grid_cells").schema
    columns = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in IDENTITY_COLUMNS],
        "code string, cell_type string")
    cat = cat.where(~F.col("code").isin(list(IDENTITY_COLUMNS)))
    joined = cat.join(columns, "code", "full_outer")
    expected = F.when(F.lower("type") == "continuous", F.lit(TYPE_OF_KIND["continuous"].simpleString())) \
        .when(F.lower("type") == "class", F.lit(TYPE_OF_KIND["class"].simpleString()))
    in_cat, in_cells = F.col("type").isNotNull(), F.col("cell_type").isNotNull()
    return joined.select(
        "code", in_cat.alias("in_catalog"), in_cells.alias("in_cells"),
        F.when(in_cat & in_cells, F.coalesce(expected == F.col("cell_type"), F.lit(False))).alias("type_ok"),
        "published")


def load_cell_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Check the cell table against the catalog and store it partitioned by country."""
    cells = read_table(spark, data_dir, "grid_cells")
    catalog = Catalog.from_frame(read_catalog(spark, data_dir))
    return store_cells(cells, catalog, path or work_path(spark, "cell_table"))
