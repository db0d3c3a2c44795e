"""Commodity ranking: crop totals as long rows, ranked within each area.

All crop columns are summed in one grouped aggregate; only the small result
is unpivoted and ranked. A rank window holds one area's crops (a few dozen
rows, bounded by the catalog), never cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.rollups import literal_map
from gridlens.operators.tables import long_rollup_table
from gridlens.sources.catalog import Catalog

PRODUCT_MEASURES = ("h", "p", "v")
SPLIT_SUFFIXES = ("_i_h", "_r_h", "_i_p", "_r_p")


def product_codes(cells: DataFrame, catalog: Catalog, measures: Sequence[str] = PRODUCT_MEASURES) -> list[str]:
    """Published crop totals: cell columns ending in ``_h``, ``_p`` or ``_v``, not the
    irrigated or rainfed splits."""
    columns = set(cells.columns)
    return [i.code for i in catalog
            if i.published and i.code in columns and i.code[-2:] in tuple(f"_{m}" for m in measures)
            and not i.code.endswith(SPLIT_SUFFIXES)]


def crop_totals(cells: DataFrame, catalog: Catalog, keys: Sequence[str],
                measures: Sequence[str] = PRODUCT_MEASURES) -> DataFrame:
    """``(keys..., code, measure, crop, value)``: rounded sums of every product column."""
    codes = product_codes(cells, catalog, measures)
    long = long_rollup_table(cells, catalog, keys, codes=codes)
    crops = literal_map({c: catalog.get(c).cat3 for c in codes})
    return long.where(F.col("value").isNotNull()).select(
        *keys, "code", F.substring("code", -1, 1).alias("measure"), crops[F.col("code")].alias("crop"), "value")


def rank_within(totals: DataFrame, area: Sequence[str]) -> DataFrame:
    """Rank crops from largest to smallest value within each area; ties share a rank."""
    w = Window.partitionBy(*area).orderBy(F.desc("value"))
    return totals.withColumn("rank", F.rank().over(w).cast("int"))


def top_and_bottom(totals: DataFrame, area: Sequence[str], k: int) -> DataFrame:
    """The ``k`` largest and ``k`` smallest crops of each area (ties by code)."""
    top = Window.partitionBy(*area).orderBy(F.desc("value"), F.asc("code"))
    bottom = Window.partitionBy(*area).orderBy(F.asc("value"), F.desc("code"))
    ranked = totals.select("*", F.row_number().over(top).alias("_t"), F.row_number().over(bottom).alias("_b"))
    t = ranked.where(F.col("_t") <= k).select(*totals.columns, F.lit("top").alias("side"), F.col("_t").alias("position"))
    b = ranked.where(F.col("_b") <= k).select(*totals.columns, F.lit("bottom").alias("side"), F.col("_b").alias("position"))
    return t.unionByName(b).withColumn("position", F.col("position").cast("int"))
