"""Row selections on the cell table: countries, cell lists, classes, border cells."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.rollups import round_to_catalog
from gridlens.sources.catalog import Catalog
from gridlens.sources.tables import IDENTITY_COLUMNS

# The code that stands for the whole region: it turns the country filter off.
WHOLE_REGION = "SSA"
# The name and code given to border cells outside every province or district.
UNASSIGNED_NAME = "buffer gridcell"
UNASSIGNED_CODE = 0


def unique(items: Iterable[str]) -> list[str]:
    """Items in first-mention order, each once."""
    seen: dict[str, None] = {}
    for it in items:
        seen.setdefault(it, None)
    return list(seen)


def country_list(countries: str | Iterable[str] | None) -> list[str] | None:
    """Normalise a country argument; ``None`` means every country."""
    if countries is None:
        return None
    if isinstance(countries, str):
        countries = [countries]
    codes = unique(countries)
    if WHOLE_REGION in codes:
        return None
    return codes


def filter_countries(cells: DataFrame, countries: str | Iterable[str] | None) -> DataFrame:
    """Cells whose ``iso3`` equals a listed code exactly; the region code keeps all."""
    codes = country_list(countries)
    if codes is None:
        return cells
    return cells.where(F.col("iso3").isin(codes))


def check_country_codes(codes: Iterable[str], known: DataFrame) -> None:
    """Raise on codes absent from ``known`` (a one-column frame of valid codes)."""
    wanted = [c for c in unique(codes) if c != WHOLE_REGION]
    if not wanted:
        return
    found = {r[0] for r in known.where(F.col("iso3").isin(wanted)).select("iso3").distinct().collect()}
    missing = [c for c in wanted if c not in found]
    if missing:
        raise ValueError(f"unknown country codes: {missing}")


def filter_cell_ids(cells: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Cells named in ``ids``; repeats count once and unknown ids select nothing."""
    if not isinstance(ids, DataFrame):
        return cells.where(F.col("cell_id").isin(list(ids)))
    return cells.join(ids.select("cell_id"), "cell_id", "left_semi")


def class_filter(classes: Mapping[str, Iterable[str]]) -> Column | None:
    """AND of IN-lists over class layers; NULL classes never pass."""
    cond = None
    for code, values in classes.items():
        c = F.col(code).isin(list(values))
        cond = c if cond is None else (cond & c)
    return cond


def filter_classes(cells: DataFrame, classes: Mapping[str, Iterable[str]]) -> DataFrame:
    cond = class_filter(classes)
    return cells if cond is None else cells.where(cond)


def assigned(level: str = "both") -> Column:
    """Cells that belong to a province and district (NULL codes or names drop too)."""
    cond = (F.col("adm1_name") != F.lit(UNASSIGNED_NAME)) & (F.col("adm1_code") != UNASSIGNED_CODE)
    if level in ("both", "adm2"):
        cond = cond & (F.col("adm2_code") != UNASSIGNED_CODE)
    return F.coalesce(cond, F.lit(False))


def drop_unassigned(cells: DataFrame, level: str = "both") -> DataFrame:
    return cells.where(assigned(level))


def select_layers(cells: DataFrame, catalog: Catalog, indicators: Iterable[str]) -> DataFrame:
    """Identity columns plus the requested indicators, stored values, each once.

    Values are rounded to the catalog precision; ``x`` and ``y`` never are.
    An unknown code raises.
    """
    codes = [c for c in unique(indicators) if c not in IDENTITY_COLUMNS]
    present = {f.lower(): f for f in cells.columns}
    for code in codes:
        if code not in catalog or code.lower() not in present:
            raise KeyError(f"unknown indicator code: {code!r}")
    return cells.select(
        *IDENTITY_COLUMNS,
        *[round_to_catalog(F.col(c), catalog.get(c)).alias(c) for c in codes],
    )
