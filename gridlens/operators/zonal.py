"""Zonal summaries: roll indicators up over zones, each by its catalog rule.

Zones are any mix of

* class columns (a class layer, a name or a numeric unit code) -- group keys;
* continuous indicators -- binned by their catalog breaks, truncated to
  integers (``<code>_bin``);
* :class:`Breaks` -- caller-given breaks, used as given;
* :class:`EqualWidth` -- ``n`` equal intervals over the selected range;
* :class:`Classes` -- an IN filter on a class layer, not a group key.

Class keys come before binned keys. A country filter adds ``iso3`` and
``adm0_name`` as leading keys; an explicit cell list overrides the country
filter. A NULL key value forms a group of its own.

The plan is one scan with pushed-down filters, a partial aggregate per task
and a final aggregate after one shuffle on the zone keys, so a hot zone never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import bins
from gridlens.functions.rollups import rollup
from gridlens.operators.filters import (
    class_filter,
    country_list,
    filter_cell_ids,
    unique,
)
from gridlens.sources.catalog import Catalog

IDENTITY_CLASS_KEYS = ("cell_id", "iso3", "adm0_name", "adm1_code", "adm1_name", "adm2_code", "adm2_name")


@dataclass(frozen=True)
class Breaks:
    """Bin a continuous layer by caller-given breaks (sorted, not truncated)."""
    code: str
    edges: Sequence[float]


@dataclass(frozen=True)
class EqualWidth:
    """Bin a continuous layer into ``n`` equal intervals over its selected range."""
    code: str
    n: int


@dataclass(frozen=True)
class Classes:
    """Keep only cells whose class is listed; the layer is not a group key."""
    code: str
    values: Sequence[str]


@dataclass
class ZonePlan:
    filters: list[Column] = field(default_factory=list)
    class_keys: list[str] = field(default_factory=list)
    bin_keys: list[tuple[str, Column, list[float]]] = field(default_factory=list)

    @property
    def key_names(self) -> list[str]:
        return self.class_keys + [name for name, _, _ in self.bin_keys]


def _is_class_zone(code: str, catalog: Catalog) -> bool:
    if code in IDENTITY_CLASS_KEYS:
        return True
    ind = catalog.find(code)
    return ind is not None and ind.is_class


def plan_zones(cells: DataFrame, catalog: Catalog, by: Iterable, exact_breaks: bool = False) -> ZonePlan:
    """Turn zone arguments into filters, class keys and bin keys."""
    plan = ZonePlan()
    pending_equal: list[EqualWidth] = []
    for item in by:
        if isinstance(item, Classes):
            plan.filters.append(class_filter({item.code: item.values}))
        elif isinstance(item, Breaks):
            edges = sorted(float(e) for e in item.edges)
            plan.bin_keys.append((f"{item.code}_bin", bins.interval_bin(F.col(item.code), edges), edges))
        elif isinstance(item, EqualWidth):
            pending_equal.append(item)
        elif isinstance(item, str):
            if _is_class_zone(item, catalog):
                if item not in plan.class_keys:
                    plan.class_keys.append(item)
            else:
                ind = catalog.get(item)
                edges = sorted(set(ind.breaks or ())) if exact_breaks else ind.integer_breaks()
                if len(edges) < 2:
                    raise ValueError(f"{item}: no catalog breaks to bin by")
                plan.bin_keys.append((f"{item}_bin", bins.interval_bin(F.col(item), edges), edges))
        else:
            raise TypeError(f"unsupported zone argument: {item!r}")
    if pending_equal:
        # The range is taken over the selected cells: a single small aggregate.
        selected = cells
        for cond in plan.filters:
            selected = selected.where(cond)
        stats = selected.agg(*[F.min(e.code).alias(f"lo{i}") for i, e in enumerate(pending_equal)],
                             *[F.max(e.code).alias(f"hi{i}") for i, e in enumerate(pending_equal)]).first()
        for i, e in enumerate(pending_equal):
            lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
            edges = bins.equal_width_edges(lo, hi, e.n) if lo is not None else []
            plan.bin_keys.append((f"{e.code}_bin", bins.interval_bin(F.col(e.code), edges), edges))
    return plan


def select_cells(cells: DataFrame, countries=None, ids=None) -> tuple[DataFrame, list[str]]:
    """Apply the cell list or country filter; return cells and leading keys."""
    if ids is not None:
        return filter_cell_ids(cells, ids), []
    codes = country_list(countries)
    if codes is None:
        return cells, []
    return cells.where(F.col("iso3").isin(codes)), ["iso3", "adm0_name"]


def summarise(
    cells: DataFrame,
    catalog: Catalog,
    indicators: Iterable[str],
    by: Iterable = (),
    countries=None,
    ids=None,
    n_cells: bool = False,
    bin_labels: bool = False,
    exact_breaks: bool = False,
) -> DataFrame:
    """Roll ``indicators`` up by zones, each by its catalog rule, rounded.

    Output columns: leading country keys (when a country filter applies),
    class keys, bin keys (with ``<code>_label`` if ``bin_labels``), then
    ``n_cells`` if asked, then the indicators in first-mention order. A class
    layer that is a zone too is returned once, as the zone.
    """
    selected, leading = select_cells(cells, countries, ids)
    plan = plan_zones(selected, catalog, by, exact_breaks)
    for cond in plan.filters:
        selected = selected.where(cond)
    keys = unique(leading + plan.class_keys)
    codes = [c for c in unique(indicators) if c not in keys]
    group_cols = [F.col(k) for k in keys] + [expr.alias(name) for name, expr, _ in plan.bin_keys]
    aggs = ([F.count(F.lit(1)).alias("n_cells")] if n_cells else []) + [rollup(catalog.get(c)) for c in codes]
    out = selected.groupBy(*group_cols).agg(*aggs) if group_cols else selected.agg(*aggs)
    if bin_labels:
        cols = [F.col(k) for k in keys]
        for name, _, edges in plan.bin_keys:
            cols += [F.col(name), bins.label_of_bin(F.col(name), edges).alias(f"{name[:-4]}_label")]
        out = out.select(*cols, *(["n_cells"] if n_cells else []), *codes)
    return out


def broadcast_zones(
    cells: DataFrame,
    catalog: Catalog,
    indicators: Iterable[str],
    by: Iterable,
    countries=None,
    ids=None,
    carry: Sequence[str] = ("cell_id", "x", "y"),
) -> DataFrame:
    """Every selected cell with its zone's rolled-up values.

    The zones are aggregated once (partial + final aggregate) and joined back
    on their keys with NULL-safe equality -- never a window, which would put a
    whole zone in one task. Adaptive execution broadcasts the zone table if it
    turns out small, and splits hot zones otherwise. A class layer that is a
    zone too is returned once, as the zone.
    """
    selected, leading = select_cells(cells, countries, ids)
    plan = plan_zones(selected, catalog, by)
    for cond in plan.filters:
        selected = selected.where(cond)
    keys = unique(leading + plan.class_keys)
    codes = [c for c in unique(indicators) if c not in keys]
    key_exprs = [F.col(k) for k in keys] + [expr.alias(name) for name, expr, _ in plan.bin_keys]
    names = plan.key_names if not leading else unique(leading + plan.key_names)
    keyed = selected.select(*unique(list(carry) + keys), *[expr.alias(n) for n, expr, _ in plan.bin_keys])
    zones = selected.groupBy(*key_exprs).agg(*[rollup(catalog.get(c)) for c in codes])
    zones = zones.select(*[F.col(k).alias(f"_z_{k}") for k in names], *codes)
    cond = [keyed[k].eqNullSafe(zones[f"_z_{k}"]) for k in names]
    joined = keyed.join(zones, cond, "inner")
    return joined.select(*unique(list(carry) + names), *codes)


def summarise_lists(cells: DataFrame, catalog: Catalog, lists: DataFrame, indicators: Iterable[str],
                    list_key: str = "pick_id") -> DataFrame:
    """Roll indicators up over every cell list at once, one row per list.

    Repeated ``(list, cell)`` rows collapse in a map-side aggregate first, so
    a much-repeated pair never reaches the join whole; ids that are no cell
    join to nothing. Lists with no matched cell still get a row
    (``n_cells`` 0, sums 0, other roll-ups NULL).
    """
    codes = unique(indicators)
    pairs = lists.select(list_key, "cell_id").dropDuplicates([list_key, "cell_id"])
    measured = cells.withColumn("_hit", F.lit(1))
    joined = pairs.join(measured, "cell_id", "left")
    return joined.groupBy(list_key).agg(F.count("_hit").alias("n_cells"),
                                        *[rollup(catalog.get(c)) for c in codes])
