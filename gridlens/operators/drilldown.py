"""One report over several nested levels of units, from one scan of the cells.

Cells are first summed up to the finest units, as the two terms of each roll-up and as the number of
cells of each class. Sums and class counts of small units add up to those of larger ones, so grouping
sets over this small table give every level its own correct ratios, means and dominant classes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.rollups import q, round_to_catalog, rollup_terms, sql_string
from gridlens.operators.filters import WHOLE_REGION, unique
from gridlens.sources.catalog import Catalog

# Sums are kept as multiples of 2^-20 and what is left below, so that they do not depend on the order of the cells.
_GRAIN = "9.5367431640625E-7"


def drilldown(cells: DataFrame, catalog: Catalog, indicators: Sequence[str], levels: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Roll indicators up for the whole region and for the units of every level.

    ``levels`` maps each level's name to its code and name column, from large units to small ones; a
    unit is told apart by its code and those above it. Returns ``level``, the code columns (NULL below
    a row's level; the first is the region's code for the region), ``name`` (the smallest, if a unit
    has several), ``n_cells`` and the indicators, rounded. Custom roll-ups raise: they do not add up.
    """
    codes = unique(indicators)
    rows = ["'', CAST(NULL AS STRING), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"]
    terms = {}
    for code in codes:
        indicator = catalog.get(code)
        terms[code] = rollup_terms(indicator)
        if terms[code] is not None:
            rows.append(f"{sql_string(code)}, CAST(NULL AS STRING), CAST({terms[code].numerator} AS DOUBLE), CAST({terms[code].denominator} AS DOUBLE)")
        elif (indicator.kind or "") == "CUSTOM":
            raise ValueError(f"{code}: a custom roll-up cannot be added up over levels")
        else:
            rows.append(f"{sql_string(code)}, {q(code)}, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)")
    keys = [code for code, _ in levels.values()]
    names = [F.min(name).alias(f"_name{k}") for k, (_, name) in enumerate(levels.values())]
    long = cells.selectExpr(*map(q, unique(c for pair in levels.values() for c in pair)),
                            f"stack({len(rows)}, {', '.join(rows)}) AS (_code, _class, _num, _den)")
    parts = {"_nh": f"_num - _num % {_GRAIN}", "_nl": f"_num % {_GRAIN}", "_dh": f"_den - _den % {_GRAIN}", "_dl": f"_den % {_GRAIN}"}
    units = long.groupBy(*keys, "_code", "_class").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.expr(e)).alias(c) for c, e in parts.items()], *names)

    sets = [[*keys[:depth], "_code", "_class"] for depth in range(len(keys) + 1)]
    depth = len(keys) - sum((F.grouping(key) for key in keys), F.lit(0))
    merged = units.groupingSets(sets, *keys, "_code", "_class").agg(
        depth.alias("_depth"), *[F.sum(c).alias(c) for c in ("_n", *parts)], *[F.min(f"_name{k}").alias(f"_name{k}") for k in range(len(keys))])

    own = lambda code, value: F.when(F.col("_code") == code, value)
    num, den = F.col("_nh") + F.col("_nl"), F.col("_dh") + F.col("_dl")
    values = []
    for code in codes:
        t = terms[code]
        if t is None:
            ranked = own(code, F.when(F.col("_class").isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("_class").alias("value"))))
            values.append(F.min(ranked)["value"].alias(code))
            continue
        value = {"sum": F.coalesce(num, F.lit(0.0)), "mean": F.try_divide(num, den),
                 "ratio": F.try_divide(F.coalesce(num, F.lit(0.0)), den) * t.scale}.get(t.finish, F.lit(None).cast("double"))
        values.append(round_to_catalog(F.max(own(code, value)), catalog.get(code)).alias(code))
    out = merged.groupBy("_depth", *keys).agg(F.max(own("", F.col("_n"))).alias("n_cells"), *values,
                                             *[F.min(f"_name{k}").alias(f"_name{k}") for k in range(len(keys))])
    level = F.element_at(F.array(F.lit("region"), *map(F.lit, levels)), F.col("_depth") + 1)
    name = F.element_at(F.array(F.lit(None).cast("string"), *[F.col(f"_name{k}") for k in range(len(keys))]), F.col("_depth") + 1)
    first = F.when(F.col("_depth") == 0, F.lit(WHOLE_REGION)).otherwise(F.col(keys[0])).alias(keys[0])
    return out.select(level.alias("level"), first, *keys[1:], name.alias("name"), "n_cells", *codes)
