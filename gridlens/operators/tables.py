"""Long tables of many indicators rolled up at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.rollups import exact_sum_sql, literal_map, q, rollup, rollup_terms, sql_string
from gridlens.sources.catalog import Catalog

COORDINATES = ("x", "y")


def published_continuous(cells: DataFrame, catalog: Catalog) -> list[str]:
    """Published continuous catalog codes that are columns of ``cells`` (not x, y)."""
    columns = set(cells.columns)
    return [i.code for i in catalog
            if i.published and not i.is_class and i.code in columns and i.code not in COORDINATES]


def long_rollup_table(cells: DataFrame, catalog: Catalog, keys: Sequence[str],
                      codes: Sequence[str] | None = None, with_rollup: bool = False) -> DataFrame:
    """``(keys..., code, [rollup], value)`` for many indicators in one pass.

    Each cell is turned into one ``(code, numerator, denominator)`` row per
    indicator by a single ``stack`` generator, and one fixed aggregate sums
    both terms per ``(keys, code)``. The plan stays small and inside
    whole-stage code generation however many indicators there are, and the
    map-side partial aggregate shrinks each task's output to one row per
    zone and code before the shuffle. Roll-ups that are not sums of terms
    (a custom expression) are aggregated separately and appended. A
    weighted roll-up whose catalog formula cannot be read gets NULL values
    rather than failing the whole table.
    """
    codes = list(codes) if codes is not None else published_continuous(cells, catalog)
    terms = {c: rollup_terms(catalog.get(c)) for c in codes}
    stacked = [c for c in codes if terms[c] is not None]
    others = [c for c in codes if terms[c] is None]
    parts = []
    if stacked:
        rows = ", ".join(
            f"{sql_string(c)}, CAST({terms[c].numerator} AS DOUBLE), CAST({terms[c].denominator} AS DOUBLE)"
            for c in stacked)
        long = cells.selectExpr(*[q(k) for k in keys], f"stack({len(stacked)}, {rows}) AS (code, num, den)")
        sums = long.groupBy(*keys, "code").agg(F.expr(exact_sum_sql("num")).alias("sn"),
                                               F.expr(exact_sum_sql("den")).alias("sd"))
        finish = literal_map({c: terms[c].finish for c in stacked})[F.col("code")]
        scale = literal_map({c: repr(terms[c].scale) for c in stacked})[F.col("code")].cast("double")
        value = (F.when(finish == "sum", F.coalesce("sn", F.lit(0.0)))
                 .when(finish == "ratio", F.try_divide(F.coalesce("sn", F.lit(0.0)), F.col("sd")) * scale)
                 .when(finish == "mean", F.try_divide("sn", "sd")))
        parts.append(sums.select(*keys, "code", _round_by_code(value, catalog, stacked).alias("value")))
    if others:
        wide = cells.groupBy(*keys).agg(*[rollup(catalog.get(c), cast="double") for c in others])
        parts.append(wide.unpivot(list(keys), others, "code", "value"))
    if not parts:
        raise ValueError("no indicators to roll up")
    long = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if not with_rollup:
        return long
    kinds = literal_map({c: catalog.get(c).extra.get("agg_type") for c in codes})
    return long.select(*keys, "code", kinds[F.col("code")].alias("rollup"), "value")


def _round_by_code(value, catalog: Catalog, codes: Sequence[str]):
    """Round ``value`` to the catalog precision of the row's code, ties to even.

    ``bround`` takes a constant scale, so there is one branch per distinct
    precision (a handful).
    """
    decs = {c: catalog.get(c).dec for c in codes}
    dec_of = literal_map({c: str(d) for c, d in decs.items() if d is not None})[F.col("code")].cast("int")
    out = None
    for d in sorted({d for d in decs.values() if d is not None}):
        out = (F.when(dec_of == d, F.bround(value, int(d))) if out is None
               else out.when(dec_of == d, F.bround(value, int(d))))
    return value if out is None else out.otherwise(value)
