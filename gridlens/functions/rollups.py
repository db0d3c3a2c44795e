"""Catalog roll-ups as Spark aggregate expressions.

Each indicator's catalog entry names its roll-up kind and formula:

* ``SUM``      ``SUM(c)``: sum of non-null values, 0 when there are none.
* ``AVG``      ``AVG(c)``: mean of non-null values, NULL when none.
* ``WGHTD``    either ``SUM(a)/SUM(b)*k`` -- a scaled ratio of two sums, each
               over its own non-null values, NULL when the denominator sum is
               0 or empty -- or ``SUM(v*w)/SUM(w)`` -- the mean of ``v``
               weighted by ``w`` over the cells where both are non-null.
* ``DOMINANT`` the most frequent non-null class, ties to the smallest class in
               byte order, NULL when none.
* ``CUSTOM``   any Spark SQL aggregate expression stored in the formula; the
               catalog is trusted input.

All of them are built-in aggregates, so Spark runs them as a partial
(map-side) and a final aggregate in one pass over the cells.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.sources.catalog import Indicator

_ONE = r"\s*(\w+)\s*"
SUM_FORMULA = re.compile(rf"^\s*SUM\({_ONE}\)\s*$", re.I)
AVG_FORMULA = re.compile(rf"^\s*(?:AVG|MEAN)\({_ONE}\)\s*$", re.I)
RATIO_FORMULA = re.compile(
    rf"^\s*SUM\({_ONE}\)\s*/\s*SUM\({_ONE}\)\s*(?:\*\s*([0-9.eE+-]+)\s*)?$", re.I)
WEIGHTED_FORMULA = re.compile(rf"^\s*SUM\({_ONE}\*{_ONE}\)\s*/\s*SUM\({_ONE}\)\s*$", re.I)

# Columns that are never rounded, whatever their catalog precision.
UNROUNDED = frozenset({"x", "y"})


# Grain of the exact part of a split sum: 2^-20, written exactly.
_GRAIN = "9.5367431640625E-7"


def q(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def exact_sum_sql(e: str) -> str:
    """Sum of doubles that does not depend on the order of the rows.

    Each value is split into a multiple of 2^-20 and a remainder below it
    (``%`` on doubles is exact). The multiples add up exactly while partial
    sums stay below 2^33; the tiny remainders carry the rest. The result is
    the correctly rounded sum in practice, so a rounded mean or total is the
    same however Spark partitions the cells. NULL when there are no values.
    """
    return f"(sum(({e}) - (({e}) % {_GRAIN})) + sum(({e}) % {_GRAIN}))"


def sum_sql(e: str) -> str:
    return f"coalesce({exact_sum_sql(e)}, 0D)"


def mean_sql(e: str) -> str:
    return f"try_divide({exact_sum_sql(e)}, CAST(count({e}) AS DOUBLE))"


def ratio_sql(numerator: str, denominator: str, scale: float = 1.0) -> str:
    ratio = f"try_divide({sum_sql(q(numerator))}, {exact_sum_sql(q(denominator))})"
    return f"({ratio} * {float(scale)!r}D)" if scale != 1.0 else ratio


def weighted_mean_sql(value: str, weight: str) -> str:
    v, w = q(value), q(weight)
    return f"try_divide({exact_sum_sql(f'{v} * {w}')}, {exact_sum_sql(f'CASE WHEN {v} IS NOT NULL THEN {w} END')})"


def dominant_sql(code: str) -> str:
    return f"mode({q(code)}, true)"


def dominant(c: Column) -> Column:
    return F.mode(c, deterministic=True)


def rollup_sql(ind: Indicator) -> str:
    """The unrounded aggregate of one indicator as a Spark SQL expression."""
    kind = (ind.kind or "").upper()
    formula = ind.formula or ""
    if kind == "DOMINANT" or (ind.is_class and kind in ("", "DOMINANT")):
        return dominant_sql(ind.code)
    if kind == "SUM":
        m = SUM_FORMULA.match(formula)
        return sum_sql(q(m.group(1) if m else ind.code))
    if kind == "AVG":
        m = AVG_FORMULA.match(formula)
        return mean_sql(q(m.group(1) if m else ind.code))
    if kind == "WGHTD":
        m = WEIGHTED_FORMULA.match(formula)
        if m and m.group(2).lower() == m.group(3).lower():
            return weighted_mean_sql(m.group(1), m.group(2))
        m = RATIO_FORMULA.match(formula)
        if m:
            return ratio_sql(m.group(1), m.group(2), float(m.group(3)) if m.group(3) else 1.0)
        raise ValueError(f"{ind.code}: unsupported weighted formula {formula!r}")
    if kind == "CUSTOM":
        if not formula:
            raise ValueError(f"{ind.code}: custom roll-up without a formula")
        return formula
    raise ValueError(f"{ind.code}: unknown roll-up kind {ind.kind!r}")


def rollup_expr(ind: Indicator) -> Column:
    """The unrounded aggregate expression of one indicator."""
    return F.expr(rollup_sql(ind))


@dataclass(frozen=True)
class RollupTerms:
    """A roll-up written as two per-cell terms and a finishing rule.

    Every SUM, AVG and WGHTD roll-up is ``finish(sum(numerator),
    sum(denominator))``: a sum keeps the numerator sum (0 when empty); a
    ratio divides the sums and scales; a mean divides the numerator sum by
    the denominator sum, where the denominator counts (or weighs) only the
    cells whose numerator is present. Writing roll-ups this way lets many
    indicators share one fixed aggregate over ``(zone, code)`` rows.
    """
    numerator: str
    denominator: str
    finish: str  # "sum", "ratio", "mean" or "none" (no usable formula: NULL)
    scale: float = 1.0


def rollup_terms(ind: Indicator) -> RollupTerms | None:
    """The per-cell terms of a SUM, AVG or WGHTD roll-up; None for others."""
    kind = (ind.kind or "").upper()
    formula = ind.formula or ""
    none = "CAST(NULL AS DOUBLE)"
    if ind.is_class or kind in ("DOMINANT", "CUSTOM"):
        return None
    if kind == "SUM":
        m = SUM_FORMULA.match(formula)
        return RollupTerms(q(m.group(1) if m else ind.code), none, "sum")
    if kind == "AVG":
        m = AVG_FORMULA.match(formula)
        v = q(m.group(1) if m else ind.code)
        return RollupTerms(v, f"CASE WHEN {v} IS NOT NULL THEN 1D END", "mean")
    if kind == "WGHTD":
        m = WEIGHTED_FORMULA.match(formula)
        if m and m.group(2).lower() == m.group(3).lower():
            v, w = q(m.group(1)), q(m.group(2))
            return RollupTerms(f"{v} * {w}", f"CASE WHEN {v} IS NOT NULL THEN {w} END", "mean")
        m = RATIO_FORMULA.match(formula)
        if m:
            return RollupTerms(q(m.group(1)), q(m.group(2)), "ratio", float(m.group(3)) if m.group(3) else 1.0)
        # A weighted roll-up without a readable formula has no value.
        return RollupTerms(none, none, "none")
    return None


def round_to_catalog(c: Column, ind: Indicator | None, name: str | None = None) -> Column:
    """Round a numeric result to its catalog ``dec``, ties to even.

    ``bround`` rounds the decimal form of the double, so 1.25 at one place
    gives 1.2. ``x`` and ``y`` and classes are never rounded.
    """
    code = name or (ind.code if ind else None)
    if ind is None or ind.is_class or ind.dec is None or code in UNROUNDED:
        return c
    return F.bround(c, int(ind.dec))


def rounded_sql(ind: Indicator, e: str) -> str:
    if ind.is_class or ind.dec is None or ind.code in UNROUNDED:
        return e
    return f"bround({e}, {int(ind.dec)})"


def rollup(ind: Indicator, alias: str | None = None, cast: str | None = None) -> Column:
    """Rounded roll-up of one indicator, named after its code (one expression, one call)."""
    e = rounded_sql(ind, rollup_sql(ind))
    if cast:
        e = f"CAST({e} AS {cast})"
    return F.expr(f"{e} AS {q(alias or ind.code)}")


def sql_string(value) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map(pairs: dict) -> Column:
    """A string-to-string map literal built in one expression."""
    if not pairs:
        return F.expr("map()").cast("map<string,string>")
    return F.expr("map(" + ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in pairs.items()) + ")")
