"""Data rules that a cell table must keep, checked all at once.

The failing cells are written out, and the same pass over the table counts what it checks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridlens.functions.rollups import q, sql_string


@dataclass(frozen=True)
class Balance:
    """Two sides that must agree in every cell where both are known.

    ``left`` and ``right`` are SQL expressions over the cells' columns, ``allowed`` the largest
    difference, and ``where`` a condition that a cell must meet to be checked.
    """
    subject: str
    rule: str
    left: str
    right: str
    allowed: str
    where: str = "true"


def crop_balances(columns: Iterable[str]) -> list[Balance]:
    """The rules of every crop that has all the columns they need.

    Area and production are the sums of their irrigated and rainfed parts, within 0.1 %; yield is
    production over area in kg per hectare, within 1 as stored yields are whole numbers.
    """
    present = set(columns)
    found = []
    for crop in sorted(c[:4] for c in present if re.fullmatch(r"[a-z]{4}_h", c)):
        h, p, y = (q(f"{crop}_{m}") for m in "hpy")
        for rule, measure in (("area", "h"), ("production", "p")):
            parts = [f"{crop}_{water}_{measure}" for water in "ir"]
            if {f"{crop}_{measure}", *parts} <= present:
                total = q(f"{crop}_{measure}")
                found.append(Balance(crop, rule, total, " + ".join(map(q, parts)), f"0.001D * abs({total})"))
        if {f"{crop}_p", f"{crop}_y"} <= present:
            found.append(Balance(crop, "yield", y, f"try_divide({p}, {h}) * 1000", "1D", f"{h} > 0"))
    return found


def audit(cells: DataFrame, rules: Sequence[Balance], path: str, key: str = "cell_id") -> DataFrame:
    """Check all rules in one pass over the cells.

    Returns one row per rule: ``subject``, ``rule``, ``n_checked``, ``n_failed`` and ``worst``, the
    largest difference of a failing cell. Failing cells are written to ``path`` with their key,
    subject, rule and both sides.
    """
    spark = cells.sparkSession
    schema = "subject string, rule string, n_checked long, n_failed long, worst double"
    if not rules:
        return spark.createDataFrame([], schema)
    sides = []
    for k, r in enumerate(rules):
        sides += [f"CAST({r.left} AS DOUBLE) AS left{k}", f"CAST({r.right} AS DOUBLE) AS right{k}",
                  f"CASE WHEN {r.where} THEN abs(({r.left}) - ({r.right})) END AS off{k}", f"CAST({r.allowed} AS DOUBLE) AS allowed{k}"]
    compared = cells.selectExpr(q(key), *sides)
    counts = Observation()
    metrics = []
    for k in range(len(rules)):
        metrics += [F.expr(f"count(off{k}) AS checked{k}"), F.expr(f"count_if(off{k} > allowed{k}) AS failed{k}"),
                    F.expr(f"max(CASE WHEN off{k} > allowed{k} THEN off{k} END) AS worst{k}")]
    any_failed = " OR ".join(f"off{k} > allowed{k}" for k in range(len(rules)))
    rows = ", ".join(
        f"CASE WHEN off{k} > allowed{k} THEN named_struct('subject', {sql_string(r.subject)}, 'rule', {sql_string(r.rule)},"
        f" 'left', left{k}, 'right', right{k}) END" for k, r in enumerate(rules))
    compared.observe(counts, *metrics).where(any_failed) \
        .selectExpr(q(key), f"inline(array_compact(array({rows})))").write.parquet(path)
    found = counts.get
    return spark.createDataFrame(
        [(r.subject, r.rule, found.get(f"checked{k}") or 0, found.get(f"failed{k}") or 0, found.get(f"worst{k}")) for k, r in enumerate(rules)], schema)
