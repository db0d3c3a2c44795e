"""Interval bins for continuous layers used as zones.

Bin ``k`` (1-based) is the right-closed interval ``(e_k, e_(k+1)]``. Values at
or below the first edge, above the last, or NULL get a NULL bin and their
cells are kept. Edges are few and known on the driver, so a bin is a short
``CASE`` chain that stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def interval_bin(value: Column, edges: list[float]) -> Column:
    """1-based right-closed interval index of ``value`` over sorted ``edges``."""
    edges = sorted(edges)
    if len(edges) < 2:
        return F.lit(None).cast("int")
    chain = F.when(value <= F.lit(edges[0]), F.lit(None).cast("int"))
    for k, hi in enumerate(edges[1:], start=1):
        chain = chain.when(value <= F.lit(hi), F.lit(k))
    return chain.otherwise(F.lit(None).cast("int"))


def plain_number(v: float) -> str:
    """A break written in plain digits: no exponent, no needless decimal point."""
    if float(v).is_integer():
        return str(int(v))
    text = repr(float(v))
    if "e" in text or "E" in text:
        text = f"{v:.17f}".rstrip("0").rstrip(".")
    return text


def interval_labels(edges: list[float]) -> list[str]:
    edges = sorted(edges)
    return [f"({plain_number(lo)},{plain_number(hi)}]" for lo, hi in zip(edges, edges[1:])]


def label_of_bin(bin_col: Column, edges: list[float]) -> Column:
    labels = interval_labels(edges)
    if not labels:
        return F.lit(None).cast("string")
    return F.try_element_at(F.array(*[F.lit(s) for s in labels]), bin_col)


def edge_of_bin(bin_col: Column, edges: list[float], upper: bool) -> Column:
    edges = sorted(edges)
    picked = edges[1:] if upper else edges[:-1]
    if not picked:
        return F.lit(None).cast("double")
    return F.try_element_at(F.array(*[F.lit(float(e)) for e in picked]), bin_col)


def equal_width_edges(lo: float, hi: float, n: int) -> list[float]:
    """``n`` equal intervals over ``[lo, hi]``, outer edges widened by a thousandth of the range."""
    d = hi - lo
    edges = [lo + k * d / n for k in range(n + 1)]
    edges[0] -= d / 1000.0
    edges[-1] += d / 1000.0
    return edges


def pretty_step(lo: float, hi: float, n: int) -> float:
    """A round step (1, 2, 5 or 10 times a power of ten) for about ``n`` intervals."""
    w = (hi - lo) / n
    b = 10.0 ** math.floor(math.log10(w))
    r = w / b
    if r < 1.4:
        return b
    if r < 2.8:
        return 2 * b
    if r < 7:
        return 5 * b
    return 10 * b


def pretty_edges(lo: float, hi: float, n: int) -> list[float]:
    """Round-number edges from ``floor(lo/step)*step`` to ``ceil(hi/step)*step``."""
    step = pretty_step(lo, hi, n)
    first, last = math.floor(lo / step), math.ceil(hi / step)
    return [k * step for k in range(first, last + 1)]
