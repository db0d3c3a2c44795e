"""Map styling data: legend stops, ramp steps and class codes.

Stops come from the catalog when it has breaks; otherwise from the data
(sorted distinct classes, or round-number edges over the value range). Only
per-layer scalars (minimum, maximum) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import bins
from gridlens.functions.rollups import q, sql_string
from gridlens.operators.ordering import number_rows
from gridlens.sources.catalog import Catalog, Indicator

# No-data code of class rasters and encoded class layers.
CLASS_NODATA = 255


def class_position(c: str, labels: Sequence[str] | None) -> Column:
    """0-based position of the class in the catalog labels; NULL when missing or unlisted."""
    if not labels:
        return F.lit(None).cast("int")
    arr = "array(" + ", ".join(sql_string(s) for s in labels) + ")"
    return F.expr(f"CAST(nullif(array_position({arr}, {q(c)}), 0) - 1 AS INT)")


def encode_class(code: str, labels: Sequence[str] | None, nodata: int = CLASS_NODATA) -> Column:
    return F.coalesce(class_position(code, labels), F.lit(nodata)).cast("int")


def ramp_step(v: Column, lo: float | None, hi: float | None, steps: int = 100) -> Column:
    """1..steps position of ``v`` on a ramp over ``[lo, hi]``; 1 when the range is empty."""
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    # least() skips NULLs, so a missing value is kept NULL explicitly.
    step = F.least(F.lit(steps), F.lit(1) + F.floor(F.lit(float(steps)) * (v - F.lit(lo)) / F.lit(hi - lo)))
    return F.when(v.isNotNull(), step).cast("int")


def legend_stops(cells: DataFrame, catalog: Catalog, layers: Sequence[str], intervals: int = 8) -> DataFrame:
    """``(code, position, stop, label, color)`` of each layer, from one scan for all value ranges.

    Layers that are no column of ``cells`` have their catalog stops only.
    """
    spark = cells.sparkSession
    inds = [catalog.get(c) for c in layers]
    present = set(cells.columns)
    continuous = [i.code for i in inds if not i.is_class and i.code in present]
    head = cells.agg(*[F.min(c).alias(f"min_{c}") for c in continuous],
                     *[F.max(c).alias(f"max_{c}") for c in continuous]).first().asDict() if continuous else {}
    rows = []
    for ind in inds:
        stops: list[tuple[float, str | None, str | None]] = []
        if ind.breaks:
            labels, colors = list(ind.labels or ()), list(ind.colors or ())
            for k, b in enumerate(ind.breaks):
                stops.append((float(b), labels[k] if k < len(labels) else None, colors[k] if k < len(colors) else None))
            if not ind.is_class and head.get(f"max_{ind.code}") is not None:
                top = float(math.ceil(head[f"max_{ind.code}"]))
                if top > stops[-1][0]:
                    stops.append((top, None, stops[-1][2]))
        elif ind.is_class:
            continue  # its stops are the classes found in the cells
        else:
            lo, hi = head.get(f"min_{ind.code}"), head.get(f"max_{ind.code}")
            if lo is not None:
                edges = [lo] if hi == lo else bins.pretty_edges(lo, hi, intervals)[1:]
                stops = [(float(e), None, None) for e in edges]
                top = float(math.ceil(hi))
                if not stops or top > stops[-1][0]:
                    stops.append((top, None, None))
        rows += [(ind.code, k, s, lab, col) for k, (s, lab, col) in enumerate(stops)]
    out = spark.createDataFrame(rows, "code string, position int, stop double, label string, color string")
    for ind in inds:
        if ind.is_class and not ind.breaks and ind.code in present:
            found = number_rows(cells.select(F.col(ind.code).alias("label")).where("label IS NOT NULL").distinct(), ["label"])
            position = F.col("position") - 1
            out = out.union(found.select(F.lit(ind.code), position, position.cast("double"), "label", F.lit(None).cast("string")))
    return out


def map_layer(cells: DataFrame, catalog: Catalog, layers: Sequence[str], steps: int = 100) -> DataFrame:
    """``(code, cell_id, x, y, step, class_index)`` for each layer and cell, from one scan after that for the ranges."""
    inds: list[Indicator] = [catalog.get(c) for c in layers]
    continuous = [i.code for i in inds if not i.is_class]
    head = cells.agg(*[F.min(c).alias(f"min_{c}") for c in continuous],
                     *[F.max(c).alias(f"max_{c}") for c in continuous]).first() if continuous else {}
    placed, none = [], F.lit(None).cast("int")
    for ind in inds:
        step = none if ind.is_class else ramp_step(F.col(ind.code), head[f"min_{ind.code}"], head[f"max_{ind.code}"], steps)
        index = class_position(ind.code, ind.labels) if ind.is_class else none
        placed.append(F.struct(F.lit(ind.code).alias("code"), step.alias("step"), index.alias("class_index")))
    return cells.select("cell_id", "x", "y", F.inline(F.array(*placed))).select("code", "cell_id", "x", "y", "step", "class_index")
