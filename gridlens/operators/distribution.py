"""Distributions of indicator values: counts, quantiles, histograms, box plots.

Exact order statistics never sort a column or gather it into one task: values
are counted in ranges, and only the ranges that hold a wanted rank are looked
into again (see :func:`order_statistics`).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import bins
from gridlens.functions.rollups import mean_sql, q, sql_string

# Ranges that one pass cuts each open range into.
RANGES = 1024


def order_statistics(df: DataFrame, wanted: Mapping[str, Iterable[int]]) -> dict[tuple[str, int], float]:
    """The k-th smallest non-null value (from 1) of each column for the ranks ``wanted`` of it.

    Values are counted in ranges between the smallest and the largest, and the next pass looks only
    inside the ranges that hold a wanted rank. A range whose values are all equal, or of which the first
    or last value is wanted, is settled at once, so ties cost nothing; each pass narrows the rest about a
    thousandfold. A pass is one scan with a map-side aggregate: no column is sorted, stored or gathered.
    """
    found: dict[tuple[str, int], float] = {}
    ranks = {c: sorted(set(ks)) for c, ks in wanted.items() if ks}
    if not ranks:
        return found
    head = df.agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in ranks]).first()
    # Open ranges of each column: smallest and largest value inside, and how many values lie below.
    ranges = {c: [(float(head[c][0]), float(head[c][1]), 0, ks)] for c, ks in ranks.items()}
    while ranges:
        places = []
        for c, opened in ranges.items():
            v = f"CAST({q(c)} AS DOUBLE)"
            cases = " ".join(
                f"WHEN {v} BETWEEN {lo!r}D AND {hi!r}D THEN {i * RANGES} + least(CAST(({v} / 2 - {lo / 2!r}D) / {hi / 2 - lo / 2 or 1.0!r}D * {RANGES} AS INT), {RANGES - 1})"
                for i, (lo, hi, _, _) in enumerate(opened))
            places.append(f"named_struct('code', {sql_string(c)}, 'v', {v}, 'place', CASE {cases} END)")
        counts = df.selectExpr(f"inline(array({', '.join(places)}))").where("place IS NOT NULL").groupBy("code", "place").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        inside: dict[tuple[str, int], list] = {}
        for r in sorted(counts.collect(), key=lambda r: r["place"]):
            inside.setdefault((r["code"], r["place"] // RANGES), []).append(r)
        narrowed: dict[str, list] = {}
        for c, opened in ranges.items():
            for i, (_, _, below, ks) in enumerate(opened):
                for r in inside[c, i]:
                    first, last = below + 1, below + r["n"]
                    here = [k for k in ks if first <= k <= last]
                    found |= {(c, k): r["lo"] if k == first else r["hi"] for k in here if k in (first, last) or r["lo"] == r["hi"]}
                    if rest := [k for k in here if (c, k) not in found]:
                        narrowed.setdefault(c, []).append((r["lo"], r["hi"], below, rest))
                    below = last
        ranges = narrowed
    return found


def describe(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Count, missing count, min, quartiles (linear interpolation), mean and max per code."""
    spark = df.sparkSession
    aggs = []
    for c in codes:
        aggs += [F.count(F.col(c)).alias(f"n_{c}"), F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.expr(f"{mean_sql(q(c))} AS `mean_{c}`")]
    head = df.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    wanted = {}
    for c in codes:
        positions = [1 + p * (head[f"n_{c}"] - 1) for p in (0.25, 0.5, 0.75)] if head[f"n_{c}"] else []
        wanted[c] = [side(pos) for pos in positions for side in (math.floor, math.ceil)]
    stats = order_statistics(df, wanted)
    rows = []
    for c in codes:
        m = head[f"n_{c}"]
        qs = []
        for p in (0.25, 0.5, 0.75):
            if not m:
                qs.append(None)
                continue
            pos = 1 + p * (m - 1)
            lo, hi = stats[(c, math.floor(pos))], stats[(c, math.ceil(pos))]
            qs.append(lo + (pos - math.floor(pos)) * (hi - lo))
        rows.append((c, head["n"], head["n"] - m, head[f"min_{c}"], qs[0], qs[1], head[f"mean_{c}"], qs[2],
                     head[f"max_{c}"]))
    return spark.createDataFrame(rows, "code string, n long, n_missing long, min double, q1 double, "
                                       "median double, mean double, q3 double, max double")


def approx_quantiles(df: DataFrame, codes: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) and exact counts per code."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(*[F.struct(F.percentile_approx(c, probs, accuracy).alias("q"), F.count(c).alias("n")).alias(c)
                    for c in codes])
    long = wide.unpivot([], list(codes), "code", "s")
    return long.select("code", F.posexplode(F.arrays_zip(probs.alias("p"), F.coalesce(
        F.col("s.q"), F.array_repeat(F.lit(None).cast("double"), len(probabilities))).alias("value"))).alias("i", "z"),
        F.col("s.n").alias("n_values")).select("code", F.col("z.p").alias("p"), F.col("z.value").alias("value"),
                                               "n_values")


def histogram_bins(df: DataFrame, codes: Sequence[str], n: int = 30) -> tuple[dict, list[Column]]:
    """Round-number edges per code (from one min/max pass) and a bin-number column per code.

    Bins are ``(lo, hi]`` with the first also holding its lower edge; a
    constant column gets one bin ``[v, v]``; an all-NULL column gets none.
    """
    head = df.agg(*[F.min(c).alias(f"min_{c}") for c in codes], *[F.max(c).alias(f"max_{c}") for c in codes]).first()
    edges, bin_cols = {}, []
    for c in codes:
        lo, hi = head[f"min_{c}"], head[f"max_{c}"]
        if lo is None:
            continue
        e = [lo, lo] if hi == lo else bins.pretty_edges(lo, hi, n)
        edges[c] = e
        chain = f"CASE WHEN {q(c)} IS NULL THEN NULL WHEN {q(c)} <= {e[1]!r}D THEN 1"
        for k in range(2, len(e)):
            chain += f" WHEN {q(c)} <= {e[k]!r}D THEN {k}"
        bin_cols.append(F.expr(chain + f" END AS {q(c)}"))
    return edges, bin_cols


def _bin_frame(spark, edges: dict) -> DataFrame:
    """``(code, bin, lo, hi)`` for every bin: a few dozen rows per code."""
    return spark.createDataFrame(
        [(c, k, e[k - 1], e[k]) for c, e in edges.items() for k in range(1, len(e))],
        "code string, bin int, lo double, hi double")


def histogram(df: DataFrame, codes: Sequence[str], n: int = 30) -> DataFrame:
    """Counts in round-number bins ``(lo, hi]`` (the first also holds its lower edge)."""
    spark = df.sparkSession
    edges, bin_cols = histogram_bins(df, codes, n)
    schema = "code string, bin int, lo double, hi double, count long"
    if not edges:
        return spark.createDataFrame([], schema)
    binned = df.select(*bin_cols).unpivot([], list(edges), "code", "bin").where(F.col("bin").isNotNull())
    counts = binned.groupBy("code", "bin").agg(F.count(F.lit(1)).alias("count"))
    out = _bin_frame(spark, edges).join(counts, ["code", "bin"], "left")
    return out.select("code", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histogram_by_zone(df: DataFrame, codes: Sequence[str], zone: str, n: int = 30) -> DataFrame:
    """Counts per zone in the same round-number bins for every zone.

    The edges come from the whole selection, so zones can be compared bin by
    bin; ``share`` is the bin's part of the zone's non-null values. Bins
    where a zone has no values are left out (listing them would pair every
    zone with every bin). The counts are a partial and final aggregate on
    ``(zone, code, bin)``; the share's window holds one zone's bins of one
    code, a few dozen rows.
    """
    spark = df.sparkSession
    edges, bin_cols = histogram_bins(df, codes, n)
    schema = f"{zone} string, code string, bin int, lo double, hi double, count long, share double"
    if not edges:
        return spark.createDataFrame([], schema)
    binned = df.select(zone, *bin_cols).unpivot([zone], list(edges), "code", "bin").where(F.col("bin").isNotNull())
    counts = binned.groupBy(zone, "code", "bin").agg(F.count(F.lit(1)).alias("count"))
    zone_total = F.sum("count").over(Window.partitionBy(zone, "code"))
    out = counts.join(F.broadcast(_bin_frame(spark, edges)), ["code", "bin"])
    return out.select(zone, "code", "bin", "lo", "hi", F.col("count").cast("long").alias("count"),
                      (F.col("count") / zone_total).alias("share"))


def boxplot(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Median, Tukey hinges, whiskers at 1.5 hinge spreads and outlier counts per code."""
    spark = df.sparkSession
    head = df.agg(*[F.count(F.col(c)).alias(c) for c in codes]).first()
    plan = {}
    for c in codes:
        n = head[c]
        if not n:
            continue
        h = math.floor((n + 3) / 2) / 2
        pos = {"lh": (math.floor(h), math.ceil(h)), "uh": (math.floor(n + 1 - h), math.ceil(n + 1 - h)),
               "med": (math.floor((n + 1) / 2), math.ceil((n + 1) / 2))}
        plan[c] = pos
    stats = order_statistics(df, {c: [k for pair in pos.values() for k in pair] for c, pos in plan.items()})
    marks = {}
    for c, pos in plan.items():
        marks[c] = {k: (stats[(c, a)] + stats[(c, b)]) / 2 for k, (a, b) in pos.items()}
    aggs = []
    for c, m in marks.items():
        spread = m["uh"] - m["lh"]
        lo_fence, hi_fence = m["lh"] - 1.5 * spread, m["uh"] + 1.5 * spread
        aggs += [F.min(F.when(F.col(c) >= lo_fence, F.col(c))).alias(f"lw_{c}"),
                 F.max(F.when(F.col(c) <= hi_fence, F.col(c))).alias(f"uw_{c}")]
    whisk = df.agg(*aggs).first() if aggs else {}
    aggs = []
    for c in marks:
        lw, uw = whisk[f"lw_{c}"], whisk[f"uw_{c}"]
        aggs.append(F.count(F.when((F.col(c) < lw) | (F.col(c) > uw), 1)).alias(c))
    outs = df.agg(*aggs).first() if aggs else {}
    rows = []
    for c in codes:
        if c not in marks:
            rows.append((c, 0, None, None, None, None, None, None))
            continue
        m = marks[c]
        rows.append((c, head[c], whisk[f"lw_{c}"], m["lh"], m["med"], m["uh"], whisk[f"uw_{c}"], outs[c]))
    return spark.createDataFrame(rows, "code string, n long, lower_whisker double, lower_hinge double, "
                                       "median double, upper_hinge double, upper_whisker double, n_out long")
