"""Similarity of units (provinces, districts or cells) to a reference unit.

For each indicator, a unit's term is ``|v - v_ref| / sd``, where ``sd`` is the
sample standard deviation of that indicator over all units; a class layer is
first turned into a flag, 1 when the unit's class equals the reference's.
Missing values and constant indicators add 0, so units with gaps look closer.
The score is the sum of terms; the reference scores 0.

Only one row (the reference) and one row of statistics reach the driver; they
return to the plan as literals, so no join against a one-row table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.ordering import number_rows


def reference_row(units: DataFrame, key: str, ref) -> dict:
    row = units.where(F.col(key) == F.lit(ref)).limit(1).collect()
    if not row:
        raise ValueError(f"reference unit {ref!r} not found")
    return row[0].asDict()


def same_class(c: str, ref_value) -> Column:
    """True when the unit's class equals the reference's; NULL when either is NULL."""
    if ref_value is None:
        return F.lit(None).cast("boolean")
    return F.when(F.col(c).isNull(), F.lit(None).cast("boolean")).otherwise(F.col(c) == F.lit(ref_value))


def attach_reference(units: DataFrame, key: str, ref, numeric: Sequence[str], classes: Sequence[str]) -> DataFrame:
    """Every unit with the reference's values (``ref_*``) and ``<class>_same`` flags."""
    r = reference_row(units, key, ref)
    return units.select(
        *units.columns,
        *[F.lit(r[c]).cast("double").alias(f"ref_{c}") for c in numeric],
        *[same_class(c, r[c]).alias(f"{c.split('_')[0]}_same") for c in classes])


def standardize(units: DataFrame, key: str, numeric: Sequence[str]) -> DataFrame:
    """Z-scores over units: NULL for NULL values, fewer than two values, or zero spread."""
    stats = units.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                      *[F.stddev_samp(c).alias(f"s_{c}") for c in numeric]).first()
    cols = []
    for c in numeric:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s is None or s == 0 or s != s:
            cols.append(F.lit(None).cast("double").alias(f"z_{c}"))
        else:
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"z_{c}"))
    return units.select(key, *cols)


def similarity_scores(units: DataFrame, key: str, ref, numeric: Sequence[str],
                      classes: Sequence[str] = ()) -> DataFrame:
    """``(key, score, position)``: units ranked by likeness to the reference unit."""
    r = reference_row(units, key, ref)
    values = {c: F.col(c).cast("double") for c in numeric}
    refs = {c: r[c] for c in numeric}
    for c in classes:
        values[c] = same_class(c, r[c]).cast("double")
        refs[c] = 1.0 if r[c] is not None else None
    scored = units.select(key, *[v.alias(f"v_{c}") for c, v in values.items()])
    sds = scored.agg(*[F.stddev_samp(f"v_{c}").alias(c) for c in values]).first()
    terms = []
    for c in values:
        sd, rv = sds[c], refs[c]
        if sd is None or sd != sd or sd == 0 or rv is None:
            continue
        terms.append(F.coalesce(F.abs(F.col(f"v_{c}") - F.lit(float(rv))) / F.lit(sd), F.lit(0.0)))
    score = F.lit(0.0)
    for t in terms:
        score = score + t
    out = scored.select(key, score.alias("score"))
    return number_rows(out, ["score", key]).select(key, "score", "position")
