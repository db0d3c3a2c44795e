"""Analogues: for every unit, the most alike units elsewhere.

Scores are those of :mod:`gridlens.operators.similarity`, with each unit in turn as the reference. The
units are cut into blocks of bounded size. Every unit visits every block (a join on the block's
number) and leaves it with its few best matches, so no task sees more than some units beside one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import cut_lineage

UNITS_PER_BLOCK = 1000


def _class_weights(units: DataFrame, code: str, known: int) -> DataFrame:
    """``(<code>, _w_<code>)``: one over the spread of the flag "is of this class" over all units with a class."""
    k = F.col("count").cast("double")
    spread = F.sqrt(k * (known - k) / (F.lit(float(known)) * (known - 1)))
    weight = F.when(k < known, 1 / spread).otherwise(0.0) if known > 1 else F.lit(0.0)
    return units.where(F.col(code).isNotNull()).groupBy(code).count().select(code, weight.alias(f"_w_{code}"))


def analogues(units: DataFrame, keys: Sequence[str], apart: str, numeric: Sequence[str],
              classes: Sequence[str] = (), k: int = 5) -> DataFrame:
    """The ``k`` most alike units of another ``apart`` for every unit, best first.

    Returns the keys, ``position``, ``match_<key>`` and ``score``, rounded to nine decimals; equal
    scores are ordered by the match's keys. Missing values and indicators without spread add 0.
    """
    stats = units.agg(F.count(F.lit(1)).alias("n"), *[F.stddev_samp(c).alias(f"s_{c}") for c in numeric],
                      *[F.count(c).alias(f"n_{c}") for c in classes]).first()
    for c in classes:
        units = units.join(_class_weights(units, c, stats[f"n_{c}"]), c, "left")
    blocks = max(ceil(stats["n"] / UNITS_PER_BLOCK), 1)
    units = cut_lineage(units.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks))))

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("_block")
    refs = units.drop("_block").select(*[F.col(c).alias(f"_r_{c}") for c in units.columns if c != "_block"], every_block)
    pairs = refs.join(units, "_block").where(F.col(apart) != F.col(f"_r_{apart}"))
    score = F.lit(0.0)
    for c in numeric:
        if stats[f"s_{c}"]:
            score += F.coalesce(F.abs(F.col(c) - F.col(f"_r_{c}")) / F.lit(stats[f"s_{c}"]), F.lit(0.0))
    for c in classes:
        # The reference's own flag is 1, so only another class is at a distance.
        score += F.when(F.col(c) != F.col(f"_r_{c}"), F.col(f"_r__w_{c}")).otherwise(0.0)
    scored = pairs.select(*[F.col(f"_r_{c}").alias(c) for c in keys], *[F.col(c).alias(f"match_{c}") for c in keys],
                          F.round(score, 9).alias("score"))
    best = Window.partitionBy(*keys).orderBy("score", *[f"match_{c}" for c in keys])
    ranked = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select(*keys, "position", *[f"match_{c}" for c in keys], "score")
