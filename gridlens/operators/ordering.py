"""Distributed row numbering for results returned with an explicit position.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned and sorted by Spark, numbered within each range
partition, and shifted by the row counts of the partitions before it (one
small count per partition, the only thing collected).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import cut_lineage


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order`` (within ``by`` groups).

    With ``by``, numbering restarts per group. The order must be total (ties
    broken by a unique column) for the numbering to be deterministic.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    if by:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    # Materialised once: the range bounds come from sampling, so the counts and
    # the numbering must read the very same partitions.
    ranged = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("int"))
    spark = df.sparkSession
    offs = spark.createDataFrame(offsets, "_pid int, _off long")
    out = local.join(F.broadcast(offs), "_pid").withColumn(name, (F.col("_off") + F.col("_n")).cast("int"))
    return out.drop("_pid", "_n", "_off")
