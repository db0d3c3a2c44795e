"""Broadcast joins with a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BROADCAST_BYTES = 64 << 20


def sent_if_small(df: DataFrame, text: Column) -> DataFrame:
    """Mark a stored table for broadcast if its text is within BROADCAST_BYTES; otherwise Spark shuffles it."""
    size = df.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
