"""Disk space of steps that are done."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def drop_old_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps, whose results are stored elsewhere.

    Spark does so once the objects that refer to them are collected, which can take half an hour by itself.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
