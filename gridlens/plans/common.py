"""Shared loading for the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.catalog import Catalog
from gridlens.sources.tables import read_cells


def cells_and_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Catalog]:
    return read_cells(spark, data_dir), Catalog.load(spark, data_dir)
