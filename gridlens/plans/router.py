"""The routed request job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.api import query
from gridlens.sources.tables import read_query_shapes


def query_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """A geometry request through the router: maize and cassava over every requested shape."""
    return query(spark, data_dir, ["maiz_h", "cass_y", "aez5_clas"], wkt=read_query_shapes(spark, data_dir))
