"""Tabular sinks: CSV, JSON Lines, GeoJSON features and labelled Parquet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Spark's CSV writer trims values by default and its reader splits quoted line
# breaks; these options write text and read it back exactly as it is.
CSV_FIDELITY = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True, "escape": '"'}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """CSV folder with a header line and no row index; NULL as an empty field, empty text as ``""``."""
    df.write.mode("overwrite").options(**CSV_FIDELITY).option("header", True).option("nullValue", "") \
        .option("emptyValue", '""').option("encoding", "UTF-8").csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame:
    """Rows as ``write_csv`` wrote them. A bare field is NULL; NUL stands for it, which text does not hold.

    With ``base``, folders between it and ``path`` named ``column=value`` become columns.
    """
    reader = spark.read.schema(schema).options(**CSV_FIDELITY).option("header", True).option("nullValue", "\0")
    return (reader.option("basePath", base) if base else reader).csv(path)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """One JSON object per line; a NULL value leaves its name out of the object."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_point_features(df: DataFrame, path: str, properties: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """One GeoJSON Point feature per row and per line (GeoJSON text sequence).

    Returns ``lon``, ``lat`` and the properties read back from the features.
    """
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(x), F.col(y)).alias("coordinates")).alias("geometry"),
        F.struct(*properties).alias("properties"))
    df.select(F.to_json(feature).alias("value")).write.mode("overwrite").text(path)
    props = df.select(*properties).schema.simpleString()
    schema = f"type string, geometry struct<type:string,coordinates:array<double>>, properties {props}"
    parsed = df.sparkSession.read.text(path).select(F.from_json("value", schema).alias("f"))
    return parsed.select(F.col("f.properties")[properties[0]].alias(properties[0]),
                         F.col("f.geometry.coordinates")[0].alias("lon"), F.col("f.geometry.coordinates")[1].alias("lat"),
                         *[F.col("f.properties")[p].alias(p) for p in properties[1:]])


def write_labelled(df: DataFrame, path: str, labels: Mapping[str, tuple[str | None, str | None]],
                   dataset_label: str, dated: dt.date) -> DataFrame:
    """Parquet whose columns carry a label and unit as metadata, with a dataset record.

    The dataset label and date go to ``<path>/_dataset`` (JSON), which table
    readers skip as a hidden folder.
    """
    cols = []
    for c in df.columns:
        label, unit = labels.get(c, (c, None))
        meta = {"label": label if label is not None else c}
        if unit is not None:
            meta["unit"] = unit
        cols.append(F.col(c).alias(c, metadata=meta))
    df.select(*cols).write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(dataset_label, dated)], "label string, date date") \
        .coalesce(1).write.mode("overwrite").json(f"{path.rstrip('/')}/_dataset")
    return spark.read.parquet(path)
