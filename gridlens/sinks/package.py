"""Data package: a metadata table and a JSON manifest describing an extract."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.search import period
from gridlens.session import cut_lineage
from gridlens.sinks.tables import CSV_FIDELITY, read_csv

MEDIA_TYPES = {"csv": "text/csv", "json": "application/json", "geojson": "application/geo+json",
               "parquet": "application/vnd.apache.parquet", "asc": "text/plain"}


def metadata_table(catalog: DataFrame, columns: Sequence[str], as_of: dt.date) -> DataFrame:
    """One row per exported column that the catalog describes."""
    rows = catalog.where(F.col("var_code").isin(list(columns)))
    return rows.select(
        F.col("var_code").alias("code"), F.col("var_label").alias("label"), F.col("var_desc").alias("description"),
        "type", "unit", "version", F.col("agg_fun").alias("rollup"), period().alias("period"),
        F.col("cat1").alias("category"), F.col("cat2").alias("subcategory"), F.col("cat3").alias("item"),
        F.coalesce("sources", "source_mini").alias("source"), F.col("owner").alias("contact"),
        F.date_format(F.lit(as_of).cast("date"), "MM/dd/yyyy").alias("downloaded_on"), "citation")


def manifest(catalog: DataFrame, columns: Sequence[str], data_path: str, fmt: str) -> DataFrame:
    """One-row manifest: data path, format, media type and one field per exported column."""
    spark = catalog.sparkSession
    wanted = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "i int, name string")
    types = catalog.select(F.col("var_code").alias("name"), F.lower("type").alias("kind"))
    # The catalog has a fixed number of rows, so broadcasting it is safe.
    fields = wanted.join(F.broadcast(types), "name", "left").select(
        "i", F.struct("name", F.when(F.col("kind") == "class", "string").otherwise("numeric").alias("type")).alias("f"))
    return fields.agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "f"))), lambda s: s["f"]).alias("fields")) \
        .select(F.lit(data_path).alias("path"), F.lit(fmt).alias("format"),
                F.lit(MEDIA_TYPES.get(fmt)).alias("mediatype"), "fields")


def write_package(catalog: DataFrame, columns: Sequence[str], fmt: str, data_path: str, path: str,
                  as_of: dt.date) -> DataFrame:
    """Write ``<path>/meta`` (CSV with header) and ``<path>/manifest`` (JSON); return the metadata."""
    base = path.rstrip("/")
    meta = metadata_table(catalog, columns, as_of)
    meta.coalesce(1).write.mode("overwrite").options(**CSV_FIDELITY).option("header", True).csv(f"{base}/meta")
    manifest(catalog, columns, data_path, fmt).coalesce(1).write.mode("overwrite").json(f"{base}/manifest")
    spark = catalog.sparkSession
    return spark.read.schema(meta.schema).options(**CSV_FIDELITY).option("header", True).csv(f"{base}/meta")


def _csv_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., text)``: each row's other columns as a CSV line; NULL is bare, empty text is quoted."""
    columns = [c for c in df.columns if c not in keys]
    options = {"nullValue": "", "emptyValue": '""', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return df.select(*keys, F.to_csv(F.struct(*columns), options).alias("text"))


def write_packages(data: DataFrame, catalog: DataFrame, key: str, path: str, request: str, as_of: dt.date) -> DataFrame:
    """Write a package of its own for every value of ``key``; returns all their data read back.

    A package is the folder ``<path>/<key>=<value>`` with the folders ``file=data.csv``, ``file=meta.csv``
    (what the catalog says about the columns), ``file=manifest.json`` and ``file=readme.txt``. One job
    writes all files of all packages, and a rerun replaces them together.
    """
    columns = [c for c in data.columns if c != key]
    data = cut_lineage(data)
    owners = data.select(key).distinct()
    meta = metadata_table(catalog, columns, as_of)
    fields = manifest(catalog, columns, "", "csv").first()["fields"]
    # Names that the catalog lacks, such as units' names, are typed by the data.
    text = {f.name for f in data.schema if f.dataType.simpleString() == "string"}
    fields = F.array(*[F.struct(F.lit(f["name"]).alias("name"), F.lit("string" if f["name"] in text else f["type"]).alias("type")) for f in fields])
    record = F.to_json(F.struct(F.concat(F.lit(f"{key}="), F.col(key), F.lit("/file=data.csv")).alias("path"), F.lit("csv").alias("format"),
                                F.lit(MEDIA_TYPES["csv"]).alias("mediatype"), fields.alias("fields")))
    readme = F.array(F.concat(F.lit(f"Request: {request}, "), F.col(key)), F.lit(f"Columns: {', '.join(columns)}"), F.lit(f"Date: {as_of.isoformat()}"))

    def part(lines: DataFrame, file: str, order: int) -> DataFrame:
        return lines.select(key, F.lit(file).alias("file"), F.lit(order).alias("_order"), "text")

    # The metadata has one row per column, the same for every package.
    notes = F.array(*[F.lit(row["text"]) for row in _csv_lines(meta, []).collect()]).cast("array<string>")
    parts = [
        part(owners.withColumn("text", F.lit(",".join(columns))), "data.csv", 0),
        part(_csv_lines(data, [key]), "data.csv", 1),
        part(owners.withColumn("text", F.lit(",".join(meta.columns))), "meta.csv", 0),
        part(owners.select(key, F.explode(notes).alias("text")), "meta.csv", 1),
        part(owners.withColumn("text", record), "manifest.json", 0),
        owners.select(key, F.lit("readme.txt").alias("file"), F.posexplode(readme).alias("_order", "text")),
    ]
    lines = reduce(DataFrame.unionByName, parts)
    lines.repartition(key, "file").sortWithinPartitions(key, "file", "_order").select(key, "file", "text") \
        .write.mode("overwrite").partitionBy(key, "file").text(path)
    return read_csv(data.sparkSession, f"{path}/*/file=data.csv", data.select(*columns, key).schema, path).select(*data.columns)
