"""The cell store: the cell table checked against the catalog and kept by country.

A store is a folder with two tables::

    cells/folder=<name>/iso3=<code>/   the cells, as Parquet
    versions/                          one row per version: which folder holds each country

A version is published by one small file after all its cells are written, so a reader sees either
the old state or the new one, and a job that stops halfway changes nothing. An update writes only the
countries whose cells change; all others keep the files they have. Older versions stay readable.
One job may write to a store at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from gridlens.session import cut_lineage
from gridlens.sources.catalog import Catalog
from gridlens.sources.tables import IDENTITY_COLUMNS, nan_to_null

TYPE_OF_KIND = {"continuous": DoubleType(), "class": StringType()}
VERSION_SCHEMA = "number int, countries array<struct<iso3:string,folder:string>>, columns string"


def schema_problems(cells: DataFrame, catalog: Catalog) -> list[str]:
    """Indicator columns without a catalog row, or whose type disagrees with it."""
    problems = []
    lowered: dict[str, str] = {}
    by_name = {indicator.code.lower(): indicator for indicator in catalog}
    for f in cells.schema.fields:
        key = f.name.lower()
        if key in lowered:
            problems.append(f"columns differ only by case: {lowered[key]}, {f.name}")
        lowered[key] = f.name
        if key in IDENTITY_COLUMNS:
            continue
        ind = by_name.get(key)
        if ind is None:
            problems.append(f"column {f.name} has no catalog row")
            continue
        expected = TYPE_OF_KIND.get((ind.type or "").lower())
        if expected is None or f.dataType != expected:
            problems.append(f"column {f.name} is {f.dataType.simpleString()}, catalog says {ind.type}")
    return problems


@dataclass(frozen=True)
class Version:
    """One state of a store: the folder that holds each country's cells, and the table's columns."""
    number: int
    folders: dict[str | None, str]
    schema: StructType


def newest_version(spark: SparkSession, path: str) -> Version | None:
    """The newest published version of the store at ``path``; None where nothing is stored."""
    try:
        row = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions").orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    if row is None:
        return None
    return Version(row["number"], {c["iso3"]: c["folder"] for c in row["countries"]},
                   StructType.fromJson(json.loads(row["columns"])))


def _is_country(codes: list[str | None]) -> Column:
    listed = F.col("iso3").isin([c for c in codes if c is not None])
    return listed | F.col("iso3").isNull() if None in codes else listed


def read_version(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The cells of one version. Filters on ``iso3`` skip the files of all other countries."""
    by_folder: dict[str, list] = {}
    for code, folder in version.folders.items():
        by_folder.setdefault(folder, []).append(code)
    if not by_folder:
        return spark.createDataFrame([], version.schema)
    schema = StructType(version.schema.fields).add("folder", "string")
    held = [(F.col("folder") == folder) & _is_country(codes) for folder, codes in by_folder.items()]
    return spark.read.schema(schema).parquet(f"{path}/cells").where(reduce(Column.__or__, held)) \
        .select(*version.schema.names)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the stored cell table."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no cells are stored in {path}")
    return read_version(spark, path, version)


def _write_version(cells: DataFrame, path: str, number: int, kept: dict[str | None, str]) -> None:
    """Write ``cells`` to a folder of their own and publish them together with the countries in ``kept``.

    Rows are laid out by country and cell number first, so that a task writes few files and a large
    country is written by several tasks.
    """
    spark = cells.sparkSession
    folder = f"{number}-{uuid.uuid4().hex[:12]}"
    target = f"{path}/cells/folder={folder}"
    cells.repartitionByRange("iso3", "cell_id").write.partitionBy("iso3").parquet(target)
    written = spark.read.schema("iso3 string, cell_id long").parquet(target).select("iso3").distinct().collect()
    _publish(spark, path, Version(number, kept | {row["iso3"]: folder for row in written}, cells.schema))


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    row = (version.number, list(version.folders.items()), version.schema.json())
    spark.createDataFrame([row], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def store_cells(cells: DataFrame, catalog: Catalog, path: str) -> DataFrame:
    """Validate, clean NaN and store ``cells`` by ``iso3``; return the stored table.

    Nothing is written when a check fails. The cells replace all that the store held before.
    """
    problems = schema_problems(cells, catalog)
    if problems:
        raise ValueError("cell table does not match the catalog: " + "; ".join(problems))
    repeated = cells.groupBy("cell_id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"cell_id {repeated[0]['cell_id']} occurs more than once")
    before = newest_version(cells.sparkSession, path)
    _write_version(nan_to_null(cells), path, before.number + 1 if before else 1, {})
    return read_store(cells.sparkSession, path)


@dataclass(frozen=True)
class Update:
    """What an update did: changed cells, countries written anew, and the rows that matched no cell."""
    changed: int
    countries: list[str | None]
    unmatched: DataFrame


def update_cells(spark: SparkSession, path: str, release: DataFrame) -> Update:
    """Apply new values to the stored cells.

    ``release`` has ``cell_id`` and any of the stored columns. Each row replaces these columns of its
    cell, by NULL too; NaN counts as NULL. A new ``iso3`` moves the cell to that country. Rows whose
    ``cell_id`` is missing or no cell's change nothing and are written to ``<path>/unmatched``. Two
    rows for one cell raise an error. Only countries that lose, gain or change cells are written, so
    applying a release again writes nothing.
    """
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no cells are stored in {path}")
    columns = [c for c in release.columns if c != "cell_id"]
    if unknown := [c for c in columns if c not in version.schema.names]:
        raise ValueError(f"columns that the store does not have: {unknown}")
    stored = read_version(spark, path, version)
    news = nan_to_null(release).select(
        F.col("cell_id").cast("long"), *[F.col(c).cast(version.schema[c].dataType).alias(f"new_{c}") for c in columns])
    if repeated := news.where("cell_id IS NOT NULL").groupBy("cell_id").count().where("count > 1").first():
        raise ValueError(f"cell_id {repeated['cell_id']} has more than one row in the release")

    # The release beside the values it replaces: only its own columns of the store are read.
    old = stored.select("cell_id", F.col("iso3").alias("_country"), *[F.col(c).alias(f"old_{c}") for c in columns],
                        F.lit(True).alias("_found"))
    matched = cut_lineage(news.join(old, "cell_id", "left"))
    apart = f"{path}/unmatched/{uuid.uuid4().hex[:12]}"
    matched.where("_found IS NULL").select("cell_id", *[F.col(f"new_{c}").alias(c) for c in columns]).write.parquet(apart)
    same = reduce(Column.__and__, [F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")) for c in columns], F.lit(True))
    changed = matched.where(F.col("_found") & ~same).select("cell_id", "_country", *[f"new_{c}" for c in columns])
    places = ["_country"] + (["new_iso3"] if "iso3" in columns else [])
    touched = {code for row in changed.select(*places).distinct().collect() for code in row}
    if touched:
        replaced = [F.when(F.col("_changed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                    for c in version.schema.names]
        rows = stored.where(_is_country(list(touched))).join(
            changed.drop("_country").withColumn("_changed", F.lit(True)), "cell_id", "left").select(*replaced)
        kept = {code: folder for code, folder in version.folders.items() if code not in touched}
        _write_version(rows, path, version.number + 1, kept)
    return Update(changed.count(), sorted(touched, key=lambda c: (c is not None, c)), spark.read.parquet(apart))
