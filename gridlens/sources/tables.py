"""Table readers.

Every reader takes the folder that holds the tables as ``<name>.parquet``.
Measures are cleaned on read: NaN in a double column becomes NULL, so every
later aggregate treats NaN as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType

# The nine identity columns that lead every cell-level result.
IDENTITY_COLUMNS = (
    "cell_id", "x", "y", "iso3", "adm0_name",
    "adm1_code", "adm1_name", "adm2_code", "adm2_name",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column.

    The projection is a plain alias per column, so Catalyst still prunes the
    unused ones and pushes filters on other columns to the scan. It is sent
    to Spark as one list of SQL expressions: a wide cell table has hundreds
    of columns, and building them one ``Column`` at a time costs a round trip
    to the JVM each.
    """
    exprs: list[str] = []
    for field in df.schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, (DoubleType, FloatType)):
            kind = field.dataType.simpleString()
            exprs.append(f"nanvl({name}, CAST(NULL AS {kind})) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def read_cells(spark: SparkSession, data_dir: str, name: str = "grid_cells") -> DataFrame:
    """The wide cell table with NaN read as NULL."""
    return nan_to_null(read_table(spark, data_dir, name))


def read_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_names")


def read_query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_shapes")


def read_cell_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_picks")
