"""Readers for the tables in a data directory, each a file or folder named ``<name>.parquet``."""

from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.times import DAY, midnight, shift_time
from fleetwake.schemas import STAGED_FIX_SCHEMA, TABLE_SCHEMAS
from fleetwake.sinks.files import COMMITS_DIR, Folder
from fleetwake.sinks.tables import open_stage_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    path = table_path(data_dir, name)
    if schema == STAGED_FIX_SCHEMA:
        return read_stage(spark, path)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_stage(
    spark: SparkSession,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read a stage table, optionally filtered to an inclusive UTC date range.

    Supports plain Parquet as well as the enricher's Parquet and Delta tables, which are safe to
    read while the enricher is writing.
    """
    folder = Folder(spark, path)
    if folder.has("_delta_log"):
        return open_stage_table(spark, path, "delta").read(start_date, end_date)
    if folder.has(COMMITS_DIR) or folder.names("fix_date=*/batch="):
        return open_stage_table(spark, path).read(start_date, end_date)
    df = (
        spark.read.schema(STAGED_FIX_SCHEMA)
        .parquet(path)
        .select(STAGED_FIX_SCHEMA.names)
    )
    df = df.filter(F.col("ts") >= midnight(start_date)) if start_date else df
    return (
        df.filter(F.col("ts") < shift_time(midnight(end_date), DAY)) if end_date else df
    )


# DuckDB SQL for the two fix tables, with ``ts`` as a timezone-naive UTC timestamp.
GPS_FIXES_SQL = "(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM gps_fixes)"
STAGED_FIXES_SQL = (
    "(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM staged_fixes)"
)
