"""Helpers for building small test inputs. All vehicles and positions in the tests are synthetic."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwake.schemas import FIX_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMAS
from fleetwake.sources.topics import FolderTopic
from fleetwake.streaming.runner import Feed

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
KM_PER_DEGREE = 6371 * math.pi / 180


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon."""
    return NOON + timedelta(seconds=seconds)


def seconds_since_noon(ts: datetime) -> float:
    return (ts - NOON).total_seconds()


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType = FIX_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to seconds since noon."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return [
        tuple(
            seconds_since_noon(value) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in records
    ]


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = Counter(rows_of(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_fix_message(
    vehicle_id: str, seconds: float, latitude: float = 48.0, **fields: object
) -> dict:
    """Build the JSON payload of a message for the raw or enriched topic."""
    defaults = {
        "latitude": latitude,
        "longitude": 2.0,
        "timestamp": at(seconds).isoformat(),
    }
    return {"vehicle_id": vehicle_id, **defaults, **fields}


class FolderTopicProducer:
    """Test producer that publishes to a ``FolderTopic`` one file at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.topic = FolderTopic(spark, str(self.folder))
        self.feed = Feed(self.topic)
        self.sent = 0

    def send(self, *values: dict | bytes | None, arrived: float | None = None) -> None:
        """Publish messages in one file. By default they arrive a day after noon, a second apart."""
        messages = []
        for offset, value in enumerate(values, self.sent):
            payload = json.dumps(value).encode() if isinstance(value, dict) else value
            arrived_at = at(86_400 + offset if arrived is None else arrived)
            messages.append((offset, 0, b"key", payload, arrived_at))
        self.deliver(make_arrow_table(messages, MESSAGE_SCHEMA))

    def deliver(self, messages: pa.Table) -> None:
        """Publish prebuilt topic rows atomically, so a streaming reader never sees a partial file."""
        temp_path = self.folder / "_draft"
        pq.write_table(messages, temp_path)
        temp_path.rename(self.folder / f"from-{self.sent:09d}.parquet")
        self.sent += messages.num_rows
