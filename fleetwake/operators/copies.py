"""Represent duplicate rows as a single row with a ``copies`` count.

A stuck tracker can resend the same fix indefinitely. The duplicates share every join key, so they
are collapsed before a shuffle and expanded again only in the final step.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.schemas import LONG, make_schema
from fleetwake.settings import ROWS_PER_SALT_BUCKET


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record the number of occurrences in ``copies``.

    A streaming aggregation would delay output until the watermark passes, so streams are
    deduplicated only within each Arrow batch. A row may then appear repeatedly with partial counts.
    """
    if df.isStreaming:
        output_schema = StructType([*df.schema, *make_schema(copies=LONG)])
        return df.mapInArrow(_count_within_batches, output_schema)
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_copies(df: DataFrame, max_copies: int | None = None) -> DataFrame:
    """Repeat each row ``copies`` times, first splitting large counts across tasks to avoid skew.

    Pass ``max_copies``, if known, to skip the scan for large counts when none needs splitting.
    """
    bucket_size = ROWS_PER_SALT_BUCKET.read(df.sparkSession)
    if max_copies is None or max_copies > bucket_size:
        is_skewed = F.col("copies") > bucket_size
        df = df.filter(~is_skewed).unionByName(
            _split_and_repartition(df.filter(is_skewed), bucket_size)
        )
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copy", "copies"
    )


def _split_and_repartition(df: DataFrame, bucket_size: int) -> DataFrame:
    """Split each row into rows of at most ``bucket_size`` copies and repartition them."""
    # The shuffle is small, so without an explicit count AQE would coalesce it into one partition.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.withColumn(
            "remaining", F.explode(F.sequence("copies", F.lit(1), F.lit(-bucket_size)))
        )
        .repartition(num_partitions, "remaining", *df.columns)
        .withColumn("copies", F.least("remaining", F.lit(bucket_size)))
        .drop("remaining")
    )


def _count_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "copies"}
        )
        yield from counts.to_batches()
