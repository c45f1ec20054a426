"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within ``group_cols``, sorted by ``order`` then ``doc_id`` hash.

    ``doc_id`` must be unique. Each group is hashed into one bucket per shuffle partition. Buckets
    are numbered in parallel, and only their row counts go to a single task. ``df`` is read twice.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)))
    bucket_key = F.struct(*group_cols, *order, "_cell").alias("_key")
    running_window = Window.partitionBy(*(f"_key.{col}" for col in group_cols)).orderBy(
        "_key"
    )
    offsets = (
        bucketed.groupBy(bucket_key)
        .count()
        .select(
            "_key",
            (F.sum("count").over(running_window) - F.col("count")).alias("_start"),
        )
    )
    local_index = F.row_number().over(Window.partitionBy("_key").orderBy("doc_id")) - 1
    with_offsets = bucketed.select("*", bucket_key).join(offsets, "_key")
    return with_offsets.select(
        *df.columns, (F.col("_start") + local_index).alias(output_col)
    )
