"""Find a column's most frequent values (heavy hitters) in one pass and bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, column: str, share: float, counters: int
) -> DataFrame:
    """Return the non-null strings whose relative frequency may be at least ``share``.

    The output has ``value``, its count ``estimate`` and the exact ``total`` of non-null values.
    The error is below ``3 * total / counters`` and is usually an overestimate. There are no false
    negatives. Each task shuffles one sketch, regardless of the column's cardinality.
    """
    sketch = F.call_function("approx_top_k_accumulate", column, F.lit(counters))
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", F.lit(counters))
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / share))
    )
    return (
        df.filter(F.isnotnull(column))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Without a grouping key, Spark 4.1 fails to merge sketches on an empty partition.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(top_k), "total")
        .toDF("value", "estimate", "total")
        .filter(F.col("estimate") >= F.col("total") * (share - 1 / counters))
    )
