"""Joins that handle skewed keys.

A lookup table whose measured size is small is broadcast, which avoids a shuffle. Otherwise, hot
keys are detected by row count and salted to spread their rows across several buckets.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fleetwake.settings import BROADCAST_LIMIT_BYTES, ROWS_PER_SALT_BUCKET

JoinType = Literal["inner", "left"]

# A key outside the top 10,000, or a bucket of a key salted 10,000 ways, holds at most 0.01% of
# the rows.
_MAX_HOT_KEYS = _MOST_SHARES = 10_000
_BYTES_PER_FIELD = 16
_VARIABLE_LENGTH_TYPES = ArrayType | BinaryType | MapType | StringType | StructType


class Lookup:
    """A lookup table with few rows per key, whose size is measured once and reused across joins.

    The planner's size estimate misses the growth from ``explode``, so the size is measured with
    one aggregation. The table should therefore be cheap to read again.
    """

    def __init__(self, lookup_df: DataFrame):
        self._table = lookup_df
        self._bytes = _measure_size_bytes(lookup_df)

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: JoinType = "inner",
        conditions: Sequence[Column] = (),
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join ``df`` on ``join_keys`` and ``conditions``; ``names`` renames the lookup columns."""
        lookup_df = self._table.toDF(*names) if names else self._table
        if self._bytes > BROADCAST_LIMIT_BYTES.read(df.sparkSession):
            return join_salted(df, lookup_df.hint("merge"), join_keys, how, conditions)
        # limit(0) tells the optimizer that the lookup is empty, so it can eliminate the join.
        small_df = F.broadcast(lookup_df) if self._bytes else lookup_df.limit(0)
        return _join(df, small_df, join_keys, how, conditions)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "inner",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup` table."""
    return Lookup(lookup_df).join(df, join_keys, how, conditions)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "inner",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Run a salted shuffle join, replicating each hot key's ``lookup_df`` rows per salt bucket.

    ``df`` is scanned an extra time to count its keys. The salt is derived from the partition id,
    which also spreads exact duplicates and, unlike a random salt, is stable across task retries.
    """
    hot_keys = _find_hot_keys(df, join_keys)
    if hot_keys is None:
        return _join(df, lookup_df, join_keys, how, conditions)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        annotated_df = _join(side_df, F.broadcast(hot_keys), join_keys, "left")
        return annotated_df.withColumn("_share", salt).drop("_shares")

    num_buckets = F.coalesce("_shares", F.lit(1))
    salted_df = with_salt(df, F.pmod(F.spark_partition_id(), num_buckets))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _join(
        salted_df, replicated_df.hint("merge"), [*join_keys, "_share"], how, conditions
    ).drop("_share")


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: JoinType,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    )
    return joined_df.drop(*key_aliases.values())


def _measure_size_bytes(df: DataFrame) -> int:
    var_length_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    lengths = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in var_length_cols
    ]
    row_bytes = sum(lengths, F.lit(_BYTES_PER_FIELD * len(df.columns)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return a local DataFrame of hot keys and their salt bucket counts (``_shares``), or None."""
    spark = df.sparkSession
    num_buckets = F.least(
        F.ceil(F.count("*") / ROWS_PER_SALT_BUCKET.read(spark)), F.lit(_MOST_SHARES)
    )
    hot_keys = (
        df.groupBy(*join_keys)
        .agg(num_buckets.alias("_shares"))
        .filter(F.col("_shares") > 1)
    )
    top_keys = hot_keys.orderBy(F.desc("_shares")).limit(_MAX_HOT_KEYS).toArrow()
    return (
        spark.createDataFrame(top_keys, hot_keys.schema) if top_keys.num_rows else None
    )
