"""Deduplication and top-N selection per group.

All of these reduce each group map-side before the shuffle, so group size does not matter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.aggregates import latest_fix
from fleetwake.functions.values import ColumnOrName

# Time comes first because Spark sorts on a short prefix of the first key, and ids share a prefix.
INSTANT_KEY = ("ts", "vehicle_id")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``columns`` of each key's first row when ordered by ``columns``."""
    return top_n_per_group(df.select(*keys, *columns), keys, columns, 1).drop("place")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, ranked from 1 in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_vehicle(fixes: DataFrame) -> DataFrame:
    """Return each vehicle's latest fix: ``vehicle_id``, ``ts``, ``latitude`` and ``longitude``."""
    return (
        fixes.groupBy("vehicle_id")
        .agg(latest_fix().alias("fix"))
        .select("vehicle_id", "fix.*")
    )


def latest_per_vehicle_sql(fixes: str) -> str:
    """Return the DuckDB SQL equivalent of :func:`latest_per_vehicle`."""
    return f"""(
    SELECT vehicle_id, ts, latitude, longitude FROM {fixes}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id
                               ORDER BY ts DESC, latitude, longitude) = 1)"""
