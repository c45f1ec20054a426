"""Aggregates that deterministically select one row per group.

They support partial aggregation before the shuffle and return the same result in a single batch
as across micro-batches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def earliest_fix() -> Column:
    """Return the earliest ``ts`` and its position as a struct; ties go to the smallest position."""
    return F.min(F.struct("ts", "latitude", "longitude"))


def latest_fix(condition: Column | None = None) -> Column:
    """Return the latest ``ts`` and its position as a struct; ties go to the smallest position.

    If ``condition`` is given, only matching rows are considered; the result is null if none match.
    """
    sort_key = F.struct(-F.unix_micros("ts"), "latitude", "longitude")
    return F.min_by(
        F.struct("ts", "latitude", "longitude"),
        sort_key if condition is None else F.when(condition, sort_key),
    )


def fastest_vehicle(speed_col: str = "speed") -> Column:
    """Return the ``vehicle_id`` with the highest non-null speed; ties go to the smallest id."""
    sort_key = F.when(
        F.col(speed_col).isNotNull(), F.struct(-F.col(speed_col), "vehicle_id")
    )
    return F.min_by("vehicle_id", sort_key)
