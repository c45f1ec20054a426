"""Validity checks for measurements. Spark orders NaN above every number, so it must be excluded."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

MAX_PLAUSIBLE_SPEED = 300.0
MOVING_SPEED = 3.0
AVERAGE_WINDOW_S = 300


def as_column(value: ColumnOrName | float) -> Column:
    """Convert to a column, treating a string as a column name and a number as a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def materialize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate the expensive ``columns`` once, before any filter, and move them to the end.

    The optimizer inlines a column's expression into every filter on it, but cannot push those
    predicates through a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this accepts NaN."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null, so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def is_plausible_speed(speed: ColumnOrName = "speed") -> Column:
    """Check that a speed is plausible for a road vehicle; anything faster is a GPS jump."""
    return as_column(speed).between(0.0, MAX_PLAUSIBLE_SPEED)


def is_stationary(speed: ColumnOrName = "speed") -> Column:
    """Check that a speed is low enough to be the GPS jitter of a parked vehicle."""
    return as_column(speed) < MOVING_SPEED


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null, finite value between ``low`` and ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
