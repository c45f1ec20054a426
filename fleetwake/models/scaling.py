"""Feature scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_STDDEV = 1e-12


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column over ``df``, or 0 if the column is constant."""
    stats = df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev and stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, stats, strict=True)
    ]
