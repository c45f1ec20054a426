"""Self-join that pairs each fix with the same vehicle's fix exactly one tick earlier.

The join key includes the timestamp as well as the vehicle, so a hot id spreads over all partitions.
The same code works on batch DataFrames and watermarked streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    CURRENT_POSITION,
    Position,
    haversine_km,
    haversine_sql,
    position,
    speed_kmh,
)
from fleetwake.functions.times import shift_time
from fleetwake.functions.values import ColumnOrName
from fleetwake.schemas import STAGED_FIX_SCHEMA

TICK_S = 1
# Allowed event-time lateness for out-of-order fixes in the streaming join.
PAIRING_WAIT_S = 10


def pair_with_earlier(
    df: DataFrame, columns: Sequence[str], lag_s: int = TICK_S
) -> DataFrame:
    """Join each row to its vehicle's rows exactly ``lag_s`` earlier, to the microsecond.

    The matched row's ``columns`` are added as ``earlier_<name>``. Unmatched rows are dropped.
    """
    earlier_df = df.select(
        [
            F.col(name).alias(f"earlier_{name}")
            for name in ("vehicle_id", "ts", *columns)
        ]
    )
    join_conditions = [
        F.col("ts") == shift_time("earlier_ts", lag_s),
        F.col("vehicle_id") == F.col("earlier_vehicle_id"),
    ]
    return df.join(earlier_df, join_conditions).drop("earlier_vehicle_id", "earlier_ts")


def with_motion(
    fixes: DataFrame, origin: Position, elapsed_s: ColumnOrName | float = TICK_S
) -> DataFrame:
    """Add ``distance_km`` from ``origin`` to the fix, and the ``speed`` over that distance."""
    distance_df = fixes.withColumn(
        "distance_km", haversine_km(origin, CURRENT_POSITION)
    )
    return distance_df.withColumn("speed", speed_kmh("distance_km", elapsed_s))


def enrich(fixes: DataFrame) -> DataFrame:
    """Build one staging row per pair of fixes one tick apart, with its distance and speed."""
    pairs = pair_with_earlier(fixes, ["latitude", "longitude"])
    return with_motion(pairs, position("earlier_")).select(STAGED_FIX_SCHEMA.names)


def enrich_counted(fixes: DataFrame) -> DataFrame:
    """Enrich deduplicated fixes as in :func:`enrich`, multiplying each pair's ``copies`` counts."""
    pairs = pair_with_earlier(fixes, ["latitude", "longitude", "copies"])
    copies = (F.col("copies") * F.col("earlier_copies")).alias("copies")
    return with_motion(pairs, position("earlier_")).select(
        *STAGED_FIX_SCHEMA.names, copies
    )


def enrich_sql(fixes_relation: str) -> str:
    """Return the DuckDB SQL equivalent of :func:`enrich`."""
    return f"""(
    WITH fixes AS MATERIALIZED (SELECT * FROM {fixes_relation})
    SELECT b.vehicle_id, b.latitude, b.longitude, b.ts,
           {haversine_sql(position("a."), position("b."))} AS distance_km,
           distance_km * 3600 AS speed
    FROM fixes a JOIN fixes b ON b.vehicle_id = a.vehicle_id AND b.ts = a.ts + INTERVAL 1 SECOND)"""
