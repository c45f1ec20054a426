"""Validation and deduplication rules for the fixes used in reports.

Trackers resend fixes and occasionally report conflicting values for one timestamp. Keeping the
smallest is an arbitrary tie-break, but it is independent of row order and therefore deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import CURRENT_POSITION, IS_IN_RANGE_SQL, is_in_range
from fleetwake.functions.values import is_finite, is_plausible_speed, all_not_null
from fleetwake.operators.ranking import INSTANT_KEY, min_row_per_key
from fleetwake.schemas import FIX_SCHEMA
from fleetwake.sources.tables import GPS_FIXES_SQL, STAGED_FIXES_SQL, read_table


def complete_fixes(fixes: DataFrame) -> DataFrame:
    """Return fixes with a non-null vehicle, time and coordinates, even if NaN or out of range."""
    return fixes.filter(all_not_null(FIX_SCHEMA.names))


def valid_fixes(fixes: DataFrame) -> DataFrame:
    """Return the complete fixes whose coordinates are in range."""
    return complete_fixes(fixes).filter(is_in_range())


def clean_track(fixes: DataFrame) -> DataFrame:
    """Return valid fixes, deduplicated by vehicle and timestamp."""
    return min_row_per_key(valid_fixes(fixes), INSTANT_KEY, CURRENT_POSITION)


def read_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived fixes in ``data_dir`` and return the cleaned track."""
    return clean_track(read_table(spark, data_dir, "gps_fixes"))


def clean_speeds(staged_fixes: DataFrame) -> DataFrame:
    """Return one plausible ``speed`` per vehicle and timestamp from the staging table."""
    grouped = staged_fixes.filter(is_plausible_speed()).groupBy(*INSTANT_KEY)
    return grouped.agg(F.min("speed").alias("speed"))


def clean_motion(staged_fixes: DataFrame) -> DataFrame:
    """Return one plausible staged ``speed`` and ``distance_km`` per vehicle and timestamp."""
    valid_df = staged_fixes.filter(is_plausible_speed() & is_finite("distance_km"))
    return min_row_per_key(valid_df, INSTANT_KEY, ["speed", "distance_km"])


def clean_staged_fixes(staged_fixes: DataFrame) -> DataFrame:
    """Like :func:`clean_motion`, for reports that also need a position in range."""
    valid_df = staged_fixes.filter(
        is_plausible_speed() & is_finite("distance_km") & is_in_range()
    )
    return min_row_per_key(
        valid_df, INSTANT_KEY, ["speed", "distance_km", *CURRENT_POSITION]
    )


def _deduplicate_fixes_sql(relation: str, condition: str, order_by: str) -> str:
    return f"""(
    SELECT * FROM {relation} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY {order_by}) = 1)"""


_IS_PLAUSIBLE_MOTION_SQL = "speed BETWEEN 0 AND 300 AND isfinite(distance_km)"

VALID_FIXES_SQL = f"""(
    SELECT * FROM {GPS_FIXES_SQL}
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND {IS_IN_RANGE_SQL})"""
CLEAN_TRACK_SQL = _deduplicate_fixes_sql(VALID_FIXES_SQL, "true", "latitude, longitude")
CLEAN_SPEEDS_SQL = _deduplicate_fixes_sql(
    STAGED_FIXES_SQL, "speed BETWEEN 0 AND 300", "speed"
)
CLEAN_MOTION_SQL = _deduplicate_fixes_sql(
    STAGED_FIXES_SQL, _IS_PLAUSIBLE_MOTION_SQL, "speed, distance_km"
)
CLEAN_STAGED_FIXES_SQL = _deduplicate_fixes_sql(
    STAGED_FIXES_SQL,
    f"{_IS_PLAUSIBLE_MOTION_SQL} AND {IS_IN_RANGE_SQL}",
    "speed, distance_km, latitude, longitude",
)
