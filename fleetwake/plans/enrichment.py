"""Batch enrichment of archived fixes with distance and speed."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import CURRENT_POSITION, haversine_sql, position
from fleetwake.functions.times import (
    midnight,
    seconds_between,
    seconds_between_sql,
    shift_time,
    utc_date,
)
from fleetwake.operators.copies import count_copies, expand_copies
from fleetwake.operators.pairing import (
    TICK_S,
    enrich,
    enrich_counted,
    enrich_sql,
    with_motion,
)
from fleetwake.operators.sequences import with_previous
from fleetwake.plans.cleaning import (
    CLEAN_TRACK_SQL,
    clean_track,
    complete_fixes,
    read_track,
)
from fleetwake.sinks.tables import Table
from fleetwake.sources.messages import COMPLETE_RAW_FIXES_SQL, decode_raw_fixes
from fleetwake.sources.tables import read_table
from fleetwake.workspace import resolve_output_dir

MAX_MOTION_GAP_S = 60


def compute_motion_since_previous(
    track: DataFrame, max_gap_s: int = MAX_MOTION_GAP_S
) -> DataFrame:
    """Compute ``elapsed_s``, ``distance_km`` and ``speed`` relative to the previous fix.

    Fixes with no previous fix within ``max_gap_s`` are dropped.
    """
    paired_fixes = (
        with_previous(track, CURRENT_POSITION, max_gap_s)
        .filter(F.col("previous").isNotNull())
        .withColumn("elapsed_s", seconds_between("previous.ts", "ts"))
    )
    return with_motion(paired_fixes, position("previous."), "elapsed_s").select(
        "vehicle_id", "ts", *CURRENT_POSITION, "elapsed_s", "distance_km", "speed"
    )


def previous_fix_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive motion from the previous fix to handle missed ticks and low-frequency trackers."""
    return compute_motion_since_previous(read_track(spark, data_dir))


def _day_scan_filter(day: date) -> Column:
    """Build a ``ts`` range filter for ``day`` and the preceding tick that can be pushed down."""
    start = shift_time(midnight(day), -TICK_S)
    end = midnight(day + timedelta(days=1))
    return (F.col("ts") >= start) & (F.col("ts") < end)


def enrich_days(fixes: DataFrame, days: Sequence[date] | None = None) -> DataFrame:
    """Return deduplicated, enriched fixes with ``fix_date`` for the UTC ``days`` (default: all)."""
    if days is not None:
        scan_filter = reduce(or_, map(_day_scan_filter, days), F.lit(False))
        return enrich_days(fixes.filter(scan_filter)).filter(
            F.col("fix_date").isin(list(days))
        )
    return enrich(clean_track(fixes)).select(
        "vehicle_id",
        "ts",
        utc_date("ts").alias("fix_date"),
        *CURRENT_POSITION,
        "distance_km",
        "speed",
    )


def backfill(
    fixes: DataFrame, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Write enriched fixes for ``days`` to the table at ``path`` and return the whole table.

    Exactly those date partitions are overwritten, including any for which ``fixes`` no longer
    yields rows. If ``days`` is None, the whole table is overwritten.
    """
    enriched = enrich_days(fixes, days)
    table = Table(fixes.sparkSession, path, enriched.schema, by="fix_date")
    table.replace(enriched, days)
    return table.read()


def enrich_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rerun_days: Sequence[date] = (date(2025, 2, 28),),
) -> DataFrame:
    """Enrich all archived fixes into a date-partitioned table, then reprocess ``rerun_days``."""
    fixes = read_table(spark, data_dir, "gps_fixes")
    path = join(resolve_output_dir(spark, output_dir), "stage_by_day")
    backfill(fixes, path)
    return backfill(fixes, path, rerun_days)


def enrich_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming enricher's output for a whole raw archive, without streaming state.

    This is a cheap way to process a large backlog, and a baseline for finding rows that a
    streaming run missed.
    """
    fixes = complete_fixes(
        decode_raw_fixes(read_table(spark, data_dir, "location_messages"))
    )
    return expand_copies(enrich_counted(count_copies(fixes)))


PREVIOUS_FIX_MOTION_SQL = f"""
WITH track AS {CLEAN_TRACK_SQL}
SELECT b.vehicle_id, b.ts, b.latitude, b.longitude,
       {seconds_between_sql("a.ts", "b.ts")} AS elapsed_s,
       {haversine_sql(position("a."), position("b."))} AS distance_km,
       distance_km / elapsed_s * 3600 AS speed
FROM track b ASOF JOIN track a ON b.vehicle_id = a.vehicle_id AND b.ts > a.ts
WHERE elapsed_s <= 60
"""

BACKFILLED_SQL = f"""
SELECT vehicle_id, ts, ts::DATE AS fix_date, latitude, longitude, distance_km, speed
FROM {enrich_sql(CLEAN_TRACK_SQL)}
"""

ENRICHED_ARCHIVE_SQL = f"SELECT * FROM {enrich_sql(COMPLETE_RAW_FIXES_SQL)}"
