"""Sessionize tracks into trips: maximal runs of a vehicle's fixes with no gap over five minutes.

No such gap fits inside a slice of at most five minutes, so each slice belongs to exactly one trip.
Fixes are therefore pre-aggregated to one row per slice, and only those rows are sorted per vehicle.
Their count scales with the time span, however skewed an id is.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwake.functions.aggregates import earliest_fix, latest_fix
from fleetwake.functions.geo import CURRENT_POSITION, haversine_km, position
from fleetwake.functions.times import seconds_between, seconds_between_sql, time_slot
from fleetwake.operators.sequences import (
    SLICE_KEY,
    choose_slice_width,
    cumulative_frame,
)

TRIP_GAP_S = 300


def _with_slice(fixes: DataFrame) -> DataFrame:
    width = min(choose_slice_width(fixes.sparkSession), TRIP_GAP_S)
    return fixes.withColumn("slice", time_slot("ts", width))


def _slice_window() -> WindowSpec:
    return Window.partitionBy("vehicle_id").orderBy("slice")


def _aggregate_trip_slices(sliced: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per vehicle and slice, with ``aggregates`` and its ``trip_start``."""
    gap = seconds_between(F.lag("last_ts").over(_slice_window()), "first_ts")
    return (
        sliced.groupBy(SLICE_KEY)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *aggregates)
        .withColumn(
            "trip_start", F.when(gap <= TRIP_GAP_S, None).otherwise(F.col("first_ts"))
        )
        .withColumn(
            "trip_start", F.max("trip_start").over(cumulative_frame(_slice_window()))
        )
    )


def get_trip_endpoints(fixes: DataFrame) -> DataFrame:
    """Return one row per trip: ``vehicle_id``, its ``first`` and ``last`` fix, and ``duration_s``.

    The input need not be deduplicated by timestamp, so individual fixes are never shuffled.
    """
    return (
        _aggregate_trip_slices(
            _with_slice(fixes),
            earliest_fix().alias("first"),
            latest_fix().alias("last"),
        )
        .groupBy("vehicle_id", "trip_start")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("duration_s", seconds_between("first.ts", "last.ts"))
    )


def summarize_trips(track: DataFrame) -> DataFrame:
    """Return one row per trip: ``first`` and ``last`` fix, ``fix_count`` and ``distance_km``."""
    fix_window = Window.partitionBy(SLICE_KEY).orderBy("ts")
    steps = _with_slice(track).withColumn(
        "previous", F.lag(F.struct(*CURRENT_POSITION)).over(fix_window)
    )
    slices = _aggregate_trip_slices(
        steps.withColumn(
            "step_km", haversine_km(position("previous."), CURRENT_POSITION)
        ),
        earliest_fix().alias("first"),
        latest_fix().alias("last"),
        F.count("*").alias("fix_count"),
        F.sum("step_km").alias("inner_km"),
    ).withColumn("previous", F.lag("last").over(_slice_window()))
    cross_slice_km = F.when(
        F.col("trip_start") < F.col("first_ts"),
        haversine_km(position("previous."), position("first.")),
    )
    return slices.groupBy("vehicle_id", "trip_start").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("fix_count").alias("fix_count"),
        F.sum(F.zeroifnull("inner_km") + F.zeroifnull(cross_slice_km)).alias(
            "distance_km"
        ),
    )


def with_trip(track: DataFrame) -> DataFrame:
    """Add each fix's ``trip_start`` and its zero-based ``fix_number`` within the trip."""
    sliced = _with_slice(track)
    trip_window = cumulative_frame(
        Window.partitionBy("vehicle_id", "trip_start").orderBy("slice")
    )
    fixes_before = F.sum("fix_count").over(trip_window) - F.col("fix_count")
    slices = _aggregate_trip_slices(sliced, F.count("*").alias("fix_count")).select(
        *SLICE_KEY, "trip_start", fixes_before.alias("fixes_before")
    )
    fix_window = Window.partitionBy(SLICE_KEY).orderBy("ts")
    # Every fix has a match, but an inner join would add a not-null filter to only one branch of
    # the plan, and the two branches would no longer share one scan of the track.
    return (
        sliced.join(slices, SLICE_KEY, "left")
        .withColumn(
            "fix_number", F.col("fixes_before") + F.row_number().over(fix_window) - 1
        )
        .drop("slice", "fixes_before")
    )


def with_trip_neighbours(track: DataFrame) -> DataFrame:
    """Add ``slice``, ``trip_start``, and the ``previous`` and ``next`` fix within the trip."""
    sliced = _with_slice(track)
    fix = F.struct("ts", *CURRENT_POSITION)
    trip_window = Window.partitionBy("vehicle_id", "trip_start").orderBy("slice")
    slices = _aggregate_trip_slices(
        sliced, F.min(fix).alias("first"), F.max(fix).alias("last")
    ).select(
        *SLICE_KEY,
        "trip_start",
        F.lag("last").over(trip_window).alias("previous"),
        F.lead("first").over(trip_window).alias("next"),
    )
    fix_window = Window.partitionBy(SLICE_KEY).orderBy("ts")
    neighbours = {
        "previous": F.coalesce(F.lag(fix).over(fix_window), "previous"),
        "next": F.coalesce(F.lead(fix).over(fix_window), "next"),
    }
    return sliced.join(slices, SLICE_KEY, "left").withColumns(neighbours)


def split_trips_into_chunks(track: DataFrame, fixes_per_chunk: int) -> DataFrame:
    """Split each trip into bounded chunks of ordered ``points``, numbered from 1 in ``piece``."""
    chunk_number = (F.floor(F.col("fix_number") / fixes_per_chunk) + 1).cast("int")
    return (
        with_trip(track)
        .groupBy("trip_start", "vehicle_id", chunk_number.alias("piece"))
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", *CURRENT_POSITION))).alias(
                "points"
            )
        )
    )


def with_trip_sql(track: str) -> str:
    """Return DuckDB SQL that adds ``trip_start`` to a track, using unsliced per-vehicle windows."""
    gap = seconds_between_sql(
        "lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts)", "ts"
    )
    return f"""(
    SELECT * EXCLUDE (gap),
           max(ts) FILTER (gap IS NULL OR gap > {TRIP_GAP_S})
               OVER (PARTITION BY vehicle_id ORDER BY ts) AS trip_start
    FROM (SELECT *, {gap} AS gap FROM {track}))"""
