"""Smooth noisy GPS fixes to estimate each vehicle's true path and speed.

Three sources of error inflate raw distance, and each is handled in its own step. Trackers sharing
an ID are separated by clock phase. A fix implausibly far from most of its neighbours is flagged as
an outlier. Jitter is then smoothed by fitting a constant-velocity model to the inliers around each
timestamp. Earth-centred coordinates are used, so the antimeridian needs no special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import AXES, CURRENT_POSITION, from_cartesian, haversine_km
from fleetwake.functions.times import clock_phase, time_slot, utc_date
from fleetwake.functions.values import is_plausible_speed
from fleetwake.operators.joins import join_lookup
from fleetwake.operators.line_fits import fit_motion
from fleetwake.plans.cleaning import clean_track, valid_fixes
from fleetwake.sources.tables import read_table
from fleetwake.workspace import checkpoint_dataframe


def _with_tracker(fixes: DataFrame) -> DataFrame:
    """Clean the track and add ``tracker``: the clock phase on days with a shared ID, else 0."""
    shared_id_days = checkpoint_dataframe(
        valid_fixes(fixes)
        .groupBy("vehicle_id", time_slot("ts", 1))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .filter(F.col("first") < F.col("last"))
        .select(
            "vehicle_id",
            utc_date("first").alias("fix_date"),
            F.lit(True).alias("is_shared"),
        )
        .distinct()
    )
    track = clean_track(fixes).withColumn("fix_date", utc_date("ts"))
    flagged = join_lookup(track, shared_id_days, ["vehicle_id", "fix_date"], "left")
    tracker = F.when(F.col("is_shared"), clock_phase("ts")).otherwise(0)
    return flagged.select(
        "vehicle_id", tracker.alias("tracker"), "ts", *CURRENT_POSITION
    )


def smooth_track(fixes: DataFrame) -> DataFrame:
    """Return one row per vehicle and timestamp with the estimated position and ``speed``.

    ``distance_km`` is the distance from the tracker's previous estimate: 0 while stationary, and
    null after a gap longer than a minute or an implausible jump. ``correction_km`` is the distance
    from the raw fix. The estimate is null for an outlier with no nearby inliers, and the speed is
    null for an isolated fix.
    """
    estimate = from_cartesian(*map(F.col, AXES))
    return fit_motion(_with_tracker(fixes)).select(
        "vehicle_id",
        "tracker",
        "ts",
        estimate.latitude.alias("latitude"),
        estimate.longitude.alias("longitude"),
        F.when(is_plausible_speed(), F.col("speed")).alias("speed"),
        "distance_km",
        haversine_km(CURRENT_POSITION, estimate).alias("correction_km"),
        "is_outlier",
    )


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's true path and speed so jitter and jumps do not inflate distance."""
    return smooth_track(read_table(spark, data_dir, "gps_fixes"))
