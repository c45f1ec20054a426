"""Predict a trip's duration from its endpoints, start time and vehicle.

Durations are skewed, so the target is log-transformed. A regression on straight-line distance and
time of day is adjusted by a per-vehicle bias, then shifted by the median residual, since the goal
is to minimise absolute error.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import haversine_km, position
from fleetwake.functions.times import HOUR, hour_of_day, midnight
from fleetwake.functions.values import MAX_PLAUSIBLE_SPEED, clamp
from fleetwake.models.regression import fit_ridge
from fleetwake.operators.trips import get_trip_endpoints
from fleetwake.plans.cleaning import valid_fixes
from fleetwake.sources.tables import read_table
from fleetwake.workspace import written

SHORTEST_S, LONGEST_S = 60.0, 3600.0
RIDGE_PENALTY = 0.02
# Shrinkage for the per-vehicle bias: at this many trips, the mean residual gets half weight.
HABIT_TRIPS = 8


def _build_features() -> dict[str, Column]:
    # Endpoints farther apart than any vehicle could drive are GPS jumps, so ignore their distance.
    is_jump = F.col("straight_km") > MAX_PLAUSIBLE_SPEED * LONGEST_S / HOUR
    distance_km = F.when(is_jump, 0.0).otherwise(F.col("straight_km"))
    hour_angle = hour_of_day("start_ts") * (2 * math.pi / 24)
    return {
        "is_jump": is_jump.cast("double"),
        "town_distance": F.log1p(F.least(distance_km, F.lit(10.0))),
        "long_distance": F.log(F.greatest(distance_km / 10.0, F.lit(1.0))),
        "day_sine": F.sin(hour_angle),
        "day_cosine": F.cos(hour_angle),
    }


def predict_durations(fixes: DataFrame, cutoff: date) -> DataFrame:
    """For trips of 1 to 60 minutes, train on those starting before ``cutoff``; predict the rest."""
    trips = written(
        get_trip_endpoints(valid_fixes(fixes))
        .filter(F.col("duration_s").between(SHORTEST_S, LONGEST_S))
        .select(
            "vehicle_id",
            F.col("trip_start").alias("start_ts"),
            "duration_s",
            haversine_km(position("first."), position("last.")).alias("straight_km"),
        )
    )
    is_train = F.col("start_ts") < midnight(cutoff)
    train_df = trips.filter(is_train)
    model = fit_ridge(train_df, _build_features(), F.log("duration_s"), RIDGE_PENALTY)
    log_prediction = model.predict(_build_features())
    residuals = train_df.select(
        "vehicle_id", (F.log("duration_s") - log_prediction).alias("miss")
    )
    median_residual = residuals.agg(F.percentile_approx("miss", 0.5)).first()[0] or 0.0
    vehicle_biases = residuals.groupBy("vehicle_id").agg(
        (F.sum("miss") / (F.count("*") + HABIT_TRIPS)).alias("habit")
    )
    prediction = clamp(
        F.exp(log_prediction + F.zeroifnull("habit") + median_residual),
        SHORTEST_S,
        LONGEST_S,
    )
    return (
        trips.filter(~is_train)
        .join(vehicle_biases, "vehicle_id", "left")
        .select("vehicle_id", "start_ts", "duration_s", prediction.alias("predicted_s"))
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Train a trip duration model on the days before ``cutoff`` and score every later trip."""
    return predict_durations(read_table(spark, data_dir, "gps_fixes"), cutoff)
