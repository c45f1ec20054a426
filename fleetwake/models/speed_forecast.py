"""Forecast a vehicle's speed ten seconds ahead.

Urban driving is a cycle of idling, accelerating, cruising and braking. For each of these phases,
the model predicts the change in speed from the current speed and the recent maximum speed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.times import HOUR, clock_phase, midnight, shift_time, time_slot
from fleetwake.functions.values import MAX_PLAUSIBLE_SPEED, clamp, is_stationary
from fleetwake.models.regression import fit_ridge
from fleetwake.operators.sequences import assign_overlapping_slices
from fleetwake.plans.cleaning import clean_speeds
from fleetwake.sources.tables import read_table
from fleetwake.workspace import written

HORIZON_S = 10
LOOKBACK_S = 45
# Threshold, in km/h per second, beyond which a vehicle counts as accelerating or braking.
STEADY_CHANGE = 2.0
RIDGE_PENALTY = 0.05


def build_forecast_examples(speeds: DataFrame) -> DataFrame:
    """Return fixes with a known ``actual_speed`` ten seconds later, plus lag and rolling features.

    Only fixes a whole number of seconds apart share a window. This separates trackers that use
    the same id and limits each window partition to one row per second of its slice.
    """
    track_window = Window.partitionBy("slice", "vehicle_id", "phase").orderBy("second")
    lookback_window = track_window.rangeBetween(-LOOKBACK_S, 0)
    speed, second = F.col("speed"), F.col("second")

    def compute_acceleration(lag_rows: int) -> Column:
        elapsed_s = second - F.lag(second, lag_rows).over(track_window)
        acceleration = (speed - F.lag(speed, lag_rows).over(track_window)) / elapsed_s
        return F.when(elapsed_s <= HORIZON_S, acceleration).otherwise(0.0)

    return (
        assign_overlapping_slices(speeds, HOUR, before_s=LOOKBACK_S, after_s=HORIZON_S)
        .withColumns({"phase": clock_phase("ts"), "second": time_slot("ts", 1)})
        .withColumns(
            {
                "actual_speed": F.max(speed).over(
                    track_window.rangeBetween(HORIZON_S, HORIZON_S)
                ),
                "last_change": compute_acceleration(1),
                "trend": compute_acceleration(3),
                "top_speed": F.max(speed).over(lookback_window),
                "mean_speed": F.avg(speed).over(lookback_window),
            }
        )
        .filter(~F.col("lent") & F.isnotnull("actual_speed"))
        .drop("slice", "lent", "phase", "second")
    )


def _build_features() -> dict[str, Column]:
    is_accelerating = (F.col("last_change") > STEADY_CHANGE) & (F.col("trend") >= 0)
    is_braking = (F.col("last_change") < -STEADY_CHANGE) & (F.col("trend") <= 0)
    is_steady = ~is_accelerating & ~is_braking
    phase_conditions = {
        "gaining": is_accelerating,
        "braking": is_braking,
        "standing": is_steady & is_stationary(),
        "cruising": is_steady & ~is_stationary(),
    }
    base_features = {
        "constant": F.lit(1.0),
        "speed": F.col("speed"),
        "below_top": F.col("top_speed") - F.col("speed"),
        "below_mean": F.col("mean_speed") - F.col("speed"),
        "trend": clamp(F.col("trend"), -10.0, 10.0),
    }
    return {
        f"{phase}_{name}": F.when(condition, value).otherwise(0.0)
        for phase, condition in phase_conditions.items()
        for name, value in base_features.items()
    }


def forecast_speeds(speeds: DataFrame, cutoff: date) -> DataFrame:
    """Train on examples that end before ``cutoff`` and predict those that start at or after it."""
    examples = written(build_forecast_examples(speeds))
    train_df = examples.filter(shift_time("ts", HORIZON_S) < midnight(cutoff))
    model = fit_ridge(
        train_df,
        _build_features(),
        F.col("actual_speed") - F.col("speed"),
        RIDGE_PENALTY,
    )
    prediction = clamp(
        F.col("speed") + model.predict(_build_features()), 0.0, MAX_PLAUSIBLE_SPEED
    )
    return examples.filter(F.col("ts") >= midnight(cutoff)).select(
        "vehicle_id", "ts", "speed", "actual_speed", prediction.alias("predicted_speed")
    )


def speed_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 6)
) -> DataFrame:
    """Train a ten-second speed forecast on the days before ``cutoff`` and score the rest."""
    return forecast_speeds(
        clean_speeds(read_table(spark, data_dir, "staged_fixes")), cutoff
    )
