"""Tests for model accuracy on held-out days and for data leakage."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwake.functions.times import midnight
from fleetwake.models import (
    driving_styles,
    speed_forecast,
    trip_duration,
    unusual_trips,
)
from fleetwake.plans.cleaning import CLEAN_SPEEDS_SQL, clean_speeds
from fleetwake.plans.trips import TRIPS_SQL
from fleetwake.schemas import STAGED_FIX_SCHEMA
from fleetwake.sources.tables import read_table
from tests.building import at, make_df, rows_of
from tests.comparing import assert_matches_sql, run_sql

HOLDOUT_EXAMPLES_SQL = f"""
WITH speeds AS {CLEAN_SPEEDS_SQL}
SELECT a.vehicle_id, a.ts, a.speed, b.speed AS actual_speed
FROM speeds a JOIN speeds b ON b.vehicle_id = a.vehicle_id AND b.ts = a.ts + INTERVAL 10 SECONDS
WHERE a.ts >= '2025-03-06'
"""
TRIP_DURATIONS_SQL = f"""
SELECT vehicle_id, start_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s
FROM ({TRIPS_SQL}) WHERE duration_s BETWEEN 60 AND 3600
"""


def test_forecast_predicts_valid_speed_for_every_holdout_example(spark, awkward_dir):
    forecast_df = speed_forecast.speed_forecast(spark, awkward_dir)
    assert_matches_sql(
        forecast_df.drop("predicted_speed"), HOLDOUT_EXAMPLES_SQL, awkward_dir
    )
    assert all(
        0 <= speed <= 300 for (speed,) in rows_of(forecast_df, "predicted_speed")
    )


def test_forecast_beats_persistence_baseline(spark, large_fleet_dir):
    forecast_df = speed_forecast.speed_forecast(spark, large_fleet_dir)
    residuals = [
        F.col(column) - F.col("actual_speed") for column in ("predicted_speed", "speed")
    ]
    rmse_exprs = [F.sqrt(F.avg(residual**2)) for residual in residuals]
    model_rmse, baseline_rmse = forecast_df.agg(*rmse_exprs).first()
    assert model_rmse <= 0.9 * baseline_rmse


def test_forecast_does_not_leak_future_data(spark, fleet_dir):
    split_date = date(2025, 3, 6)
    speeds_df = clean_speeds(read_table(spark, fleet_dir, "staged_fixes"))
    holdout_df = speeds_df.filter(F.col("ts") >= midnight(split_date))
    is_past = (
        F.unix_micros("ts") <= holdout_df.agg(F.median(F.unix_micros("ts"))).first()[0]
    )
    perturbed_df = speeds_df.withColumn(
        "speed", F.when(is_past, F.col("speed")).otherwise(77.0)
    )
    original, perturbed = (
        speed_forecast.forecast_speeds(df, split_date)
        .filter(is_past)
        .sort("ts", "vehicle_id")
        .collect()
        for df in (speeds_df, perturbed_df)
    )
    assert original
    assert [r.predicted_speed for r in original] == pytest.approx(
        [r.predicted_speed for r in perturbed]
    )


def test_duration_model_predicts_valid_duration_for_every_holdout_trip(
    spark, awkward_dir
):
    predictions_df = trip_duration.trip_duration_model(spark, awkward_dir)
    holdout_sql = f"{TRIP_DURATIONS_SQL} AND start_ts >= '2025-03-01'"
    assert_matches_sql(predictions_df.drop("predicted_s"), holdout_sql, awkward_dir)
    assert all(
        60 <= seconds <= 3600 for (seconds,) in rows_of(predictions_df, "predicted_s")
    )


def test_duration_model_beats_median_baseline(spark, large_fleet_dir):
    train_durations = run_sql(
        f"{TRIP_DURATIONS_SQL} AND start_ts < '2025-03-01'", large_fleet_dir
    )["duration_s"]
    predictions_df = trip_duration.trip_duration_model(spark, large_fleet_dir)
    actual, predicted = np.array(rows_of(predictions_df, "duration_s", "predicted_s")).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.9 * np.abs(np.median(train_durations) - actual).mean()
    )


@pytest.mark.parametrize("earlier_trips", [0, 1])
def test_duration_model_handles_zero_or_one_training_trip(spark, earlier_trips):
    seconds = [-86_400, -86_300] * earlier_trips + [0, 200]
    fixes_df = make_df(spark, [("a", 48.0, 2.0, at(second)) for second in seconds])
    predicted = rows_of(
        trip_duration.predict_durations(fixes_df, date(2025, 3, 1)), "predicted_s"
    )
    assert predicted == [(pytest.approx(100 if earlier_trips else 60),)]


def test_style_clusters_have_no_more_inertia_than_speed_tertiles(
    spark, large_fleet_dir
):
    styles_df = driving_styles.driving_style_clusters(spark, large_fleet_dir).sort(
        "avg_speed"
    )
    data = np.array(rows_of(styles_df, *driving_styles.PROFILE_FEATURES, "style"))
    features = (data[:, :3] - data[:, :3].mean(0)) / data[:, :3].std(0)
    labels = data[:, 3]
    clusters = [features[labels == label] for label in range(3)]
    centroids = np.array([cluster.mean(0) for cluster in clusters])

    def compute_inertia(groups):
        return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(1)
    assert (nearest_centroid == labels).mean() >= 0.98
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(features, 3))
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_identical_profiles_share_style_and_vehicles_with_few_fixes_are_excluded(spark):
    fix_counts = {"a": 60, "b": 61, "short": 59}
    rows = [
        (v, 48.0, 2.0, at(0), 0.0, 30.1)
        for v, count in fix_counts.items()
        for _ in range(count)
    ]
    profiles_df = driving_styles.build_speed_profiles(
        make_df(spark, rows, STAGED_FIX_SCHEMA)
    )
    styles_df = driving_styles.assign_styles(profiles_df)
    assert sorted(rows_of(styles_df, "vehicle_id", "style")) == [("a", 0), ("b", 0)]


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(4)

    def make_trip(vehicle, lat=48.0, start=0, speed=40.0):
        start, speed = start + rng.randrange(7200), rng.gauss(speed, 4)
        return [
            (vehicle, lat, 2 + n / 500, at(start + n), 0.01, speed) for n in range(30)
        ]

    rows = [fix for i in range(80) for fix in make_trip(f"usual{i}", 48 + i % 4 / 50)]
    rows += (
        make_trip("route", lat=44.0)
        + make_trip("hour", start=14 * 3600)
        + make_trip("speed", speed=130.0)
    )
    scores_df = unusual_trips.score_trips(make_df(spark, rows, STAGED_FIX_SCHEMA))
    ranked = scores_df.sort(F.desc("score")).collect()
    assert len(ranked) == 83
    assert all(
        row.vehicle_id == row.main_reason and row.score > 3 for row in ranked[:3]
    )
    assert ranked[3].score < 1
