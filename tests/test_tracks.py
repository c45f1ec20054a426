"""Test track export, simplification and smoothing against brute-force results and ground truth."""

import itertools
import json
import math
import random
from collections import defaultdict

import pytest

from fleetwake.operators.trips import with_trip_sql
from fleetwake.plans import smoothing, tracks
from fleetwake.plans.cleaning import CLEAN_TRACK_SQL, read_track
from fleetwake.schemas import FIX_SCHEMA
from tests.building import KM_PER_DEGREE, at, distance_km, make_df
from tests.comparing import assert_tables_equal, run_sql


def group_by_trip(rows):
    """Group sorted (ts, latitude, longitude) tuples by vehicle and trip start, in naive UTC."""
    trips = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["ts"]):
        start, ts = (row[name].replace(tzinfo=None) for name in ("trip_start", "ts"))
        trips[row["vehicle_id"], start].append((ts, row["latitude"], row["longitude"]))
    return trips


def get_expected_trips(data_dir):
    return group_by_trip(
        run_sql(f"FROM {with_trip_sql(CLEAN_TRACK_SQL)}", data_dir).to_pylist()
    )


def error_km(left, fix, right):
    fraction = (fix[0] - left[0]) / (right[0] - left[0])
    delta_lon = (right[2] - left[2] + 180) % 360 - 180
    return distance_km(
        fix[1:],
        (left[1] + fraction * (right[1] - left[1]), left[2] + fraction * delta_lon),
    )


def douglas_peucker_size(trip):
    size = min(len(trip), 2)
    segments = [(0, len(trip) - 1)]
    while segments:
        left, right = segments.pop()
        errors = [
            (error_km(trip[left], trip[i], trip[right]), i)
            for i in range(left + 1, right)
        ]
        max_error, split_index = max(errors, default=(0, 0))
        if max_error > 0.025:
            size += 1
            segments += [(left, split_index), (split_index, right)]
    return size


def assert_recoverable(simplified_trips, trips):
    assert simplified_trips.keys() == trips.keys()
    for key, trip in trips.items():
        simplified = simplified_trips[key]
        assert set(simplified) <= set(trip) and (simplified[0], simplified[-1]) == (
            trip[0],
            trip[-1],
        )
        next_index = 0
        for fix in trip:
            if fix == simplified[next_index]:
                next_index += 1
            else:
                assert (
                    error_km(simplified[next_index - 1], fix, simplified[next_index])
                    <= 0.025
                )


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_simplify_stays_within_error_and_size_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = get_expected_trips(data_dir)
    simplified = tracks.track_simplify(spark, data_dir).toArrow().to_pylist()
    assert_recoverable(group_by_trip(simplified), trips)
    assert len(simplified) <= 1.1 * sum(map(douglas_peucker_size, trips.values()))


def test_simplify_is_independent_of_task_size(large_scale_spark):
    rng, latitude, fixes = random.Random(4), 48.0, []
    for second in range(1500):
        latitude += rng.gauss(0, 0.005) / KM_PER_DEGREE
        fixes.append(("a", latitude, (359.95 + second * 1e-4) % 360 - 180, at(second)))
    track_df = make_df(large_scale_spark, fixes)
    single_task, multi_task = (
        tracks.simplify(track_df, fixes_per_task=n).toArrow() for n in (1500, 400)
    )
    assert_tables_equal(multi_task, single_task)
    assert_simplified_within_bounds(multi_task, fixes)


def test_simplify_reduces_long_stationary_track_to_endpoints(spark):
    columns = [
        "'a' AS vehicle_id",
        "48d AS latitude",
        "2d AS longitude",
        "timestamp(id) AS ts",
    ]
    assert tracks.simplify(spark.range(150_001).selectExpr(columns)).count() == 2


def test_simplify_stays_within_bounds_with_unbalanced_splits(spark):
    turns = [
        48 + (-1) ** leg * (0.05 + leg / 100) / KM_PER_DEGREE for leg in range(120)
    ]
    latitudes = [
        a + (b - a) * step / 30
        for a, b in itertools.pairwise(turns)
        for step in range(30)
    ]
    fixes = [
        ("a", latitude, 2.0, at(second)) for second, latitude in enumerate(latitudes)
    ]
    assert_simplified_within_bounds(
        tracks.simplify(make_df(spark, fixes)).toArrow(), fixes
    )


def assert_simplified_within_bounds(simplified, fixes):
    trips = group_by_trip(
        [
            dict(zip(FIX_SCHEMA.names, fix, strict=True), trip_start=at(0))
            for fix in fixes
        ]
    )
    assert_recoverable(group_by_trip(simplified.to_pylist()), trips)
    assert simplified.num_rows <= 1.1 * sum(map(douglas_peucker_size, trips.values()))


def test_exported_lines_contain_every_fix_once_in_order(spark, awkward_dir, tmp_path):
    tracks.export_trips(
        read_track(spark, awkward_dir), str(tmp_path), fixes_per_line=50
    )
    expected = {}
    for (vehicle_id, start), trip in get_expected_trips(awkward_dir).items():
        for offset in range(0, len(trip), 50):
            line = [
                [longitude, latitude]
                for _, latitude, longitude in trip[offset : offset + 50]
            ]
            geometry = ("LineString", line) if len(line) > 1 else ("Point", line[0])
            expected[vehicle_id, start, offset // 50 + 1] = (len(line), *geometry)
    actual = {}
    for row in tracks.read_exported_trips(spark, str(tmp_path)).toArrow().to_pylist():
        key = row["vehicle_id"], row["trip_start"].replace(tzinfo=None), row["piece"]
        actual[key] = (row["point_count"], *json.loads(row["geometry"]).values())
    assert actual == expected

    for file in tmp_path.glob("trip_date=*/part-*"):
        for feature in map(json.loads, file.read_bytes().splitlines()):
            assert (
                file.parent.name
                == f"trip_date={feature['properties']['trip_start'][:10]}"
            )


def true_position(second, start_lon=179.98):
    """Return the ground-truth position of a vehicle moving east along the equator at 36 km/h.

    From the default start, it crosses the antimeridian after about 220 seconds.
    """
    return 0.0, (start_lon + second * 0.01 / KM_PER_DEGREE + 180) % 360 - 180


def test_smoothing_recovers_noisy_path_with_outliers(spark):
    rng = random.Random(2)
    outlier_seconds = {0, 300, 301, 600, 1499}
    fixes = []
    for second in range(1500):
        lat, lon = (
            rng.gauss(coord, 0.004 / KM_PER_DEGREE) for coord in true_position(second)
        )
        position = (
            (5.0, 5.0) if second in outlier_seconds else (lat, (lon + 180) % 360 - 180)
        )
        fixes.append(("a", *position, at(second)))
    edge_cases = [
        ("a", math.nan, 0.0, at(7.5)),
        (None, 0.0, 0.0, at(8)),
        ("alone", 1.0, 2.0, at(0)),
    ]
    *path, single_fix = (
        smoothing.smooth_track(make_df(spark, fixes + edge_cases))
        .sort("vehicle_id", "ts")
        .collect()
    )

    assert {
        second for second, row in enumerate(path) if row.is_outlier
    } == outlier_seconds
    errors = [
        distance_km((r.latitude, r.longitude), true_position(s))
        for s, r in enumerate(path)
    ]
    noise = [
        distance_km(f[1:3], true_position(s))
        for s, f in enumerate(fixes)
        if s not in outlier_seconds
    ]
    assert max(errors) < 0.02 and sum(errors) < 0.5 * sum(noise)
    assert sum(row.distance_km or 0 for row in path) == pytest.approx(14.99, rel=0.02)
    assert sum(row.speed for row in path) / len(path) == pytest.approx(36, rel=0.02)
    assert (single_fix.latitude, single_fix.longitude) == pytest.approx(
        (1, 2)
    ) and single_fix.speed is None


def test_smoothing_suppresses_distance_from_stationary_jitter(spark):
    rng = random.Random(6)
    positions = [
        [rng.gauss(0, 0.001 / KM_PER_DEGREE) for _ in range(2)] for _ in range(1000)
    ]
    fixes_df = make_df(
        spark,
        [("a", *position, at(second)) for second, position in enumerate(positions)],
    )
    raw_km = sum(itertools.starmap(distance_km, itertools.pairwise(positions)))
    assert (
        smoothing.smooth_track(fixes_df).groupBy().sum("distance_km").first()[0]
        < 0.05 * raw_km
    )


def test_smoothing_is_independent_of_arrow_batch_size(spark, settings, awkward_dir):
    baseline = smoothing.track_smoothing(spark, awkward_dir).toArrow()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    assert_tables_equal(
        smoothing.track_smoothing(spark, awkward_dir).toArrow(), baseline
    )
    expected_keys = run_sql(
        f"SELECT vehicle_id, ts FROM {CLEAN_TRACK_SQL}", awkward_dir
    )
    assert_tables_equal(baseline.select(["vehicle_id", "ts"]), expected_keys)


def test_smoothing_separates_trackers_with_shared_vehicle_id(spark):
    fixes = [
        ("default", *true_position(second, start_lon), at(second + phase))
        for phase, start_lon in [(0.1, 2.0), (0.4, 3.0), (0.7, 4.0)]
        for second in range(101)
    ]
    totals = (
        smoothing.smooth_track(make_df(spark, fixes))
        .groupBy("tracker")
        .sum("distance_km")
        .collect()
    )
    assert dict(totals) == pytest.approx({100_000: 1.0, 400_000: 1.0, 700_000: 1.0})
