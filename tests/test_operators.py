"""Compare distributed operators with brute force, using low thresholds to cover every code path."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwake.operators.components import connected_components
from fleetwake.operators.copies import count_copies, expand_copies
from fleetwake.operators.frequent import find_frequent_values
from fleetwake.operators.nearest import find_nearest_targets
from fleetwake.operators.paths import compute_shortest_paths
from fleetwake.operators.percentiles import exact_percentile
from fleetwake.operators.proximity import close_pairs
from fleetwake.operators.sequences import (
    choose_slice_width,
    summarize_runs,
    trailing_sums,
    with_neighbours,
    with_previous,
)
from fleetwake.operators.spatial import join_containing_locations
from fleetwake.operators.trips import with_trip
from fleetwake.schemas import (
    TIMESTAMP,
    LOCATION_SCHEMA,
    DOUBLE,
    STRING,
    LONG,
    make_schema,
)
from fleetwake.settings import (
    BROADCAST_LIMIT_BYTES,
    ROWS_PER_SALT_BUCKET,
    SLICE_SECONDS,
)
from tests.building import at, distance_km, make_df, largest_partition_fraction, rows_of

READING_SCHEMA = make_schema(vehicle_id=STRING, ts=TIMESTAMP, value=DOUBLE)
POINT_SCHEMA = make_schema(vehicle_id=STRING, latitude=DOUBLE, longitude=DOUBLE)


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture(params=[600, 60, 10], ids=lambda seconds: f"slices_of_{seconds}s")
def readings(request, settings, dice):
    """Return ordered (second, value) rows per vehicle, spanning many slices with edge-case gaps."""
    settings({SLICE_SECONDS.name: request.param})
    gaps = [1] * 30 + [60, 61, 299, 300, 301, 600, 5000]
    return {
        vehicle: [
            (second, float(dice.random() < 0.9))
            for second in itertools.accumulate(dice.choices(gaps, k=size))
        ]
        for vehicle, size in [("busy", 900), ("", 120), ("once", 1)]
    } | {"steady": [(second, 1.0) for second in range(0, 4000, 20)]}


def make_track_df(spark, readings):
    rows = [
        (vehicle, at(s), value)
        for vehicle in readings
        for s, value in readings[vehicle]
    ]
    return make_df(spark, random.Random(0).sample(rows, len(rows)), READING_SCHEMA)


def generate_points(dice, count, id_prefix, stddev):
    """Generate points near a city, the North Pole and the antimeridian, plus some worldwide."""
    points = []
    for i in range(count):
        random_point = (dice.uniform(-90, 90), dice.uniform(-180, 180))
        city = (48.8, 2.3)
        pole = (90, random_point[1])
        antimeridian = (-16, 180)
        lat, lon = dice.choice([city, city, pole, antimeridian, random_point])
        lat = max(-90.0, min(90.0, dice.gauss(lat, stddev)))
        points.append(
            (f"{id_prefix}{i}", lat, (dice.gauss(lon, stddev) + 180) % 360 - 180)
        )
    return points


@pytest.mark.parametrize(
    ("partitions", "seconds"), [(200, 600), (2_000, 60), (100_000, 10)]
)
def test_slice_width_decreases_with_more_shuffle_partitions(
    spark, settings, partitions, seconds
):
    settings({"spark.sql.shuffle.partitions": partitions})
    assert choose_slice_width(spark) == seconds


def test_neighbours_are_found_across_slices_and_gaps(spark, readings):
    neighbours_df = with_neighbours(make_track_df(spark, readings), []).select(
        "vehicle_id",
        "ts",
        F.col("previous.ts").alias("before"),
        F.col("next.ts").alias("after"),
    )
    expected = set()
    for vehicle, rows in readings.items():
        seconds = [second for second, _ in rows]
        prev_seconds, next_seconds = [None, *seconds[:-1]], [*seconds[1:], None]
        expected |= {
            (vehicle, *row)
            for row in zip(seconds, prev_seconds, next_seconds, strict=True)
        }
    assert Counter(rows_of(neighbours_df)) == Counter(expected)


def test_runs_are_merged_across_slices(spark, readings):
    members_df = with_previous(make_track_df(spark, readings), ["value"], 60).filter(
        "value = 1"
    )
    runs_df = summarize_runs(members_df, ["vehicle_id"], F.col("previous.value") == 1)
    expected = []
    for vehicle, rows in readings.items():
        for (prev_second, was_member), (second, is_member) in itertools.pairwise(
            [(0, 0), *rows]
        ):
            if is_member and was_member and second - prev_second <= 60:
                expected[-1] = (vehicle, expected[-1][1], second, expected[-1][3] + 1)
            elif is_member:
                expected.append((vehicle, second, second, 1))
    assert sorted(rows_of(runs_df)) == sorted(expected)


def test_fixes_are_numbered_within_their_trip(spark, readings):
    expected = []
    for vehicle, rows in readings.items():
        for (prev_second, _), (second, _) in itertools.pairwise(
            [(-math.inf, 0), *rows]
        ):
            trip_start, prev_number = (
                (second, -1) if second - prev_second > 300 else expected[-1][2:]
            )
            expected.append((vehicle, second, trip_start, prev_number + 1))
    numbered_df = with_trip(make_track_df(spark, readings))
    actual = rows_of(numbered_df, "vehicle_id", "ts", "trip_start", "fix_number")
    assert sorted(actual) == sorted(expected)


def test_trailing_sums_keep_precision_after_large_value_leaves_window(spark, readings):
    readings["busy"][40] = (readings["busy"][40][0], 1e30)
    expected = [
        (
            vehicle,
            window_end,
            sum(
                value
                for second, value in rows
                if window_end - 300 < second <= window_end
            ),
        )
        for vehicle, rows in readings.items()
        for window_end, _ in rows
    ]
    sums_df = trailing_sums(make_track_df(spark, readings), ["value"], 300)
    assert sorted(rows_of(sums_df)) == sorted(expected)


def test_expand_copies_restores_duplicates_and_salts_skewed_rows(spark, settings):
    settings({ROWS_PER_SALT_BUCKET.name: 10})
    rows = (
        [("a", at(0), 1.0)] * 1001 + [("b", at(0), 1.0)] * 10 + [("b", None, None)] * 11
    )
    restored_df = expand_copies(count_copies(make_df(spark, rows, READING_SCHEMA)))
    assert Counter(rows_of(restored_df)) == {
        ("a", 0, 1): 1001,
        ("b", 0, 1): 10,
        ("b", None, None): 11,
    }
    assert largest_partition_fraction(restored_df) < 0.7


@pytest.mark.parametrize("broadcast_limit", ["1000000000", "0"])
def test_spatial_join_is_exact_for_any_radius(spark, settings, dice, broadcast_limit):
    settings({BROADCAST_LIMIT_BYTES.name: broadcast_limit})
    points = generate_points(dice, 400, "v", 0.02)
    circles = [
        (*centre, 10 ** dice.uniform(-1, 4.4))
        for centre in generate_points(dice, 120, "c", 0.02)
    ]
    joined_df = join_containing_locations(
        make_df(spark, points, POINT_SCHEMA), make_df(spark, circles, LOCATION_SCHEMA)
    )
    expected = [
        (p[0], c[0])
        for p in points
        for c in circles
        if distance_km(p[1:], c[1:3]) < c[3]
    ]
    assert sorted(rows_of(joined_df, "vehicle_id", "location_name")) == sorted(expected)


def test_close_pairs_returns_each_pair_once_even_in_dense_cells(spark, dice):
    points = generate_points(dice, 300, "v", 0.001) + [
        (f"parked{n}", 1.0, 1.0) for n in range(30)
    ]
    pairs_df = close_pairs(
        make_df(spark, points, POINT_SCHEMA).withColumn("slot", F.lit(0)), 0.1, 4
    )
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(sorted(points), 2)
        if distance_km(a[1:], b[1:]) < 0.1
    ]
    assert sorted(rows_of(pairs_df, "vehicle_a", "vehicle_b")) == expected


@pytest.mark.parametrize(("targets", "count"), [(500, 5), (500, 1), (3, 50)])
def test_nearest_targets_are_exact_at_any_distance(spark, dice, targets, count):
    query_points = [
        point for point in generate_points(dice, 150, "s", 0.05) if point[1] < 90
    ]
    vehicles = [
        point for point in generate_points(dice, targets, "v", 0.05) if point[1] < 90
    ]
    vehicles += [(f"parked{i}", 0.0, 0.0) for i in range(20)]
    queries_df = make_df(spark, query_points, POINT_SCHEMA).withColumnRenamed(
        "vehicle_id", "seeker"
    )
    nearest_df = find_nearest_targets(
        queries_df,
        ["seeker"],
        make_df(spark, vehicles, POINT_SCHEMA),
        "vehicle_id",
        count,
    )
    expected = [
        (query_point[0], rank, vehicle_id)
        for query_point in query_points
        for rank, (_, vehicle_id) in enumerate(
            sorted((distance_km(query_point[1:], v[1:]), v[0]) for v in vehicles)[
                :count
            ],
            1,
        )
    ]
    assert sorted(rows_of(nearest_df, "seeker", "place", "vehicle_id")) == sorted(
        expected
    )


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.85, 1.0])
@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_percentiles_are_exact_in_single_shuffle_and_multi_pass_modes(
    request, session, dice, fraction
):
    spark = request.getfixturevalue(session)
    groups = {
        "spread": [dice.uniform(0, 300) for _ in range(1000)],
        "mostly standing": [0.0] * 600
        + [dice.expovariate(1e3) for _ in range(400)]
        + [300.0],
        "two values": [1.0] * 50 + [9.0] * 50,
        "constant": [4.0] * 30,
        "single": [2.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(spark, rows, make_schema(name=STRING, speed=DOUBLE))
    assert sorted(
        rows_of(exact_percentile(df, ["name"], "speed", fraction, bins=16))
    ) == [
        (name, len(values), pytest.approx(np.quantile(values, fraction), rel=1e-12))
        for name, values in sorted(groups.items())
    ]


def test_connected_components_handles_chains_and_stars_across_batches(
    spark, settings, dice
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    vertex_ids = dice.sample(range(10_000), 900)
    chain = vertex_ids[:600]
    star = vertex_ids[600:890]
    isolated = vertex_ids[890:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], n) for n in star],
        *[(n, n) for n in isolated],
    ]
    edges_df = make_df(spark, edges, make_schema(a=LONG, b=LONG))
    vertex_cols = [
        F.struct(F.col(endpoint).alias("id")).alias(endpoint) for endpoint in "ab"
    ]
    members = defaultdict(list)
    for vertex, component in connected_components(
        edges_df.select(vertex_cols)
    ).collect():
        members[component].append(vertex.id)
    expected = [chain, star, *[[vertex_id] for vertex_id in isolated]]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


def test_shortest_paths_cross_tile_boundaries(spark, dice):
    edges = [
        (y, x, y + dy, x + dx, dice.choice([0.5, 1.0, 30.0]))
        for y, x in itertools.product(range(-6, 6), repeat=2)
        for dy, dx in itertools.product((-1, 0, 1), repeat=2)
        if (dy or dx) and dice.random() < 0.4
    ]
    expected = {(-5, -5): 0.0, (-4, -5): 0.0, (100, 100): 0.0}
    sources_df = make_df(spark, list(expected), make_schema(cell_y=LONG, cell_x=LONG))
    for y, x, next_y, next_x, cost in edges * 144:
        if expected.get((y, x), math.inf) + cost < expected.get(
            (next_y, next_x), math.inf
        ):
            expected[next_y, next_x] = expected[y, x] + cost
    schema = make_schema(
        cell_y=LONG, cell_x=LONG, next_y=LONG, next_x=LONG, cost=DOUBLE
    )
    costs_df = compute_shortest_paths(
        make_df(spark, edges, schema), sources_df, tile_cells=4
    )
    assert len(expected) > 100
    assert sorted(rows_of(costs_df)) == sorted(
        (*cell, cost) for cell, cost in expected.items()
    )


def test_frequent_values_respect_error_bound_when_sketch_is_full(spark, dice):
    values = [str(int(dice.paretovariate(0.25))) for _ in range(20_000)]
    df = make_df(
        spark, [(value,) for value in [*values, None]], make_schema(key=STRING)
    )
    actual = rows_of(find_frequent_values(df, "key", share=0.03, counters=100))
    exact_counts = Counter(values)
    assert {value for value, _, _ in actual} >= {
        value for value, n in exact_counts.items() if n >= 600
    }
    assert len(exact_counts) > 1000
    errors = [estimate - exact_counts[value] for value, estimate, _ in actual]
    assert min(errors) >= 0 and max(errors) < 200
    assert {total for _, _, total in actual} == {20_000}


@pytest.mark.parametrize(("value", "expected"), [("a", [("a", 1, 1)]), (None, [])])
def test_frequent_values_handle_empty_partitions(spark, settings, value, expected):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = make_df(spark, [(value,)], make_schema(key=STRING)).repartition(3)
    assert rows_of(find_frequent_values(df, "key", share=0.5, counters=100)) == expected
