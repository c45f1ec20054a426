"""Test the geospatial and date/time column expressions."""

import math
import random
from datetime import UTC, date, datetime

import pytest

from fleetwake.functions import times
from fleetwake.functions.geo import (
    cartesian_km,
    from_cartesian,
    haversine_km,
    position,
    speed_kmh,
)
from fleetwake.schemas import TIMESTAMP, DOUBLE, make_schema
from tests.building import distance_km, make_df, rows_of

POINT_PAIR_SCHEMA = make_schema(
    a_latitude=DOUBLE, a_longitude=DOUBLE, b_latitude=DOUBLE, b_longitude=DOUBLE
)
A, B = position("a_"), position("b_")


def test_haversine_is_symmetric_and_matches_chord_based_distance(spark):
    rng = random.Random(1)
    pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180) * 2) for _ in range(300)
    ]
    distances = (
        make_df(spark, pairs, POINT_PAIR_SCHEMA)
        .select(haversine_km(A, B), haversine_km(B, A))
        .collect()
    )
    for pair, (forward_km, reverse_km) in zip(pairs, distances, strict=True):
        assert (
            forward_km == reverse_km == pytest.approx(distance_km(pair[:2], pair[2:]))
        )


def test_haversine_edge_cases(spark):
    antipodes = [(i / 10, 2.5, -i / 10, -177.5) for i in range(900)]
    edge_cases = [
        (1.0, 2.0, 1.0, 2.0),
        (None, 2.0, 1.0, 2.0),
        (math.nan, 2.0, 1.0, 2.0),
    ]
    pairs = make_df(spark, edge_cases + antipodes, POINT_PAIR_SCHEMA)
    actual = [km for (km,) in rows_of(pairs.select(haversine_km(A, B)))]
    assert actual[:2] == [0.0, None] and math.isnan(actual[2])
    assert actual[3:] == pytest.approx([math.pi * 6371] * 900, abs=1e-3)


def test_cartesian_conversion_round_trips(spark):
    points = [(48.0, 2.0, 0.0, 0.0), (-89.9, -179.9, 0.0, 0.0)]
    actual = (
        make_df(spark, points, POINT_PAIR_SCHEMA)
        .select(*from_cartesian(*cartesian_km(A)))
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(point[:2]) for point in points
    ]


def test_speed_requires_nonzero_elapsed_time(spark):
    assert rows_of(spark.range(1).select(speed_kmh(1.0, 60.0), speed_kmh(1.0, 0))) == [
        (60, None)
    ]


@pytest.mark.parametrize(
    "instant",
    [
        datetime(2025, 3, 9, 2, 30, 59, 999_999, UTC),
        datetime(2025, 11, 2, 4, 45, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ],
)
def test_calendar_functions_use_utc_in_any_session_time_zone(spark, instant):
    actual = make_df(spark, [(instant,)], make_schema(ts=TIMESTAMP)).select(
        times.utc_date("ts"),
        times.hour_of_day("ts"),
        times.format_utc(times.floor_time("ts", times.MINUTE)),
        times.clock_phase("ts"),
        times.format_utc(times.midnight(date(2025, 3, 9))),
    )
    assert tuple(actual.first()) == (
        instant.date(),
        instant.hour,
        instant.strftime("%Y-%m-%dT%H:%M:00"),
        instant.microsecond,
        "2025-03-09T00:00:00",
    )
