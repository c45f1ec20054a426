"""Test reports on small inputs with hand-computed expected rows."""

import json
from datetime import date

from pytest import approx

from fleetwake.plans import driving, enrichment, feed, replay, stage, trackers, visits
from fleetwake.schemas import TIMESTAMP, STRING, make_schema
from fleetwake.sources.topics import open_output_topic
from fleetwake.streaming import consumer, silence
from fleetwake.streaming.runner import Feed
from tests.building import (
    KM_PER_DEGREE,
    at,
    make_fix_message,
    make_df,
    rows_of,
    write_tables,
)

HOUR = 3600
MIDNIGHT = 12 * HOUR


def make_topic_rows(*entries):
    """Build topic rows from (arrival time in seconds after noon, message value) pairs."""
    return [
        (offset, 0, None, json.dumps(value).encode(), at(s))
        for offset, (s, value) in enumerate(entries)
    ]


def test_peak_occupancy_counts_overnight_visits_on_each_day(spark):
    visit_hours = [(0, 62), (1, 13), (2, 14), (20, 21)]
    rows = [("yard", at(start * HOUR), at(end * HOUR)) for start, end in visit_hours]
    visits_df = make_df(
        spark,
        rows,
        make_schema(location_name=STRING, first_ts=TIMESTAMP, last_ts=TIMESTAMP),
    )
    assert sorted(rows_of(visits.compute_peak_occupancy(visits_df))) == [
        ("yard", date(2025, 3, 1), 3, 3, 2 * HOUR),
        ("yard", date(2025, 3, 2), 1, 3, MIDNIGHT),
        ("yard", date(2025, 3, 3), 0, 1, MIDNIGHT + 24 * HOUR),
        ("yard", date(2025, 3, 4), 0, 1, MIDNIGHT + 48 * HOUR),
    ]


def test_mirrored_ids_require_most_fixes_to_match(spark):
    def make_track(vehicle_id, latitude, glitch_position):
        return [
            (vehicle_id, *(glitch_position if s < 10 else (latitude, 2.0)), at(s))
            for s in range(100)
        ]

    fixes = make_track("a", 48.0, (0.0, 0.0)) + make_track("far away", 60.0, (0.0, 0.0))
    fixes += make_track("c", 10.0, (5.0, 5.0)) + make_track("d", 20.0, (5.0, 5.0))
    fixes += make_track("mirror of a", 48.0, (1.0, 1.0))
    assert rows_of(trackers.find_mirrored_ids(make_df(spark, fixes))) == [
        ("mirror of a", "a", 90, 10, 99, 0.9)
    ]


def test_dead_zones_exclude_parked_vehicles_and_gaps_between_trips(spark):
    tunnel = [
        ("a", 48.001, 2.001, at(0)),
        ("a", 48.001 + 1 / KM_PER_DEGREE, 2.001, at(60)),
    ]
    parked = [("b", 48.001, 2.001, at(second)) for second in (0, 60)]
    next_trip = [("c", 48.001, 2.001, at(0)), ("c", 48.05, 2.001, at(301))]
    zones_df = trackers.find_dead_zones(make_df(spark, tunnel + parked + next_trip))
    assert rows_of(zones_df) == [(9600, 400, 1, 1, 60, approx(1))]


def test_clock_offset_is_classified_by_minimum_daily_delay(spark, tmp_path):
    delays = {"fast": (-2, 5), "right": (1, 40), "slow": (10, 12)}
    messages = make_topic_rows(
        *(
            (delay, make_fix_message(name, 0))
            for name in delays
            for delay in delays[name]
        )
    )
    data_dir = write_tables(tmp_path, location_messages=messages)
    result_df = trackers.tracker_clock_offsets(spark, data_dir)
    assert sorted(rows_of(result_df.drop("arrival_date"))) == [
        ("fast", 2, -2, 5, "ahead"),
        ("right", 2, 1, 40, "ok"),
        ("slow", 2, 10, 12, "behind"),
    ]


def test_longer_enricher_wait_drops_fewer_late_fixes(spark, tmp_path):
    fixes = [("a", 0), ("b", -3), ("b", -10), ("c", -100)]
    messages = make_topic_rows(
        *((arrival, make_fix_message(*fix)) for arrival, fix in enumerate(fixes))
    )
    result_df = feed.enricher_wait_tradeoff(
        spark, write_tables(tmp_path, location_messages=messages)
    )
    assert sorted(rows_of(result_df))[:6] == [
        (2, 3, 0.75, 2),
        (5, 2, 0.5, 2),
        (10, 2, 0.5, 2),
        (30, 1, 0.25, 1),
        (60, 1, 0.25, 1),
        (300, 0, 0, 0),
    ]


def test_offset_gaps_are_aggregated_by_hour(spark, tmp_path):
    arrivals = {0: 0, 1: 1, 3: 2, 10: 3, 11: HOUR, 500: HOUR + 1}
    messages = [
        (offset, 4, None, None, at(second)) for offset, second in arrivals.items()
    ]
    result_df = feed.topic_offset_gaps(
        spark, write_tables(tmp_path, location_messages=messages)
    )
    assert sorted(rows_of(result_df)) == [
        (4, 0, 2, 7, 6, 4),
        (4, HOUR, 1, 488, 488, 12),
    ]


def test_staged_distance_splits_into_driving_jumps_and_duplicates(spark, tmp_path):
    steps = [(0, 0.01), (1, 0.02), (1, 0.02), (1, 7.0), (2, 5.0), (3, float("nan"))]
    rows = [("a", 48.0, 2.0, at(second), km, km * HOUR) for second, km in steps]
    result_df = stage.distance_inflation(
        spark, write_tables(tmp_path, staged_fixes=rows)
    )
    assert rows_of(result_df) == [
        ("a", approx(12.05), approx(0.03), approx(5), approx(7.02))
    ]


def test_safety_report_computes_event_rate_per_100_km(spark, tmp_path):
    speeds = [0.0, *[120.0] * 60, 0.0]
    rows = [
        ("a", 48.0, 2.0, at(s), speed / HOUR, speed) for s, speed in enumerate(speeds)
    ]
    result_df = driving.vehicle_safety_report(
        spark, write_tables(tmp_path, staged_fixes=rows)
    )
    assert rows_of(result_df) == [("a", approx(2), 1, 1, 1, 59, approx(150))]


def test_archives_are_enriched_and_consumed_in_batch(spark, tmp_path):
    path = [(0, 48.0), (1, 49.0), (1, 49.0), (3, 48.0)]
    raw = make_topic_rows(
        *(
            (second, make_fix_message("a", second, latitude))
            for second, latitude in path
        )
    )
    speeds = [("a", 0, 10.0), ("a", 1, 30.0), ("b", 2, 40.0)]
    enriched = make_topic_rows(
        *(
            (s, make_fix_message(v, s, speed=kmh, distance_km=0.5))
            for v, s, kmh in speeds
        )
    )
    data_dir = write_tables(tmp_path, location_messages=raw, enriched_messages=enriched)
    expected_row = ("a", 49, 2, 1, approx(KM_PER_DEGREE), approx(KM_PER_DEGREE * HOUR))
    assert rows_of(enrichment.enrich_archived_messages(spark, data_dir)) == [
        expected_row,
        expected_row,
    ]
    records = rows_of(consumer.consume_archived_messages(spark, data_dir))
    assert sorted(
        tuple(value for value in row if value is not None) for row in records
    ) == [
        ("fastest", "2025-03-01T12:00:00", "b", 40),
        ("location", "Paris", 0),
        ("vehicle", "a", 1, 20),
        ("vehicle", "b", 0.5, 40),
    ]


def test_replay_matches_live_feed_keys_ordering_and_timing(spark, tmp_path):
    topic = open_output_topic(spark, str(tmp_path), "raw")
    for name, seconds in {"first": (100, 0, 1), "second": (102, 101)}.items():
        fixes = [
            (vehicle_id, 48.0, 2.0, at(second))
            for second in seconds
            for vehicle_id in "ab"
        ]
        replay.replay(make_df(spark, fixes), topic, name)
    messages = sorted(
        rows_of(topic.read(), "msg_key", "msg_partition", "msg_offset", "arrived_at")
    )
    assert [arrival for *_, arrival in messages] == [0, 1, 100, 101, 102] * 2
    assert (
        len({row[:2] for row in messages}) == 2
        and len({row[1:3] for row in messages}) == 10
    )
    alerts_df = silence.stream_silence_alerts(
        spark, str(tmp_path), str(tmp_path), Feed(topic)
    )
    assert sorted(rows_of(alerts_df)) == [("a", 1, 100, 99), ("b", 1, 100, 99)]
