"""Tests for streaming metrics and alerts across micro-batches, restarts, replays and late data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetwake.schemas import LOCATION_SCHEMA
from fleetwake.sinks.tables import Table
from fleetwake.streaming import (
    consumer,
    fleet_minutes,
    geofence,
    radius_history,
    recent_speed,
    sessions,
    silence,
    windows,
)
from fleetwake.streaming.runner import Progress, start_job, await_queries
from tests.building import (
    FolderTopicProducer,
    make_fix_message,
    make_df,
    rows_of,
    write_tables,
)
from tests.comparing import assert_matches_sql

YEAR = 365 * 86_400
BATCH_INVARIANT_JOBS = {
    consumer.consumer_job: ("enriched_messages", consumer.ALL_RECORDS_SQL),
    consumer.stream_total_distance: ("enriched_messages", consumer.TOTAL_DISTANCE_SQL),
    consumer.stream_fastest_vehicle: (
        "enriched_messages",
        consumer.FASTEST_VEHICLE_SQL,
    ),
    consumer.stream_latest_position: (
        "enriched_messages",
        consumer.LATEST_POSITIONS_SQL,
    ),
    consumer.stream_location_counts: (
        "enriched_messages",
        consumer.LOCATION_COUNTS_SQL,
    ),
    radius_history.stream_radius_by_batch: (
        "enriched_messages",
        radius_history.RADIUS_HISTORY_SQL,
    ),
    recent_speed.stream_recent_speed: (
        "enriched_messages",
        recent_speed.RECENT_SPEEDS_SQL,
    ),
    silence.stream_silence_alerts: ("location_messages", silence.SILENCES_SQL),
}


@pytest.fixture
def inbox(spark, tmp_path):
    return FolderTopicProducer(spark, tmp_path)


@pytest.fixture
def resume(spark, tmp_path, inbox):
    """Provide a helper that sends messages, resumes a checkpointed job and returns all output."""
    locations = [("yard", 48.0, 2.0, 1.0), ("town", 48.0, 2.0, 50.0)]
    data_dir = write_tables(tmp_path, locations=locations)

    def run(job, *messages, arrived=None):
        if messages:
            inbox.send(*messages, arrived=arrived)
        return sorted(rows_of(job(spark, data_dir, str(tmp_path), inbox.feed)))

    return run


def delete_last_commit(work_dir: Path) -> None:
    """Simulate a crash after the last batch's writes but before its checkpoint commit."""
    last_commit = max(
        work_dir.glob("progress/*/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_speed_message(vehicle, seconds, speed):
    return make_fix_message(vehicle, seconds, speed=speed, distance_km=1.0)


@pytest.mark.parametrize("job", BATCH_INVARIANT_JOBS, ids=lambda job: job.__name__)
def test_restarts_and_batch_replay_do_not_change_result(
    spark, awkward_dir, tmp_path, inbox, job
):
    table_name, sql = BATCH_INVARIANT_JOBS[job]
    messages = pq.read_table(f"{awkward_dir}/{table_name}.parquet").sort_by(
        "arrived_at"
    )
    batch_size = messages.num_rows // 3 + 1
    for batch_index in range(3):
        inbox.deliver(messages.slice(batch_index * batch_size, batch_size))
        result_df = job(spark, awkward_dir, str(tmp_path), inbox.feed)
        if batch_index == 1:
            delete_last_commit(tmp_path)
    assert_matches_sql(result_df, sql, awkward_dir)


def test_location_counts_drop_to_zero_and_ignore_stale_positions(resume):
    job = consumer.stream_location_counts
    both_in_town = [make_fix_message("a", 10), make_fix_message("b", 10, 48.1)]
    assert resume(job, *both_in_town) == [("town", 2), ("yard", 1)]
    departure = make_fix_message("a", 20, 10.0)
    stale = make_fix_message("b", 5)
    assert resume(job, departure, stale) == [("town", 1), ("yard", 0)]


def test_sliding_windows_accept_late_messages_within_five_minute_watermark(resume):
    def run_and_get_first_window(*messages):
        rows = resume(windows.stream_avg_speed_sliding, *messages)
        return [row[3:] for row in rows if row[:3] == ("a", 0, 300)]

    assert run_and_get_first_window(
        make_speed_message("a", 10, 10.0), make_speed_message("b", 500, 0.0)
    ) == [(1, 10)]
    assert run_and_get_first_window(
        make_speed_message("a", 290, 20.0), make_speed_message("b", 600, 0.0)
    ) == [(2, 15)]
    assert run_and_get_first_window(make_speed_message("a", 20, 90.0)) == [(2, 15)]


def test_recent_speed_uses_per_vehicle_event_time(resume):
    job = recent_speed.stream_recent_speed
    inactive_row = ("b", None, 5)
    assert resume(
        job, make_speed_message("a", 0, 10.0), make_speed_message("b", 0, 5.0)
    ) == [("a", None, 10), inactive_row]
    assert resume(job, make_speed_message("a", 299.9, 30.0)) == [
        ("a", None, 20),
        inactive_row,
    ]
    outside_window = make_speed_message("a", 0.25, 99.0)
    inside_window = make_speed_message("a", 0.250001, 70.0)
    assert resume(job, make_speed_message("a", 300.25, 50.0), outside_window) == [
        ("a", None, 40),
        inactive_row,
    ]
    assert resume(job, inside_window) == [("a", None, 50), inactive_row]
    assert resume(job, make_speed_message("a", 301, 10.0)) == [
        ("a", None, 30),
        inactive_row,
    ]


def test_closed_minute_window_is_emitted_once_and_never_updated(resume):
    job = windows.stream_fastest_closed_minutes
    assert (
        resume(
            job,
            make_speed_message("b", 10, 20.0),
            make_speed_message("c", 359.999, 1.0),
        )
        == []
    )
    assert resume(
        job, make_speed_message("a", 59, 20.0), make_speed_message("c", 360, 1.0)
    ) == [(0, "a", 20)]
    late_message = make_speed_message("c", 30, 99.0)
    assert resume(job, late_message, make_speed_message("c", 660, 1.0)) == [
        (0, "a", 20),
        (300, "c", 1),
    ]


def test_late_message_merges_open_sessions_but_not_closed_sessions(resume):
    job = sessions.stream_driving_sessions
    separate_sessions = [("a", 0, 0, 1, 1, 10), ("a", 500, 500, 1, 1, 30)]
    assert (
        resume(
            job, make_speed_message("a", 0, 10.0), make_speed_message("a", 500, 30.0)
        )
        == separate_sessions
    )
    merged_sessions = [("a", 0, 500, 3, 3, 20), ("b", 5000, 5000, 1, 1, 0)]
    assert (
        resume(
            job, make_speed_message("a", 300, 20.0), make_speed_message("b", 5000, 0.0)
        )
        == merged_sessions
    )
    assert resume(job, make_speed_message("a", 510, 99.0)) == merged_sessions


def test_future_timestamp_does_not_close_sessions(resume):
    job = sessions.stream_driving_sessions
    resume(
        job,
        make_speed_message("a", 0, 10.0),
        make_speed_message("wrong clock", YEAR, 5.0),
    )
    actual = resume(job, make_speed_message("a", 100, 30.0))
    assert actual == [("a", 0, 100, 2, 2, 20), ("wrong clock", YEAR, YEAR, 1, 1, 5)]


def test_future_timestamp_does_not_close_minute_windows_on_live_feed(
    spark, tmp_path, inbox
):
    table = Table(spark, str(tmp_path / "minutes"), windows.FASTEST_PER_MINUTE_SCHEMA)
    inbox.send(
        make_speed_message("a", 0, 10.0), make_speed_message("wrong clock", YEAR, 5.0)
    )
    config = Progress(str(tmp_path / "progress"), every="100 milliseconds")
    query = windows.start_closed_minutes(inbox.topic, table, config)
    try:
        query.processAllAvailable()
        assert table.read().isEmpty()
        inbox.send(make_speed_message("b", 30, 20.0), make_speed_message("a", 360, 1.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(table.read()) == [(0, "b", 20)]


def test_geofence_events_alternate_across_batches(resume, tmp_path):
    job = geofence.stream_geofence_alerts
    resume(job, make_fix_message("a", 2), make_fix_message("a", 1, 48.1))
    resume(job, make_fix_message("b", 2, 10.0))
    resume(
        job,
        make_fix_message("a", 3),
        make_fix_message("a", 9000, 48.1),
        make_fix_message("a", 0, 10.0),
    )
    delete_last_commit(tmp_path)
    assert resume(job, make_fix_message("a", 9001, 10.0)) == [
        ("a", "town", 1, "enter"),
        ("a", "town", 9001, "exit"),
        ("a", "yard", 2, "enter"),
        ("a", "yard", 9000, "exit"),
    ]


def test_live_geofence_accepts_fixes_within_allowed_lateness(
    spark, tmp_path, inbox, caplog
):
    events_table = Table(
        spark, str(tmp_path / "events"), geofence.GEOFENCE_EVENT_SCHEMA
    )
    locations_df = make_df(spark, [("yard", 48.0, 2.0, 1.0)], LOCATION_SCHEMA)
    config = Progress(str(tmp_path / "progress"), every="100 milliseconds")
    query = geofence.start_geofence(inbox.topic, locations_df, events_table, config)
    try:
        for batch in [(1, 10.0), (3, 10.0)], [(2, 48.0), (13, 10.0)], [(0, 48.0)]:
            inbox.send(*(make_fix_message("a", *fix) for fix in batch))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(rows_of(events_table.read())) == [
        ("a", "yard", 2, "enter"),
        ("a", "yard", 3, "exit"),
    ]
    assert "ignored 1 late fixes" in caplog.text


def test_silence_alert_updates_while_open_and_closes_on_next_message(resume):
    job = silence.stream_silence_alerts
    message_a = {"vehicle_id": "a"}
    message_b = {"vehicle_id": "b"}
    assert resume(job, message_a, message_b, arrived=0) == []
    assert resume(job, message_b, arrived=60) == []
    assert resume(job, message_b, arrived=61) == [("a", 0, None, 61)]
    assert resume(job, message_b, arrived=100) == [("a", 0, None, 100)]
    assert resume(job, message_a, arrived=170) == [
        ("a", 0, 170, 170),
        ("b", 100, None, 70),
    ]


def test_minute_window_counts_distinct_vehicles_across_batches(resume, tmp_path):
    job = fleet_minutes.stream_fleet_by_minute
    assert resume(job, *[make_fix_message("a", second) for second in (57, 58)]) == [
        (0, 1, 1, 0, 0, 0)
    ]
    delete_last_commit(tmp_path)
    next_batch = [
        make_fix_message(vehicle, second) for vehicle in "ab" for second in (58, 59, 60)
    ]
    assert resume(job, *next_batch) == [(0, 5, 2, 0, 0, 0), (60, 2, 2, 0, 0, 0)]


def test_query_failure_stops_other_queries_and_leaves_spark_conf_unchanged(
    spark, tmp_path, inbox
):
    def fail_batch(batch_df, write_id):
        raise ValueError("bad batch")

    original_conf = dict(spark.conf.getAll)
    inbox.send(make_fix_message("a", 0))
    long_running_config = Progress(str(tmp_path / "endless"), every="1 second")
    healthy_query = start_job(
        inbox.topic.stream(), lambda batch_df, write_id: None, long_running_config
    )
    with pytest.raises(Exception, match="bad batch"):
        await_queries(
            healthy_query,
            start_job(
                inbox.topic.stream(), fail_batch, Progress(str(tmp_path / "once"))
            ),
        )
    assert not healthy_query.isActive
    assert dict(spark.conf.getAll) == original_conf
