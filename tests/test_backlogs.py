"""Test that backlog results do not depend on the number of micro-batches or the age of events."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from fleetwake.settings import BATCH_BYTES
from fleetwake.sinks.tables import open_job_stage_table
from fleetwake.sources.topics import (
    FolderTopic,
    is_rate_limited,
    open_topic,
    open_output_topic,
)
from fleetwake.streaming import (
    end_to_end,
    enricher,
    fleet_minutes,
    geofence,
    sessions,
    silence,
    windows,
)
from fleetwake.streaming.runner import Feed, Progress, await_queries
from tests.building import (
    FolderTopicProducer,
    make_fix_message,
    rows_of,
    seconds_since_noon,
)
from tests.comparing import assert_tables_equal, run_sql
from tests.running import results_ahead

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}
RAW = "location_messages"
ENRICHED = "enriched_messages"
STATE_EVICTING_JOBS = {
    enricher.enricher_job: (RAW, enricher.ENRICHED_STREAM_SQL),
    enricher.stream_enrich_dedup: (RAW, enricher.FIRST_PAIRS_SQL),
    enricher.stream_enrich_long_wait: (RAW, enricher.ENRICHED_STREAM_SQL),
    end_to_end.telemetry_end_to_end: (RAW, end_to_end.END_TO_END_TOTALS_SQL),
    fleet_minutes.stream_fleet_by_minute: (RAW, fleet_minutes.FLEET_MINUTES_SQL),
    silence.stream_silence_alerts: (RAW, silence.SILENCES_SQL),
    geofence.stream_geofence_alerts: (ENRICHED, geofence.GEOFENCE_EVENTS_SQL),
    sessions.stream_driving_sessions: (ENRICHED, sessions.SESSIONS_SQL),
    windows.stream_avg_speed_sliding: (ENRICHED, windows.SLIDING_AVERAGES_SQL),
    windows.stream_fastest_closed_minutes: (ENRICHED, windows.CLOSED_MINUTES_SQL),
}


def make_rate_limited_topic(producer):
    return FolderTopic(producer.topic.spark, producer.topic.path, ONE_FILE_PER_TRIGGER)


@pytest.fixture(scope="module")
def paced_results(request, spark, fleet_dir, tmp_path_factory):
    """Split messages round-robin over three files, so nearly every pair spans two batches."""
    sources = {}
    for table in (RAW, ENRICHED):
        producer = FolderTopicProducer(spark, tmp_path_factory.mktemp(table))
        for start in range(3):
            producer.deliver(pq.read_table(f"{fleet_dir}/{table}.parquet")[start::3])
        sources[table] = Feed(make_rate_limited_topic(producer))
    options = {
        job: {"feed": sources[table]} for job, (table, _) in STATE_EVICTING_JOBS.items()
    }
    with results_ahead(request, spark, fleet_dir, options) as results:
        yield results


@pytest.mark.parametrize("job", STATE_EVICTING_JOBS, ids=lambda job: job.__name__)
def test_rate_limited_backlog_matches_reference_sql(paced_results, fleet_dir, job):
    assert_tables_equal(
        paced_results[job].result(), run_sql(STATE_EVICTING_JOBS[job][1], fleet_dir)
    )


def test_failed_backlog_completes_before_newer_messages(spark, tmp_path):
    producer = FolderTopicProducer(spark, tmp_path)
    config = Progress(str(tmp_path / "progress"))
    stage = open_job_stage_table(spark, str(tmp_path))
    topic = open_output_topic(spark, str(tmp_path), "out")

    class FailOnSecondBatchTopic:
        def publish(self, messages, write_id):
            if write_id.number == 1:
                raise ConnectionError("broker is down")
            topic.publish(messages, write_id)

    for start in (0, 1):
        producer.send(
            *(make_fix_message("a", second) for second in range(start, 100, 2))
        )
    with pytest.raises(ConnectionError):
        enricher.start_enricher(
            make_rate_limited_topic(producer), stage, FailOnSecondBatchTopic(), config
        )
    assert 0 < topic.read().count() < 60
    producer.send(make_fix_message("a", 100))
    await_queries(enricher.start_enricher(producer.topic, stage, topic, config))
    assert sorted(rows_of(stage.read(), "ts")) == [
        (second,) for second in range(1, 101)
    ]
    assert topic.read().count() == 100
    assert not list(tmp_path.glob("progress/backlog/**/*.parquet"))


@pytest.mark.parametrize(
    ("run", "rows_per_era"),
    [
        (enricher.stream_enrich_long_wait, [1, 1, 1, 1]),
        (sessions.stream_driving_sessions, [1, 1, 1, 1]),
        (windows.stream_avg_speed_sliding, [5, 5, 5, 5]),
        (windows.stream_fastest_closed_minutes, [1, 1, 1, 0]),
    ],
)
def test_fixes_at_or_before_unix_epoch_are_not_late(spark, tmp_path, run, rows_per_era):
    producer = FolderTopicProducer(spark, tmp_path)
    starts = [
        seconds_since_noon(datetime(year, 1, 1, tzinfo=UTC))
        for year in (1901, 1969, 1970, 2025)
    ]
    seconds = [start + offset for start in starts for offset in (0, 1)]
    producer.send(
        *(
            make_fix_message("a", second, speed=1.0, distance_km=1.0)
            for second in seconds
        )
    )
    result = run(spark, str(tmp_path), str(tmp_path), producer.feed)
    times = rows_of(
        result, next(name for name, dtype in result.dtypes if dtype == "timestamp")
    )
    assert [
        sum(abs(time - start) < 300 for (time,) in times) for start in starts
    ] == rows_per_era


def test_large_folder_is_rate_limited_automatically(spark, fleet_dir, settings):
    assert not is_rate_limited(open_topic(spark, f"{fleet_dir}/{RAW}.parquet"))
    settings({BATCH_BYTES.name: "1000"})
    assert is_rate_limited(open_topic(spark, f"{fleet_dir}/{RAW}.parquet"))
