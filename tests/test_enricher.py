"""Test the enricher and quarantine jobs on incremental input, with restarts between batches."""

import json
import random
import time
from collections import Counter
from functools import partial

import pytest

from fleetwake.sinks.stores import vehicle_store
from fleetwake.sinks.tables import open_job_stage_table
from fleetwake.sources.messages import decode_enriched_fixes
from fleetwake.sources.topics import open_output_topic
from fleetwake.streaming import enricher, quarantine
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.metrics import vehicle_totals
from fleetwake.streaming.runner import Progress, await_queries
from tests.building import KM_PER_DEGREE, FolderTopicProducer, make_fix_message, rows_of
from tests.comparing import assert_matches_sql, assert_tables_equal


@pytest.fixture
def inbox(spark, tmp_path):
    return FolderTopicProducer(spark, tmp_path)


@pytest.fixture
def resume(spark, tmp_path, inbox):
    """Send messages, resume a job from its checkpoint, and return its cumulative output."""

    def run(job, *messages):
        if messages:
            inbox.send(*messages)
        return job(spark, str(tmp_path), str(tmp_path), inbox.feed)

    return run


def ticks(vehicle_id, *seconds):
    return [make_fix_message(vehicle_id, second) for second in seconds]


def pairs(result):
    return sorted(rows_of(result, "vehicle_id", "timestamp"))


joining_enricher = partial(enricher.stream_enrich_long_wait, wait_s=10)


@pytest.mark.parametrize(
    "job",
    [enricher.enricher_job, enricher.stream_enrich_dedup, joining_enricher],
    ids=["default", "deduplicating", "joining"],
)
def test_fixes_are_paired_within_ten_second_watermark_across_restarts(
    resume, tmp_path, job
):
    assert pairs(resume(job, *ticks("a", 1, 2, 4), *ticks("b", 1, 2.5))) == [("a", 2)]
    expected = [("a", 2), ("a", 3), ("a", 4), ("b", 2)]
    assert pairs(resume(job, *ticks("a", 3, 90), *ticks("b", 2, 100.5))) == expected
    assert pairs(resume(job, *ticks("a", 5))) == expected
    expected = sorted([*expected, ("a", 91)])
    assert pairs(resume(job, *ticks("a", 91), *ticks("c", 50, 51))) == expected

    files_before = set(tmp_path.rglob("*.parquet"))
    assert pairs(resume(job)) == expected
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_duplicate_fixes_multiply_pairs_across_batches(resume):
    assert pairs(resume(enricher.enricher_job, *ticks("a", 1, 1, 2))) == [("a", 2)] * 2
    assert pairs(resume(enricher.enricher_job, *ticks("a", 1, 2, 2))) == [("a", 2)] * 9


def test_per_batch_pairing_matches_watermarked_join_on_out_of_order_input(resume):
    rng = random.Random(11)
    for now in range(0, 60, 15):
        seconds = [
            now + rng.randrange(-20, 15) + rng.choice([0, 0.5]) for _ in range(150)
        ]
        messages = [
            make_fix_message(rng.choice("ab"), s, rng.choice([48.0, 48.1]))
            for s in seconds
        ]
        per_batch = resume(enricher.enricher_job, *messages)
        joined = resume(joining_enricher)
    assert per_batch.count() > 500
    assert_tables_equal(per_batch.toArrow(), joined.toArrow())


def test_state_retains_only_recent_fixes_and_late_fixes_are_logged(
    spark, resume, tmp_path, caplog
):
    resume(enricher.enricher_job, *ticks("a", *range(100)), *ticks("a", 99) * 500)
    resume(enricher.enricher_job, *ticks("a", 89, 89, 5), *ticks("b", 90))
    assert "ignored 3 late fixes" in caplog.text
    latest_state_dir = max(
        tmp_path.glob("progress/enricher/memory/waiting_fixes/version=*")
    )
    state_rows = rows_of(spark.read.parquet(str(latest_state_dir)), "vehicle_id", "ts")
    assert sorted(state_rows) == [
        *[("a", second) for second in range(89, 100)],
        ("b", 90),
    ]


@pytest.mark.parametrize(
    "run", [enricher.enricher_job, enricher.stream_enrich_long_wait]
)
def test_future_dated_fix_is_paired_without_making_other_fixes_late(resume, run):
    year_s = 365 * 86_400
    resume(run, *ticks("wrong clock", year_s), *ticks("a", 0))
    actual = pairs(resume(run, *ticks("a", 1, 2), *ticks("wrong clock", year_s + 1)))
    assert actual == [("a", 1), ("a", 2), ("wrong clock", year_s + 1)]


def test_long_watermark_delay_pairs_fixes_that_are_late_by_default(resume):
    resume(enricher.stream_enrich_long_wait, *ticks("a", 1), *ticks("b", 3000))
    assert pairs(resume(enricher.stream_enrich_long_wait, *ticks("a", 2))) == [("a", 2)]


def test_deduplication_keeps_first_valid_fix_and_ignores_resends(resume):
    job = enricher.stream_enrich_dedup
    resume(
        job,
        make_fix_message("a", 1, 48.5),
        make_fix_message("a", 1, 48.0),
        make_fix_message("a", 2, 91.0),
    )
    resume(job, make_fix_message("a", 1, 40.0), make_fix_message("a", 2, 49.5))
    result = resume(job, make_fix_message("a", 2, 10.0), make_fix_message("a", 3, 51.5))
    assert sorted(rows_of(result, "timestamp", "distance_km")) == [
        (2, pytest.approx(KM_PER_DEGREE)),
        (3, pytest.approx(2 * KM_PER_DEGREE)),
    ]


@pytest.mark.parametrize("deduplicate", [False, True])
def test_crash_between_sink_writes_preserves_exactly_once_output(
    spark, tmp_path, inbox, deduplicate
):
    class FailingTopic:
        def publish(self, messages, write_id):
            raise ConnectionError("broker is down")

    stage = open_job_stage_table(spark, str(tmp_path))
    topic = open_output_topic(spark, str(tmp_path), "out")
    config = Progress(str(tmp_path / "progress"))
    inbox.send(*ticks("a", 1, 2))
    with pytest.raises(Exception, match="broker is down"):
        await_queries(
            enricher.start_enricher(
                inbox.topic, stage, FailingTopic(), config, deduplicate
            )
        )
    inbox.send(*ticks("a", 3))
    await_queries(
        enricher.start_enricher(inbox.topic, stage, topic, config, deduplicate)
    )
    assert sorted(rows_of(stage.read(), "ts")) == [(2,), (3,)]
    assert sorted(rows_of(decode_enriched_fixes(topic.read()))) == sorted(
        rows_of(stage.read())
    )


def test_clearing_cache_mid_batch_does_not_affect_output(spark, tmp_path, inbox):
    stage = open_job_stage_table(spark, str(tmp_path))
    topic = open_output_topic(spark, str(tmp_path), "out")

    class CacheClearingTopic:
        def publish(self, messages, write_id):
            spark.catalog.clearCache()
            topic.publish(messages, write_id)

    config = Progress(str(tmp_path / "progress"))
    for seconds in [(1, 2), (2, 3), (4,)]:
        inbox.send(*ticks("a", *seconds))
        await_queries(
            enricher.start_enricher(inbox.topic, stage, CacheClearingTopic(), config)
        )
    assert sorted(rows_of(stage.read(), "ts")) == [(2,), (2,), (3,), (3,), (4,)]
    assert sorted(rows_of(decode_enriched_fixes(topic.read()))) == sorted(
        rows_of(stage.read())
    )


def test_published_messages_contain_stage_rows_keyed_by_vehicle(spark, awkward_dir):
    messages = enricher.enricher_topic_messages(spark, awkward_dir)
    assert messages.filter("msg_key IS DISTINCT FROM vehicle_id").isEmpty()
    assert messages.filter("size(json_object_keys(msg_value)) <> 6").isEmpty()
    expected = f"""SELECT * REPLACE (date_trunc('millisecond', timestamp) AS timestamp)
                   FROM ({enricher.ENRICHED_STREAM_SQL})"""
    assert_matches_sql(messages.drop("msg_key", "msg_value"), expected, awkward_dir)


def test_enricher_and_consumer_process_live_feed(spark, tmp_path, inbox):
    base_dir = str(tmp_path)
    topic = open_output_topic(spark, base_dir, "enriched")
    store = vehicle_store(spark, base_dir)
    configs = [
        Progress(f"{base_dir}/{name}", every="200 milliseconds")
        for name in ("one", "two")
    ]
    queries = [
        enricher.start_enricher(
            inbox.topic, open_job_stage_table(spark, base_dir), topic, configs[0]
        ),
        start_consumer(topic, [vehicle_totals(store)], configs[1]),
    ]
    try:
        inbox.send(make_fix_message("a", 0, 48.0))
        for degrees in (1, 2):
            inbox.send(make_fix_message("a", degrees, 48.0 + degrees))
            expected, deadline = [
                (pytest.approx(degrees * KM_PER_DEGREE),)
            ], time.time() + 120
            while rows_of(store.read(), "total_distance_km") != expected:
                assert time.time() < deadline and all(
                    query.isActive for query in queries
                )
    finally:
        for query in queries:
            query.stop()


def test_each_message_is_either_accepted_or_quarantined(spark, tmp_path, resume):
    # The malformed values are synthetic test data.
    resume(
        quarantine.enricher_quarantine, make_fix_message("a", 1, 91.0), b"\xffcut", None
    )
    table = resume(
        quarantine.enricher_quarantine,
        make_fix_message("", 2),
        make_fix_message("b", 3, "n/a"),
    )
    all_fields = "vehicle_id,latitude,longitude,timestamp"
    assert sorted(rows_of(table, "msg_offset", "bad_fields")) == [
        (1, all_fields),
        (2, all_fields),
        (4, "latitude"),
    ]
    valid_table, _ = quarantine.open_quarantine_tables(spark, str(tmp_path))
    assert sorted(rows_of(valid_table.read(), "vehicle_id", "ts")) == [
        ("", 2),
        ("a", 1),
    ]
    rejects = open_output_topic(spark, str(tmp_path), "rejects").read()
    republished = Counter(rows_of(rejects, "msg_key", "msg_value"))
    assert republished.total() == 3 and {(b"key", b"\xffcut"), (b"key", None)} < set(
        republished
    )


def test_quoted_infinity_and_trailing_text_are_quarantined(resume):
    # The malformed values are synthetic test data.
    malformed_json = json.dumps(make_fix_message("a", 2)).encode() + b",{}] junk"
    table = resume(
        quarantine.enricher_quarantine, make_fix_message("a", 1, "+INF"), malformed_json
    )
    all_fields = "vehicle_id,latitude,longitude,timestamp"
    assert sorted(rows_of(table, "msg_offset", "bad_fields")) == [
        (0, "latitude"),
        (1, all_fields),
    ]
