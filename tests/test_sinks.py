"""Tests for retried, interrupted and concurrent writes to tables, stores and topics."""

import json
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from fleetwake.schemas import FIX_SCHEMA, SUMMARY_RECORD_SCHEMA, VEHICLE_RECORD_SCHEMA
from fleetwake.sinks import files
from fleetwake.sinks.redis_hashes import RedisHashSink
from fleetwake.sinks.stores import open_summary_store, vehicle_store
from fleetwake.sinks.tables import Table, WriteId
from fleetwake.sources.messages import encode_raw_messages
from fleetwake.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.building import at, make_df, rows_of


def records(spark, *rows):
    return make_df(spark, list(rows), VEHICLE_RECORD_SCHEMA)


def test_upsert_updates_only_provided_fields(spark, tmp_path):
    store = vehicle_store(spark, str(tmp_path))
    assert rows_of(store.read()) == []
    store.seed(records(spark, ("a", 1.0, 10.0), ("b", 2.0, 20.0)))
    store.upsert(
        records(spark, ("a", 5.0, 0.0), ("c", 7.0, 0.0)).drop("speed_5m_average")
    )
    store.upsert(records(spark, ("b", None, 25.0)))
    store.seed(records(spark, ("too late", 0.0, 0.0)))
    assert sorted(rows_of(store.read())) == [("a", 5, 10), ("b", 2, 25), ("c", 7, None)]


def test_store_retains_write_ids_after_compaction_replace_and_reopen(spark, tmp_path):
    store = vehicle_store(spark, str(tmp_path))
    expected = {}
    rng = random.Random(3)
    for batch_id in range(18):
        row = (rng.choice("abcde"), float(batch_id), None)
        store.upsert(records(spark, row), WriteId("job", batch_id))
        expected[row[0]] = row
    reopened = vehicle_store(spark, str(tmp_path))
    reopened.upsert(records(spark, ("a", -1.0, -1.0)), WriteId("job", 2))
    assert sorted(rows_of(reopened.read())) == sorted(expected.values())
    versions = {
        int(Path(file).parent.stem[-12:]) for file in reopened.read().inputFiles()
    }
    assert versions == {8, 16, 17, 18}
    assert len(list(tmp_path.glob("vehicles/version=*"))) == 18 - 7

    reopened.replace(records(spark, ("z", 1.0, 1.0)))
    assert rows_of(store.read()) == [("z", 1, 1)] and store.includes(WriteId("job", 17))
    assert len(list(tmp_path.glob("vehicles/version=*"))) == 19 - 14


def test_compaction_preserves_columns_from_other_writers(spark, tmp_path):
    summary_store = open_summary_store(spark, str(tmp_path))
    summary_store.replace(
        make_df(spark, [("a", 1.0, 2.0, at(3))], SUMMARY_RECORD_SCHEMA)
    )
    for i in range(16):
        vehicle_store(spark, str(tmp_path)).upsert(
            records(spark, ("b", float(i), None))
        )
    assert sorted(rows_of(summary_store.read())) == [
        ("a", 1, 2, 3),
        ("b", 15, None, None),
    ]


def test_run_deletes_own_stale_versions_and_lists_others_as_unused(
    spark, tmp_path, monkeypatch
):
    def write_versions(count):
        for i in range(count):
            vehicle_store(spark, str(tmp_path)).replace(
                records(spark, ("a", float(i), None))
            )
        return {str(path) for path in tmp_path.glob("vehicles/version=*")}

    previous_versions = write_versions(12)
    assert (
        len(previous_versions) == 2
        and len(list(tmp_path.glob("vehicles/_commits/*"))) == 3
    )
    monkeypatch.setattr(files, "_made_by_this_run", set())
    assert previous_versions < write_versions(3)
    store = vehicle_store(spark, str(tmp_path))
    assert previous_versions < set(store.unused())
    for path in store.unused():
        shutil.rmtree(path)
    assert rows_of(store.read()) == [("a", 2, None)]


def test_version_without_commit_marker_is_ignored_and_rewritten(spark, tmp_path):
    store = vehicle_store(spark, str(tmp_path))
    write_id = WriteId("load")
    store.upsert(records(spark, ("a", 1.0, 1.0)))
    store.upsert(records(spark, ("half", 2.0, 2.0)), write_id)
    max(tmp_path.glob("vehicles/_commits/*/marker.json")).unlink()
    assert rows_of(store.read()) == [("a", 1, 1)]
    store.upsert(records(spark, ("whole", 2.0, 2.0)), write_id)
    assert sorted(rows_of(store.read())) == [("a", 1, 1), ("whole", 2, 2)]


def test_topic_resumes_publish_interrupted_while_moving_files(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    original_move = files.Folder.move
    fixes_df = make_df(spark, [(str(i), 1.0, 2.0, at(0)) for i in range(9)])
    messages_df = encode_raw_messages(fixes_df).repartition(3)

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(files.Folder, "move", move_then_fail)
        topic.publish(messages_df, WriteId("job"))
    files_before_retry = set(topic.read().inputFiles())
    topic.publish(messages_df, WriteId("job"))
    assert len(files_before_retry) == 1 and files_before_retry < set(
        topic.read().inputFiles()
    )
    assert sorted(rows_of(topic.read(), "msg_key", "msg_value")) == sorted(
        rows_of(messages_df)
    )


def test_failed_write_is_rolled_back_and_can_be_retried(spark, tmp_path):
    store = vehicle_store(spark, str(tmp_path))
    write_id = WriteId("load")
    df = records(spark, *[(str(i), 1.0, 1.0) for i in range(20)]).repartition(4)
    failing_expr = F.when(
        F.col("vehicle_id") == "13", F.raise_error(F.lit("lost"))
    ).otherwise(1.0)
    with pytest.raises(Exception, match="lost"):
        store.upsert(df.withColumn("total_distance_km", failing_expr), write_id)
    assert store.read().isEmpty() and not store.includes(write_id)
    assert not list(tmp_path.glob("vehicles/version=*"))
    store.upsert(df, write_id)
    assert store.read().count() == 20


def test_concurrent_jobs_can_upsert_different_fields(spark, tmp_path):
    def upsert_field(field):
        store = vehicle_store(spark, str(tmp_path))
        for i in range(5):
            update_df = records(spark, (str(i), 1.0, 2.0)).select("vehicle_id", field)
            store.upsert(update_df, WriteId(field, i))

    with ThreadPoolExecutor() as pool:
        list(pool.map(upsert_field, VEHICLE_RECORD_SCHEMA.names[1:]))
    stored_df = vehicle_store(spark, str(tmp_path)).read()
    assert sorted(rows_of(stored_df)) == [(str(i), 1, 2) for i in range(5)]


def test_slow_upsert_is_not_lost_when_concurrent_writer_commits_first(spark, tmp_path):
    started_marker = tmp_path / "started"
    release_marker = tmp_path / "overtaken"

    def block_until_released(batches):
        started_marker.touch()
        while not release_marker.exists():
            time.sleep(0.05)
        yield from batches

    slow_store = vehicle_store(spark, str(tmp_path))
    fast_store = vehicle_store(spark, str(tmp_path))
    blocking_df = records(spark, ("slow", 1.0, 1.0)).mapInArrow(
        block_until_released, VEHICLE_RECORD_SCHEMA
    )
    with ThreadPoolExecutor() as pool:
        slow_write = pool.submit(slow_store.upsert, blocking_df)
        try:
            while not (started_marker.exists() or slow_write.done()):
                time.sleep(0.05)
            for i in range(3):
                fast_store.replace(records(spark, ("fast", float(i), None)))
        finally:
            release_marker.touch()
        slow_write.result()
    assert sorted(rows_of(fast_store.read())) == [("fast", 2, None), ("slow", 1, 1)]


def test_table_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    table = Table(spark, str(tmp_path / "fixes"), FIX_SCHEMA)
    assert table.read().isEmpty()
    for write_id in [
        WriteId("one", 0),
        WriteId("one", 1),
        WriteId("one", 0),
        WriteId("other", 0),
    ]:
        table.append(make_df(spark, [("a", 1.0, 2.0, at(0))]), write_id)
    assert rows_of(table.read()) == [("a", 1, 2, 0)] * 3
    assert spark.read.parquet(table.path).count() == 3


def test_redis_sink_writes_one_hash_per_key_from_executors(spark, tmp_path):
    class RecordingClient:
        """Fake Redis client that records commands in the directory passed as its URL."""

        def __init__(self, url):
            self.folder, self.commands = Path(url), []

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            return False

        def pipeline(self, transaction):
            return RecordingClient(self.folder)

        def hset(self, name, mapping):
            self.commands.append((name, mapping))

        def execute(self):
            (self.folder / uuid4().hex).write_text(json.dumps(self.commands))

    df = records(spark, ("a", 1.0, None), ("b", 2.0, 3.0), ("c", None, None))
    RedisHashSink(str(tmp_path), "vehicle_id", RecordingClient).upsert(df)
    sent_commands = [
        command
        for file in tmp_path.iterdir()
        for command in json.loads(file.read_text())
    ]
    assert dict(sent_commands) == {
        "a": {"total_distance_km": 1.0},
        "b": {"total_distance_km": 2.0, "speed_5m_average": 3.0},
    }


def test_open_topic_parses_kafka_and_folder_urls(spark):
    kafka_topic = open_topic(
        spark, "kafka://one:9092,two:9092/fixes?startingOffsets=earliest"
    )
    assert kafka_topic == KafkaTopic(
        spark, "one:9092,two:9092", "fixes", {"startingOffsets": "earliest"}
    )
    assert kafka_topic.connection["kafka.bootstrap.servers"] == "one:9092,two:9092"
    folder_topic = open_topic(spark, "hdfs://lake/feed?maxFilesPerTrigger=5")
    assert folder_topic == FolderTopic(
        spark, "hdfs://lake/feed", {"maxFilesPerTrigger": "5"}
    )
