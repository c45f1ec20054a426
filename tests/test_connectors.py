"""Test the options and rows that the Kafka and Delta code passes to Spark, using a fake connector.

The broker address is a placeholder; no connection is made.
"""

import pickle
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from fleetwake.schemas import FIX_SCHEMA
from fleetwake.sinks.tables import Table, WriteId
from fleetwake.sources import topics
from fleetwake.sources.messages import encode_raw_messages
from fleetwake.streaming.runner import Progress, start_job, await_queries
from tests.building import NOON, make_df, rows_of

KAFKA_RECORD_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    timestampType int
"""


@pytest.fixture
def writes(spark, tmp_path, monkeypatch):
    """Install the fake connector and return a function that lists each written (options, row)."""

    class SingleRecordReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            values = [
                options[name].encode()
                for name in ("subscribe", "kafka.bootstrap.servers")
            ]
            self.records = [(*values, "topic", 3, 17, NOON, 0)]

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"read": 1}), {"read": 1}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["read"] : end["read"]])

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            for row in rows:
                serialized = pickle.dumps((self.options, row.asDict()))
                Path(tmp_path, f"{uuid4().hex}.written").write_bytes(serialized)
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def simpleStreamReader(self, schema):
            return SingleRecordReader(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return RecordingWriter(self.options)

    spark.dataSource.register(FakeDataSource)
    monkeypatch.setattr("fleetwake.sources.topics.KAFKA_FORMAT", "stand_in")
    monkeypatch.setattr("fleetwake.sinks.tables.DELTA_FORMAT", "stand_in")
    return lambda: [
        pickle.loads(file.read_bytes()) for file in tmp_path.glob("*.written")
    ]


def test_kafka_records_are_read_as_messages(spark, tmp_path, writes):
    stream = topics.open_topic(spark, "kafka://broker:9092/fixes").stream()
    received = []
    config = Progress(str(tmp_path / "progress"))
    await_queries(
        start_job(
            stream, lambda batch, write_id: received.extend(rows_of(batch)), config
        )
    )
    assert received == [(17, 3, b"fixes", b"broker:9092", 0)]


def test_messages_are_published_as_kafka_records(spark, writes):
    topic = topics.open_topic(spark, "kafka://broker:9092/fixes?kafka.acks=all")
    topic.publish(
        encode_raw_messages(make_df(spark, [("a", 1.0, 2.0, NOON)])), WriteId("job")
    )
    [(options, record)] = writes()
    kafka_options = {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all"}
    assert options == {**kafka_options, "topic": "fixes"}
    assert list(record) == ["key", "value"] and record["key"] == b"a"
    assert record["value"].endswith(
        b'"longitude":2.0,"timestamp":"2025-03-01T12:00:00.000000"}'
    )


def test_delta_append_sets_transaction_options(spark, tmp_path, writes):
    table = Table(spark, str(tmp_path / "stage"), FIX_SCHEMA, "delta")
    table.append(make_df(spark, [("a", 1.0, 2.0, NOON)]), WriteId("job", 4))
    [(options, row)] = writes()
    assert options == {"path": table.path, "txnappid": "job", "txnversion": "4"}
    assert list(row) == FIX_SCHEMA.names
