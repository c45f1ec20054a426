"""Message topics backed by Kafka or by a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from posixpath import join, split
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.schemas import MESSAGE_SCHEMA
from fleetwake.settings import BATCH_BYTES
from fleetwake.sinks.files import Folder, CommitLog
from fleetwake.sinks.tables import WriteId, empty_dataframe

KAFKA_FORMAT = "kafka"
FOLDER_PARTITIONS = 10

# monotonically_increasing_id stores the row number within a task in its lower 33 bits.
_OFFSETS_PER_TASK = 2**33
_RATE_LIMIT_OPTIONS = {
    "maxbytespertrigger",
    "maxfilespertrigger",
    "maxoffsetspertrigger",
}


class Topic(Protocol):
    """A log of keyed messages. ``options`` are passed to the Spark source."""

    options: Mapping[str, str]

    def stream(self) -> DataFrame:
        """Read the topic as a stream with :data:`fleetwake.schemas.MESSAGE_SCHEMA`."""

    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        """Publish rows of ``msg_key`` and ``msg_value``, ordered by ``sent_at`` if present."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or folder. Publishing is exactly-once.

    A streaming reader picks up every visible file, so each write goes to a hidden temporary
    directory and its files are moved into place only after the commit. The next run completes an
    interrupted move. ``sent_at`` is used as the arrival time if present. Offsets are increasing
    but not consecutive.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        # Using a glob allows the path to be a single file or to not exist yet.
        parent, name = split(self.path.rstrip("/"))
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        return reader.parquet(join(parent, "{" + name + "}"), recursiveFileLookup=True)

    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        folder = Folder(self.spark, self.path)
        commit_log = CommitLog(folder)
        while True:
            version, state = commit_log.latest()
            applied = state.get("applied", {})
            first_offset = state.get("next_offset", 0)
            if state:
                _publish_committed_files(
                    folder, state["draft"], f"batch={CommitLog.name(version)}"
                )
            if applied.get(write_id.writer, -1) >= write_id.number:
                return
            temp_dir = folder.new_name("_draft")
            _add_message_metadata(messages, first_offset).write.parquet(
                join(self.path, temp_dir)
            )
            task_numbers = [
                int(file.split("-")[1]) + 1
                for file in folder.names(join(temp_dir, "part-"))
            ]
            next_offset = (
                first_offset + max(task_numbers, default=0) * _OFFSETS_PER_TASK
            )
            new_state = {
                "draft": temp_dir,
                "applied": applied | dict([write_id]),
                "next_offset": next_offset,
            }
            if not commit_log.advance(version, new_state):
                folder.discard(temp_dir)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        if not Folder(self.spark, self.path).has(""):
            return empty_dataframe(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )


def _add_message_metadata(messages: DataFrame, first_offset: int) -> DataFrame:
    """Add an offset, partition and arrival time to each message.

    Sorting by time rather than key preserves per-key order without skewing a hot key onto one task.
    """
    arrived_at = F.current_timestamp()
    if "sent_at" in messages.columns:
        messages = messages.orderBy("sent_at", "msg_value")
        arrived_at = F.col("sent_at")
    return messages.select(
        F.monotonically_increasing_id() + first_offset,
        F.pmod(F.hash("msg_key"), F.lit(FOLDER_PARTITIONS)),
        *("msg_key", "msg_value"),
        F.timestamp_millis(F.unix_millis(arrived_at)),
    ).toDF(*MESSAGE_SCHEMA.names)


def _publish_committed_files(folder: Folder, temp_dir: str, batch_dir: str) -> None:
    """Move a committed write's files to ``batch_dir``, skipping any that are already there."""
    for file in folder.names(join(temp_dir, "part-")):
        if not folder.has(join(batch_dir, file)):
            folder.move(join(temp_dir, file), join(batch_dir, file))
    folder.discard(temp_dir)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Publishing is at-least-once."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def connection(self) -> dict[str, str]:
        """Connector options shared by reads and writes."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(**self.connection)
        records = reader.load(subscribe=self.name)
        envelope = records.select("offset", "partition", "key", "value", "timestamp")
        return envelope.toDF(*MESSAGE_SCHEMA.names)

    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        if "sent_at" in messages.columns:
            # Kafka preserves order only per producer, so each key must be sent from a single task.
            messages = messages.repartition("msg_key").sortWithinPartitions("sent_at")
        records = messages.select("msg_key", "msg_value").toDF("key", "value")
        records.write.save(
            format=KAFKA_FORMAT, mode="append", topic=self.name, **self.connection
        )


def is_rate_limited(topic: Topic) -> bool:
    """Return whether a rate limit may split the topic's backlog into multiple micro-batches."""
    return any(name.lower() in _RATE_LIMIT_OPTIONS for name in topic.options)


def without_rate_limit(topic: Topic) -> Topic:
    """Return a copy of the topic that reads all available messages in one micro-batch."""
    options = {
        k: v for k, v in topic.options.items() if k.lower() not in _RATE_LIMIT_OPTIONS
    }
    return replace(topic, options=options)


def open_folder_topic(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at ``path``. Large topics get a default rate limit if ``options`` has none."""
    topic = FolderTopic(spark, path, options or {})
    max_bytes = BATCH_BYTES.read(spark)
    if is_rate_limited(topic) or Folder(spark, path).size() <= max_bytes:
        return topic
    return replace(
        topic, options={**topic.options, "maxBytesPerTrigger": str(max_bytes)}
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``kafka://host:port/name`` or a path; either accepts ``?option=value``."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.strip("/"), options)
    return open_folder_topic(spark, location, options)


def open_output_topic(spark: SparkSession, job_dir: str, name: str) -> FolderTopic:
    """Open a topic in a job's output directory."""
    return FolderTopic(spark, join(job_dir, "topics", name))
