"""Utilities for configuring, starting and awaiting streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetwake.sinks.stores import KeyedStore
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.tables import table_path
from fleetwake.sources.topics import Topic, open_folder_topic
from fleetwake.workspace import cached, is_local_mode

BatchHandler = Callable[[DataFrame, WriteId], None]

ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Without Hadoop's native library, the default manager starts several processes per local file.
LOCAL_CHECKPOINT_FILES = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
# Lets AQE coalesce the partitions of a small cached batch, producing fewer tasks and output files.
ADAPTIVE_CACHING = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_POLL_INTERVAL_S = 1
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval of a streaming query.

    If ``every`` is set, e.g. ``"5 seconds"``, the query consumes a live feed at that interval.
    Otherwise it processes the available data and stops. In both cases, restarting with the same
    ``checkpoint`` resumes from the saved offsets and state.
    """

    checkpoint: str
    every: str | None = None

    def memory(
        self, spark: SparkSession, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedStore:
        """Return a store under the checkpoint for handler state that persists across batches.

        Handlers must write this state after their outputs. A batch retried after a crash then
        either sees the same state as before or finds that all its writes are committed.
        """
        return KeyedStore(spark, join(self.checkpoint, "memory", name), schema, keys)


@dataclass(frozen=True)
class Feed:
    """A job's source ``topic`` (default: the data directory's archive) and trigger interval."""

    topic: Topic | None = None
    every: str | None = None

    def raw(self, spark: SparkSession, data_dir: str) -> Topic:
        """Return the source topic for raw messages."""
        return self.topic or open_folder_topic(
            spark, table_path(data_dir, "location_messages")
        )

    def enriched(self, spark: SparkSession, data_dir: str) -> Topic:
        """Return the source topic for enriched messages."""
        return self.topic or open_folder_topic(
            spark, table_path(data_dir, "enriched_messages")
        )

    def progress(self, base_dir: str, job_name: str) -> Progress:
        """Return a query config that checkpoints alongside the job's outputs in ``base_dir``."""
        return Progress(join(base_dir, "progress", job_name), self.every)


ARCHIVE_SOURCE = Feed()


def start_job(
    stream_df: DataFrame,
    handle: BatchHandler,
    config: Progress,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle``.

    The write ID combines the checkpoint's query ID and the batch ID. It stays the same when a
    batch is retried after a crash, and changes when a job restarts from a new checkpoint.
    """
    query_id: Future[str] = Future()
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: handle(
                batch_df, WriteId(query_id.result(), batch_id)
            )
        )
    )
    spark = stream_df.sparkSession
    with _temporary_conf_defaults(
        spark, {**_get_default_settings(spark), **(settings or {})}
    ):
        query = writer.start()
    query_id.set_result(query.id)
    return query


def computed_once(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler so that each batch is fully materialized and cached before it runs.

    Use this for stateful queries and queries with multiple outputs. It commits the query's state
    even when all sinks skip a retried batch, and avoids recomputing the batch for each output.
    Empty batches are skipped.
    """

    def handle_cached(batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(batch_df):
            if batch_df.count():
                handle(batch_df, write_id)

    return handle_cached


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. On the first failure, stop the rest and raise it."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark settings for a streaming query.

    The number of state partitions is fixed when a query first starts, so size it by core count.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        state_settings = LOCAL_CHECKPOINT_FILES
        n_partitions = n_cores
    else:
        state_settings = ROCKSDB_STATE
        n_partitions = max(n_cores, 200)
    return {
        **state_settings,
        **ADAPTIVE_CACHING,
        "spark.sql.shuffle.partitions": str(n_partitions),
    }


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` so that a query copies them on startup.

    Values already set on the session take precedence.
    """
    with _settings_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
