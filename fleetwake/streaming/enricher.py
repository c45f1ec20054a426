"""Streaming jobs that enrich raw GPS fixes with distance and speed."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.geo import CURRENT_POSITION, IS_IN_RANGE_SQL
from fleetwake.operators.copies import count_copies, expand_copies
from fleetwake.operators.pairing import PAIRING_WAIT_S, enrich_counted, enrich_sql
from fleetwake.operators.ranking import INSTANT_KEY
from fleetwake.plans.cleaning import complete_fixes, valid_fixes
from fleetwake.schemas import ENRICHED_VALUE_SCHEMA
from fleetwake.sinks.tables import (
    Table,
    WriteId,
    open_stage_table,
    open_job_stage_table,
)
from fleetwake.sources.messages import (
    COMPLETE_RAW_FIXES_SQL,
    decode,
    enriched_messages,
    decode_raw_fixes,
)
from fleetwake.sources.topics import Topic, open_output_topic
from fleetwake.streaming.lateness import (
    start_watermarked,
    restore_event_time,
    with_credibility,
)
from fleetwake.streaming.pairs import every_copy, first_arrival, start_pairing
from fleetwake.streaming.runner import (
    ARCHIVE_SOURCE,
    ROCKSDB_STATE,
    BatchHandler,
    Feed,
    Progress,
    start_job,
    await_queries,
)
from fleetwake.workspace import cached, resolve_output_dir


def _make_batch_handler(
    stage_table: Table, enriched_topic: Topic | None
) -> BatchHandler:
    """Return a handler that expands each pair into ``copies`` rows and writes them to the sinks."""

    def write_batch(pairs: DataFrame, write_id: WriteId) -> None:
        with cached(pairs):
            # This action also commits the join state even if both sinks skip a replayed batch.
            max_copies = pairs.agg(F.max("copies")).first()[0]
            if max_copies is None:
                return
            expanded = expand_copies(pairs, max_copies)
            stage_table.append(expanded, write_id)
            if enriched_topic is not None:
                enriched_topic.publish(enriched_messages(expanded), write_id)

    return write_batch


def start_enricher(
    raw_topic: Topic,
    stage_table: Table,
    enriched_topic: Topic | None,
    config: Progress,
    deduplicate: bool = False,
    wait_s: int = PAIRING_WAIT_S,
) -> StreamingQuery:
    """Append enriched fixes to ``stage_table`` and publish them to ``enriched_topic``, if given.

    One query writes to both sinks, so they share state and a checkpoint and receive the same rows.
    By default only fixes with a null field are dropped, and duplicates fan out in the join. With
    ``deduplicate``, coordinates must be in range and duplicates are ignored. On a live stream, a
    fix is buffered for ``wait_s`` seconds of event time to match out-of-order fixes. No pairs are
    lost when processing a backlog.
    """
    filter_fixes, duplicate_policy = (
        (valid_fixes, first_arrival) if deduplicate else (complete_fixes, every_copy)
    )
    write_batch = _make_batch_handler(stage_table, enriched_topic)
    return start_pairing(
        raw_topic,
        filter_fixes,
        lambda pairs, write_id, _: write_batch(pairs, write_id),
        config,
        duplicate_policy,
        wait_s,
    )


def start_stream_join_enricher(
    raw_topic: Topic,
    stage_table: Table,
    enriched_topic: Topic | None,
    config: Progress,
    wait_s: int = PAIRING_WAIT_S,
) -> StreamingQuery:
    """Start the enricher as a watermarked stream-stream join, for waits that span many batches.

    :func:`start_enricher` rewrites all buffered fixes after each batch. The state store costs more
    per fix but is written incrementally, so it is cheaper when fixes wait for minutes or hours.
    """

    def prepare_fixes(messages: DataFrame) -> DataFrame:
        return count_copies(
            with_credibility(complete_fixes(decode_raw_fixes(messages, ["arrived_at"])))
        )

    def start_query(fixes: DataFrame, config: Progress) -> StreamingQuery:
        # One side of the join needs this shuffle anyway. The other side reuses it, so the topic
        # is read and parsed once.
        pairs = enrich_counted(fixes.repartition(*INSTANT_KEY)).withColumn(
            "ts", restore_event_time("ts")
        )
        return start_job(
            pairs,
            _make_batch_handler(stage_table, enriched_topic),
            config,
            settings=ROCKSDB_STATE,
        )

    return start_watermarked(raw_topic, prepare_fixes, start_query, config, wait_s)


def enricher_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Enrich the raw stream into the stage table and the enriched topic; return the table."""
    job_dir = resolve_output_dir(spark, output_dir)
    stage_table = open_job_stage_table(spark, job_dir)
    enriched_topic = open_output_topic(spark, job_dir, "enriched")
    config = feed.progress(job_dir, "enricher")
    await_queries(
        start_enricher(feed.raw(spark, data_dir), stage_table, enriched_topic, config)
    )
    return stage_table.read().withColumnRenamed("ts", "timestamp")


def enricher_topic_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Run the enricher and return the messages it published, as a consumer would read them."""
    job_dir = resolve_output_dir(spark, output_dir)
    enricher_job(spark, data_dir, job_dir, feed)
    binary_cols = ["msg_key", "msg_value"]
    messages = decode(
        open_output_topic(spark, job_dir, "enriched").read(),
        ENRICHED_VALUE_SCHEMA,
        keep=binary_cols,
    )
    return messages.withColumns(
        {name: F.col(name).cast("string") for name in binary_cols}
    )


def stream_enrich_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Validate, deduplicate and enrich the raw stream, so that resent fixes add no distance."""
    job_dir = resolve_output_dir(spark, output_dir)
    stage_table = open_stage_table(spark, join(job_dir, "strict_stage"))
    config = feed.progress(job_dir, "strict_enricher")
    await_queries(
        start_enricher(
            feed.raw(spark, data_dir), stage_table, None, config, deduplicate=True
        )
    )
    timestamp = F.col("ts").alias("timestamp")
    return stage_table.read().select(
        "vehicle_id", timestamp, *CURRENT_POSITION, "distance_km", "speed"
    )


def stream_enrich_long_wait(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
    wait_s: int = 3600,
) -> DataFrame:
    """Enrich the raw stream with a long watermark delay (one hour by default).

    Intended for trackers that upload late after losing network coverage.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    stage_table = open_stage_table(spark, join(job_dir, "long_wait_stage"))
    config = feed.progress(job_dir, "long_wait_enricher")
    await_queries(
        start_stream_join_enricher(
            feed.raw(spark, data_dir), stage_table, None, config, wait_s
        )
    )
    return stage_table.read().withColumnRenamed("ts", "timestamp")


ENRICHED_STREAM_SQL = (
    f"SELECT * RENAME (ts AS timestamp) FROM {enrich_sql(COMPLETE_RAW_FIXES_SQL)}"
)

_FIRST_ARRIVALS_SQL = f"""(
    SELECT * FROM {COMPLETE_RAW_FIXES_SQL} WHERE {IS_IN_RANGE_SQL}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts
                               ORDER BY arrived_at, msg_partition, msg_offset) = 1)"""

FIRST_PAIRS_SQL = f"""
SELECT vehicle_id, ts AS timestamp, latitude, longitude, distance_km, speed
FROM {enrich_sql(_FIRST_ARRIVALS_SQL)}
"""
