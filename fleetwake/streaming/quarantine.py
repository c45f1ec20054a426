"""Quarantine for malformed raw messages, so that they can be inspected and replayed."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from fleetwake.schemas import (
    FIX_SCHEMA,
    TIMESTAMP,
    MESSAGE_SCHEMA,
    RAW_VALUE_SCHEMA,
    STRING,
    LONG,
    make_schema,
)
from fleetwake.sinks.tables import Table, WriteId
from fleetwake.sources.messages import RAW_FIXES_SQL, decode
from fleetwake.sources.topics import Topic, open_output_topic
from fleetwake.streaming.runner import (
    ARCHIVE_SOURCE,
    Feed,
    Progress,
    computed_once,
    start_job,
    await_queries,
)
from fleetwake.workspace import resolve_output_dir

QUARANTINE_SCHEMA = make_schema(
    msg_partition=IntegerType(),
    msg_offset=LONG,
    arrived_at=TIMESTAMP,
    raw_value=STRING,
    bad_fields=STRING,
)


def with_bad_fields(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``bad_fields``, a comma-separated list of their null fields."""
    null_field_exprs = [F.when(F.isnull(name), name) for name in RAW_VALUE_SCHEMA.names]
    decoded_df = decode(messages, RAW_VALUE_SCHEMA, keep=MESSAGE_SCHEMA.names)
    return decoded_df.withColumn("bad_fields", F.concat_ws(",", *null_field_exprs))


def start_quarantine(
    raw_topic: Topic,
    valid_table: Table,
    quarantine_table: Table,
    dead_letter_topic: Topic,
    config: Progress,
) -> StreamingQuery:
    """Route valid fixes to ``valid_table`` and the rest to quarantine and the dead-letter topic."""
    is_invalid = F.col("bad_fields") != ""
    # Null out the raw bytes of valid messages: they dominate batch size and are no longer needed.
    validated_df = with_bad_fields(raw_topic.stream()).withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")}
    )

    @computed_once
    def route_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        invalid_df = batch_df.filter(is_invalid)
        valid_table.append(
            batch_df.filter(~is_invalid).withColumnRenamed("timestamp", "ts"), write_id
        )
        quarantine_table.append(
            invalid_df.withColumn("raw_value", F.col("msg_value").cast("string")),
            write_id,
        )
        dead_letter_topic.publish(invalid_df, write_id)

    return start_job(validated_df, route_batch, config)


def open_quarantine_tables(spark: SparkSession, base_dir: str) -> tuple[Table, Table]:
    """Return the tables of valid fixes and quarantined messages under ``base_dir``."""
    return (
        Table(spark, join(base_dir, "complete_fixes"), FIX_SCHEMA),
        Table(spark, join(base_dir, "quarantine"), QUARANTINE_SCHEMA),
    )


def enricher_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Route invalid raw messages to a quarantine table and dead-letter topic; return the table."""
    base_dir = resolve_output_dir(spark, output_dir)
    valid_table, quarantine_table = open_quarantine_tables(spark, base_dir)
    dead_letter_topic = open_output_topic(spark, base_dir, "rejects")
    config = feed.progress(base_dir, "quarantine")
    await_queries(
        start_quarantine(
            feed.raw(spark, data_dir),
            valid_table,
            quarantine_table,
            dead_letter_topic,
            config,
        )
    )
    return quarantine_table.read()


QUARANTINED_SQL = f"""
SELECT msg_partition, msg_offset, arrived_at, decode(msg_value) AS raw_value,
       concat_ws(',', if(vehicle_id IS NULL, 'vehicle_id', NULL),
                 if(latitude IS NULL, 'latitude', NULL), if(longitude IS NULL, 'longitude', NULL),
                 if(ts IS NULL, 'timestamp', NULL)) AS bad_fields
FROM {RAW_FIXES_SQL} WHERE bad_fields <> ''
"""
