"""Rolling five-minute average speed per vehicle, maintained in the vehicle store.

The window ends at the vehicle's latest fix and includes fixes less than 300 seconds before it, with
microsecond precision. It follows each vehicle's event time rather than the stream's, which no
built-in window supports. The job therefore keeps a ring buffer of one-second buckets per vehicle,
in which new buckets overwrite expired ones. Each batch reads state only for its own vehicles and
writes only the buckets it updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from fleetwake.functions.times import seconds_between, time_slot
from fleetwake.functions.values import AVERAGE_WINDOW_S
from fleetwake.operators.joins import join_lookup
from fleetwake.operators.ranking import INSTANT_KEY
from fleetwake.schemas import TIMESTAMP, DOUBLE, STRING, LONG, make_schema
from fleetwake.sinks.stores import RecordSink, vehicle_store
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.messages import decode_enriched_fixes, enriched_fixes_sql
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import Topic
from fleetwake.streaming.runner import (
    ARCHIVE_SOURCE,
    Feed,
    Progress,
    computed_once,
    start_job,
    await_queries,
)
from fleetwake.workspace import cached, resolve_output_dir

_INSTANT_SUMS_SCHEMA = make_schema(ts=TIMESTAMP, speed_count=LONG, speed_sum=DOUBLE)
_RING_BUFFER_SCHEMA = make_schema(
    place=LONG, vehicle_id=STRING, instants=ArrayType(_INSTANT_SUMS_SCHEMA)
)
_RING_BUFFER_KEY = ["place", "vehicle_id"]


def _build_window_sums(speeds: DataFrame, state_df: DataFrame) -> DataFrame:
    """Sum speeds per timestamp in each vehicle's window, flagging updated rows with ``is_new``."""
    new_speeds = speeds.selectExpr("*", "1L AS speed_count", "speed AS speed_sum")
    combined_df = new_speeds.unionByName(
        state_df.select("vehicle_id", F.inline("instants")), True
    )
    latest_timestamps = combined_df.groupBy("vehicle_id").agg(
        F.max("ts").alias("newest")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("speed_count", "speed_sum")]
    return (
        join_lookup(combined_df, latest_timestamps, ["vehicle_id"])
        .filter(seconds_between("ts", "newest") < AVERAGE_WINDOW_S)
        .groupBy(*INSTANT_KEY)
        .agg(*sum_exprs, (F.count("speed") > 0).alias("is_new"))
    )


def _get_updated_seconds(window_sums: DataFrame) -> DataFrame:
    buffer_index = F.pmod(time_slot("ts", 1), F.lit(AVERAGE_WINDOW_S + 1)).alias(
        "place"
    )
    instants = F.collect_list(F.struct(*_INSTANT_SUMS_SCHEMA.names)).alias("instants")
    buckets = window_sums.groupBy(buffer_index, "vehicle_id").agg(
        instants, F.max("is_new").alias("is_new")
    )
    return buckets.filter("is_new")


def start_recent_speed(
    enriched_topic: Topic, sink: RecordSink, config: Progress
) -> StreamingQuery:
    """Start a query that upserts ``speed_5m_average`` for the vehicles in each batch."""
    speeds = decode_enriched_fixes(
        enriched_topic.stream(), ["vehicle_id", "ts", "speed"]
    ).dropna()
    ring_buffers = config.memory(
        speeds.sparkSession, "recent_seconds", _RING_BUFFER_SCHEMA, _RING_BUFFER_KEY
    )
    avg_speed = (F.sum("speed_sum") / F.sum("speed_count")).alias("speed_5m_average")

    @computed_once
    def update_averages(batch_df: DataFrame, write_id: WriteId) -> None:
        if ring_buffers.includes(write_id):
            return
        with cached(
            _build_window_sums(
                batch_df, ring_buffers.read(only=batch_df.select("vehicle_id"))
            )
        ) as window_sums:
            sink.upsert(window_sums.groupBy("vehicle_id").agg(avg_speed), write_id)
            ring_buffers.upsert(_get_updated_seconds(window_sums), write_id)

    return start_job(speeds, update_averages, config)


def stream_recent_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Maintain each vehicle's rolling five-minute average speed in a copy of the vehicle store."""
    base_dir = resolve_output_dir(spark, output_dir)
    store = vehicle_store(spark, base_dir)
    store.seed(read_table(spark, data_dir, "vehicle_store"))
    config = feed.progress(base_dir, "recent_speed")
    await_queries(start_recent_speed(feed.enriched(spark, data_dir), store, config))
    return store.read()


RECENT_SPEEDS_SQL = f"""
WITH recent AS (
    SELECT vehicle_id, speed FROM {enriched_fixes_sql("ts", "speed")}
    QUALIFY ts > max(ts) OVER (PARTITION BY vehicle_id) - INTERVAL 5 MINUTES)
SELECT vehicle_id, total_distance_km, coalesce(average, speed_5m_average) AS speed_5m_average
FROM vehicle_store
FULL JOIN (SELECT vehicle_id, avg(speed) AS average FROM recent GROUP BY ALL) USING (vehicle_id)
"""
