"""Event-time window aggregations, with state evicted by a five-minute watermark."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.aggregates import fastest_vehicle
from fleetwake.functions.values import AVERAGE_WINDOW_S
from fleetwake.schemas import TIMESTAMP, DOUBLE, STRING, LONG, make_schema
from fleetwake.sinks.stores import KeyedStore, RecordSink
from fleetwake.sinks.tables import Table
from fleetwake.sources.messages import decode_enriched_fixes, enriched_fixes_sql
from fleetwake.sources.topics import Topic
from fleetwake.streaming.lateness import (
    start_watermarked,
    restore_event_time,
    with_credibility,
)
from fleetwake.streaming.runner import (
    ARCHIVE_SOURCE,
    Feed,
    Progress,
    computed_once,
    start_job,
    await_queries,
)
from fleetwake.workspace import resolve_output_dir

SLIDING_AVERAGE_SCHEMA = make_schema(
    vehicle_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    fix_count=LONG,
    avg_speed=DOUBLE,
)
FASTEST_PER_MINUTE_SCHEMA = make_schema(
    minute_start=TIMESTAMP, vehicle_id=STRING, max_speed=DOUBLE
)


def _extract_speeds(messages: DataFrame) -> DataFrame:
    required_cols = ["vehicle_id", "ts", "speed"]
    return with_credibility(
        decode_enriched_fixes(messages, required_cols, ["arrived_at"]).dropna(
            subset=required_cols
        )
    )


def sliding_averages(speeds: DataFrame) -> DataFrame:
    """Average each vehicle's speed over five-minute windows sliding every minute (batch or streaming)."""
    return (
        speeds.groupBy(
            F.window("ts", f"{AVERAGE_WINDOW_S} seconds", "1 minute"), "vehicle_id"
        )
        .agg(F.count("*").alias("fix_count"), F.avg("speed").alias("avg_speed"))
        .select("vehicle_id", "window.*", "fix_count", "avg_speed")
        .toDF(*SLIDING_AVERAGE_SCHEMA.names)
    )


def start_sliding_averages(
    enriched_topic: Topic, sink: RecordSink, query_config: Progress
) -> StreamingQuery:
    """Upsert a window whenever it changes, so that open windows are visible too."""

    def start_query(speeds: DataFrame, query_config: Progress) -> StreamingQuery:
        window_bounds = {
            name: restore_event_time(name) for name in ("window_start", "window_end")
        }
        averages = sliding_averages(speeds).withColumns(window_bounds)
        return start_job(
            averages, computed_once(sink.upsert), query_config, mode="update"
        )

    return start_watermarked(enriched_topic, _extract_speeds, start_query, query_config)


def stream_avg_speed_sliding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Maintain each vehicle's exact five-minute average speed, sliding every minute."""
    base_dir = resolve_output_dir(spark, output_dir)
    key_cols = ["window_end", "vehicle_id"]
    store = KeyedStore(
        spark, join(base_dir, "sliding_averages"), SLIDING_AVERAGE_SCHEMA, key_cols
    )
    query_config = feed.progress(base_dir, "sliding_averages")
    await_queries(
        start_sliding_averages(feed.enriched(spark, data_dir), store, query_config)
    )
    return store.read()


def find_fastest_per_minute(speeds: DataFrame) -> DataFrame:
    """Return the fastest vehicle in each one-minute tumbling window (batch or streaming)."""
    return (
        speeds.groupBy(F.window("ts", "1 minute"))
        .agg(fastest_vehicle().alias("vehicle_id"), F.max("speed").alias("max_speed"))
        .select(F.col("window.start").alias("minute_start"), "vehicle_id", "max_speed")
    )


def start_closed_minutes(
    enriched_topic: Topic, table: Table, query_config: Progress
) -> StreamingQuery:
    """Append each minute's fastest vehicle once the watermark closes the window; drop later data for it.

    For a backlog, windows close up to five minutes before the maximum event time. On a live feed, a
    fix whose event time is after its arrival time does not close any window.
    """

    def start_query(speeds: DataFrame, query_config: Progress) -> StreamingQuery:
        fastest = find_fastest_per_minute(speeds).withColumn(
            "minute_start", restore_event_time("minute_start")
        )
        return start_job(fastest, computed_once(table.append), query_config)

    return start_watermarked(
        enriched_topic,
        _extract_speeds,
        start_query,
        query_config,
        trust_clocks=not query_config.every,
    )


def stream_fastest_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Emit each minute's fastest vehicle once, as a final result, when its window closes."""
    base_dir = resolve_output_dir(spark, output_dir)
    table = Table(spark, join(base_dir, "closed_minutes"), FASTEST_PER_MINUTE_SCHEMA)
    query_config = feed.progress(base_dir, "closed_minutes")
    await_queries(
        start_closed_minutes(feed.enriched(spark, data_dir), table, query_config)
    )
    return table.read()


SLIDING_AVERAGES_SQL = f"""
SELECT vehicle_id, date_trunc('minute', ts) - to_minutes(back) AS window_start,
       date_trunc('minute', ts) + to_minutes(5 - back) AS window_end,
       count(*) AS fix_count, avg(speed) AS avg_speed
FROM (SELECT *, unnest(range(5)) AS back FROM {enriched_fixes_sql("ts", "speed")})
GROUP BY ALL
"""

CLOSED_MINUTES_SQL = f"""
WITH speeds AS {enriched_fixes_sql("ts", "speed")}
SELECT date_trunc('minute', ts) AS minute_start,
       first(vehicle_id ORDER BY speed DESC, vehicle_id) AS vehicle_id, max(speed) AS max_speed
FROM speeds GROUP BY minute_start
HAVING minute_start + INTERVAL 6 MINUTES <= (SELECT max(ts) FROM speeds)
"""
