"""Driving sessions: sequences of a vehicle's messages with no gap over five minutes."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.times import shift_time
from fleetwake.operators.trips import TRIP_GAP_S, with_trip_sql
from fleetwake.schemas import TIMESTAMP, DOUBLE, STRING, LONG, make_schema
from fleetwake.sinks.files import Folder
from fleetwake.sinks.stores import KeyedStore
from fleetwake.sinks.tables import Table, empty_dataframe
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

SESSION_SCHEMA = make_schema(
    vehicle_id=STRING,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    fix_count=LONG,
    total_distance_km=DOUBLE,
    avg_speed=DOUBLE,
)

# The aggregation's output schema. It holds only counts and sums, so it is also the state schema.
_SESSION_SUMS_SCHEMA = make_schema(
    vehicle_id=STRING,
    session_window=make_schema(start=TIMESTAMP, end=TIMESTAMP),
    fix_count=LONG,
    total_distance_km=DOUBLE,
    speed_sum=DOUBLE,
)
# Sessions are shuffled by vehicle only, so merge them locally first to avoid skew from hot keys.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _to_sessions(session_sums: DataFrame) -> DataFrame:
    return session_sums.select(
        "vehicle_id",
        restore_event_time("session_window.start").alias("start_ts"),
        shift_time(restore_event_time("session_window.end"), -TRIP_GAP_S).alias(
            "end_ts"
        ),
        "fix_count",
        "total_distance_km",
        (F.col("speed_sum") / F.col("fix_count")).alias("avg_speed"),
    )


def start_sessions(
    enriched_topic: Topic, finished_table: Table, query_config: Progress
) -> StreamingQuery:
    """Append each session to ``finished_table`` and evict its state once the watermark closes it."""

    def decode_fixes(messages: DataFrame) -> DataFrame:
        required_cols = ["vehicle_id", "ts", "distance_km", "speed"]
        return with_credibility(
            decode_enriched_fixes(messages, required_cols, ["arrived_at"]).dropna(
                subset=required_cols
            )
        )

    def start_query(fixes: DataFrame, query_config: Progress) -> StreamingQuery:
        session_sums = (
            fixes.groupBy("vehicle_id", F.session_window("ts", f"{TRIP_GAP_S} seconds"))
            .agg(F.count("*"), F.sum("distance_km"), F.sum("speed"))
            .toDF(*_SESSION_SUMS_SCHEMA.names)
        )
        append_batch = computed_once(finished_table.append)
        return start_job(
            _to_sessions(session_sums),
            append_batch,
            query_config,
            settings=_MERGE_BEFORE_SHUFFLE,
        )

    return start_watermarked(enriched_topic, decode_fixes, start_query, query_config)


def open_sessions(spark: SparkSession, query_config: Progress) -> DataFrame:
    """Read the sessions still open as of the last micro-batch from the query's state store."""
    if not Folder(spark, query_config.checkpoint).has("state"):
        return empty_dataframe(spark, SESSION_SCHEMA)
    state = spark.read.load(query_config.checkpoint, format="statestore")
    return _to_sessions(
        state.select(F.col("value").cast(_SESSION_SUMS_SCHEMA)).select("value.*")
    )


def stream_driving_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Group enriched messages into driving sessions and return both finished and open sessions.

    Open sessions may still grow or merge, so their table is overwritten at the end of each run.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    finished_table = Table(spark, join(base_dir, "finished_sessions"), SESSION_SCHEMA)
    open_session_store = KeyedStore(
        spark,
        join(base_dir, "open_sessions"),
        SESSION_SCHEMA,
        ["start_ts", "vehicle_id"],
    )
    query_config = feed.progress(base_dir, "sessions")
    await_queries(
        start_sessions(feed.enriched(spark, data_dir), finished_table, query_config)
    )
    open_session_store.replace(open_sessions(spark, query_config))
    return finished_table.read().unionByName(open_session_store.read())


SESSIONS_SQL = f"""
SELECT vehicle_id, trip_start AS start_ts, max(ts) AS end_ts, count(*) AS fix_count,
       sum(distance_km) AS total_distance_km, avg(speed) AS avg_speed
FROM {with_trip_sql(enriched_fixes_sql("ts", "distance_km", "speed"))} GROUP BY ALL
"""
