"""Alerts for vehicles that stop sending messages.

All times are broker arrival times, and stream time is the latest arrival across all vehicles. Each
micro-batch is pre-aggregated to one row per vehicle and minute, since a gap within one minute cannot
exceed the threshold. A keyed store persists each vehicle's last arrival between batches.
"""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from fleetwake.functions.times import seconds_between, seconds_between_sql, time_slot
from fleetwake.operators.sequences import cumulative_frame
from fleetwake.schemas import TIMESTAMP, STRING, make_schema
from fleetwake.sinks.stores import KeyedStore
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.messages import RAW_FIXES_SQL, decode
from fleetwake.sources.topics import Topic
from fleetwake.streaming.lateness import start_in_time_order
from fleetwake.streaming.runner import ARCHIVE_SOURCE, Feed, Progress, await_queries
from fleetwake.workspace import cached, resolve_output_dir

SILENCE_THRESHOLD_S = 60

SILENCE_ALERT_SCHEMA = make_schema(
    vehicle_id=STRING, last_heard=TIMESTAMP, resumed_at=TIMESTAMP
)

_LAST_SEEN_SCHEMA = make_schema(
    vehicle_id=STRING, last_heard=TIMESTAMP, alerted=BooleanType()
)


def _get_last_seen_store(spark: SparkSession, query_config: Progress) -> KeyedStore:
    return query_config.memory(spark, "last_heard", _LAST_SEEN_SCHEMA, ["vehicle_id"])


def _get_stream_time(last_seen: DataFrame) -> Column:
    micros = last_seen.agg(F.unix_micros(F.max("last_heard"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _find_arrival_gaps(arrivals: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return closed gaps over the threshold, plus each vehicle's last arrival (null ``resumed_at``).

    On the last-arrival rows, ``alerted`` is non-null only for vehicles absent from the batch.
    """
    slot_bounds = arrivals.groupBy(
        "vehicle_id", time_slot("arrived_at", SILENCE_THRESHOLD_S).alias("slot")
    ).agg(
        F.min("arrived_at").alias("first_heard"),
        F.max("arrived_at").alias("last_heard"),
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(F.asc_nulls_first("slot"))
    return (
        slot_bounds.unionByName(last_seen, allowMissingColumns=True)
        .select(
            "vehicle_id",
            F.max("last_heard")
            .over(cumulative_frame(vehicle_window))
            .alias("last_heard"),
            F.lead("first_heard").over(vehicle_window).alias("resumed_at"),
            "alerted",
        )
        .filter(
            F.isnull("resumed_at")
            | (seconds_between("last_heard", "resumed_at") > SILENCE_THRESHOLD_S)
        )
    )


def start_silence_alerts(
    raw_topic: Topic, alert_store: KeyedStore, query_config: Progress
) -> StreamingQuery:
    """Upsert an alert as soon as a vehicle is overdue, and set ``resumed_at`` when it sends again."""
    last_seen_store = _get_last_seen_store(alert_store.spark, query_config)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        with cached(_find_arrival_gaps(batch, last_seen_store.read())) as gaps:
            has_resumed = F.isnotnull("resumed_at")
            is_overdue = (
                seconds_between("last_heard", _get_stream_time(gaps))
                > SILENCE_THRESHOLD_S
            )
            has_changed = ~F.col("alerted").eqNullSafe(is_overdue)
            alert_store.upsert(
                gaps.filter(has_resumed | (is_overdue & has_changed)), write_id
            )
            state_updates = gaps.filter(~has_resumed & has_changed)
            last_seen_store.upsert(
                state_updates.withColumn("alerted", is_overdue), write_id
            )

    def decode_arrivals(messages: DataFrame) -> DataFrame:
        return decode(
            messages, make_schema(vehicle_id=STRING), keep=["arrived_at"]
        ).dropna()

    return start_in_time_order(
        raw_topic, decode_arrivals, process_batch, query_config, time="arrived_at"
    )


def read_alerts(alert_store: KeyedStore, query_config: Progress) -> DataFrame:
    """Return all alerts with their duration ``silent_s``, measured up to stream time if still open."""
    stream_time = _get_stream_time(
        _get_last_seen_store(alert_store.spark, query_config).read()
    )
    duration_s = seconds_between("last_heard", F.coalesce("resumed_at", stream_time))
    return alert_store.read().withColumn("silent_s", duration_s)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Report vehicles that stop sending for over a minute, and when they resume."""
    base_dir = resolve_output_dir(spark, output_dir)
    key_cols = ["last_heard", "vehicle_id"]
    alert_store = KeyedStore(
        spark, join(base_dir, "silence_alerts"), SILENCE_ALERT_SCHEMA, key_cols
    )
    query_config = feed.progress(base_dir, "silence")
    await_queries(
        start_silence_alerts(feed.raw(spark, data_dir), alert_store, query_config)
    )
    return read_alerts(alert_store, query_config)


SILENCES_SQL = f"""
SELECT vehicle_id, last_heard, resumed_at,
       {seconds_between_sql("last_heard", "coalesce(resumed_at, clock)")} AS silent_s
FROM (SELECT vehicle_id, arrived_at AS last_heard, max(arrived_at) OVER () AS clock,
             lead(arrived_at) OVER (PARTITION BY vehicle_id ORDER BY arrived_at) AS resumed_at
      FROM {RAW_FIXES_SQL} WHERE vehicle_id IS NOT NULL)
WHERE silent_s > 60
"""
