"""Fleet-wide distance and speed per minute, computed directly from the raw topic.

An exact distinct vehicle count requires two aggregations, and a streaming query cannot chain them
while still emitting open minutes. Instead, each micro-batch is aggregated by minute and vehicle,
merged with the stored partial aggregates of minutes that on-time fixes can still update, and then
rolled up by minute.
"""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.geo import IS_IN_RANGE_SQL
from fleetwake.functions.times import MINUTE, slot_start, time_slot
from fleetwake.operators.pairing import PAIRING_WAIT_S, enrich_sql
from fleetwake.plans.cleaning import valid_fixes
from fleetwake.schemas import TIMESTAMP, DOUBLE, STRING, LONG, make_schema
from fleetwake.sinks.stores import KeyedStore, RecordSink
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.messages import COMPLETE_RAW_FIXES_SQL
from fleetwake.sources.topics import Topic
from fleetwake.streaming.lateness import Front
from fleetwake.streaming.pairs import start_pairing
from fleetwake.streaming.runner import ARCHIVE_SOURCE, Feed, Progress, await_queries
from fleetwake.workspace import cached, resolve_output_dir

FLEET_MINUTE_SCHEMA = make_schema(
    minute_start=TIMESTAMP,
    pairs=LONG,
    vehicles=LONG,
    total_distance_km=DOUBLE,
    avg_speed=DOUBLE,
    max_speed=DOUBLE,
)

_PARTIAL_AGG_KEY = ["minute", "vehicle_id"]
_PARTIAL_AGG_SCHEMA = make_schema(
    minute=LONG,
    vehicle_id=STRING,
    pairs=LONG,
    total_distance_km=DOUBLE,
    speed_sum=DOUBLE,
    max_speed=DOUBLE,
)


def _to_partial_aggregates(pairs: DataFrame) -> DataFrame:
    copies = F.col("copies")
    return pairs.select(
        time_slot("ts", MINUTE).alias("minute"),
        "vehicle_id",
        copies.alias("pairs"),
        (copies * F.col("distance_km")).alias("total_distance_km"),
        (copies * F.col("speed")).alias("speed_sum"),
        F.col("speed").alias("max_speed"),
    )


def _merge_aggregate_exprs() -> list[Column]:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("pairs", "total_distance_km", "speed_sum")
    ]
    return [*sum_exprs, F.max("max_speed").alias("max_speed")]


def _compute_minute_totals(vehicle_aggs: DataFrame) -> DataFrame:
    return (
        vehicle_aggs.groupBy(slot_start("minute", MINUTE).alias("minute_start"))
        .agg(*_merge_aggregate_exprs(), F.count("*").alias("vehicles"))
        .withColumn("avg_speed", F.col("speed_sum") / F.col("pairs"))
    )


def start_fleet_minutes(
    raw_topic: Topic, sink: RecordSink, config: Progress
) -> StreamingQuery:
    """Start one query that pairs raw fixes and aggregates by the minute of the later fix."""

    def update_totals(
        pairs: DataFrame, write_id: WriteId, high_water_mark: Front
    ) -> None:
        state_store = config.memory(
            pairs.sparkSession, "open_minutes", _PARTIAL_AGG_SCHEMA, _PARTIAL_AGG_KEY
        )
        if state_store.includes(write_id):
            return
        partial_aggs = _to_partial_aggregates(pairs).unionByName(state_store.read())
        with cached(
            partial_aggs.groupBy(_PARTIAL_AGG_KEY).agg(*_merge_aggregate_exprs())
        ) as vehicle_aggs:
            sink.upsert(_compute_minute_totals(vehicle_aggs), write_id)
            is_closed = high_water_mark.is_past(
                slot_start("minute", MINUTE), MINUTE + PAIRING_WAIT_S
            )
            state_store.replace(vehicle_aggs.filter(~is_closed), write_id)

    return start_pairing(raw_topic, valid_fixes, update_totals, config)


def stream_fleet_by_minute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Compute fleet-wide distance and speed per minute directly from raw messages."""
    base_dir = resolve_output_dir(spark, output_dir)
    totals_store = KeyedStore(
        spark, join(base_dir, "fleet_minutes"), FLEET_MINUTE_SCHEMA, ["minute_start"]
    )
    config = feed.progress(base_dir, "fleet_minutes")
    await_queries(start_fleet_minutes(feed.raw(spark, data_dir), totals_store, config))
    return totals_store.read()


FLEET_MINUTES_SQL = f"""
SELECT date_trunc('minute', ts) AS minute_start, count(*) AS pairs,
       count(DISTINCT vehicle_id) AS vehicles, sum(distance_km) AS total_distance_km,
       avg(speed) AS avg_speed, max(speed) AS max_speed
FROM {enrich_sql(f"(SELECT * FROM {COMPLETE_RAW_FIXES_SQL} WHERE {IS_IN_RANGE_SQL})")}
GROUP BY ALL
"""
