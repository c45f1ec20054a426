"""Geofence alerts for vehicles entering or exiting a monitored location.

Grouped streaming state would send all fixes for a hot key to a single task. Instead, each
micro-batch is processed in time buckets like a static table, and a keyed store persists one row per
vehicle between batches: the timestamp of its latest fix and the locations containing that fix.
"""

import logging
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from fleetwake.functions.geo import CURRENT_POSITION, IS_IN_RANGE_SQL
from fleetwake.operators.joins import join_lookup
from fleetwake.operators.pairing import PAIRING_WAIT_S
from fleetwake.operators.ranking import INSTANT_KEY
from fleetwake.operators.sequences import with_neighbours
from fleetwake.operators.spatial import LocationIndex, containing_locations_sql
from fleetwake.plans.cleaning import clean_track, valid_fixes
from fleetwake.schemas import FIX_SCHEMA, TIMESTAMP, STRING, make_schema
from fleetwake.sinks.tables import Table, WriteId
from fleetwake.sources.messages import decode_enriched_fixes, enriched_fixes_sql
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import Topic
from fleetwake.streaming.lateness import (
    Front,
    is_credible,
    max_credible_event_time,
    start_in_time_order,
)
from fleetwake.streaming.runner import ARCHIVE_SOURCE, Feed, Progress, await_queries
from fleetwake.workspace import cached, resolve_output_dir, written

logger = logging.getLogger(__name__)

GEOFENCE_EVENT_SCHEMA = make_schema(
    vehicle_id=STRING, location_name=STRING, timestamp=TIMESTAMP, event=STRING
)

_VEHICLE_STATE_SCHEMA = make_schema(
    vehicle_id=STRING, ts=TIMESTAMP, inside=ArrayType(STRING)
)


def _drop_late_fixes(
    fixes: DataFrame, state_df: DataFrame, write_id: WriteId
) -> DataFrame:
    """Return fixes newer than their vehicle's stored state, and log the count of older ones."""
    last_processed = state_df.select("vehicle_id", F.col("ts").alias("judged_until"))
    joined_df = join_lookup(fixes, last_processed, ["vehicle_id"], "left")
    if late_count := joined_df.filter("ts < judged_until").count():
        logger.warning("batch %d: ignored %d late fixes", write_id.number, late_count)
    return joined_df.filter("judged_until IS NULL OR ts > judged_until")


def _detect_crossings(
    fixes: DataFrame, state_df: DataFrame, index: LocationIndex
) -> DataFrame:
    """Return the fixes that enter or exit a location, plus each vehicle's latest fix."""
    located_fixes = index.containing_names(clean_track(fixes), INSTANT_KEY)
    track = located_fixes.withColumn("is_new", F.lit(True)).unionByName(
        state_df, allowMissingColumns=True
    )
    previous_locations = F.coalesce("previous.inside", F.array())
    return (
        with_neighbours(track, ["inside"])
        .filter("is_new")
        .select(
            *_VEHICLE_STATE_SCHEMA.names,
            F.array_except("inside", previous_locations).alias("enter"),
            F.array_except(previous_locations, "inside").alias("exit"),
            F.isnull("next").alias("is_last"),
        )
        .filter(F.col("is_last") | (F.size("enter") + F.size("exit") > 0))
    )


def _crossings_to_events(crossings: DataFrame) -> DataFrame:
    return crossings.unpivot(
        ["vehicle_id", "ts"], ["enter", "exit"], "event", "names"
    ).select(
        "vehicle_id",
        F.explode("names").alias("location_name"),
        F.col("ts").alias("timestamp"),
        "event",
    )


def start_geofence(
    enriched_topic: Topic,
    locations: DataFrame,
    events_table: Table,
    config: Progress,
    wait_s: int = PAIRING_WAIT_S,
) -> StreamingQuery:
    """Append an ``enter`` or ``exit`` event whenever a vehicle crosses a geofence.

    On a live feed, each fix is buffered until the high-water mark is ``wait_s`` past it, so that
    slightly late fixes are still processed in order. A backlog is processed in full.
    """
    spark = locations.sparkSession
    index = LocationIndex(locations, keep=written)
    state_store = config.memory(
        spark, "whereabouts", _VEHICLE_STATE_SCHEMA, ["vehicle_id"]
    )
    fix_buffer = config.memory(spark, "waiting_fixes", FIX_SCHEMA, FIX_SCHEMA.names)

    def emit_events(fixes: DataFrame, write_id: WriteId) -> None:
        with (
            cached(state_store.read(only=fixes.select("vehicle_id"))) as state_df,
            cached(
                _detect_crossings(
                    _drop_late_fixes(fixes, state_df, write_id), state_df, index
                )
            ) as crossings,
        ):
            events_table.append(_crossings_to_events(crossings), write_id)
            state_store.upsert(crossings.filter("is_last"), write_id)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        if fix_buffer.includes(write_id):
            return
        with cached(
            batch_df.unionByName(fix_buffer.read(), allowMissingColumns=True)
        ) as fixes:
            high_water_mark = Front.noted_in(fix_buffer).advanced(
                fixes.agg(max_credible_event_time()).first()[0]
            )
            is_ready = (
                high_water_mark.is_past("ts", wait_s) if config.every else F.lit(True)
            )
            emit_events(fixes.filter(is_ready), write_id)
            fix_buffer.replace(fixes.filter(~is_ready), write_id, high_water_mark.notes)

    def decode(messages: DataFrame) -> DataFrame:
        fixes = valid_fixes(
            decode_enriched_fixes(messages, FIX_SCHEMA.names, keep=["arrived_at"])
        )
        return fixes.select(*FIX_SCHEMA.names, is_credible())

    return start_in_time_order(enriched_topic, decode, process_batch, config)


def stream_geofence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Emit an event whenever a vehicle enters or exits the radius of a monitored location."""
    base_dir = resolve_output_dir(spark, output_dir)
    events_table = Table(
        spark, join(base_dir, "geofence_events"), GEOFENCE_EVENT_SCHEMA
    )
    locations = read_table(spark, data_dir, "locations")
    config = feed.progress(base_dir, "geofence")
    await_queries(
        start_geofence(feed.enriched(spark, data_dir), locations, events_table, config)
    )
    return events_table.read()


GEOFENCE_EVENTS_SQL = f"""
WITH track AS MATERIALIZED (
    SELECT *, lead(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) AS next_ts
    FROM (SELECT vehicle_id, ts, latitude, longitude
          FROM {enriched_fixes_sql("ts", *CURRENT_POSITION)} WHERE {IS_IN_RANGE_SQL}
          QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts
                                     ORDER BY latitude, longitude) = 1)),
inside AS MATERIALIZED {containing_locations_sql("track")}
SELECT vehicle_id, location_name, ts AS timestamp, 'enter' AS event
FROM (SELECT vehicle_id, location_name, ts FROM inside
      EXCEPT SELECT vehicle_id, location_name, next_ts FROM inside)
UNION ALL
SELECT *, 'exit'
FROM (SELECT vehicle_id, location_name, next_ts FROM inside WHERE next_ts IS NOT NULL
      EXCEPT SELECT vehicle_id, location_name, ts FROM inside)
"""
