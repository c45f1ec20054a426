"""Radius check history: counts of reporting vehicles and those near the start, per arrival minute.

A minute can span any number of micro-batches, in any order. The job therefore also maintains an
append-only table, partitioned by hour, of each batch's latest report per vehicle and minute.
Counts for the minutes in a batch are recomputed using only the earlier batches that overlap them.
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetwake.functions.aggregates import latest_fix
from fleetwake.functions.geo import CURRENT_POSITION, IS_NEAR_START_SQL, is_near_start
from fleetwake.functions.times import HOUR, MINUTE, slot_start, time_slot
from fleetwake.operators.joins import join_lookup
from fleetwake.schemas import FIX_SCHEMA, TIMESTAMP, LONG, make_schema
from fleetwake.sinks.stores import KeyedStore, RecordSink
from fleetwake.sinks.tables import Table, WriteId
from fleetwake.sources.messages import decode_enriched_fixes, enriched_fixes_sql
from fleetwake.sources.topics import Topic
from fleetwake.streaming.runner import (
    ARCHIVE_SOURCE,
    Feed,
    Progress,
    start_job,
    await_queries,
)
from fleetwake.workspace import cached, resolve_output_dir

RADIUS_MINUTE_SCHEMA = make_schema(
    batch_minute=TIMESTAMP, vehicles_seen=LONG, vehicles_count=LONG
)

_REPORT_SCHEMA = StructType([*make_schema(hour=LONG, minute=LONG), *FIX_SCHEMA])
_REPORT_KEY = ["hour", "minute", "vehicle_id"]


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy(_REPORT_KEY)
        .agg(latest_fix().alias("fix"))
        .select(*_REPORT_KEY, "fix.*")
    )


def _count_vehicles_per_minute(reports: DataFrame) -> DataFrame:
    return reports.groupBy(slot_start("minute", MINUTE).alias("batch_minute")).agg(
        F.count("*").alias("vehicles_seen"),
        F.count_if(is_near_start()).alias("vehicles_count"),
    )


def start_radius_history(
    enriched_topic: Topic, sink: RecordSink, config: Progress
) -> StreamingQuery:
    """Per arrival minute, count reporting vehicles and those whose latest fix is near the start."""
    fixes = decode_enriched_fixes(
        enriched_topic.stream(), FIX_SCHEMA.names, keep=["arrived_at"]
    ).dropna()
    reports_table = Table(
        fixes.sparkSession,
        join(config.checkpoint, "reports"),
        _REPORT_SCHEMA,
        by="hour",
    )

    def update_counts(batch_df: DataFrame, write_id: WriteId) -> None:
        if reports_table.includes(write_id):
            return
        with cached(_get_latest_reports(batch_df)) as new_reports:
            time_range = new_reports.agg(
                F.min("minute"), F.max("minute"), F.collect_set("hour")
            )
            first_minute, last_minute, hours = time_range.first()
            if not hours:
                return
            overlapping_parts = [
                part
                for part in reports_table.parts(hours)
                if part.notes["first"] <= last_minute
                and first_minute <= part.notes["last"]
            ]
            candidate_reports = reports_table.rows_of(overlapping_parts).drop("batch")
            stored_reports = join_lookup(
                candidate_reports, new_reports.select("minute").distinct(), ["minute"]
            )
            sink.upsert(
                _count_vehicles_per_minute(
                    _get_latest_reports(new_reports.unionByName(stored_reports))
                ),
                write_id,
            )
            reports_table.append(
                new_reports.hint("rebalance", "hour"),
                write_id,
                {"first": first_minute, "last": last_minute},
            )

    time_buckets = {
        "hour": time_slot("arrived_at", HOUR),
        "minute": time_slot("arrived_at", MINUTE),
    }
    return start_job(
        fixes.withColumns(time_buckets).select(_REPORT_SCHEMA.names),
        update_counts,
        config,
    )


def stream_radius_by_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Record the radius check per arrival minute, counting only vehicles that reported in it."""
    base_dir = resolve_output_dir(spark, output_dir)
    history_store = KeyedStore(
        spark, join(base_dir, "radius_history"), RADIUS_MINUTE_SCHEMA, ["batch_minute"]
    )
    config = feed.progress(base_dir, "radius_history")
    await_queries(
        start_radius_history(feed.enriched(spark, data_dir), history_store, config)
    )
    return history_store.read()


RADIUS_HISTORY_SQL = f"""
SELECT batch_minute, count(*) AS vehicles_seen,
       count(*) FILTER ({IS_NEAR_START_SQL}) AS vehicles_count
FROM (SELECT *, date_trunc('minute', arrived_at) AS batch_minute
      FROM {enriched_fixes_sql("ts", *CURRENT_POSITION)}
      QUALIFY row_number() OVER (PARTITION BY batch_minute, vehicle_id
                                 ORDER BY ts DESC, latitude, longitude) = 1)
GROUP BY ALL
"""
