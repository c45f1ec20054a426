"""End-to-end pipeline: the enricher and the consumer, connected only by the enriched topic."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators.pairing import enrich_sql
from fleetwake.sinks.stores import vehicle_store
from fleetwake.sinks.tables import open_job_stage_table
from fleetwake.sources.messages import COMPLETE_RAW_FIXES_SQL
from fleetwake.sources.topics import open_output_topic
from fleetwake.streaming.consumer import (
    build_standard_metrics,
    start_consumer,
    vehicle_totals_sql,
)
from fleetwake.streaming.enricher import start_enricher
from fleetwake.streaming.runner import ARCHIVE_SOURCE, Feed, await_queries
from fleetwake.workspace import resolve_output_dir


def telemetry_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Process raw messages through the enriched topic into all stores; return the vehicle store.

    The two queries run concurrently on a live stream and sequentially on a backlog.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    raw_topic = feed.raw(spark, data_dir)
    enriched_topic = open_output_topic(spark, job_dir, "enriched")
    stage_table = open_job_stage_table(spark, job_dir)
    metric_defs = build_standard_metrics(spark, job_dir)
    enricher = start_enricher(
        raw_topic, stage_table, enriched_topic, feed.progress(job_dir, "enricher")
    )
    try:
        if feed.every is None:
            await_queries(enricher)
        await_queries(
            enricher,
            start_consumer(
                enriched_topic, metric_defs, feed.progress(job_dir, "consumer")
            ),
        )
    finally:
        enricher.stop()
    return vehicle_store(spark, job_dir).read()


_FINITE_PAIRS_SQL = (
    f"(SELECT * FROM {enrich_sql(COMPLETE_RAW_FIXES_SQL)} WHERE isfinite(speed))"
)

END_TO_END_TOTALS_SQL = f"SELECT * FROM {vehicle_totals_sql(_FINITE_PAIRS_SQL)}"
