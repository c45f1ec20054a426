"""Reporting on the stage table that the enricher appends to."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.values import finite_or_null
from fleetwake.operators.pairing import enrich_sql
from fleetwake.sinks.tables import WriteId, open_job_stage_table
from fleetwake.sources.messages import COMPLETE_RAW_FIXES_SQL
from fleetwake.sources.tables import STAGED_FIXES_SQL, read_stage, read_table
from fleetwake.streaming.enricher import start_enricher
from fleetwake.streaming.runner import ARCHIVE_SOURCE, Feed, await_queries
from fleetwake.workspace import resolve_output_dir


def summarize_date_range(
    spark: SparkSession,
    stage_path: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return fix count, distance and mean speed per vehicle for UTC dates ``first`` to ``last``.

    Reads only those dates, and only committed batches. Non-finite values are ignored.
    """
    return (
        read_stage(spark, stage_path, first, last)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("fixes"),
            F.sum(finite_or_null("distance_km")).alias("total_distance_km"),
            F.avg(finite_or_null("speed")).alias("avg_speed"),
        )
    )


def live_stage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
    first: date = date(2025, 3, 5),
    last: date = date(2025, 3, 9),
) -> DataFrame:
    """Enrich into a copy of the stage table, then summarize before, within and after a date range."""
    base_dir = resolve_output_dir(spark, output_dir)
    stage_table = open_job_stage_table(spark, base_dir)
    stage_table.append(read_table(spark, data_dir, "staged_fixes"), WriteId("archive"))
    query_config = feed.progress(base_dir, "stage_enricher")
    await_queries(
        start_enricher(feed.raw(spark, data_dir), stage_table, None, query_config)
    )
    one_day = timedelta(days=1)
    date_ranges = {
        "early": (None, first - one_day),
        "middle": (first, last),
        "late": (last + one_day, None),
    }
    reports = [
        summarize_date_range(spark, stage_table.path, *bounds).select(
            F.lit(name).alias("date_range"), "*"
        )
        for name, bounds in date_ranges.items()
    ]
    return reduce(DataFrame.union, reports)


RANGE_TOTALS_SQL = f"""
SELECT CASE WHEN ts < '2025-03-05' THEN 'early' WHEN ts < '2025-03-10' THEN 'middle'
            ELSE 'late' END AS date_range,
       vehicle_id, count(*) AS fixes,
       sum(distance_km) FILTER (isfinite(distance_km)) AS total_distance_km,
       avg(speed) FILTER (isfinite(speed)) AS avg_speed
FROM (FROM {STAGED_FIXES_SQL} UNION ALL BY NAME FROM {enrich_sql(COMPLETE_RAW_FIXES_SQL)})
GROUP BY ALL
"""
