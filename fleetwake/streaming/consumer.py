"""Consumer jobs that aggregate enriched messages into keyed stores of fleet metrics."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.geo import CURRENT_POSITION, IS_IN_RANGE_SQL, IS_NEAR_START_SQL
from fleetwake.functions.times import MINUTE, floor_time
from fleetwake.operators.ranking import latest_per_vehicle_sql
from fleetwake.operators.spatial import containing_locations_sql
from fleetwake.sinks.stores import (
    fastest_store,
    location_store,
    open_position_store,
    vehicle_store,
)
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.messages import decode_enriched_fixes, enriched_fixes_sql
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import Topic
from fleetwake.streaming import metrics
from fleetwake.streaming.metrics import Metric
from fleetwake.streaming.runner import (
    ARCHIVE_SOURCE,
    Feed,
    Progress,
    start_job,
    await_queries,
)
from fleetwake.workspace import cached, resolve_output_dir, written


def aggregate_metrics(messages: DataFrame, kept: Sequence[Metric]) -> DataFrame:
    """Aggregate batch or streaming messages for each metric in ``kept``.

    Returns the grouping keys and a struct ``m<n>`` of aggregates for the n-th metric. Per-vehicle
    and per-minute metrics are two grouping sets of the same aggregation.
    """
    input_cols = sorted({"vehicle_id"}.union(*[metric.reads for metric in kept]))
    keys = sorted({metric.key for metric in kept})
    fixes = decode_enriched_fixes(messages, input_cols).filter(
        F.isnotnull("vehicle_id")
    )
    if "minute_start" in keys:
        fixes = fixes.withColumn("minute_start", floor_time("ts", MINUTE))
    agg_exprs = [
        F.struct([expr.alias(name) for name, expr in metric.aggregates.items()]).alias(
            f"m{n}"
        )
        for n, metric in enumerate(kept)
    ]
    return fixes.groupingSets([[key] for key in keys], *keys).agg(*agg_exprs)


def publish_metrics(
    kept: Sequence[Metric], results: DataFrame, write: WriteId | None
) -> None:
    """Publish each metric's aggregates from the ``results`` of :func:`aggregate_metrics`."""
    with cached(results):
        # Force evaluation so query state is committed even if every store skips a replayed batch.
        results.count()
        for n, metric in enumerate(kept):
            metric_df = results.filter(F.isnotnull(metric.key)).select(
                metric.key, f"m{n}.*"
            )
            metric.publish(
                metric_df.dropna("all", subset=list(metric.aggregates)), write
            )


def start_consumer(
    enriched_topic: Topic, kept: Sequence[Metric], config: Progress
) -> StreamingQuery:
    """Start a single query that updates all metrics in ``kept``, parsing each message once.

    The checkpoint is tied to the list of metrics; changing the list requires a new checkpoint.
    """
    aggregates = aggregate_metrics(enriched_topic.stream(), kept)
    return start_job(aggregates, partial(publish_metrics, kept), config, mode="update")


def build_standard_metrics(spark: SparkSession, job_dir: str) -> list[Metric]:
    """Build the distance, average speed, fastest vehicle and radius check metrics.

    Their stores are located under ``job_dir``.
    """
    return [
        metrics.vehicle_totals(vehicle_store(spark, job_dir)),
        metrics.fastest_by_minute(fastest_store(spark, job_dir)),
        metrics.vehicles_near_start(
            open_position_store(spark, job_dir), location_store(spark, job_dir)
        ),
    ]


def read_all_records(spark: SparkSession, job_dir: str) -> DataFrame:
    """Union the three standard stores under ``job_dir``, keyed by ``store`` and ``store_key``."""
    store_factories = {
        "vehicle": vehicle_store,
        "fastest": fastest_store,
        "location": location_store,
    }
    store_dfs = []
    for name, open_store in store_factories.items():
        store = open_store(spark, job_dir)
        records = store.read().withColumnRenamed(store.keys[0], "store_key")
        store_dfs.append(records.select(F.lit(name).alias("store"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), store_dfs)


def consumer_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Compute all four fleet metrics from the enriched stream; return the three stores."""
    job_dir = resolve_output_dir(spark, output_dir)
    metric_defs = build_standard_metrics(spark, job_dir)
    config = feed.progress(job_dir, "consumer")
    await_queries(start_consumer(feed.enriched(spark, data_dir), metric_defs, config))
    return read_all_records(spark, job_dir)


def consume_archived_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the three consumer stores from the full enriched archive, without streaming state."""
    job_dir = resolve_output_dir(spark, output_dir)
    metric_defs = build_standard_metrics(spark, job_dir)
    results = aggregate_metrics(
        read_table(spark, data_dir, "enriched_messages"), metric_defs
    )
    publish_metrics(metric_defs, written(results), write=None)
    return read_all_records(spark, job_dir)


def _run_vehicle_metric(
    metric_col: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: Feed,
) -> DataFrame:
    job_dir = resolve_output_dir(spark, output_dir)
    store = vehicle_store(spark, job_dir)
    store.seed(read_table(spark, data_dir, "vehicle_store"))
    metric_defs = [metrics.vehicle_totals(store, [metric_col])]
    config = feed.progress(job_dir, metric_col)
    await_queries(start_consumer(feed.enriched(spark, data_dir), metric_defs, config))
    return store.read()


def stream_total_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Upsert total distance into a copy of the vehicle store, leaving average speed unchanged."""
    return _run_vehicle_metric("total_distance_km", spark, data_dir, output_dir, feed)


def stream_avg_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Upsert average speed into a copy of the vehicle store, leaving total distance unchanged."""
    return _run_vehicle_metric("speed_5m_average", spark, data_dir, output_dir, feed)


def stream_fastest_vehicle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Upsert the fastest vehicle per minute into a copy of the store, including late messages."""
    job_dir = resolve_output_dir(spark, output_dir)
    store = fastest_store(spark, job_dir)
    store.seed(read_table(spark, data_dir, "fastest_store"))
    metric_defs = [metrics.fastest_by_minute(store)]
    config = feed.progress(job_dir, "fastest_vehicle")
    await_queries(start_consumer(feed.enriched(spark, data_dir), metric_defs, config))
    return store.read()


def stream_latest_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Track each vehicle's latest position. Late messages never overwrite a newer position."""
    job_dir = resolve_output_dir(spark, output_dir)
    store = open_position_store(spark, job_dir)
    metric_defs = [metrics.latest_positions(store)]
    config = feed.progress(job_dir, "latest_position")
    await_queries(start_consumer(feed.enriched(spark, data_dir), metric_defs, config))
    return store.read().select(
        "vehicle_id", F.col("ts").alias("timestamp"), *CURRENT_POSITION
    )


def stream_radius_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Track the number of vehicles last seen within 2 km of the starting point."""
    job_dir = resolve_output_dir(spark, output_dir)
    count_store = location_store(spark, job_dir)
    metric_defs = [
        metrics.vehicles_near_start(open_position_store(spark, job_dir), count_store)
    ]
    config = feed.progress(job_dir, "radius_check")
    await_queries(start_consumer(feed.enriched(spark, data_dir), metric_defs, config))
    return count_store.read()


def stream_location_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE_SOURCE,
) -> DataFrame:
    """Track the number of vehicles near each monitored location."""
    job_dir = resolve_output_dir(spark, output_dir)
    count_store = location_store(spark, job_dir)
    locations = read_table(spark, data_dir, "locations")
    metric_defs = [
        metrics.vehicles_near_locations(
            open_position_store(spark, job_dir), count_store, locations
        )
    ]
    config = feed.progress(job_dir, "location_counts")
    await_queries(start_consumer(feed.enriched(spark, data_dir), metric_defs, config))
    return count_store.read()


def vehicle_totals_sql(fixes: str) -> str:
    """Return the DuckDB SQL equivalent of :func:`metrics.vehicle_totals` over ``fixes``."""
    return f"""(
    SELECT vehicle_id, sum(distance_km) AS total_distance_km, avg(speed) AS speed_5m_average
    FROM {fixes} WHERE distance_km IS NOT NULL OR speed IS NOT NULL GROUP BY ALL)"""


_FASTEST_PER_MINUTE_SQL = f"""(
    SELECT strftime(ts, '%Y-%m-%dT%H:%M:00') AS minute_key,
           first(vehicle_id ORDER BY speed DESC, vehicle_id) AS vehicle_id, max(speed) AS max_speed
    FROM {enriched_fixes_sql("ts", "speed")} GROUP BY minute_key)"""
_FIXES_WITH_POSITION_SQL = enriched_fixes_sql("ts", *CURRENT_POSITION)
_POSITIONS_SQL = latest_per_vehicle_sql(
    f"(SELECT * FROM {_FIXES_WITH_POSITION_SQL} WHERE {IS_IN_RANGE_SQL})"
)

TOTAL_DISTANCE_SQL = f"""
SELECT vehicle_id, coalesce(t.total_distance_km, s.total_distance_km) AS total_distance_km,
       s.speed_5m_average
FROM vehicle_store s
FULL JOIN {vehicle_totals_sql(enriched_fixes_sql("distance_km"))} t USING (vehicle_id)
"""

AVERAGE_SPEED_SQL = f"""
SELECT vehicle_id, s.total_distance_km,
       coalesce(t.speed_5m_average, s.speed_5m_average) AS speed_5m_average
FROM vehicle_store s
FULL JOIN {vehicle_totals_sql(enriched_fixes_sql("speed"))} t USING (vehicle_id)
"""

FASTEST_VEHICLE_SQL = f"""
WITH winners AS {_FASTEST_PER_MINUTE_SQL}
SELECT * FROM winners
UNION ALL
SELECT * FROM fastest_store ANTI JOIN winners USING (minute_key)
"""

LATEST_POSITIONS_SQL = f"SELECT * RENAME (ts AS timestamp) FROM {_POSITIONS_SQL}"

RADIUS_CHECK_SQL = f"""
SELECT 'Paris' AS location_name, count(*) AS vehicles_count
FROM {latest_per_vehicle_sql(_FIXES_WITH_POSITION_SQL)} WHERE {IS_NEAR_START_SQL}
"""

LOCATION_COUNTS_SQL = f"""
SELECT location_name, count(vehicle_id) AS vehicles_count
FROM locations LEFT JOIN {containing_locations_sql(_POSITIONS_SQL)} USING (location_name)
GROUP BY ALL
"""

ALL_RECORDS_SQL = f"""
SELECT 'vehicle' AS store, * RENAME (vehicle_id AS store_key)
FROM {vehicle_totals_sql(enriched_fixes_sql())}
UNION ALL BY NAME
SELECT 'fastest' AS store, * RENAME (minute_key AS store_key) FROM {_FASTEST_PER_MINUTE_SQL}
UNION ALL BY NAME
SELECT 'location' AS store, * RENAME (location_name AS store_key) FROM ({RADIUS_CHECK_SQL})
"""
