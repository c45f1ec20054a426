"""Data retention: roll up expired days into a per-minute history and erase inactive vehicles."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.aggregates import fastest_vehicle
from fleetwake.functions.times import MINUTE, floor_time, utc_date, format_utc
from fleetwake.functions.values import finite_or_null, is_finite
from fleetwake.operators.joins import Lookup
from fleetwake.schemas import DATE, TIMESTAMP, DOUBLE, STRING, LONG, make_schema
from fleetwake.sinks.stores import KeyedStore, fastest_store, vehicle_store
from fleetwake.sinks.tables import Table, WriteId, open_job_stage_table
from fleetwake.sources.tables import STAGED_FIXES_SQL, read_table
from fleetwake.workspace import resolve_output_dir, written

MINUTE_RECORD_SCHEMA = make_schema(
    vehicle_id=STRING,
    minute=TIMESTAMP,
    fix_date=DATE,
    fixes=LONG,
    total_distance_km=DOUBLE,
    speed_count=LONG,
    speed_sum=DOUBLE,
    max_speed=DOUBLE,
)


def open_history_table(spark: SparkSession, path: str) -> Table:
    """Open the date-partitioned history table, with one row per vehicle and expired minute."""
    return Table(spark, path, MINUTE_RECORD_SCHEMA, by="fix_date")


def aggregate_by_minute(staged: DataFrame) -> DataFrame:
    """Aggregate staged rows by vehicle and minute, ignoring non-finite values."""
    speed = finite_or_null("speed")
    aggregates = [
        F.sum(finite_or_null("distance_km")),
        F.count(speed),
        F.sum(speed),
        F.max(speed),
    ]
    grouped = staged.groupBy("vehicle_id", floor_time("ts", MINUTE), utc_date("ts"))
    return grouped.agg(F.count("*"), *aggregates).toDF(*MINUTE_RECORD_SCHEMA.names)


def expire(stage: Table, history: Table, cutoff_date: date) -> None:
    """Roll up staged rows dated before ``cutoff_date`` (UTC) into ``history``, then delete them.

    The history table records the ingested stage parts in the same commit as the data. A run that
    fails before dropping those parts is therefore safe to retry, and should be retried before any
    other maintenance. Rows appended concurrently by the enricher are left for the next run.
    """
    expired_parts = stage.parts(stage.periods(last=cutoff_date - timedelta(days=1)))
    if not expired_parts:
        return
    history_parts = history.parts({part.period for part in expired_parts})
    ingested_paths = {
        path for part in history_parts for path in part.notes.get("taken_in", [])
    }
    if pending_parts := [
        part for part in expired_parts if part.folder not in ingested_paths
    ]:
        keys, (*sum_cols, max_col) = (
            MINUTE_RECORD_SCHEMA.names[:3],
            MINUTE_RECORD_SCHEMA.names[3:],
        )
        merged = (
            aggregate_by_minute(stage.rows_of(pending_parts))
            .unionByName(history.rows_of(history_parts).drop("batch"))
            .groupBy(keys)
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                F.max(max_col).alias(max_col),
            )
        )
        history.swap(
            history_parts, merged, {"taken_in": [part.folder for part in expired_parts]}
        )
    stage.swap(expired_parts, stage.rows_of([]))


def stage_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expiries: Sequence[date] = (date(2025, 3, 4), date(2025, 3, 6), date(2025, 3, 6)),
) -> DataFrame:
    """Expire old days from a copy of the stage table into a per-minute history; return both."""
    output_path = resolve_output_dir(spark, output_dir)
    stage = open_job_stage_table(spark, output_path)
    history = open_history_table(spark, join(output_path, "history"))
    stage.append(read_table(spark, data_dir, "staged_fixes"), WriteId("archive"))
    for cutoff_date in expiries:
        expire(stage, history, cutoff_date)
    tiers = {"history": history.read(), "detail": aggregate_by_minute(stage.read())}
    tier_dfs = [df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items()]
    return reduce(DataFrame.unionByName, tier_dfs).select(
        *("vehicle_id", "minute", "tier", "fixes", "total_distance_km", "speed_count"),
        F.try_divide("speed_sum", "speed_count").alias("avg_speed"),
        "max_speed",
    )


def erase_vehicles(
    ids: DataFrame,
    stage: Table,
    fastest: KeyedStore,
    other_sinks: Sequence[Table | KeyedStore],
) -> list[str]:
    """Erase the vehicles in ``ids`` from the stage table, the fastest store and ``other_sinks``.

    Minutes whose fastest vehicle is erased are recomputed from the remaining staged rows, or
    removed if none qualify. Only parts and stores containing these vehicles are rewritten, so the
    operation is idempotent. Stop the stores' writers first.

    Returns the paths of stale versions written by other runs. They are not visible to readers,
    but still contain the erased data until they are deleted.
    """
    erased_ids = Lookup(
        written(ids.select("vehicle_id").distinct()).withColumn("erased", F.lit(True))
    )

    def flag_erased(df: DataFrame) -> DataFrame:
        return erased_ids.join(df, ["vehicle_id"], "left")

    def drop_erased(df: DataFrame) -> DataFrame:
        return flag_erased(df).filter("erased IS NULL").drop("erased")

    for table in (sink for sink in (stage, *other_sinks) if isinstance(sink, Table)):
        date_col = F.col(table.by) if table.by in table.schema.names else utc_date("ts")
        dates = (
            flag_erased(table.read())
            .filter("erased")
            .agg(F.collect_set(date_col))
            .first()[0]
        )
        if parts := table.parts(dates):
            table.swap(parts, drop_erased(table.rows_of(parts)))
    for store in (
        sink for sink in (fastest, *other_sinks) if isinstance(sink, KeyedStore)
    ):
        full_store = store.with_all_fields()
        to_erase = flag_erased(full_store.read()).filter("erased")
        if not to_erase.isEmpty():
            replacements = (
                _recompute_fastest_vehicles(to_erase, stage)
                if store is fastest
                else to_erase.limit(0)
            )
            full_store.replace(
                drop_erased(full_store.read()).unionByName(
                    replacements, allowMissingColumns=True
                )
            )
        store.discard_older_versions()
    return [path for sink in (stage, fastest, *other_sinks) for path in sink.unused()]


def _recompute_fastest_vehicles(affected_minutes: DataFrame, stage: Table) -> DataFrame:
    return (
        stage.read()
        .filter(is_finite("speed"))
        .groupBy(floor_time("ts", MINUTE).alias("minute"))
        .agg(fastest_vehicle().alias("vehicle_id"), F.max("speed").alias("max_speed"))
        .withColumn("minute_key", format_utc("minute"))
        .join(affected_minutes.select("minute_key"), "minute_key", "semi")
    )


def vehicle_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    active_from: date = date(2025, 3, 6),
) -> DataFrame:
    """Erase vehicles not seen since ``active_from`` from copies of the stage table and stores."""
    output_path = resolve_output_dir(spark, output_dir)
    stage = open_job_stage_table(spark, output_path)
    vehicles = vehicle_store(spark, output_path)
    fastest = fastest_store(spark, output_path)
    stage.append(read_table(spark, data_dir, "staged_fixes"), WriteId("archive"))
    vehicles.seed(read_table(spark, data_dir, "vehicle_store"))
    fastest.seed(read_table(spark, data_dir, "fastest_store"))

    id_dfs = [sink.read().select("vehicle_id") for sink in (stage, vehicles, fastest)]
    active_ids = stage.read(first=active_from).select("vehicle_id").distinct()
    inactive_ids = reduce(DataFrame.union, id_dfs).distinct().exceptAll(active_ids)
    erase_vehicles(inactive_ids, stage, fastest, [vehicles])

    fix_counts = stage.read().groupBy("vehicle_id").agg(F.count("*").alias("fixes"))
    sink_contents = {
        "stage": (fix_counts, "vehicle_id"),
        "vehicle": (vehicles.read(), "vehicle_id"),
        "fastest": (fastest.read(), "minute_key"),
    }
    keyed_dfs = [
        df.select(F.lit(name).alias("store"), F.col(key).alias("store_key"), "*")
        for name, (df, key) in sink_contents.items()
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), keyed_dfs
    ).drop("minute_key")


MINUTE_TIERS_SQL = f"""
SELECT vehicle_id, date_trunc('minute', ts) AS minute,
       if(ts < '2025-03-06', 'history', 'detail') AS tier, count(*) AS fixes,
       sum(distance_km) FILTER (isfinite(distance_km)) AS total_distance_km,
       count(*) FILTER (isfinite(speed)) AS speed_count,
       avg(speed) FILTER (isfinite(speed)) AS avg_speed,
       max(speed) FILTER (isfinite(speed)) AS max_speed
FROM {STAGED_FIXES_SQL} GROUP BY ALL
"""

REMAINING_RECORDS_SQL = f"""
WITH active AS (SELECT DISTINCT vehicle_id FROM {STAGED_FIXES_SQL} WHERE ts >= '2025-03-06'),
remaining AS (FROM {STAGED_FIXES_SQL} SEMI JOIN active USING (vehicle_id)),
winners AS (
    FROM fastest_store SEMI JOIN active USING (vehicle_id)
    UNION ALL
    SELECT minute_key, first(r.vehicle_id ORDER BY speed DESC, r.vehicle_id), max(speed)
    FROM (FROM fastest_store ANTI JOIN active USING (vehicle_id))
    JOIN remaining r ON strftime(ts, '%Y-%m-%dT%H:%M:00') = minute_key
    WHERE isfinite(speed) GROUP BY ALL)
SELECT 'stage' AS store, vehicle_id AS store_key, vehicle_id, count(*) AS fixes
FROM remaining GROUP BY ALL
UNION ALL BY NAME
SELECT 'vehicle' AS store, vehicle_id AS store_key, *
FROM vehicle_store SEMI JOIN active USING (vehicle_id)
UNION ALL BY NAME
SELECT 'fastest' AS store, minute_key AS store_key, vehicle_id, max_speed FROM winners
"""
