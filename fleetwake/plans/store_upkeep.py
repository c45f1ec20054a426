"""Batch jobs that repair, extend or rebuild the keyed stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.aggregates import fastest_vehicle
from fleetwake.functions.times import (
    MINUTE,
    floor_time,
    midnight,
    seconds_between,
    format_utc,
)
from fleetwake.functions.values import AVERAGE_WINDOW_S, finite_or_null, is_finite
from fleetwake.operators.joins import join_lookup
from fleetwake.sinks.stores import (
    KeyedStore,
    fastest_store,
    open_summary_store,
    vehicle_store,
)
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.tables import STAGED_FIXES_SQL, read_table
from fleetwake.workspace import checkpoint_dataframe, resolve_output_dir, written

_VEHICLE_FIELDS = ("total_distance_km", "speed_5m_average")


def merge_partial_updates(updates: DataFrame) -> DataFrame:
    """Reduce a log of partial updates to the latest non-null value per vehicle and field.

    Conflicts within one ``batch_id`` are resolved by taking the greatest value.
    """
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.struct("batch_id", name))).alias(
            name
        )
        for name in _VEHICLE_FIELDS
    ]
    is_valid = F.isnotnull("vehicle_id") & F.coalesce(*_VEHICLE_FIELDS).isNotNull()
    return updates.filter(is_valid).groupBy("vehicle_id").agg(*latest_values)


def upsert_summary_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log of partial updates into a copy of the vehicle store, field by field."""
    store = vehicle_store(spark, resolve_output_dir(spark, output_dir))
    store.seed(read_table(spark, data_dir, "vehicle_store"))
    store.upsert(merge_partial_updates(read_table(spark, data_dir, "summary_updates")))
    return store.read()


def summarize_vehicles(staged: DataFrame) -> DataFrame:
    """Return each vehicle's total distance, ``last_ts`` and five-minute average speed.

    The averaging window ends at the vehicle's own ``last_ts``.
    """
    totals = written(
        staged.groupBy("vehicle_id").agg(
            F.sum(finite_or_null("distance_km")).alias("total_distance_km"),
            F.max("ts").alias("last_ts"),
        )
    )
    latest_timestamps = totals.select("vehicle_id", "last_ts")
    averages = (
        join_lookup(
            staged.filter(is_finite("speed")), latest_timestamps, ["vehicle_id"]
        )
        .filter(seconds_between("ts", "last_ts") < AVERAGE_WINDOW_S)
        .groupBy("vehicle_id")
        .agg(F.avg("speed").alias("speed_5m_average"))
    )
    return totals.join(averages, "vehicle_id", "left")


def vehicle_summary_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the vehicle summaries from the stage table alone, overwriting any existing ones."""
    store = open_summary_store(spark, resolve_output_dir(spark, output_dir))
    store.replace(summarize_vehicles(read_table(spark, data_dir, "staged_fixes")))
    return store.read()


def apply_incremental_load(
    store: KeyedStore, staged: DataFrame, load_name: str
) -> None:
    """Add a load's distance to the stored totals, unless the load has already been applied.

    The new totals and the load name are committed atomically. Apply one load at a time.
    """
    increments = (
        staged.filter(is_finite("distance_km"))
        .groupBy("vehicle_id")
        .agg(F.sum("distance_km").alias("added_km"))
    )
    new_total = (F.zeroifnull("total_distance_km") + F.col("added_km")).alias(
        "total_distance_km"
    )
    totals = increments.join(store.read(), "vehicle_id", "left").select(
        "vehicle_id", new_total
    )
    store.upsert(totals, WriteId(f"load:{load_name}"))


def vehicle_totals_accumulate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: date = date(2025, 3, 5),
) -> DataFrame:
    """Add staged distance to a copy of the lifetime totals in two loads, split at ``cut``.

    The first load is then resubmitted to simulate a scheduler retry, which is a no-op.
    """
    store = vehicle_store(spark, resolve_output_dir(spark, output_dir))
    store.seed(read_table(spark, data_dir, "vehicle_store"))
    staged = read_table(spark, data_dir, "staged_fixes")
    is_before_cutoff = F.col("ts") < midnight(cut)
    apply_incremental_load(store, staged.filter(is_before_cutoff), f"before-{cut}")
    apply_incremental_load(store, staged.filter(~is_before_cutoff), f"from-{cut}")
    apply_incremental_load(store, staged.filter(is_before_cutoff), f"before-{cut}")
    return store.read()


def merge_fastest(store: KeyedStore, staged: DataFrame) -> DataFrame:
    """Upsert each minute's fastest staged vehicle if the stored speed is missing, NaN or lower.

    Returns all store records with their merge ``outcome``: inserted, replaced or kept.
    """
    candidates = (
        staged.filter(is_finite("speed"))
        .groupBy(floor_time("ts", MINUTE).alias("minute_start"))
        .agg(fastest_vehicle().alias("vehicle_id"), F.max("speed").alias("max_speed"))
    )
    record = F.struct("vehicle_id", "max_speed")
    source = candidates.select(
        format_utc("minute_start").alias("minute_key"), record.alias("new")
    )
    target = store.read().select("minute_key", record.alias("old"))
    should_replace = F.isnan("old.max_speed") | (
        F.col("old.max_speed") < F.col("new.max_speed")
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnotnull("new") & should_replace, "replaced")
        .otherwise("kept")
    )
    is_unchanged = F.col("outcome") == "kept"
    merged = checkpoint_dataframe(
        target.join(source, "minute_key", "full")
        .withColumn("outcome", outcome)
        .withColumn(
            "winner", F.when(is_unchanged, F.col("old")).otherwise(F.col("new"))
        )
        .select("minute_key", "winner.*", "outcome")
    )
    store.upsert(merged.filter(~is_unchanged))
    return merged


def fastest_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each minute's fastest staged vehicle into a copy of the fastest-vehicle store."""
    store = fastest_store(spark, resolve_output_dir(spark, output_dir))
    store.seed(read_table(spark, data_dir, "fastest_store"))
    return merge_fastest(store, read_table(spark, data_dir, "staged_fixes"))


UPDATED_SUMMARIES_SQL = """
WITH settled AS (
    SELECT vehicle_id,
           last(total_distance_km ORDER BY batch_id, total_distance_km)
               FILTER (total_distance_km IS NOT NULL) AS total,
           last(speed_5m_average ORDER BY batch_id, speed_5m_average)
               FILTER (speed_5m_average IS NOT NULL) AS average
    FROM summary_updates WHERE vehicle_id IS NOT NULL
    GROUP BY ALL HAVING total IS NOT NULL OR average IS NOT NULL)
SELECT vehicle_id, coalesce(total, total_distance_km) AS total_distance_km,
       coalesce(average, speed_5m_average) AS speed_5m_average
FROM vehicle_store FULL JOIN settled USING (vehicle_id)
"""

REBUILT_SUMMARIES_SQL = f"""
SELECT vehicle_id, sum(distance_km) FILTER (isfinite(distance_km)) AS total_distance_km,
       avg(speed) FILTER (isfinite(speed) AND ts > last_ts - INTERVAL 300 SECONDS)
           AS speed_5m_average,
       last_ts
FROM (SELECT *, max(ts) OVER (PARTITION BY vehicle_id) AS last_ts FROM {STAGED_FIXES_SQL})
GROUP BY vehicle_id, last_ts
"""

ACCUMULATED_TOTALS_SQL = """
SELECT vehicle_id, coalesce(total_distance_km + km, km, total_distance_km) AS total_distance_km,
       speed_5m_average
FROM vehicle_store
FULL JOIN (SELECT vehicle_id, sum(distance_km) AS km FROM staged_fixes
           WHERE isfinite(distance_km) GROUP BY ALL) USING (vehicle_id)
"""

MERGED_FASTEST_SQL = f"""
WITH candidates AS (
    SELECT strftime(ts, '%Y-%m-%dT%H:%M:00') AS minute_key, vehicle_id AS rival, speed
    FROM {STAGED_FIXES_SQL} WHERE isfinite(speed)
    QUALIFY row_number() OVER (PARTITION BY minute_key ORDER BY speed DESC, vehicle_id) = 1)
SELECT minute_key, if(outcome = 'kept', vehicle_id, rival) AS vehicle_id,
       if(outcome = 'kept', max_speed, speed) AS max_speed, outcome
FROM (SELECT *, CASE WHEN max_speed IS NULL THEN 'inserted'
                     WHEN speed IS NOT NULL AND (isnan(max_speed) OR max_speed < speed)
                     THEN 'replaced' ELSE 'kept' END AS outcome
      FROM fastest_store FULL JOIN candidates USING (minute_key))
"""
