"""Driving behaviour events: speeding, harsh acceleration and braking, and stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import CURRENT_POSITION
from fleetwake.functions.times import HOUR, seconds_between, seconds_between_sql
from fleetwake.functions.values import is_stationary
from fleetwake.operators.pairing import TICK_S, pair_with_earlier
from fleetwake.operators.sequences import summarize_runs, with_previous
from fleetwake.plans.cleaning import (
    CLEAN_STAGED_FIXES_SQL,
    CLEAN_SPEEDS_SQL,
    clean_staged_fixes,
    clean_speeds,
)
from fleetwake.sources.tables import read_table


def find_speeding(
    speeds: DataFrame,
    limit_kmh: float = 100.0,
    max_gap_s: int = 5,
    min_duration_s: int = 5,
) -> DataFrame:
    """Return runs of consecutive fixes above ``limit_kmh`` lasting at least ``min_duration_s``."""
    episodes = summarize_runs(
        with_previous(speeds, ["speed"], max_gap_s).filter(F.col("speed") > limit_kmh),
        ["vehicle_id"],
        continues=F.col("previous.speed") > limit_kmh,
        measures={"max_speed": (F.max, "speed"), "speed_sum": (F.sum, "speed")},
    )
    return (
        episodes.filter(seconds_between("start_ts", "end_ts") >= min_duration_s)
        .withColumn("avg_speed", F.col("speed_sum") / F.col("fix_count"))
        .drop("speed_sum")
    )


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a vehicle stays above 100 km/h for at least five seconds."""
    return find_speeding(clean_speeds(read_table(spark, data_dir, "staged_fixes")))


def find_harsh_changes(speeds: DataFrame, threshold_kmh: float = 12.0) -> DataFrame:
    """Return fixes whose speed differs by at least ``threshold_kmh`` from one second earlier."""
    speed_change = F.col("speed") - F.col("earlier_speed")
    kind = F.when(speed_change > 0, "acceleration").otherwise("braking")
    return (
        pair_with_earlier(speeds, ["speed"])
        .filter(F.abs(speed_change) >= threshold_kmh)
        .select(
            "vehicle_id",
            "ts",
            kind.alias("kind"),
            "speed",
            speed_change.alias("speed_change"),
        )
    )


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find harsh braking and acceleration: a change of at least 12 km/h within one second."""
    return find_harsh_changes(clean_speeds(read_table(spark, data_dir, "staged_fixes")))


def compute_safety_metrics(speeds: DataFrame, min_km: float = 1.0) -> DataFrame:
    """Aggregate harsh speed changes and speeding episodes per vehicle.

    Each second of harsh acceleration or braking counts as one event. The event rate is null for
    vehicles that drove less than ``min_km``.
    """
    distances = speeds.select(
        "vehicle_id", (F.col("speed") * TICK_S / HOUR).alias("km")
    )
    harsh_events = find_harsh_changes(speeds).select("vehicle_id", "kind")
    speeding_events = find_speeding(speeds).select(
        "vehicle_id",
        F.lit("speeding").alias("kind"),
        seconds_between("start_ts", "end_ts").alias("seconds"),
    )
    event_rate = F.when(F.sum("km") >= min_km, 100 * F.count("kind") / F.sum("km"))
    return (
        distances.unionByName(harsh_events, allowMissingColumns=True)
        .unionByName(speeding_events, allowMissingColumns=True)
        .groupBy("vehicle_id")
        .agg(
            F.sum("km").alias("distance_km"),
            F.count_if(F.col("kind") == "acceleration").alias("harsh_accelerations"),
            F.count_if(F.col("kind") == "braking").alias("harsh_brakings"),
            F.count("seconds").alias("speeding_episodes"),
            F.zeroifnull(F.sum("seconds")).alias("speeding_s"),
            event_rate.alias("events_per_100_km"),
        )
    )


def vehicle_safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's harsh driving and speeding, normalized per 100 km for comparison."""
    return compute_safety_metrics(
        clean_speeds(read_table(spark, data_dir, "staged_fixes"))
    )


def find_stops(
    fixes: DataFrame, max_gap_s: int = 60, min_duration_s: int = 15
) -> DataFrame:
    """Return runs of consecutive stationary fixes lasting at least ``min_duration_s``.

    Each stop uses the position of its first fix.
    """
    stops = summarize_runs(
        with_previous(fixes, ["speed"], max_gap_s).filter(is_stationary()),
        ["vehicle_id"],
        continues=is_stationary("previous.speed"),
        measures={"first": (F.min, F.struct("ts", *CURRENT_POSITION))},
    )
    return (
        stops.withColumn("duration_s", seconds_between("start_ts", "end_ts"))
        .filter(F.col("duration_s") >= min_duration_s)
        .select(
            "vehicle_id", "start_ts", "end_ts", "duration_s", "fix_count", "first.*"
        )
        .drop("ts")
    )


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long vehicles are stationary with the tracker on."""
    return find_stops(clean_staged_fixes(read_table(spark, data_dir, "staged_fixes")))


def _runs_sql(source_sql: str, predicate: str, max_gap_s: int) -> str:
    return f"""(
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vehicle_id ORDER BY ts) AS run
    FROM (SELECT *, coalesce(lag({predicate}) OVER in_time
                             AND ts <= lag(ts) OVER in_time + INTERVAL {max_gap_s} SECONDS, false)
                    AS continues
          FROM {source_sql} WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY ts))
    WHERE {predicate})"""


SPEEDING_SQL = f"""
SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fix_count,
       max(speed) AS max_speed, avg(speed) AS avg_speed
FROM {_runs_sql(CLEAN_SPEEDS_SQL, "speed > 100", 5)}
GROUP BY vehicle_id, run HAVING end_ts >= start_ts + INTERVAL 5 SECONDS
"""

HARSH_CHANGES_SQL = f"""
WITH speeds AS {CLEAN_SPEEDS_SQL}
SELECT b.vehicle_id, b.ts, if(b.speed > a.speed, 'acceleration', 'braking') AS kind, b.speed,
       b.speed - a.speed AS speed_change
FROM speeds a JOIN speeds b ON b.vehicle_id = a.vehicle_id AND b.ts = a.ts + INTERVAL 1 SECOND
WHERE abs(speed_change) >= 12
"""

SAFETY_METRICS_SQL = f"""
WITH harsh AS (
    SELECT vehicle_id, count(*) FILTER (speed_change > 0) AS faster,
           count(*) FILTER (speed_change < 0) AS slower
    FROM ({HARSH_CHANGES_SQL}) GROUP BY ALL),
speeding AS (
    SELECT vehicle_id, count(*) AS episodes, sum({seconds_between_sql("start_ts", "end_ts")}) AS s
    FROM ({SPEEDING_SQL}) GROUP BY ALL)
SELECT vehicle_id, km AS distance_km, coalesce(faster, 0) AS harsh_accelerations,
       coalesce(slower, 0) AS harsh_brakings, coalesce(episodes, 0) AS speeding_episodes,
       coalesce(s, 0) AS speeding_s,
       if(km >= 1, 100 * (harsh_accelerations + harsh_brakings + speeding_episodes) / km, NULL)
           AS events_per_100_km
FROM (SELECT vehicle_id, sum(speed) / 3600 AS km FROM {CLEAN_SPEEDS_SQL} GROUP BY ALL)
LEFT JOIN harsh USING (vehicle_id) LEFT JOIN speeding USING (vehicle_id)
"""

STOPS_SQL = f"""
SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts,
       {seconds_between_sql("min(ts)", "max(ts)")} AS duration_s, count(*) AS fix_count,
       arg_min(latitude, ts) AS latitude, arg_min(longitude, ts) AS longitude
FROM {_runs_sql(CLEAN_STAGED_FIXES_SQL, "speed < 3", 60)}
GROUP BY vehicle_id, run HAVING duration_s >= 15
"""
