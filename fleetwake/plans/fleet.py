"""Per-vehicle and fleet-wide activity reports, excluding duplicates and GPS jumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.aggregates import fastest_vehicle
from fleetwake.functions.times import HOUR, floor_time, utc_date, format_utc
from fleetwake.functions.values import is_stationary
from fleetwake.operators.sequences import cumulative_frame
from fleetwake.plans.cleaning import CLEAN_MOTION_SQL, clean_motion
from fleetwake.sources.tables import read_table


def compute_daily_activity(motion: DataFrame) -> DataFrame:
    """Compute driving and idling metrics and the end-of-day odometer per vehicle and UTC day."""
    daily_metrics = motion.groupBy("vehicle_id", utc_date("ts").alias("fix_date")).agg(
        F.count_if(~is_stationary()).alias("moving_fixes"),
        F.count_if(is_stationary()).alias("idle_fixes"),
        F.sum("distance_km").alias("distance_km"),
        F.avg(F.when(~is_stationary(), F.col("speed"))).alias("avg_moving_speed"),
        F.max("speed").alias("max_speed"),
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("vehicle_id").orderBy("fix_date")
    )
    return daily_metrics.withColumn(
        "odometer_km", F.sum("distance_km").over(cumulative_window)
    )


def vehicle_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's daily distance, speed and idling, with a running odometer."""
    return compute_daily_activity(
        clean_motion(read_table(spark, data_dir, "staged_fixes"))
    )


def compute_activity_by_period(motion: DataFrame) -> DataFrame:
    """Compute fleet totals at hourly, daily and all-time grain.

    Fixes are pre-aggregated to one row per vehicle and hour before being exploded by grain.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("fixes", "distance_km", "speed")]
    agg_exprs = [*sum_exprs, F.max("max_speed").alias("max_speed")]
    hourly_metrics = (
        motion.withColumns({"fixes": F.lit(1), "max_speed": F.col("speed")})
        .groupBy("vehicle_id", floor_time("ts", HOUR).alias("hour_start"))
        .agg(*agg_exprs)
    )
    periods = {
        "hour": F.substring_index(format_utc("hour_start"), ":", 1),
        "day": utc_date("hour_start").cast("string"),
        "all": F.lit("all"),
    }
    period_structs = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return (
        hourly_metrics.select("*", F.inline(F.array(period_structs)))
        .groupBy("grain", "period", "vehicle_id")
        .agg(*agg_exprs)
        .groupBy("grain", "period")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.count("*").alias("vehicles"),
            F.sum("distance_km").alias("total_distance_km"),
            (F.sum("speed") / F.sum("fixes")).alias("avg_speed"),
            F.max("max_speed").alias("max_speed"),
            fastest_vehicle("max_speed").alias("fastest_vehicle"),
        )
    )


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet activity by hour, by day and overall, with each period's fastest vehicle."""
    return compute_activity_by_period(
        clean_motion(read_table(spark, data_dir, "staged_fixes"))
    )


DAILY_ACTIVITY_SQL = f"""
SELECT *, sum(distance_km) OVER (PARTITION BY vehicle_id ORDER BY fix_date) AS odometer_km
FROM (SELECT vehicle_id, ts::DATE AS fix_date, count(*) FILTER (speed >= 3) AS moving_fixes,
             count(*) FILTER (speed < 3) AS idle_fixes, sum(distance_km) AS distance_km,
             avg(speed) FILTER (speed >= 3) AS avg_moving_speed, max(speed) AS max_speed
      FROM {CLEAN_MOTION_SQL} GROUP BY ALL)
"""

ACTIVITY_BY_PERIOD_SQL = f"""
SELECT grain, period, count(*) AS fixes, count(DISTINCT vehicle_id) AS vehicles,
       sum(distance_km) AS total_distance_km, avg(speed) AS avg_speed, max(speed) AS max_speed,
       first(vehicle_id ORDER BY speed DESC, vehicle_id) AS fastest_vehicle
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
             unnest([strftime(ts, '%Y-%m-%dT%H'), strftime(ts, '%Y-%m-%d'), 'all']) AS period
      FROM {CLEAN_MOTION_SQL})
GROUP BY ALL
"""
