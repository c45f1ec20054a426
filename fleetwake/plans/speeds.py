"""Maximum, trailing average and percentile speeds from the stage table.

GPS jumps are intentionally not filtered out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.times import MINUTE, floor_time
from fleetwake.functions.values import AVERAGE_WINDOW_S, is_finite
from fleetwake.operators.ranking import INSTANT_KEY, top_n_per_group
from fleetwake.operators.sequences import trailing_sums
from fleetwake.sources.tables import STAGED_FIXES_SQL, read_table

PERCENTILES = {"p50": 0.50, "p85": 0.85, "p99": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compute_minute_peaks(staged: DataFrame) -> DataFrame:
    """Return ``max_speed`` and its earliest timestamp (``reached_at``) per vehicle and minute."""
    return (
        staged.filter(is_finite("speed"))
        .groupBy(floor_time("ts", MINUTE).alias("minute_start"), "vehicle_id")
        .agg(
            F.max("speed").alias("max_speed"),
            F.min_by("ts", F.struct(-F.col("speed"), "ts")).alias("reached_at"),
        )
        .select("vehicle_id", "minute_start", "max_speed", "reached_at")
    )


def max_speed_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's maximum speed per minute and when it was reached."""
    return compute_minute_peaks(read_table(spark, data_dir, "staged_fixes"))


def top_vehicles_by_minute(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Rank the fastest vehicles in each minute, breaking ties by the smallest vehicle ID."""
    peaks = compute_minute_peaks(read_table(spark, data_dir, "staged_fixes"))
    ranked = top_n_per_group(
        peaks, ["minute_start"], [F.desc("max_speed"), "vehicle_id"], places
    )
    return ranked.select("minute_start", "place", "vehicle_id", "max_speed")


def compute_trailing_average(
    staged: DataFrame, window_s: int = AVERAGE_WINDOW_S
) -> DataFrame:
    """Return the fix count and mean speed over the last ``window_s`` per vehicle and timestamp."""
    timestamp_totals = (
        staged.filter(is_finite("speed"))
        .groupBy(*INSTANT_KEY)
        .agg(F.count("*").alias("fix_count"), F.sum("speed").alias("speed_sum"))
    )
    average = (F.col("speed_sum") / F.col("fix_count")).alias("speed_5m_average")
    window_totals = trailing_sums(
        timestamp_totals, ["fix_count", "speed_sum"], window_s
    )
    return window_totals.select("vehicle_id", "ts", "fix_count", average)


def avg_speed_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle's five-minute trailing average speed at each enriched fix."""
    return compute_trailing_average(read_table(spark, data_dir, "staged_fixes"))


def estimate_speed_percentiles(staged: DataFrame) -> DataFrame:
    """Estimate speed percentiles per vehicle using a mergeable, bounded-size quantile sketch."""
    estimates = F.percentile_approx(
        "speed", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return (
        staged.filter(is_finite("speed"))
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("fixes"), estimates.alias("estimates"))
        .select("vehicle_id", "fixes", *percentile_cols)
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-vehicle speed percentiles, which are more robust to GPS jumps than the mean."""
    return estimate_speed_percentiles(read_table(spark, data_dir, "staged_fixes"))


MINUTE_PEAKS_SQL = f"""
SELECT vehicle_id, date_trunc('minute', ts) AS minute_start, max(speed) AS max_speed,
       first(ts ORDER BY speed DESC, ts) AS reached_at
FROM {STAGED_FIXES_SQL} WHERE isfinite(speed) GROUP BY ALL
"""

TOP_VEHICLES_SQL = f"""
SELECT minute_start,
       row_number() OVER (PARTITION BY minute_start ORDER BY max_speed DESC, vehicle_id)::INT
           AS place,
       vehicle_id, max_speed
FROM ({MINUTE_PEAKS_SQL}) QUALIFY place <= 3
"""

TRAILING_AVERAGE_SQL = f"""
SELECT DISTINCT ON (vehicle_id, ts)
       vehicle_id, ts, count(*) OVER recent AS fix_count, avg(speed) OVER recent AS speed_5m_average
FROM {STAGED_FIXES_SQL} WHERE isfinite(speed)
WINDOW recent AS (PARTITION BY vehicle_id ORDER BY epoch_us(ts)
                  RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
"""
