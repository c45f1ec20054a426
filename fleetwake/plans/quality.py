"""Data quality checks for errors in archived fixes that distort distances and rankings."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    CURRENT_POSITION,
    IS_IN_RANGE_SQL,
    haversine_km,
    haversine_sql,
    is_in_range,
    position,
    speed_kmh,
)
from fleetwake.functions.times import (
    floor_time,
    seconds_between,
    seconds_between_sql,
    shift_time,
    utc_date,
)
from fleetwake.functions.values import MAX_PLAUSIBLE_SPEED, is_finite, all_not_null
from fleetwake.operators.pairing import TICK_S
from fleetwake.operators.sequences import with_neighbours
from fleetwake.plans.cleaning import CLEAN_TRACK_SQL, read_track
from fleetwake.schemas import FIX_SCHEMA
from fleetwake.sinks.tables import Table
from fleetwake.sources.tables import GPS_FIXES_SQL, read_table
from fleetwake.workspace import resolve_output_dir

VALID = "valid"


def verdict() -> Column:
    """Return the first validation error for a fix, or ``valid`` if there is none."""
    return (
        F.when(F.isnull("vehicle_id"), "missing_vehicle_id")
        .when(F.isnull("latitude"), "missing_latitude")
        .when(F.isnull("longitude"), "missing_longitude")
        .when(F.isnull("ts"), "missing_timestamp")
        .when(~(is_finite("latitude") & is_finite("longitude")), "not_finite")
        .when(~is_in_range(), "out_of_range")
        .otherwise(VALID)
    )


def split_valid(fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fixes into valid and rejected rows, with the rejection reason in ``verdict``."""
    validated = fixes.withColumn("verdict", verdict())
    is_valid = F.col("verdict") == VALID
    return validated.filter(is_valid).drop("verdict"), validated.filter(~is_valid)


def validate_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split archived fixes into valid and rejected tables, overwriting any existing output."""
    output_path = resolve_output_dir(spark, output_dir)

    def overwrite_and_read(df: DataFrame, name: str) -> DataFrame:
        table = Table(spark, join(output_path, name), df.schema)
        table.replace(df)
        return table.read()

    valid, rejected = split_valid(read_table(spark, data_dir, "gps_fixes"))
    accepted = overwrite_and_read(valid, "valid_fixes").withColumn(
        "verdict", F.lit(VALID)
    )
    return accepted.unionByName(overwrite_and_read(rejected, "rejected_fixes"))


def compute_pairing_coverage(fixes: DataFrame) -> DataFrame:
    """Compute per-vehicle coverage of the one-second pairing without materializing the pairs.

    Each fix is counted at its own timestamp and again one tick later as a candidate match.
    """
    is_base = F.col("ticks") == 0
    coordinate_differs = [
        F.min(F.when(is_base, F.col(name))) != F.max(F.when(is_base, F.col(name)))
        for name in CURRENT_POSITION
    ]
    timestamp_counts = (
        fixes.filter(all_not_null(FIX_SCHEMA.names))
        .withColumn("ticks", F.explode(F.lit([0, TICK_S])))
        .groupBy(shift_time("ts", F.col("ticks")), "vehicle_id")
        .agg(
            F.count_if(is_base).alias("rows"),
            F.count_if(~is_base).alias("partners"),
            (coordinate_differs[0] | coordinate_differs[1]).alias("conflicting"),
        )
        .filter(F.col("rows") > 0)
    )
    return timestamp_counts.groupBy("vehicle_id").agg(
        F.sum("rows").alias("fixes"),
        F.count("*").alias("instants"),
        F.count_if("conflicting").alias("conflicting_instants"),
        F.count_if(F.col("partners") > 0).alias("paired_instants"),
        F.sum(F.col("rows") * F.col("partners")).alias("pair_rows"),
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-vehicle row loss and duplicate fan-out caused by exact-timestamp pairing."""
    return compute_pairing_coverage(read_table(spark, data_dir, "gps_fixes"))


def _speed_between(start_prefix: str, end_prefix: str) -> Column:
    distance = haversine_km(position(start_prefix), position(end_prefix))
    return speed_kmh(distance, seconds_between(f"{start_prefix}ts", f"{end_prefix}ts"))


def find_spikes(track: DataFrame, limit_kmh: float = MAX_PLAUSIBLE_SPEED) -> DataFrame:
    """Return fixes whose incoming and outgoing speeds both exceed ``limit_kmh``.

    The direct speed from the previous fix to the next must be within the limit.
    """
    return (
        with_neighbours(track, CURRENT_POSITION)
        .withColumn("speed_in", _speed_between("previous.", ""))
        .withColumn("speed_out", _speed_between("", "next."))
        .filter((F.col("speed_in") > limit_kmh) & (F.col("speed_out") > limit_kmh))
        .filter(_speed_between("previous.", "next.") <= limit_kmh)
        .select("vehicle_id", "ts", *CURRENT_POSITION, "speed_in", "speed_out")
    )


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-fix position outliers, which would dominate any speed ranking."""
    return find_spikes(read_track(spark, data_dir))


def find_shared_ids(fixes: DataFrame) -> DataFrame:
    """Return vehicle IDs and dates with multiple distinct timestamps in the same second.

    A single tracker never reports more than one distinct timestamp per second.
    """
    trackers_per_second = (
        fixes.filter(all_not_null(["vehicle_id", "ts"]))
        .groupBy("vehicle_id", floor_time("ts", 1).alias("second"))
        .agg(F.count_distinct("ts").alias("trackers"))
    )
    return (
        trackers_per_second.groupBy("vehicle_id", utc_date("second").alias("fix_date"))
        .agg(
            F.count("*").alias("active_seconds"),
            F.count_if(F.col("trackers") > 1).alias("shared_seconds"),
            F.max("trackers").alias("max_trackers"),
        )
        .filter(F.col("shared_seconds") > 0)
    )


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs used by multiple trackers concurrently, which mixes their totals and positions."""
    return find_shared_ids(read_table(spark, data_dir, "gps_fixes"))


VERDICTS_SQL = f"""
SELECT *, CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle_id'
               WHEN latitude IS NULL THEN 'missing_latitude'
               WHEN longitude IS NULL THEN 'missing_longitude'
               WHEN ts IS NULL THEN 'missing_timestamp'
               WHEN NOT (isfinite(latitude) AND isfinite(longitude)) THEN 'not_finite'
               WHEN NOT {IS_IN_RANGE_SQL} THEN 'out_of_range'
               ELSE 'valid' END AS verdict
FROM {GPS_FIXES_SQL}
"""

PAIRING_COVERAGE_SQL = f"""
WITH instants AS (
    SELECT vehicle_id, ts, count(*) AS n, count(DISTINCT (latitude, longitude)) AS positions
    FROM {GPS_FIXES_SQL} WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT b.vehicle_id, sum(b.n)::BIGINT AS fixes, count(*) AS instants,
       count(*) FILTER (b.positions > 1) AS conflicting_instants, count(a.n) AS paired_instants,
       coalesce(sum(a.n * b.n), 0)::BIGINT AS pair_rows
FROM instants b
LEFT JOIN instants a ON a.vehicle_id = b.vehicle_id AND a.ts = b.ts - INTERVAL 1 SECOND
GROUP BY ALL
"""


def _speed_between_sql(start_prefix: str, end_prefix: str) -> str:
    distance = haversine_sql(position(start_prefix), position(end_prefix))
    return f"{distance} / {seconds_between_sql(f'{start_prefix}ts', f'{end_prefix}ts')} * 3600"


POSITION_SPIKES_SQL = f"""
WITH track AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts) AS n FROM {CLEAN_TRACK_SQL})
SELECT b.vehicle_id, b.ts, b.latitude, b.longitude,
       {_speed_between_sql("a.", "b.")} AS speed_in, {_speed_between_sql("b.", "c.")} AS speed_out
FROM track b
JOIN track a ON a.vehicle_id = b.vehicle_id AND a.n = b.n - 1
JOIN track c ON c.vehicle_id = b.vehicle_id AND c.n = b.n + 1
WHERE speed_in > 300 AND speed_out > 300 AND {_speed_between_sql("a.", "c.")} <= 300
"""

SHARED_IDS_SQL = f"""
SELECT vehicle_id, whole_second::DATE AS fix_date, count(*) AS active_seconds,
       count(*) FILTER (trackers > 1) AS shared_seconds, max(trackers) AS max_trackers
FROM (SELECT vehicle_id, date_trunc('second', ts) AS whole_second, count(DISTINCT ts) AS trackers
      FROM {GPS_FIXES_SQL} WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING shared_seconds > 0
"""
