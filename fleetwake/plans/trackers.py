"""Tracker fault detection: clock offsets, signal loss, and duplicate ids for one device."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    CURRENT_POSITION,
    haversine_km,
    haversine_sql,
    grid_cell,
    position,
    speed_kmh,
)
from fleetwake.functions.times import seconds_between, seconds_between_sql, utc_date
from fleetwake.functions.values import (
    materialize_columns,
    is_plausible_speed,
    is_stationary,
)
from fleetwake.operators.joins import join_lookup
from fleetwake.operators.pairing import PAIRING_WAIT_S
from fleetwake.operators.sequences import with_previous
from fleetwake.operators.trips import TRIP_GAP_S
from fleetwake.plans.cleaning import (
    CLEAN_TRACK_SQL,
    VALID_FIXES_SQL,
    read_track,
    valid_fixes,
)
from fleetwake.schemas import TIMESTAMP, STRING, make_schema
from fleetwake.sources.messages import RAW_FIXES_SQL, decode
from fleetwake.sources.tables import read_table
from fleetwake.workspace import written


def estimate_clock_offsets(messages: DataFrame) -> DataFrame:
    """Compute the message delay range and a ``clock`` status per vehicle and arrival date.

    Network latency only adds delay, so the daily minimum delay estimates the clock offset.
    """
    fixes = decode(
        messages,
        make_schema(vehicle_id=STRING, timestamp=TIMESTAMP),
        keep=["arrived_at"],
    )
    delay = seconds_between("timestamp", "arrived_at")
    min_delay = F.col("least_delay_s")
    clock_status = (
        F.when(min_delay < 0, "ahead")
        .when(min_delay >= PAIRING_WAIT_S, "behind")
        .otherwise("ok")
    )
    return (
        fixes.dropna()
        .groupBy("vehicle_id", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("messages"),
            F.min(delay).alias("least_delay_s"),
            F.max(delay).alias("greatest_delay_s"),
        )
        .withColumn("clock", clock_status)
    )


def tracker_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clocks that run ahead (making other fixes late) or behind (making their own late)."""
    return estimate_clock_offsets(read_table(spark, data_dir, "location_messages"))


def find_dead_zones(
    track: DataFrame, cells_per_degree: int = 200, min_outage_s: int = 10
) -> DataFrame:
    """Aggregate in-trip signal outages of moving vehicles by the grid cell where they started.

    ``missed_km`` is the straight-line distance across the outages, which the enricher never counts.
    """
    gaps = (
        with_previous(track, CURRENT_POSITION, TRIP_GAP_S)
        .withColumn("outage_s", seconds_between("previous.ts", "ts"))
        .filter(F.col("outage_s") >= min_outage_s)
        .withColumn("missed_km", haversine_km(position("previous."), CURRENT_POSITION))
    )
    speed = speed_kmh("missed_km", "outage_s")
    outages = materialize_columns(gaps, ["missed_km"]).filter(
        is_plausible_speed(speed) & ~is_stationary(speed)
    )
    return outages.groupBy(*grid_cell(cells_per_degree, position("previous."))).agg(
        F.count("*").alias("outages"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg("outage_s").alias("avg_outage_s"),
        F.sum("missed_km").alias("missed_km"),
    )


def signal_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the tunnels and other places where moving vehicles lose their signal."""
    return find_dead_zones(read_track(spark, data_dir))


def find_mirrored_ids(
    fixes: DataFrame, min_fixes: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Find ids that duplicate at least ``min_fixes`` fixes of a smaller id, ``same_as``.

    The duplicates' ``share`` of the id's fixes must be at least ``min_share``. Position (0, 0) is
    excluded because any tracker sends it when it has no signal. Each fix is attributed only to its
    smallest id, which avoids generating every pair when many ids share a device.
    """
    fix_key = ["ts", *CURRENT_POSITION]
    valid_df = valid_fixes(fixes).filter("latitude != 0 OR longitude != 0")
    shared_fixes = written(
        valid_df.groupBy(fix_key)
        .agg(
            F.min("vehicle_id").alias("same_as"),
            F.max("vehicle_id").alias("greatest_id"),
        )
        .filter(F.col("same_as") < F.col("greatest_id"))
        .drop("greatest_id")
    )
    vehicle_fix_count = F.sum("shared_fixes").over(Window.partitionBy("vehicle_id"))
    return (
        join_lookup(valid_df, shared_fixes, fix_key, "left")
        .groupBy("vehicle_id", "same_as")
        .agg(
            F.count_distinct(*fix_key).alias("shared_fixes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("share", F.col("shared_fixes") / vehicle_fix_count)
        .filter(F.col("same_as") < F.col("vehicle_id"))
        .filter((F.col("shared_fixes") >= min_fixes) & (F.col("share") >= min_share))
    )


def mirrored_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that duplicate another id's track, double-counting a vehicle in fleet totals."""
    return find_mirrored_ids(read_table(spark, data_dir, "gps_fixes"))


CLOCK_OFFSETS_SQL = f"""
SELECT vehicle_id, arrived_at::DATE AS arrival_date, count(*) AS messages,
       min(delay) AS least_delay_s, max(delay) AS greatest_delay_s,
       CASE WHEN bool_or(delay < 0) THEN 'ahead' WHEN bool_and(delay >= 10) THEN 'behind'
            ELSE 'ok' END AS clock
FROM (SELECT *, {seconds_between_sql("ts", "arrived_at")} AS delay FROM {RAW_FIXES_SQL})
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

DEAD_ZONES_SQL = f"""
WITH track AS {CLEAN_TRACK_SQL}
SELECT floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x,
       count(*) AS outages, count(DISTINCT vehicle_id) AS vehicles, avg(gap) AS avg_outage_s,
       sum(km) AS missed_km
FROM (SELECT a.*, {seconds_between_sql("a.ts", "b.ts")} AS gap,
             {haversine_sql(position("a."), position("b."))} AS km
      FROM track a ASOF JOIN track b ON a.vehicle_id = b.vehicle_id AND a.ts < b.ts)
WHERE gap BETWEEN 10 AND 300 AND km / gap * 3600 BETWEEN 3 AND 300 GROUP BY ALL
"""

MIRRORED_IDS_SQL = f"""
SELECT vehicle_id, same_as, count(*) AS shared_fixes, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) / max(own_fixes) AS share
FROM (SELECT *, min(vehicle_id) OVER (PARTITION BY ts, latitude, longitude) AS same_as,
             count(*) OVER (PARTITION BY vehicle_id) AS own_fixes
      FROM (SELECT DISTINCT * FROM {VALID_FIXES_SQL} WHERE latitude <> 0 OR longitude <> 0))
WHERE vehicle_id <> same_as GROUP BY ALL HAVING shared_fixes >= 10 AND share >= 0.5
"""
