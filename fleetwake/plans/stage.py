"""Maintenance of the append-only stage table: reconciliation, topic backfill and compaction.

Topic timestamps have only millisecond precision, so both sides are matched at that precision.
"""

from collections.abc import Sequence
from datetime import date
from posixpath import join
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import CURRENT_POSITION, speed_kmh
from fleetwake.functions.times import utc_date
from fleetwake.functions.values import is_finite, is_plausible_speed
from fleetwake.operators.pairing import TICK_S
from fleetwake.operators.ranking import INSTANT_KEY, min_row_per_key
from fleetwake.schemas import ARRIVAL_ORDER, STAGED_FIX_SCHEMA
from fleetwake.sinks.tables import Table, WriteId, open_job_stage_table
from fleetwake.sources.messages import decode_enriched_fixes, enriched_fixes_sql
from fleetwake.sources.tables import STAGED_FIXES_SQL, read_table
from fleetwake.workspace import resolve_output_dir, written

CATCH_UP_WRITER = "catch-up"

_FIX_KEY = ["millis", "vehicle_id"]


def _with_millis(fixes: DataFrame) -> DataFrame:
    return fixes.withColumn("millis", F.unix_millis("ts"))


def reconcile(staged: DataFrame, messages: DataFrame) -> DataFrame:
    """Count matched, table-only and topic-only records per vehicle and day."""
    published = (
        decode_enriched_fixes(messages, INSTANT_KEY)
        .dropna()
        .withColumn("in_table", F.lit(False))
    )
    combined = staged.select(*INSTANT_KEY, F.lit(True).alias("in_table")).unionByName(
        published
    )
    key_counts = (
        _with_millis(combined)
        .groupBy(_FIX_KEY)
        .agg(
            F.count_if("in_table").alias("rows"),
            F.count_if(~F.col("in_table")).alias("messages"),
        )
    )
    matched = F.least("rows", "messages")
    fix_date = utc_date(F.timestamp_millis("millis")).alias("fix_date")
    return key_counts.groupBy("vehicle_id", fix_date).agg(
        F.sum(matched).alias("matched"),
        F.sum(F.col("rows") - matched).alias("only_table"),
        F.sum(F.col("messages") - matched).alias("only_topic"),
    )


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stage table and the enriched topic contain the same fixes."""
    staged = read_table(spark, data_dir, "staged_fixes")
    return reconcile(staged, read_table(spark, data_dir, "enriched_messages"))


def find_missing_fixes(staged: DataFrame, messages: DataFrame) -> DataFrame:
    """Return a stage table row for each topic-only fix, using its earliest complete message."""
    published = _with_millis(
        decode_enriched_fixes(messages, keep=ARRIVAL_ORDER).dropna()
    )
    value_cols = [name for name in STAGED_FIX_SCHEMA.names if name not in _FIX_KEY]
    deduplicated = min_row_per_key(published, _FIX_KEY, [*ARRIVAL_ORDER, *value_cols])
    existing_keys = _with_millis(staged).select(_FIX_KEY).distinct()
    return deduplicated.join(existing_keys, _FIX_KEY, "left_anti").select(
        STAGED_FIX_SCHEMA.names
    )


def catch_up(stage: Table, messages: DataFrame) -> int:
    """Backfill missing fixes into ``stage`` in one atomic write and return the number inserted."""
    missing = written(find_missing_fixes(stage.read(), messages))
    missing_count = missing.count()
    if missing_count:
        stage.append(missing, WriteId(f"{CATCH_UP_WRITER}-{uuid4().hex}"))
    return missing_count


def stage_catch_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the stage table from the enriched topic, flagging ``inserted`` rows."""
    stage = open_job_stage_table(spark, resolve_output_dir(spark, output_dir))
    stage.append(read_table(spark, data_dir, "staged_fixes"), WriteId("archive"))
    catch_up(stage, read_table(spark, data_dir, "enriched_messages"))
    is_inserted = F.col("batch").startswith(CATCH_UP_WRITER)
    return (
        stage.rows_of(stage.parts()).withColumn("inserted", is_inserted).drop("batch")
    )


def deduplicate_stage(staged: DataFrame) -> DataFrame:
    """Keep the lowest-speed row per vehicle and timestamp; ``copies`` is the original row count."""
    slowest = F.min(F.struct("speed", "distance_km", *CURRENT_POSITION)).alias("kept")
    return (
        staged.groupBy(*INSTANT_KEY)
        .agg(slowest, F.count("*").alias("copies"))
        .select("*", "kept.*", utc_date("ts").alias("fix_date"))
        .select(
            "vehicle_id",
            "ts",
            "fix_date",
            *CURRENT_POSITION,
            "distance_km",
            "speed",
            "copies",
        )
    )


def stage_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated, compacted copy of the stage table, partitioned by date."""
    compacted = deduplicate_stage(read_table(spark, data_dir, "staged_fixes"))
    path = join(resolve_output_dir(spark, output_dir), "stage_compacted")
    table = Table(spark, path, compacted.schema, by="fix_date")
    table.replace(compacted)
    return table.read()


def compact_batches(stage: Table, days: Sequence[date]) -> None:
    """Compact the small batch files in the given daily partitions, preserving every row."""
    parts = stage.parts(days)
    stage.swap(parts, stage.rows_of(parts))


def compute_distance_breakdown(staged: DataFrame) -> DataFrame:
    """Split each vehicle's raw total (``staged_km``) into driven, GPS jump and duplicate distance.

    The minimum distance at each timestamp counts as ``driven_km`` if its speed is plausible, and
    as ``jump_km`` otherwise. The remaining rows at that timestamp count as ``repeated_km``.
    """
    timestamp_distances = (
        staged.filter(is_finite("distance_km"))
        .groupBy(*INSTANT_KEY)
        .agg(F.sum("distance_km").alias("all_km"), F.min("distance_km").alias("km"))
    )
    min_km = F.col("km")
    is_plausible = is_plausible_speed(speed_kmh("km", TICK_S))
    return timestamp_distances.groupBy("vehicle_id").agg(
        F.sum("all_km").alias("staged_km"),
        F.sum(F.when(is_plausible, min_km).otherwise(0.0)).alias("driven_km"),
        F.sum(F.when(is_plausible, 0.0).otherwise(min_km)).alias("jump_km"),
        F.sum(F.col("all_km") - min_km).alias("repeated_km"),
    )


def distance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each vehicle's total distance comes from GPS jumps and duplicates."""
    return compute_distance_breakdown(read_table(spark, data_dir, "staged_fixes"))


DISTANCE_BREAKDOWN_SQL = """
SELECT vehicle_id, sum(distance_km) AS staged_km,
       sum(if(place = 1 AND distance_km * 3600 BETWEEN 0 AND 300, distance_km, 0)) AS driven_km,
       sum(if(place = 1 AND distance_km * 3600 NOT BETWEEN 0 AND 300, distance_km, 0)) AS jump_km,
       sum(if(place > 1, distance_km, 0)) AS repeated_km
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY distance_km) AS place
      FROM staged_fixes WHERE isfinite(distance_km))
GROUP BY ALL
"""

RECONCILIATION_SQL = f"""
WITH in_table AS (
    SELECT vehicle_id, date_trunc('millisecond', ts) AS ms, count(*) AS n
    FROM {STAGED_FIXES_SQL} GROUP BY ALL),
in_topic AS (
    SELECT vehicle_id, date_trunc('millisecond', ts) AS ms, count(*) AS n
    FROM {enriched_fixes_sql("ts")} GROUP BY ALL)
SELECT vehicle_id, ms::DATE AS fix_date, sum(least(t, m))::BIGINT AS matched,
       sum(greatest(t - m, 0))::BIGINT AS only_table, sum(greatest(m - t, 0))::BIGINT AS only_topic
FROM (SELECT vehicle_id, ms, coalesce(in_table.n, 0) AS t, coalesce(in_topic.n, 0) AS m
      FROM in_table FULL JOIN in_topic USING (vehicle_id, ms))
GROUP BY ALL
"""

CAUGHT_UP_SQL = f"""
SELECT *, false AS inserted FROM {STAGED_FIXES_SQL}
UNION ALL
SELECT vehicle_id, latitude, longitude, ts, distance_km, speed, true
FROM {enriched_fixes_sql(*STAGED_FIX_SCHEMA.names)} m
ANTI JOIN {STAGED_FIXES_SQL} s
  ON s.vehicle_id = m.vehicle_id
 AND date_trunc('millisecond', s.ts) = date_trunc('millisecond', m.ts)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, date_trunc('millisecond', ts)
                           ORDER BY arrived_at, msg_partition, msg_offset) = 1
"""

DEDUPLICATED_STAGE_SQL = f"""
SELECT vehicle_id, ts, ts::DATE AS fix_date, latitude, longitude, distance_km, speed,
       count(*) OVER (PARTITION BY vehicle_id, ts) AS copies
FROM {STAGED_FIXES_SQL}
QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts
                           ORDER BY speed, distance_km, latitude, longitude) = 1
"""
