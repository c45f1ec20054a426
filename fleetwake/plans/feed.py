"""Raw topic monitoring: message volume and quality, late data, offset gaps and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    seconds_between,
    seconds_between_sql,
    time_slot,
)
from fleetwake.functions.values import all_not_null
from fleetwake.operators.frequent import find_frequent_values
from fleetwake.operators.joins import join_salted
from fleetwake.operators.pairing import PAIRING_WAIT_S
from fleetwake.operators.sequences import preceding_frame
from fleetwake.plans.cleaning import complete_fixes
from fleetwake.schemas import FIX_SCHEMA, RAW_VALUE_SCHEMA
from fleetwake.sources.messages import (
    COMPLETE_RAW_FIXES_SQL,
    RAW_FIXES_SQL,
    decode,
    decode_raw_fixes,
)
from fleetwake.sources.tables import read_table
from fleetwake.workspace import written

CANDIDATE_WAITS_S = (2, 5, 10, 30, 60, 300, 900, 3600)
HEAVY_SENDER_FRACTION = 0.001
SENDER_COUNTERS = 30_000
# Broker timestamps have millisecond precision, so a slice has at most 600,000 distinct arrival
# times regardless of volume.
ARRIVAL_SLICE_S = 600

_OFFSET_KEY = ["msg_partition", "msg_offset"]
# Each block covers about a million consecutive offsets.
_OFFSET_BLOCK_BITS = 20


def parse_location_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every archived raw message into a typed fix, keeping its partition and offset."""
    return decode(
        read_table(spark, data_dir, "location_messages"), RAW_VALUE_SCHEMA, _OFFSET_KEY
    )


def compute_feed_health(messages: DataFrame) -> DataFrame:
    """Compute volume and data quality metrics per partition and minute of arrival."""
    is_valid = all_not_null(FIX_SCHEMA.names)
    is_keyed_by_id = F.col("msg_key").cast("string").eqNullSafe(F.col("vehicle_id"))
    is_delayed = seconds_between("ts", "arrived_at") > PAIRING_WAIT_S
    messages_with_size = messages.withColumn(
        "bytes", F.zeroifnull(F.octet_length("msg_value"))
    )
    return (
        decode_raw_fixes(
            messages_with_size, keep=["msg_partition", "msg_key", "arrived_at", "bytes"]
        )
        .groupBy(
            "msg_partition", floor_time("arrived_at", MINUTE).alias("minute_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("bytes").alias("value_bytes"),
            F.count_if(~is_valid).alias("invalid"),
            F.count_if(is_valid & ~is_keyed_by_id).alias("wrong_key"),
            F.count_if(is_valid & is_delayed).alias("delayed"),
        )
    )


def feed_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw topic's messages, invalid values, wrong keys and delayed fixes by minute."""
    return compute_feed_health(read_table(spark, data_dir, "location_messages"))


def _materialize_received_fixes(messages: DataFrame) -> DataFrame:
    """Materialize the complete fixes, without coordinates, so messages are parsed only once."""
    fixes = complete_fixes(
        decode_raw_fixes(messages, keep=[*_OFFSET_KEY, "arrived_at"])
    )
    return written(fixes.drop("latitude", "longitude"))


def _compute_high_water_marks(fixes: DataFrame) -> DataFrame:
    """Compute the event-time high-water mark (``front``) for each ``arrived_at``.

    This is the maximum ``ts`` that arrived strictly earlier, across the whole topic. The running
    maximum is computed within arrival-time slices, so the unpartitioned window processes only one
    row per slice (144 per day).
    """
    arrivals = (
        fixes.groupBy("arrived_at")
        .agg(F.max("ts").alias("newest"))
        .withColumn("slice", time_slot("arrived_at", ARRIVAL_SLICE_S))
    )
    global_window = preceding_frame(Window.orderBy("slice"))
    prior_slice_max = (
        fixes.groupBy(time_slot("arrived_at", ARRIVAL_SLICE_S).alias("slice"))
        .agg(F.max("ts").alias("newest"))
        .select("slice", F.max("newest").over(global_window).alias("carried"))
    )
    slice_window = preceding_frame(Window.partitionBy("slice").orderBy("arrived_at"))
    return arrivals.join(prior_slice_max, "slice").select(
        "arrived_at",
        F.greatest("carried", F.max("newest").over(slice_window)).alias("front"),
    )


def find_late_fixes(fixes: DataFrame, wait_s: int = PAIRING_WAIT_S) -> DataFrame:
    """Return fixes at least ``wait_s`` behind the high-water mark, with lateness as ``behind_s``.

    A fix's lateness cannot exceed its arrival delay minus the minimum delay of all fixes. This
    bound filters out the on-time majority before the join.
    """
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("ts")
    min_delay_us = fixes.agg(F.min(delay_us)).first()[0] or 0
    delayed_fixes = fixes.filter(delay_us > min_delay_us + wait_s * MICROS_PER_SECOND)
    return (
        join_salted(delayed_fixes, _compute_high_water_marks(fixes), ["arrived_at"])
        .withColumn("behind_s", seconds_between("ts", "front"))
        .filter(F.col("behind_s") >= wait_s)
        .drop("front")
    )


def late_fix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fixes that arrived too late for the enricher's watermark delay, with their lateness."""
    late_fixes = find_late_fixes(
        _materialize_received_fixes(read_table(spark, data_dir, "location_messages"))
    )
    return late_fixes.select(
        *_OFFSET_KEY, "vehicle_id", F.col("ts").alias("timestamp"), "behind_s"
    )


def count_late_fixes_by_wait(
    messages: DataFrame, waits_s: Sequence[int] = CANDIDATE_WAITS_S
) -> DataFrame:
    """Count late complete fixes and affected vehicles for each watermark delay in ``waits_s``."""
    fixes = _materialize_received_fixes(messages)
    late_counts = F.array(
        [F.count_if(F.col("behind_s") >= wait_s) for wait_s in waits_s]
    )
    counts_by_vehicle = (
        find_late_fixes(fixes, min(waits_s))
        .groupBy("vehicle_id")
        .agg(late_counts.alias("late"))
    )
    wait_metrics = [
        F.struct(
            F.lit(wait_s).alias("wait_s"),
            F.zeroifnull(F.sum(F.col("late")[index])).alias("late_fixes"),
            F.count_if(F.col("late")[index] > 0).alias("vehicles_affected"),
        )
        for index, wait_s in enumerate(waits_s)
    ]
    late_share = F.try_divide("late_fixes", F.lit(fixes.count())).alias("late_share")
    return (
        counts_by_vehicle.select(F.inline(F.array(wait_metrics)))
        .select("wait_s", "late_fixes", late_share, "vehicles_affected")
        .dropna(subset="late_share")
    )


def enricher_wait_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes the enricher could drop at watermark delays from two seconds to an hour."""
    return count_late_fixes_by_wait(read_table(spark, data_dir, "location_messages"))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return ranges of missing offsets, each with the ``arrived_at`` of the next message.

    Offsets are sorted within blocks. The window over a whole topic partition processes only the
    first and last offset of each block.
    """
    block_id = F.shiftright("msg_offset", _OFFSET_BLOCK_BITS).alias("block")
    message_cols = [*_OFFSET_KEY, "arrived_at"]
    offsets = messages.select(*message_cols, block_id)
    block_window = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    within_blocks = offsets.select(
        *message_cols, F.lag("msg_offset").over(block_window).alias("before")
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("block")
    across_blocks = (
        offsets.groupBy("msg_partition", "block")
        .agg(
            F.min(F.struct(*message_cols)).alias("first"),
            F.max("msg_offset").alias("last"),
        )
        .withColumn("before", F.lag("last").over(partition_window))
        .select("first.*", "before")
    )
    return (
        within_blocks.unionByName(across_blocks)
        .select(
            "msg_partition",
            (F.col("before") + 1).alias("first_missing"),
            (F.col("msg_offset") - F.col("before") - 1).alias("missing"),
            "arrived_at",
        )
        .filter(F.col("missing") > 0)
    )


def summarize_gaps_by_hour(messages: DataFrame) -> DataFrame:
    """Return the gap count, missing offset count and longest gap per partition and arrival hour."""
    longest_gap_start = F.max_by(
        "first_missing", F.struct("missing", -F.col("first_missing"))
    )
    return (
        find_offset_gaps(messages)
        .groupBy("msg_partition", floor_time("arrived_at", HOUR))
        .agg(F.count("*"), F.sum("missing"), F.max("missing"), longest_gap_start)
        .toDF(
            "msg_partition",
            "hour_start",
            "gaps",
            "missing",
            "longest_gap",
            "longest_from",
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offsets missing from the raw archive by partition and hour, to detect data loss."""
    return summarize_gaps_by_hour(read_table(spark, data_dir, "location_messages"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys with at least 0.1% of the raw topic's messages, which cause partition skew.

    Counts are approximate, with an error below 0.01% of ``total_messages``.
    """
    messages = read_table(spark, data_dir, "location_messages")
    senders = messages.select(F.col("msg_key").cast("string").alias("sender"))
    heavy_hitters = find_frequent_values(
        senders, "sender", HEAVY_SENDER_FRACTION, SENDER_COUNTERS
    )
    return heavy_hitters.toDF("sender", "messages", "total_messages")


PARSED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, vehicle_id, latitude, longitude, ts AS timestamp
FROM {RAW_FIXES_SQL}
"""

FEED_HEALTH_SQL = f"""
SELECT msg_partition, date_trunc('minute', arrived_at) AS minute_start, count(*) AS messages,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
       count(*) FILTER (NOT complete) AS invalid,
       count(*) FILTER (complete AND msg_key IS DISTINCT FROM encode(vehicle_id)) AS wrong_key,
       count(*) FILTER (complete AND arrived_at > ts + INTERVAL 10 SECONDS) AS delayed
FROM (SELECT *, vehicle_id NOTNULL AND latitude NOTNULL AND longitude NOTNULL AND ts NOTNULL
                AS complete
      FROM {RAW_FIXES_SQL})
GROUP BY ALL
"""

_LATENESS_SQL = f"""(
SELECT msg_partition, msg_offset, vehicle_id, ts AS timestamp,
       {seconds_between_sql("ts", "max(ts) OVER earlier")} AS behind_s
FROM {COMPLETE_RAW_FIXES_SQL}
WINDOW earlier AS (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

LATE_FIXES_SQL = f"SELECT * FROM {_LATENESS_SQL} WHERE behind_s >= 10"

OFFSET_GAPS_SQL = """
SELECT msg_partition, date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS hour_start,
       count(*) AS gaps, sum(gap)::BIGINT AS missing, max(gap) AS longest_gap,
       first(msg_offset - gap ORDER BY gap DESC, msg_offset) AS longest_from
FROM (SELECT *, msg_offset - 1
                - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS gap
      FROM location_messages)
WHERE gap > 0 GROUP BY ALL
"""

LATE_FIXES_BY_WAIT_SQL = f"""
SELECT wait_s, count(*) FILTER (behind_s >= wait_s) AS late_fixes,
       late_fixes / count(*) AS late_share,
       count(DISTINCT vehicle_id) FILTER (behind_s >= wait_s) AS vehicles_affected
FROM (SELECT *, unnest({list(CANDIDATE_WAITS_S)}) AS wait_s FROM {_LATENESS_SQL})
GROUP BY wait_s
"""
