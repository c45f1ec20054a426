"""Visits, occupancy and hourly traffic at monitored locations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import CURRENT_POSITION, cartesian_km, position
from fleetwake.functions.times import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    seconds_between_sql,
    slot_start,
    time_slot,
    utc_date,
)
from fleetwake.operators.sequences import (
    SLICE_KEY,
    repartition_by_slice,
    choose_slice_width,
    cumulative_frame,
    summarize_runs,
    with_previous,
)
from fleetwake.operators.spatial import (
    containing_locations_sql,
    is_inside,
    join_containing_locations,
)
from fleetwake.operators.trips import TRIP_GAP_S, with_trip_sql
from fleetwake.plans.cleaning import (
    CLEAN_TRACK_SQL,
    CLEAN_STAGED_FIXES_SQL,
    clean_staged_fixes,
    read_track,
)
from fleetwake.sources.tables import read_table


def find_visits(
    track: DataFrame, locations: DataFrame, max_gap_s: int = TRIP_GAP_S
) -> DataFrame:
    """Group a vehicle's consecutive fixes inside a location into visits.

    Overlapping locations are counted separately. After the join, only fixes that start or end a
    run within a slice are kept. The fix count is derived from their row numbers in the slice.
    """
    slice_window = Window.partitionBy(SLICE_KEY).orderBy("ts")
    next_unless_gap = F.lead(
        F.when(F.isnotnull("previous"), F.struct(*CURRENT_POSITION))
    ).over(slice_window)
    with_neighbours = (
        with_previous(track, CURRENT_POSITION, max_gap_s)
        .withColumns(
            {"number": F.row_number().over(slice_window), "next": next_unless_gap}
        )
        .withColumn("previous", F.struct(*cartesian_km(position("previous."))))
        .withColumn("next", F.struct(*cartesian_km(position("next."))))
    )
    is_start, is_end = (
        ~F.coalesce(is_inside(prefix), F.lit(False))
        for prefix in ("previous.", "next.")
    )
    row_num = F.col("number")
    fix_count_delta = F.when(is_end, row_num).otherwise(0) - F.when(
        is_start, row_num - 1
    ).otherwise(0)
    visits = summarize_runs(
        join_containing_locations(with_neighbours, locations).filter(is_start | is_end),
        ["vehicle_id", "location_name"],
        continues=~is_start,
        measures={"fix_count": (F.sum, fix_count_delta)},
    )
    return visits.select(
        "location_name",
        "vehicle_id",
        F.col("start_ts").alias("first_ts"),
        F.col("end_ts").alias("last_ts"),
        seconds_between("start_ts", "end_ts").alias("dwell_s"),
        "fix_count",
    )


def location_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle visit to a monitored location, with entry, exit and dwell time."""
    return find_visits(
        read_track(spark, data_dir), read_table(spark, data_dir, "locations")
    )


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute the number of ``visits`` started and the peak occupancy per location and day.

    Occupancy is a running sum of arrivals and departures, sampled at each arrival and at each
    midnight during a visit. It is computed per time slice first, so the window over an entire
    location processes only one row per slice.
    """

    def make_event(ts: Column, delta: int) -> Column:
        return F.struct(ts.alias("ts"), F.lit(delta).alias("change"))

    departure_ts = F.timestamp_micros(F.unix_micros("last_ts") + 1)
    days = F.sequence(time_slot("first_ts", DAY), time_slot("last_ts", DAY))
    samples = F.transform(
        days, lambda day: make_event(F.greatest("first_ts", slot_start(day, DAY)), 0)
    )
    events = F.concat(
        F.array(make_event(F.col("first_ts"), 1), make_event(departure_ts, -1)), samples
    )
    slice_key = ["location_name", "visit_date", "slice"]
    slice_window = cumulative_frame(Window.partitionBy(slice_key).orderBy("ts"))
    location_window = cumulative_frame(
        Window.partitionBy("location_name").orderBy("visit_date", "slice")
    )
    agg_exprs = [
        F.sum("visits").alias("visits"),
        F.max("peak_vehicles").alias("peak_vehicles"),
        F.max_by("peak_at", F.struct("peak_vehicles", -F.unix_micros("peak_at"))).alias(
            "peak_at"
        ),
    ]
    slice_stats = (
        visits.select("location_name", F.inline(events))
        .groupBy("location_name", "ts")
        .agg(
            F.count_if(F.col("change") > 0).alias("visits"),
            F.bool_or(F.col("change") == 0).alias("is_read"),
            F.sum("change").alias("change"),
        )
        .withColumn("slice", time_slot("ts", choose_slice_width(visits.sparkSession)))
        .withColumns({"visit_date": utc_date("ts"), "peak_at": F.col("ts")})
        .withColumn(
            "peak_vehicles",
            F.when(F.col("is_read"), F.sum("change").over(slice_window)),
        )
        .groupBy(slice_key)
        .agg(*agg_exprs, F.sum("change").alias("change"))
    )
    occupancy_at_slice_start = F.sum("change").over(location_window) - F.col("change")
    return (
        slice_stats.withColumn(
            "peak_vehicles", F.col("peak_vehicles") + occupancy_at_slice_start
        )
        .filter(F.isnotnull("peak_vehicles"))
        .groupBy("location_name", "visit_date")
        .agg(*agg_exprs)
    )


def location_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored location's daily peak occupancy for yard capacity planning."""
    return compute_peak_occupancy(location_visits(spark, data_dir))


def compute_hourly_traffic(fixes: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the fix count, distinct vehicle count and mean speed per location and UTC hour."""
    return (
        join_containing_locations(repartition_by_slice(fixes), locations)
        .groupBy("location_name", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.avg("speed").alias("avg_speed"),
        )
    )


def location_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles in each monitored location by hour, with their average speed there."""
    fixes = clean_staged_fixes(read_table(spark, data_dir, "staged_fixes"))
    return compute_hourly_traffic(fixes, read_table(spark, data_dir, "locations"))


_NUMBERED_TRACK_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts) AS n
    FROM {with_trip_sql(CLEAN_TRACK_SQL)})"""

VISITS_SQL = f"""
SELECT location_name, vehicle_id, min(ts) AS first_ts, max(ts) AS last_ts,
       {seconds_between_sql("min(ts)", "max(ts)")} AS dwell_s, count(*) AS fix_count
FROM (SELECT *, n - row_number() OVER (PARTITION BY location_name, vehicle_id ORDER BY ts) AS run
      FROM {containing_locations_sql(_NUMBERED_TRACK_SQL)})
GROUP BY location_name, vehicle_id, trip_start, run
"""

PEAK_OCCUPANCY_SQL = f"""
WITH visits AS MATERIALIZED ({VISITS_SQL}),
readings AS (
    SELECT location_name, greatest(first_ts, day) AS ts, count(*) FILTER (day <= first_ts) AS begun
    FROM (SELECT *, unnest(generate_series(first_ts::DATE::TIMESTAMP, last_ts, to_days(1))) AS day
          FROM visits)
    GROUP BY ALL)
SELECT location_name, ts::DATE AS visit_date, sum(begun)::BIGINT AS visits,
       max(present) AS peak_vehicles, first(ts ORDER BY present DESC, ts) AS peak_at
FROM (SELECT r.*, count(*) AS present
      FROM readings r JOIN visits v
        ON v.location_name = r.location_name AND r.ts BETWEEN v.first_ts AND v.last_ts
      GROUP BY ALL)
GROUP BY ALL
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT location_name, date_trunc('hour', ts) AS hour_start, count(*) AS fixes,
       count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS avg_speed
FROM {containing_locations_sql(CLEAN_STAGED_FIXES_SQL)} GROUP BY ALL
"""
