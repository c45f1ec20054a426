"""Trip summaries and origin-destination flows between monitored locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import CURRENT_POSITION, haversine_sql, position, speed_kmh
from fleetwake.functions.times import seconds_between, seconds_between_sql
from fleetwake.operators.nearest import find_nearest_targets
from fleetwake.operators.trips import summarize_trips, get_trip_endpoints, with_trip_sql
from fleetwake.plans.cleaning import CLEAN_TRACK_SQL, read_track, valid_fixes
from fleetwake.plans.positions import LOCATION_CENTRES_SQL, get_location_centres
from fleetwake.sources.tables import read_table


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vehicle's fixes into trips with their times, endpoints, distance and speed."""
    return summarize_trips(read_track(spark, data_dir)).select(
        "vehicle_id",
        F.col("first.ts").alias("start_ts"),
        F.col("last.ts").alias("end_ts"),
        *[F.col(f"first.{name}").alias(f"start_{name}") for name in CURRENT_POSITION],
        *[F.col(f"last.{name}").alias(f"end_{name}") for name in CURRENT_POSITION],
        "fix_count",
        "distance_km",
        speed_kmh("distance_km", seconds_between("first.ts", "last.ts")).alias(
            "avg_speed"
        ),
    )


def compute_trip_flows(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate trips with more than one fix by the locations nearest to their endpoints."""
    trip_key = ["trip_start", "vehicle_id"]
    endpoints = (
        trips.filter(F.col("duration_s") > 0)
        .select("*", F.posexplode(F.array("first", "last")).alias("end", "fix"))
        .select(*trip_key, "duration_s", "end", "fix.latitude", "fix.longitude")
    )
    matched_endpoints = find_nearest_targets(
        endpoints,
        [*trip_key, "end"],
        get_location_centres(locations),
        "location_name",
        count=1,
    )
    return (
        matched_endpoints.groupBy(*trip_key, "duration_s")
        .agg(
            F.min_by("location_name", "end").alias("origin"),
            F.max_by("location_name", "end").alias("destination"),
        )
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.avg("duration_s").alias("avg_duration_s"),
        )
    )


def trip_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between pairs of monitored locations, with their average duration."""
    trips = get_trip_endpoints(valid_fixes(read_table(spark, data_dir, "gps_fixes")))
    return compute_trip_flows(trips, read_table(spark, data_dir, "locations"))


TRIPS_SQL = f"""
SELECT vehicle_id, trip_start AS start_ts, max(ts) AS end_ts,
       arg_min(latitude, ts) AS start_latitude, arg_min(longitude, ts) AS start_longitude,
       arg_max(latitude, ts) AS end_latitude, arg_max(longitude, ts) AS end_longitude,
       count(*) AS fix_count,
       coalesce(sum({haversine_sql(position("from_"), CURRENT_POSITION)}), 0) AS distance_km,
       distance_km / nullif({seconds_between_sql("trip_start", "max(ts)")}, 0) * 3600 AS avg_speed
FROM (SELECT *, lag(latitude) OVER trip AS from_latitude, lag(longitude) OVER trip AS from_longitude
      FROM {with_trip_sql(CLEAN_TRACK_SQL)}
      WINDOW trip AS (PARTITION BY vehicle_id, trip_start ORDER BY ts))
GROUP BY vehicle_id, trip_start
"""


def _nearest_location_sql(endpoint: str) -> str:
    distance = haversine_sql(position(f"t.{endpoint}_"), position("l."))
    return f"first(l.location_name ORDER BY {distance}, l.location_name)"


TRIP_FLOWS_SQL = f"""
SELECT origin, destination, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       avg({seconds_between_sql("start_ts", "end_ts")}) AS avg_duration_s
FROM (SELECT vehicle_id, start_ts, end_ts, {_nearest_location_sql("start")} AS origin,
             {_nearest_location_sql("end")} AS destination
      FROM ({TRIPS_SQL}) t, {LOCATION_CENTRES_SQL} l WHERE fix_count > 1 GROUP BY ALL)
GROUP BY ALL
"""
