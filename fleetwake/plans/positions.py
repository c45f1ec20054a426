"""Last known vehicle positions and their proximity to monitored locations."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.functions.geo import (
    CURRENT_POSITION,
    IS_IN_RANGE_SQL,
    START,
    haversine_km,
    haversine_sql,
    is_in_range,
    position,
)
from fleetwake.operators.nearest import find_nearest_targets
from fleetwake.operators.ranking import latest_per_vehicle, latest_per_vehicle_sql
from fleetwake.operators.spatial import (
    CENTRE,
    containing_locations_sql,
    join_containing_locations,
)
from fleetwake.plans.cleaning import VALID_FIXES_SQL, valid_fixes
from fleetwake.sources.tables import STAGED_FIXES_SQL, read_table


def get_latest_valid_fixes(fixes: DataFrame) -> DataFrame:
    """Return each vehicle's latest valid fix, ignoring any newer invalid fixes."""
    return latest_per_vehicle(valid_fixes(fixes))


def get_location_centres(locations: DataFrame) -> DataFrame:
    """Return the name and position of each location whose coordinates are in range."""
    return locations.filter(is_in_range()).select("location_name", *CURRENT_POSITION)


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position and its distance from the starting point."""
    positions = get_latest_valid_fixes(read_table(spark, data_dir, "gps_fixes"))
    return positions.withColumn(
        "distance_km_from_start", haversine_km(START, CURRENT_POSITION)
    )


def vehicles_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles whose last known position is within each monitored location's radius."""
    positions = get_latest_valid_fixes(read_table(spark, data_dir, "staged_fixes"))
    return join_containing_locations(
        positions, read_table(spark, data_dir, "locations")
    ).select(
        "location_name",
        "vehicle_id",
        "ts",
        haversine_km(CENTRE, CURRENT_POSITION).alias("distance_km"),
    )


def nearest_vehicles(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Find the nearest vehicles to each monitored location by last known position, for dispatch.

    Returns up to ``places`` vehicles per location, with no distance limit.
    """
    centres = get_location_centres(read_table(spark, data_dir, "locations"))
    positions = get_latest_valid_fixes(read_table(spark, data_dir, "gps_fixes"))
    nearest = find_nearest_targets(
        centres, ["location_name"], positions, "vehicle_id", places
    )
    return nearest.select("location_name", "place", "vehicle_id", "distance_km")


LOCATION_CENTRES_SQL = f"(SELECT * FROM locations WHERE {IS_IN_RANGE_SQL})"

LATEST_POSITION_SQL = f"""
SELECT *, {haversine_sql(START, CURRENT_POSITION)} AS distance_km_from_start
FROM {latest_per_vehicle_sql(VALID_FIXES_SQL)}
"""

_STAGED_IN_RANGE_SQL = f"(SELECT * FROM {STAGED_FIXES_SQL} WHERE {IS_IN_RANGE_SQL})"

WITHIN_RADIUS_SQL = f"""
SELECT location_name, vehicle_id, ts, centre_km AS distance_km
FROM {containing_locations_sql(latest_per_vehicle_sql(_STAGED_IN_RANGE_SQL))}
"""

NEAREST_VEHICLES_SQL = f"""
SELECT location_name,
       row_number() OVER (PARTITION BY location_name ORDER BY distance_km, vehicle_id)::INT
           AS place,
       vehicle_id, distance_km
FROM (SELECT location_name, vehicle_id,
             {haversine_sql(position("l."), position("v."))} AS distance_km
      FROM {LOCATION_CENTRES_SQL} l, {latest_per_vehicle_sql(VALID_FIXES_SQL)} v)
QUALIFY place <= 5
"""
