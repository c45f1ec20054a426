"""Spatial join of points to the monitored locations that contain them, as an equi-join on cubes.

Circles range from a car park to a country, so each is indexed on the grid that suits its radius,
and a point looks up its own cube on every grid in use. Chord length is monotonic in arc length, so
each radius is converted to a chord once, and the point-in-circle test needs no trigonometry.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    AXES,
    CURRENT_POSITION,
    IS_IN_RANGE_SQL,
    haversine_sql,
    is_in_range,
    position,
)
from fleetwake.functions.values import is_finite
from fleetwake.operators.cubes import (
    chord_km,
    containing_cube,
    rim_chord_km,
    explode_overlapping_cubes,
    with_cartesian_coordinates,
)
from fleetwake.operators.joins import JoinType, Lookup

CUBE_EDGES_KM = (1.0, 16.0, 256.0, 4096.0)

CENTRE = position("centre_")


def is_inside(prefix: str = "") -> Column:
    """Check whether the location contains a point, on rows from :func:`join_containing_locations`.

    The point's earth-centred coordinates are the columns, or struct fields, named with ``prefix``.
    """
    return chord_km(prefix, "centre_") < F.col("rim_km")


class LocationIndex:
    """Spatial index of valid circles by cube, each on the finest grid where it spans few cubes.

    A job that probes the index many times passes a ``keep`` function to materialize it once.
    """

    def __init__(
        self, locations: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None
    ):
        radius = F.col("radius_km")
        chord_radius = F.col("rim_km")
        edge_km = F.coalesce(
            *[
                F.when(chord_radius <= 2 * edge_km, edge_km)
                for edge_km in CUBE_EDGES_KM
            ],
            F.lit(CUBE_EDGES_KM[-1]),
        )
        valid_locations = locations.filter(
            is_in_range() & is_finite(radius) & (radius > 0)
        )
        circles = valid_locations.select(
            "location_name", *CURRENT_POSITION, rim_chord_km(radius).alias("rim_km")
        )
        cubes = explode_overlapping_cubes(
            with_cartesian_coordinates(circles), chord_radius, edge_km
        ).withColumnsRenamed(
            {name: f"centre_{name}" for name in (*CURRENT_POSITION, *AXES)}
        )
        self._edges = sorted(
            circles.agg(F.collect_set(edge_km)).first()[0] or CUBE_EDGES_KM[:1]
        )
        self._cubes = Lookup(keep(cubes) if keep else cubes)

    def probe(self, points: DataFrame, how: JoinType) -> DataFrame:
        """Join ``points`` to the circles that contain them."""
        probes = (
            with_cartesian_coordinates(points)
            .withColumn("edge_km", F.explode(F.lit(self._edges)))
            .withColumn("cube", containing_cube(F.col("edge_km")))
        )
        return self._cubes.join(probes, ["cube"], how, [is_inside()])

    def containing_names(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collect the names of the containing locations as ``inside``, given one point per key."""
        matches = self.probe(points, "left")
        return matches.groupBy(*keys).agg(
            F.collect_list("location_name").alias("inside")
        )


def join_containing_locations(points: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per point and location that contains it strictly within ``radius_km``.

    Adds ``location_name``, the :data:`CENTRE`, and the columns :func:`is_inside` needs. A location
    with out-of-range coordinates or a non-finite radius matches no points.
    """
    circle_columns = [*CENTRE, *[f"centre_{axis}" for axis in AXES], "rim_km"]
    matches = LocationIndex(locations).probe(points, "inner")
    return matches.select(*points.columns, "location_name", *circle_columns)


def count_vehicles_per_location(
    positions: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return ``vehicles_count`` per location, including zeros, given one position per vehicle."""
    matches = join_containing_locations(positions, locations).select(
        "location_name", F.lit(1)
    )
    zero_counts = locations.select("location_name", F.lit(0))
    return (
        matches.union(zero_counts)
        .toDF("location_name", "vehicles")
        .groupBy("location_name")
        .agg(F.sum("vehicles").alias("vehicles_count"))
    )


def containing_locations_sql(points: str) -> str:
    """Return DuckDB SQL for :func:`join_containing_locations`, with the distance to the centre."""
    distance = haversine_sql(position("l."), position("p."))
    return f"""(
    SELECT p.*, l.location_name, {distance} AS centre_km
    FROM {points} p
    JOIN (SELECT * FROM locations WHERE {IS_IN_RANGE_SQL} AND isfinite(radius_km)) l
      ON {distance} < l.radius_km)"""
