"""Geometry on a spherical earth, as native column expressions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.times import HOUR
from fleetwake.functions.values import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


class Position(NamedTuple):
    """Latitude and longitude in degrees, each a column, a column name or a number."""

    latitude: ColumnOrName | float
    longitude: ColumnOrName | float


def position(prefix: str = "") -> Position:
    """Build a position from the columns ``<prefix>latitude`` and ``<prefix>longitude``.

    A prefix that ends in a dot refers to a struct column, as in ``position("previous.")``.
    """
    return Position(f"{prefix}latitude", f"{prefix}longitude")


CURRENT_POSITION = position()

# The fleet's starting point and the geofence around it, used by the radius check.
START_NAME = "Paris"
START = Position(48.8566, 2.3522)
START_RADIUS_KM = 2.0


def _to_radians(point: Position) -> tuple[Column, Column]:
    return F.radians(as_column(point.latitude)), F.radians(as_column(point.longitude))


def haversine_km(origin: Position, target: Position) -> Column:
    """Return the great-circle distance in km. Nulls propagate; NaN or infinite input gives NaN."""
    (lat_a, lon_a), (lat_b, lon_b) = _to_radians(origin), _to_radians(target)
    lat_term = F.pow(F.sin((lat_b - lat_a) / 2), 2)
    lon_term = F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    haversine = lat_term + lon_term
    # Floating-point error can push the haversine just outside [0, 1]. Unlike least and greatest,
    # abs handles that while still propagating null and NaN.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def speed_kmh(distance_km: ColumnOrName, seconds: ColumnOrName | float) -> Column:
    """Return the speed in km/h, or null if the elapsed time is zero."""
    return F.try_divide(as_column(distance_km), as_column(seconds)) * HOUR


def is_in_range(point: Position = CURRENT_POSITION) -> Column:
    """Check that latitude and longitude are within their valid ranges, which excludes NaN."""
    latitude = as_column(point.latitude)
    longitude = as_column(point.longitude)
    return latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0)


def is_near_start(point: Position = CURRENT_POSITION) -> Column:
    """Check that a position is strictly inside the geofence around the starting point."""
    return haversine_km(START, point) < START_RADIUS_KM


def wrap_longitude(degrees: Column) -> Column:
    """Wrap an angle to [-180, 180]. The input must be at most 360 degrees out of range."""
    return (
        F.when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def cartesian_km(point: Position = CURRENT_POSITION) -> tuple[Column, Column, Column]:
    """Convert a position to earth-centred ``x``, ``y`` and ``z`` coordinates in km.

    These have no discontinuity at the poles or the antimeridian.
    """
    lat, lon = _to_radians(point)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return (
        (xy_radius * F.cos(lon)).alias("x"),
        (xy_radius * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )


def from_cartesian(x: Column, y: Column, z: Column) -> Position:
    """Convert earth-centred coordinates to a position by projecting radially onto the surface."""
    return Position(F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x)))


def grid_cell(
    cells_per_degree: float, point: Position = CURRENT_POSITION
) -> tuple[Column, Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of a position on a latitude/longitude grid."""
    return (
        F.floor(as_column(point.latitude) * cells_per_degree).alias("cell_y"),
        F.floor(as_column(point.longitude) * cells_per_degree).alias("cell_x"),
    )


def haversine_sql(origin: Position, target: Position) -> str:
    """Build DuckDB SQL for :func:`haversine_km`, for positions given as column names or numbers."""
    lat_a, lon_a, lat_b, lon_b = (
        f"radians({coordinate})" for coordinate in (*origin, *target)
    )
    haversine = (
        f"(pow(sin(({lat_b} - {lat_a}) / 2), 2)"
        f" + cos({lat_a}) * cos({lat_b}) * pow(sin(({lon_b} - {lon_a}) / 2), 2))"
    )
    return f"(2 * {EARTH_RADIUS_KM} * atan2(sqrt(abs({haversine})), sqrt(abs(1 - {haversine}))))"


IS_IN_RANGE_SQL = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
IS_NEAR_START_SQL = f"({haversine_sql(START, CURRENT_POSITION)} < {START_RADIUS_KM})"
