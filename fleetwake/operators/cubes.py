"""A 3D grid index of cubes that turns distance joins into equi-joins.

The grid uses earth-centred Cartesian coordinates, so the poles and the antimeridian need no special
handling. A chord is never longer than its arc, so the cubes that overlap a search sphere contain
every point within its radius. An exact distance filter then removes the false positives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.geo import AXES, EARTH_RADIUS_KM, cartesian_km

# Well above the rounding error of any distance computed here.
_TOLERANCE_KM = 1e-6


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add the earth-centred ``x``, ``y`` and ``z`` columns required by the rest of this module."""
    return df.select("*", *cartesian_km())


def containing_cube(edge_km: Column | float) -> Column:
    """Return the id of the cube that contains a row's point."""
    return F.xxhash64(
        F.lit(edge_km), *[F.floor(F.col(axis) / edge_km) for axis in AXES]
    )


def explode_overlapping_cubes(
    df: DataFrame, radius_km: Column | float, edge_km: Column | float
) -> DataFrame:
    """Explode each row into one row per ``cube`` overlapping its search sphere's bounding box."""
    index_cols = [f"{axis}_step" for axis in AXES]
    cubes = df.withColumns(
        {"reach": F.lit(radius_km + _TOLERANCE_KM), "edge": F.lit(edge_km)}
    )
    for axis, index_col in zip(AXES, index_cols, strict=True):
        range_expr = (
            f"sequence(floor(({axis} - reach) / edge), floor(({axis} + reach) / edge))"
        )
        cubes = cubes.selectExpr("*", f"explode({range_expr}) AS {index_col}")
    return cubes.select(*df.columns, F.xxhash64("edge", *index_cols).alias("cube"))


def chord_km(left_prefix: str, right_prefix: str) -> Column:
    """Return the Euclidean distance between two points, given their coordinate column prefixes."""
    deltas = [f"({left_prefix}{axis} - {right_prefix}{axis})" for axis in AXES]
    return F.sqrt(F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas)))


def rim_chord_km(radius_km: Column | float) -> Column:
    """Convert a great-circle radius to a chord length.

    If the radius covers the whole earth, the result exceeds every possible chord.
    """
    diameter = 2 * EARTH_RADIUS_KM
    half_angle = F.lit(radius_km) / diameter
    return F.when(half_angle <= math.pi / 2, diameter * F.sin(half_angle)).otherwise(
        diameter + 1
    )
