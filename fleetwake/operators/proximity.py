"""Proximity joins that find vehicles close to each other in the same time ``slot``.

All functions take ``points`` with one position per ``slot`` and ``vehicle_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import AXES, CURRENT_POSITION, haversine_km, position
from fleetwake.operators.cubes import (
    chord_km,
    containing_cube,
    rim_chord_km,
    explode_overlapping_cubes,
    with_cartesian_coordinates,
)
from fleetwake.operators.joins import join_lookup
from fleetwake.workspace import checkpoint_dataframe

POINTS_PER_SALT_BUCKET = 256
# Larger cubes mean more comparisons but fewer rows to shuffle: here about two probe rows per point.
RADII_PER_EDGE = 4.0

_CUBE_KEY = ["cube", "slot"]


def close_pairs(
    points: DataFrame,
    radius_km: float,
    points_per_bucket: int = POINTS_PER_SALT_BUCKET,
    party: str = "vehicle_id",
) -> DataFrame:
    """Return all pairs of vehicles from different parties that are strictly within ``radius_km``.

    Each pair appears once, as ``slot``, ``vehicle_a`` < ``vehicle_b`` and ``distance_km``. By
    default every vehicle is its own party; ``party`` may name another string column. Skewed cubes
    are salted to spread their comparisons across tasks. ``points`` is scanned several times.
    """
    edge_km = RADII_PER_EDGE * radius_km
    cartesian_points = with_cartesian_coordinates(
        points.select(
            "slot", "vehicle_id", *CURRENT_POSITION, F.col(party).alias("party")
        )
    )
    indexed_points = cartesian_points.withColumn("cube", containing_cube(edge_km))
    probes = explode_overlapping_cubes(
        cartesian_points.withColumn("home", containing_cube(edge_km)),
        radius_km,
        edge_km,
    )
    # A pair of points in different cubes only needs to be probed in one direction.
    probes = probes.filter(F.col("cube") >= F.col("home"))
    indexed_points, probes = _salt_skewed_cubes(
        indexed_points, probes, points_per_bucket
    )
    indexed_points = indexed_points.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in ("vehicle_id", "party", *CURRENT_POSITION, *AXES)
        }
    )
    vehicle_ids = F.col("vehicle_id"), F.col("other_vehicle_id")
    return (
        probes.join(indexed_points.hint("merge"), [*_CUBE_KEY, "share"])
        .filter((F.col("cube") != F.col("home")) | (vehicle_ids[0] < vehicle_ids[1]))
        .filter(chord_km("", "other_") < rim_chord_km(radius_km))
        .filter(F.col("party") != F.col("other_party"))
        .select(
            "slot",
            F.least(*vehicle_ids).alias("vehicle_a"),
            F.greatest(*vehicle_ids).alias("vehicle_b"),
            haversine_km(CURRENT_POSITION, position("other_")).alias("distance_km"),
        )
    )


def _salt_skewed_cubes(
    indexed_points: DataFrame, probes: DataFrame, points_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``share``: one bucket per indexed point, several per probe.

    Negative buckets are reserved for the cube's largest party (``host``). That party's probes skip
    them, so pairs within it are never generated.
    """
    skewed_cubes = checkpoint_dataframe(
        indexed_points.groupBy(*_CUBE_KEY, "party")
        .count()
        .groupBy(_CUBE_KEY)
        .agg(
            F.max_by("party", "count").alias("host"),
            F.ceil(F.max("count") / points_per_bucket).alias("host_shares"),
            F.ceil((F.sum("count") - F.max("count") + 1) / points_per_bucket).alias(
                "guest_shares"
            ),
        )
        .filter(F.col("host_shares") + F.col("guest_shares") > 2)
    )
    if skewed_cubes.isEmpty():
        return indexed_points.withColumn("share", F.lit(0)), probes.withColumn(
            "share", F.lit(0)
        )

    is_dominant_party = F.col("party") == F.col("host")
    vehicle_hash = F.xxhash64("vehicle_id")
    dominant_buckets = F.zeroifnull("host_shares")
    other_buckets = F.coalesce("guest_shares", F.lit(1))
    point_salt = F.when(
        is_dominant_party, -1 - F.pmod(vehicle_hash, dominant_buckets)
    ).otherwise(F.pmod(vehicle_hash, other_buckets))
    probe_salts = F.sequence(
        F.when(is_dominant_party, 0).otherwise(-dominant_buckets), other_buckets - 1
    )

    def with_salt(points: DataFrame, salt: Column) -> DataFrame:
        joined = join_lookup(points, skewed_cubes, _CUBE_KEY, "left")
        return joined.select(*points.columns, salt.alias("share"))

    return with_salt(indexed_points, point_salt), with_salt(
        probes, F.explode(probe_salts)
    )


def find_points_in_dense_cubes(
    points: DataFrame, radius_km: float, size_threshold: int = POINTS_PER_SALT_BUCKET
) -> DataFrame:
    """Return points in :func:`close_pairs` cubes above ``size_threshold``, with cube ``size``."""
    indexed_points = with_cartesian_coordinates(points).withColumn(
        "cube", containing_cube(RADII_PER_EDGE * radius_km)
    )
    cube_sizes = indexed_points.groupBy(_CUBE_KEY).agg(F.count("*").alias("size"))
    dense_cubes = checkpoint_dataframe(
        cube_sizes.filter(F.col("size") > size_threshold)
    )
    return join_lookup(indexed_points, dense_cubes, _CUBE_KEY).select(
        *points.columns, "size"
    )


def find_guaranteed_close_pairs(
    points: DataFrame, radius_km: float, n_slots: int, period: str
) -> DataFrame:
    """Return ``vehicle_a``, ``vehicle_b`` pairs guaranteed close in ``n_slots`` of a ``period``.

    The cubes are small enough that all points in one are close. Vehicles that share a run of
    ``n_slots`` (slot, cube) entries are each paired with the smallest id among them. This connects
    a dense cluster with a few pairs per vehicle, even as its membership changes. Four offset grids
    are used so that a tight cluster falls within a single cube on one of them.
    """
    edge_km = radius_km / 2
    grid_indices = [F.floor(F.col(axis) / edge_km + F.col("stagger")) for axis in AXES]
    cube = F.xxhash64("slot", "stagger", *grid_indices)
    vehicle_window = Window.partitionBy(period, "vehicle_id", "stagger").orderBy("slot")
    runs = (
        with_cartesian_coordinates(points.repartition(period, "vehicle_id"))
        .withColumn("stagger", F.explode(F.lit([0.0, 0.25, 0.5, 0.75])))
        .withColumn(
            "cubes",
            F.collect_list(cube).over(vehicle_window.rowsBetween(0, n_slots - 1)),
        )
        .filter(F.size("cubes") == n_slots)
        .select(
            period,
            F.xxhash64("cubes").alias("run"),
            F.col("vehicle_id").alias("vehicle_b"),
        )
    )
    run_stats = runs.groupBy("run").agg(
        F.min("vehicle_b").alias("vehicle_a"), F.count("*").alias("n")
    )
    return (
        join_lookup(runs, checkpoint_dataframe(run_stats.filter("n > 1")), ["run"])
        .filter("vehicle_a < vehicle_b")
        .select(period, "vehicle_a", "vehicle_b")
        .distinct()
    )
