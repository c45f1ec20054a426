"""Exact k-nearest-neighbour search at any distance, without a cross join.

Both sides are aggregated on a hierarchical grid. Starting from the coarsest level, a target cell
remains a candidate for a query cell only if it could contain a nearest neighbour of one of its
points, and only the children of the remaining pairs are checked at the next level. Individual
points are compared in the final step, through an equi-join on the few cell pairs left.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    EARTH_RADIUS_KM,
    CURRENT_POSITION,
    haversine_km,
    grid_cell,
    position,
)
from fleetwake.operators.joins import join_salted
from fleetwake.operators.ranking import top_n_per_group
from fleetwake.operators.sequences import cumulative_frame
from fleetwake.workspace import written

FINEST_CELLS_PER_DEGREE = 512
# Right shift of the finest cell index at each level: cells of 8, 1/2, 1/32 and 1/512 degrees.
GRID_SHIFTS = (12, 8, 4, 0)
_BITS_PER_GRID = 4
_TOLERANCE_KM = 1e-3


def find_nearest_targets(
    queries: DataFrame,
    query_keys: Sequence[str],
    targets: DataFrame,
    target_key: str,
    count: int,
) -> DataFrame:
    """Find the ``count`` nearest targets for each query point.

    Adds the ``target_key`` column, ``distance_km`` and the rank ``place``. Coordinates on both
    sides must be in range, and ``query_keys`` must uniquely identify a query point. Ties are broken
    by the smallest ``target_key``.
    """
    # Among co-located targets, such as at a depot or at (0, 0), only the first `count` can qualify.
    eligible_targets = top_n_per_group(
        targets.select(target_key, *CURRENT_POSITION),
        CURRENT_POSITION,
        [target_key],
        count,
    ).drop("place")
    finest_cell = F.struct(*grid_cell(FINEST_CELLS_PER_DEGREE))
    indexed_targets = written(eligible_targets.withColumn("cell", finest_cell))
    indexed_queries = written(queries.withColumn("cell", finest_cell))

    candidates = join_salted(
        indexed_targets.withColumnsRenamed(
            {c: f"target_{c}" for c in ("cell", *CURRENT_POSITION)}
        ),
        _find_candidate_cell_pairs(indexed_queries, indexed_targets, count),
        ["target_cell"],
    )
    distances = join_salted(indexed_queries, candidates, ["cell"]).select(
        *queries.columns,
        target_key,
        haversine_km(CURRENT_POSITION, position("target_")).alias("distance_km"),
    )
    return top_n_per_group(distances, query_keys, ["distance_km", target_key], count)


def _coarsen_cell(cell_col: str, shift_bits: Column) -> Column:
    return F.struct(
        *[
            F.call_function("shiftright", F.col(cell_col)[field], shift_bits).alias(
                field
            )
            for field in ("cell_y", "cell_x")
        ]
    )


def _summarise_cells(points: DataFrame) -> DataFrame:
    """Compute each non-empty cell's parent, point count and bounding circle, per side and level."""
    bound_cols = {
        "south": "latitude",
        "north": "latitude",
        "west": "longitude",
        "east": "longitude",
    }
    agg_funcs = {
        "south": F.min,
        "north": F.max,
        "west": F.min,
        "east": F.max,
        "points": F.sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    cells = (
        points.withColumns({bound: F.col(name) for bound, name in bound_cols.items()})
        .withColumn("points", F.lit(1))
        .groupBy("is_target", "cell")
        .agg(*agg_exprs)
        .withColumn("shift", F.explode(F.lit(list(GRID_SHIFTS))))
        .groupBy(
            "is_target", "shift", _coarsen_cell("cell", F.col("shift")).alias("cell")
        )
        .agg(*agg_exprs)
    )
    south, north, west, east = map(F.col, bound_cols)
    centre_latitude = (south + north) / 2
    # The path along the centre's parallel and then a meridian is an upper bound on the distance.
    radius_deg = (north - south) / 2 + F.cos(F.radians(centre_latitude)) * (
        east - west
    ) / 2
    return cells.select(
        "is_target",
        "shift",
        "cell",
        _coarsen_cell("cell", F.lit(_BITS_PER_GRID)).alias("parent"),
        "points",
        centre_latitude.alias("latitude"),
        ((west + east) / 2).alias("longitude"),
        (F.radians(radius_deg) * EARTH_RADIUS_KM + _TOLERANCE_KM).alias("spread_km"),
    )


def _find_candidate_cell_pairs(
    queries: DataFrame, targets: DataFrame, count: int
) -> DataFrame:
    """Return finest-level (``cell``, ``target_cell``) pairs that may yield a nearest neighbour."""
    tagged_dfs = [
        df.select(F.lit(df is targets).alias("is_target"), "cell", *CURRENT_POSITION)
        for df in (queries, targets)
    ]
    summaries = _summarise_cells(tagged_dfs[0].union(tagged_dfs[1]))
    # The coarsest level has about a thousand cells, which all share a single root parent.
    root = F.struct(
        F.lit(0).cast("long").alias("cell_y"), F.lit(0).cast("long").alias("cell_x")
    )
    parent = F.when(F.col("shift") == GRID_SHIFTS[0], root).otherwise(F.col("parent"))
    cells = written(summaries.withColumn("parent", parent))

    pairs = queries.sparkSession.range(1).select(
        root.alias("cell"), root.alias("target_cell")
    )
    for shift in GRID_SHIFTS:
        level_cells = cells.filter(F.col("shift") == shift)
        target_cells = level_cells.filter("is_target").toDF(
            *[f"target_{c}" for c in level_cells.columns]
        )
        child_pairs = (
            pairs.toDF("parent", "target_parent")
            .join(level_cells.filter(~F.col("is_target")), "parent")
            .join(target_cells, "target_parent")
        )
        pairs = _prune_cell_pairs(child_pairs, count)
    return pairs


def _prune_cell_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Drop pairs whose minimum distance exceeds a radius known to contain ``count`` targets."""
    radius_sum = F.col("spread_km") + F.col("target_spread_km")
    cell_window = Window.partitionBy("cell")
    has_enough_targets = (
        F.sum("target_points").over(cumulative_frame(cell_window.orderBy("at_most")))
        >= count
    )
    return (
        pairs.withColumn("apart", haversine_km(CURRENT_POSITION, position("target_")))
        .withColumns(
            {
                "at_least": F.col("apart") - radius_sum,
                "at_most": F.col("apart") + radius_sum,
            }
        )
        .withColumn("sufficient", F.when(has_enough_targets, F.col("at_most")))
        .withColumn("sufficient", F.min("sufficient").over(cell_window))
        .filter(
            F.col("sufficient").isNull() | (F.col("at_least") <= F.col("sufficient"))
        )
        .select("cell", "target_cell")
    )
