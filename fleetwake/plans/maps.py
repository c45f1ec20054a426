"""Traffic aggregations on a map grid: density, congestion, distinct vehicles and stop areas."""

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import IS_IN_RANGE_SQL, is_in_range, grid_cell
from fleetwake.functions.times import HOUR, floor_time, utc_date
from fleetwake.functions.values import is_plausible_speed, is_stationary
from fleetwake.operators.components import connected_components, with_component_totals
from fleetwake.operators.percentiles import exact_percentile
from fleetwake.operators.sequences import repartition_by_slice
from fleetwake.plans.cleaning import (
    CLEAN_STAGED_FIXES_SQL,
    clean_staged_fixes,
    valid_fixes,
)
from fleetwake.sinks.tables import Table
from fleetwake.sources.tables import read_table
from fleetwake.workspace import checkpoint_dataframe, resolve_output_dir, written

ZOOM_LEVELS = (10, 100, 1000)
FREE_FLOW_PERCENTILE = 0.85
# A sketch has 2 ** 14 registers: at most about 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14

_CELL_KEY = ["cell_y", "cell_x"]
# Offsets to the cell itself and the four of its eight neighbours that follow it in (y, x) order.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def build_heatmap(
    fixes: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate fix count, distinct vehicles, distance and mean speed per cell and zoom level.

    ``zoom_levels`` are grid resolutions in cells per degree.
    """
    cell_structs = [
        F.struct(F.lit(zoom).alias("cells_per_degree"), *grid_cell(zoom))
        for zoom in zoom_levels
    ]
    return (
        repartition_by_slice(fixes)
        .select("*", F.inline(F.array(cell_structs)))
        .groupBy("cells_per_degree", *_CELL_KEY)
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.sum("distance_km").alias("total_distance_km"),
            F.avg("speed").alias("avg_speed"),
        )
    )


def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and speed on a map grid at three zoom levels."""
    return build_heatmap(
        clean_staged_fixes(read_table(spark, data_dir, "staged_fixes"))
    )


def find_congestion(
    fixes: DataFrame, cells_per_degree: int = 100, min_fixes: int = 30
) -> DataFrame:
    """Return the cells and hours whose median speed is under half the cell's 85th percentile."""
    hour_start = floor_time("ts", HOUR).alias("hour_start")
    speeds = written(fixes.select(*grid_cell(cells_per_degree), hour_start, "speed"))
    medians = exact_percentile(
        speeds, [*_CELL_KEY, "hour_start"], "speed", 0.5, least_size=min_fixes
    )
    medians = medians.withColumnsRenamed(
        {"size": "fixes", "percentile": "median_speed"}
    )
    free_flow = exact_percentile(speeds, _CELL_KEY, "speed", FREE_FLOW_PERCENTILE)
    free_flow = free_flow.select(*_CELL_KEY, F.col("percentile").alias("free_speed"))
    return medians.join(free_flow, _CELL_KEY).filter(
        F.col("median_speed") < F.col("free_speed") / 2
    )


def congested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells and hours where traffic moves at under half its free-flow speed."""
    return find_congestion(
        clean_staged_fixes(read_table(spark, data_dir, "staged_fixes"))
    )


def build_daily_sketches(fixes: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count fixes and build a HyperLogLog ``sketch`` of vehicle ids per cell and ``fix_date``."""
    # Hash the ids because the sketch ignores empty strings, and an empty id counts as a vehicle.
    sketch = F.hll_sketch_agg(F.xxhash64("vehicle_id"), SKETCH_PRECISION)
    return fixes.groupBy(
        *grid_cell(cells_per_degree), utc_date("ts").alias("fix_date")
    ).agg(F.count("*").alias("fixes"), sketch.alias("sketch"))


def estimate_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``vehicles`` per cell and day, merging the sketches for period ``all``."""
    day_period = F.col("fix_date").cast("string").alias("period")
    daily_sketches = sketches.select(*_CELL_KEY, day_period, "fixes", "sketch")
    merged_sketches = sketches.groupBy(*_CELL_KEY, F.lit("all").alias("period")).agg(
        F.sum("fixes").alias("fixes"), F.hll_union_agg("sketch").alias("sketch")
    )
    all_sketches = daily_sketches.unionByName(merged_sketches)
    return all_sketches.withColumn("vehicles", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_vehicles_by_cell(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct vehicles per grid cell from mergeable daily HyperLogLog sketches."""
    sketches = build_daily_sketches(
        valid_fixes(read_table(spark, data_dir, "gps_fixes"))
    )
    path = join(resolve_output_dir(spark, output_dir), "cell_sketches")
    table = Table(spark, path, sketches.schema, by="fix_date")
    table.replace(sketches)
    return estimate_vehicles(table.read())


def find_stop_areas(
    staged_fixes: DataFrame, cells_per_degree: int = 500, min_fixes: int = 10
) -> DataFrame:
    """Cluster adjacent cells with at least ``min_fixes`` stationary fixes into stop areas.

    Returns one row per cell, with the identifier and totals of its area.
    """
    dense_cells = checkpoint_dataframe(
        staged_fixes.filter(is_plausible_speed() & is_stationary() & is_in_range())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("fixes"))
        .filter(F.col("fixes") >= min_fixes)
        .withColumn("vertex", F.struct(*_CELL_KEY))
    )
    y, x = map(F.col, _CELL_KEY)
    neighbours = [
        F.struct((y + dy).alias("cell_y"), (x + dx).alias("cell_x"))
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges = dense_cells.select(
        F.col("vertex").alias("a"), F.explode(F.array(neighbours)).alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("vertex").alias("b")), "b", "left_semi"
    )
    return with_component_totals(
        dense_cells.join(connected_components(edges), "vertex"),
        F.min("vertex")["cell_y"].alias("area_y"),
        F.min("vertex")["cell_x"].alias("area_x"),
        F.count("*").alias("area_cells"),
        F.sum("fixes").alias("area_fixes"),
    ).drop("component", "vertex")


def stop_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover depots and other frequent stop areas, as candidates for monitored locations."""
    return find_stop_areas(read_table(spark, data_dir, "staged_fixes"))


HEATMAP_SQL = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
       floor(longitude * cells_per_degree)::BIGINT AS cell_x, count(*) AS fixes,
       count(DISTINCT vehicle_id) AS vehicles, sum(distance_km) AS total_distance_km,
       avg(speed) AS avg_speed
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM {CLEAN_STAGED_FIXES_SQL})
GROUP BY ALL
"""

CONGESTION_SQL = f"""
WITH speeds AS (
    SELECT floor(latitude * 100)::BIGINT AS cell_y, floor(longitude * 100)::BIGINT AS cell_x,
           date_trunc('hour', ts) AS hour_start, speed
    FROM {CLEAN_STAGED_FIXES_SQL})
SELECT *
FROM (SELECT cell_y, cell_x, hour_start, count(*) AS fixes,
             quantile_cont(speed, 0.5) AS median_speed
      FROM speeds GROUP BY ALL)
JOIN (SELECT cell_y, cell_x, quantile_cont(speed, 0.85) AS free_speed FROM speeds GROUP BY ALL)
USING (cell_y, cell_x)
WHERE fixes >= 30 AND median_speed < free_speed / 2
"""

STOP_AREAS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
           count(*) AS fixes
    FROM staged_fixes WHERE speed >= 0 AND speed < 3 AND {IS_IN_RANGE_SQL}
    GROUP BY ALL HAVING fixes >= 10),
reach(cell_y, cell_x, fixes, y, x, n) AS (
    SELECT *, * FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, r.fixes, d.*
    FROM reach r JOIN dense d ON abs(d.cell_y - r.y) <= 1 AND abs(d.cell_x - r.x) <= 1)
SELECT cell_y, cell_x, fixes, min(y) AS area_y, first(x ORDER BY y, x) AS area_x,
       count(*) AS area_cells, sum(n)::BIGINT AS area_fixes
FROM reach GROUP BY ALL
"""
