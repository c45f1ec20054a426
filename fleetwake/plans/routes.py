"""Travel times and next-cell prediction based on vehicle transitions between grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import IS_NEAR_START_SQL, is_near_start, grid_cell
from fleetwake.functions.times import seconds_between, seconds_between_sql
from fleetwake.operators.paths import compute_shortest_paths
from fleetwake.operators.sequences import with_neighbours, with_previous
from fleetwake.operators.trips import TRIP_GAP_S, with_trip_sql
from fleetwake.plans.cleaning import CLEAN_TRACK_SQL, read_track

CELLS_PER_DEGREE = 200
MAX_TRANSITION_GAP_S = 60


def find_cell_transitions(track: DataFrame, max_gap_s: int) -> DataFrame:
    """Return one row per vehicle transition from ``cell`` to ``next_cell``.

    ``seconds`` is the time between the first fixes in the two cells. ``came_from`` is the previous
    cell, or null after a gap longer than ``max_gap_s``. No transition spans such a gap.
    """
    cells = track.select(
        "vehicle_id", "ts", F.struct(*grid_cell(CELLS_PER_DEGREE)).alias("cell")
    )
    cell_entries = (
        with_previous(cells, ["cell"], max_gap_s)
        .select("vehicle_id", "ts", "cell", F.col("previous.cell").alias("came_from"))
        .filter(~F.col("cell").eqNullSafe(F.col("came_from")))
    )
    seconds = seconds_between("ts", "next.ts").alias("seconds")
    return (
        with_neighbours(cell_entries, ["cell", "came_from"])
        .filter(F.col("next.came_from").isNotNull())
        .select("came_from", "cell", F.col("next.cell").alias("next_cell"), seconds)
    )


def compute_travel_times(track: DataFrame) -> DataFrame:
    """Compute the shortest travel time (``travel_s``) from the starting zone to each cell.

    Edges connect adjacent cells and are weighted by mean transition time.
    """
    transitions = find_cell_transitions(track, MAX_TRANSITION_GAP_S).select(
        "cell.*", "next_cell.*", "seconds"
    )
    grid_distance = F.greatest(
        *[F.abs(F.col(f"next_{axis}") - F.col(f"cell_{axis}")) for axis in "yx"]
    )
    edges = (
        transitions.toDF("cell_y", "cell_x", "next_y", "next_x", "seconds")
        .filter(grid_distance == 1)
        .groupBy("cell_y", "cell_x", "next_y", "next_x")
        .agg(F.avg("seconds").alias("cost"))
    )
    sources = (
        track.filter(is_near_start()).select(*grid_cell(CELLS_PER_DEGREE)).distinct()
    )
    return compute_shortest_paths(edges, sources).withColumnRenamed("cost", "travel_s")


def travel_time_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the starting zone to each reachable grid cell."""
    return compute_travel_times(read_track(spark, data_dir))


def predict_next_cells(track: DataFrame) -> DataFrame:
    """Return the most frequent next cell and its probability per (previous, current) cell pair.

    Only transitions within the same trip are counted.
    """
    context_cols = ["from_y", "from_x", "cell_y", "cell_x"]
    transition_counts = (
        find_cell_transitions(track, TRIP_GAP_S)
        .filter(F.col("came_from").isNotNull())
        .select("came_from.*", "cell.*", "next_cell.*")
        .toDF(*context_cols, "next_y", "next_x")
        .groupBy(*context_cols, "next_y", "next_x")
        .count()
    )
    most_frequent = F.min(F.struct(-F.col("count"), "next_y", "next_x"))
    return transition_counts.groupBy(context_cols).agg(
        F.sum("count").alias("observations"),
        most_frequent["next_y"].alias("next_y"),
        most_frequent["next_x"].alias("next_x"),
        (F.max("count") / F.sum("count")).alias("probability"),
    )


def next_cell_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model that predicts a vehicle's next cell from its current and previous cells."""
    return predict_next_cells(read_track(spark, data_dir))


_CELLS_SQL = f"""(
    SELECT *, floor(latitude * 200)::BIGINT AS y, floor(longitude * 200)::BIGINT AS x
    FROM {CLEAN_TRACK_SQL})"""

TRAVEL_TIMES_SQL = f"""
WITH RECURSIVE cells AS MATERIALIZED {_CELLS_SQL},
stays AS (
    SELECT *, coalesce(ts <= lag(ts) OVER in_time + INTERVAL 60 SECONDS, false) AS follows
    FROM cells WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY ts)
    QUALIFY NOT follows OR lag(y) OVER in_time <> y OR lag(x) OVER in_time <> x),
links AS MATERIALIZED (
    SELECT a.y, a.x, b.y AS next_y, b.x AS next_x, avg({seconds_between_sql("a.ts", "b.ts")}) AS s
    FROM stays a ASOF JOIN stays b ON a.vehicle_id = b.vehicle_id AND a.ts < b.ts
    WHERE b.follows AND greatest(abs(b.y - a.y), abs(b.x - a.x)) = 1 GROUP BY ALL),
best(cell_y, cell_x, travel_s) USING KEY (cell_y, cell_x) AS (
    SELECT DISTINCT y, x, 0::DOUBLE FROM cells WHERE {IS_NEAR_START_SQL}
    UNION ALL
    SELECT l.next_y, l.next_x, min(b.travel_s + l.s)
    FROM best b JOIN links l ON l.y = b.cell_y AND l.x = b.cell_x
    LEFT JOIN recurring.best known ON known.cell_y = l.next_y AND known.cell_x = l.next_x
    WHERE known.travel_s IS NULL OR b.travel_s + l.s < known.travel_s GROUP BY ALL)
SELECT * FROM best
"""

NEXT_CELLS_SQL = f"""
WITH entries AS (
    SELECT * FROM {with_trip_sql(_CELLS_SQL)}
    WINDOW trip AS (PARTITION BY vehicle_id, trip_start ORDER BY ts)
    QUALIFY lag(y) OVER trip IS DISTINCT FROM y OR lag(x) OVER trip IS DISTINCT FROM x),
turns AS (
    SELECT lag(y) OVER trip AS from_y, lag(x) OVER trip AS from_x, y AS cell_y, x AS cell_x,
           lead(y) OVER trip AS to_y, lead(x) OVER trip AS to_x
    FROM entries WINDOW trip AS (PARTITION BY vehicle_id, trip_start ORDER BY ts))
SELECT from_y, from_x, cell_y, cell_x, sum(n)::BIGINT AS observations,
       first(to_y ORDER BY n DESC, to_y, to_x) AS next_y,
       first(to_x ORDER BY n DESC, to_y, to_x) AS next_x, max(n) / sum(n) AS probability
FROM (SELECT *, count(*) AS n FROM turns WHERE from_y NOTNULL AND to_y NOTNULL GROUP BY ALL)
GROUP BY ALL
"""
