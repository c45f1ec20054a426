"""Trip anomaly scoring against fleet baselines, to flag misuse or theft.

The baselines are counts and moments per grid cell and per hour of the day, so fitting them is a
simple aggregation. Comparisons are leave-one-out, so a trip cannot bias its own baseline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import grid_cell
from fleetwake.functions.times import hour_of_day
from fleetwake.functions.values import is_stationary
from fleetwake.models.scaling import standardise_columns
from fleetwake.operators.joins import join_lookup
from fleetwake.operators.trips import with_trip
from fleetwake.plans.cleaning import clean_staged_fixes
from fleetwake.sources.tables import read_table
from fleetwake.workspace import checkpoint_dataframe, written

CELLS_PER_DEGREE = 100
# Per-cell speed statistics are smoothed with a fleet-wide prior worth this many observations.
PRIOR_PASSAGES = 3
SIGNALS = {"route": "route_rarity", "hour": "hour_rarity", "speed": "speed_deviation"}

_TRIP_KEY = ["vehicle_id", "trip_start"]
_CELL_KEY = ["cell_y", "cell_x"]


def _aggregate_trip_cells(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes to one row per trip and visited cell, with the mean moving ``speed``."""
    return (
        with_trip(fixes)
        .groupBy(*_TRIP_KEY, *grid_cell(CELLS_PER_DEGREE))
        .agg(
            F.count("*").alias("fix_count"),
            F.max("ts").alias("end_ts"),
            F.sum("distance_km").alias("distance_km"),
            F.avg(F.when(~is_stationary(), F.col("speed"))).alias("speed"),
        )
    )


def _route_and_speed_signals(trip_cells: DataFrame) -> DataFrame:
    speed = F.col("speed")
    fleet_moments = trip_cells.agg(
        F.zeroifnull(F.avg(speed)), F.zeroifnull(F.avg(speed**2))
    ).first()
    cell_stats = checkpoint_dataframe(
        trip_cells.groupBy(_CELL_KEY).agg(
            F.count("*").alias("trips"),
            F.count(speed).alias("moving"),
            F.sum(speed).alias("speed_sum"),
            F.sum(speed**2).alias("square_sum"),
        )
    )
    effective_count = F.col("moving") - 1 + PRIOR_PASSAGES
    mean = (
        F.col("speed_sum") - speed + PRIOR_PASSAGES * fleet_moments[0]
    ) / effective_count
    variance = (
        F.col("square_sum") - speed**2 + PRIOR_PASSAGES * fleet_moments[1]
    ) / effective_count - mean**2
    squared_z_score = (speed - mean) ** 2 / F.greatest(variance, F.lit(1.0))
    return (
        join_lookup(trip_cells, cell_stats, _CELL_KEY)
        .groupBy(_TRIP_KEY)
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("fix_count").alias("fix_count"),
            F.sum("distance_km").alias("distance_km"),
            F.avg(1 / F.col("trips")).alias("route_rarity"),
            F.zeroifnull(F.sqrt(F.avg(squared_z_score))).alias("speed_deviation"),
        )
    )


def _with_hour_rarity(trips: DataFrame) -> DataFrame:
    """Add ``hour_rarity``: the surprisal, in nats, of starting in the same or an adjacent hour."""
    start_hour = hour_of_day("trip_start")
    hour_counts = trips.agg(*[F.count_if(start_hour == h) for h in range(24)]).first()
    rolling_counts = [
        hour_counts[h - 1] + hour_counts[h] + hour_counts[(h + 1) % 24]
        for h in range(24)
    ]
    return trips.withColumn(
        "hour_rarity", F.log(sum(hour_counts) / F.lit(rolling_counts)[start_hour])
    )


def score_trips(fixes: DataFrame) -> DataFrame:
    """Return one row per trip with its three signals, anomaly ``score`` and ``main_reason``.

    ``route_rarity`` is 1 for a trip through cells that no other trip visits and near 0 on busy
    roads. ``speed_deviation`` is in standard deviations of the other trips' speeds in the same
    cells. The score is the L2 norm of the signals' positive z-scores across the fleet. A score of
    about 3 or more warrants review; ``main_reason`` is null when the score is 0.
    """
    trips = _with_hour_rarity(
        written(_route_and_speed_signals(written(_aggregate_trip_cells(fixes))))
    )
    clipped_z_scores = [
        F.greatest(z, F.lit(0.0))
        for z in standardise_columns(trips, list(SIGNALS.values()))
    ]
    reasons = [
        F.struct(z.alias("size"), F.lit(name).alias("name"))
        for name, z in zip(SIGNALS, clipped_z_scores, strict=True)
    ]
    score = F.sqrt(sum(z**2 for z in clipped_z_scores))
    return trips.select(
        "vehicle_id",
        F.col("trip_start").alias("start_ts"),
        "end_ts",
        "fix_count",
        "distance_km",
        *SIGNALS.values(),
        score.alias("score"),
        F.when(score > 0, F.greatest(*reasons)["name"]).alias("main_reason"),
    )


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged trip by how unusual its route, hour and speeds are for the fleet."""
    return score_trips(clean_staged_fixes(read_table(spark, data_dir, "staged_fixes")))
