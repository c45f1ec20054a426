"""Detect vehicle encounters (proximity in the same time slot) and group vehicles into convoys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    CURRENT_POSITION,
    Position,
    haversine_km,
    haversine_sql,
    position,
)
from fleetwake.functions.times import slot_start, time_slot, utc_date
from fleetwake.operators.components import connected_components, with_component_totals
from fleetwake.operators.joins import Lookup, join_lookup
from fleetwake.operators.proximity import (
    POINTS_PER_SALT_BUCKET,
    close_pairs,
    find_points_in_dense_cubes,
    find_guaranteed_close_pairs,
)
from fleetwake.operators.ranking import min_row_per_key, top_n_per_group
from fleetwake.plans.cleaning import CLEAN_TRACK_SQL, valid_fixes
from fleetwake.sources.tables import read_table
from fleetwake.workspace import checkpoint_dataframe, written

SLOT_S = 10
ENCOUNTER_RADIUS_KM = 0.1
MIN_ENCOUNTERS_PER_EDGE = 6

_VEHICLE_DAY_KEY = ["fix_date", "vehicle_id"]


def get_slot_positions(fixes: DataFrame) -> DataFrame:
    """Return each vehicle's earliest valid position in every 10-second ``slot``."""
    slotted_fixes = valid_fixes(fixes).withColumn("slot", time_slot("ts", SLOT_S))
    return min_row_per_key(
        slotted_fixes, ["slot", "vehicle_id"], ["ts", *CURRENT_POSITION]
    ).drop("ts")


def find_encounters(
    positions: DataFrame, radius_km: float = ENCOUNTER_RADIUS_KM
) -> DataFrame:
    """Aggregate encounters per vehicle pair: slot count, first and last slot, minimum distance."""
    return (
        close_pairs(written(positions), radius_km)
        .groupBy("vehicle_a", "vehicle_b")
        .agg(
            F.count("*").alias("slots"),
            slot_start(F.min("slot"), SLOT_S).alias("first_slot"),
            slot_start(F.max("slot"), SLOT_S).alias("last_slot"),
            F.min("distance_km").alias("min_distance_km"),
        )
    )


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that were within 100 metres of each other, and for how long."""
    return find_encounters(get_slot_positions(read_table(spark, data_dir, "gps_fixes")))


def _slot_date() -> Column:
    return utc_date(slot_start("slot", SLOT_S)).alias("fix_date")


def _count_daily_encounters(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_slot_date(), "vehicle_a", "vehicle_b").agg(
        F.count("*").alias("meetings")
    )


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    """Convert daily vehicle pairs to edges between (date, vehicle id) vertices ``a`` and ``b``."""
    id_cols = {side: F.col(f"vehicle_{side}").alias("vehicle_id") for side in "ab"}
    return pairs.select(
        [F.struct("fix_date", id_col).alias(side) for side, id_col in id_cols.items()]
    )


def _build_connectivity_edges(positions: DataFrame, crowd: int) -> DataFrame:
    """Build a subset of the encounter graph's edges that preserves its connected components.

    Two kinds of hotspot would produce a quadratic number of pairs. In a full depot the vehicles
    form a clique, so they are grouped first and only cross-group edges are computed. At a location
    such as (0, 0), many vehicles appear briefly: see :func:`_count_cross_group_encounters`.
    """
    meets_threshold = F.col("meetings") >= MIN_ENCOUNTERS_PER_EDGE
    dated_positions = positions.select("*", _slot_date())
    dense_points = find_points_in_dense_cubes(
        dated_positions, ENCOUNTER_RADIUS_KM, crowd
    )
    if dense_points.isEmpty():
        return _pairs_to_edges(
            _count_daily_encounters(
                close_pairs(positions, ENCOUNTER_RADIUS_KM, crowd)
            ).filter(meets_threshold)
        )
    guaranteed_pairs = find_guaranteed_close_pairs(
        dense_points, ENCOUNTER_RADIUS_KM, MIN_ENCOUNTERS_PER_EDGE, "fix_date"
    )
    guaranteed_edges = checkpoint_dataframe(_pairs_to_edges(guaranteed_pairs))
    groups = connected_components(guaranteed_edges).selectExpr(
        "vertex.*", "component.vehicle_id AS party"
    )
    eligible_vehicle_days = (
        dated_positions.groupBy(_VEHICLE_DAY_KEY)
        .agg(F.count("*").alias("meetings"))
        .filter(meets_threshold)
    )
    candidates = written(
        eligible_vehicle_days.select(_VEHICLE_DAY_KEY).join(
            groups, _VEHICLE_DAY_KEY, "left"
        )
    )
    encounter_counts = _count_cross_group_encounters(
        join_lookup(dated_positions, candidates, _VEHICLE_DAY_KEY), crowd
    )
    return guaranteed_edges.unionByName(
        _pairs_to_edges(encounter_counts.filter(meets_threshold))
    )


def _count_cross_group_encounters(positions: DataFrame, crowd: int) -> DataFrame:
    """Count daily encounters (``meetings``) for candidate pairs not in the same group (``party``).

    An ungrouped vehicle is marked as transient (``passing``) in its five densest hotspot slots of
    the day, and transient vehicles are not paired with each other. An edge requires six
    encounters, so every qualifying pair is still generated in at least one slot. The skipped
    encounters are then added back for the generated pairs only.
    """
    ungrouped_points = find_points_in_dense_cubes(
        positions.filter("party IS NULL"), ENCOUNTER_RADIUS_KM, crowd
    )
    density_order = [F.desc("size"), "slot"]
    transient_points = top_n_per_group(
        ungrouped_points, _VEHICLE_DAY_KEY, density_order, MIN_ENCOUNTERS_PER_EDGE - 1
    )
    positions_by_slot = F.map_from_entries(
        F.collect_list(F.struct("slot", F.struct(*CURRENT_POSITION)))
    )
    transient_lookup = Lookup(
        written(
            transient_points.groupBy(_VEHICLE_DAY_KEY).agg(
                positions_by_slot.alias("spots")
            )
        )
    )

    default_label = F.concat(F.lit("of "), F.coalesce("party", "vehicle_id"))
    group_label = F.when(
        F.isnull(F.col("spots")[F.col("slot")]), default_label
    ).otherwise("passing")
    labelled_positions = transient_lookup.join(
        positions, _VEHICLE_DAY_KEY, "left"
    ).withColumn("party", group_label)
    labelled_positions = written(labelled_positions.drop("spots"))
    pairs = _count_daily_encounters(
        close_pairs(labelled_positions, ENCOUNTER_RADIUS_KM, crowd, "party")
    )
    for side in "ab":
        join_keys = ["fix_date", f"vehicle_{side}"]
        pairs = transient_lookup.join(
            pairs, join_keys, "left", names=[*join_keys, f"spots_{side}"]
        )

    def is_encounter(slot: Column, point_a: Column) -> Column:
        pair_positions = [
            Position(point.latitude, point.longitude)
            for point in (point_a, F.col("spots_b")[slot])
        ]
        return haversine_km(*pair_positions) < ENCOUNTER_RADIUS_KM

    transient_count = F.array_size(F.map_keys(F.map_filter("spots_a", is_encounter)))
    return pairs.withColumn(
        "meetings", F.col("meetings") + F.zeroifnull(transient_count)
    )


def find_convoys(
    positions: DataFrame, crowd: int = POINTS_PER_SALT_BUCKET
) -> DataFrame:
    """Return connected components of vehicles per UTC date; an edge needs at least six encounters.

    ``crowd`` is the number of co-located vehicles that triggers skew handling. It never changes
    the result.
    """
    edges = _build_connectivity_edges(written(positions), crowd)
    members = connected_components(edges).select("vertex.*", "component")
    return with_component_totals(
        members, F.min("vehicle_id").alias("group_id"), F.count("*").alias("group_size")
    ).drop("component")


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles connected, directly or transitively, by repeated same-day encounters."""
    return find_convoys(get_slot_positions(read_table(spark, data_dir, "gps_fixes")))


_CLOSE_PAIRS_SQL = f"""(
    WITH positions AS (
        SELECT *, time_bucket(INTERVAL 10 SECONDS, ts) AS slot FROM {CLEAN_TRACK_SQL}
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, slot ORDER BY ts) = 1)
    SELECT a.slot, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
           {haversine_sql(position("a."), position("b."))} AS distance_km
    FROM positions a JOIN positions b ON a.slot = b.slot AND a.vehicle_id < b.vehicle_id
    WHERE distance_km < 0.1)"""

ENCOUNTERS_SQL = f"""
SELECT vehicle_a, vehicle_b, count(*) AS slots, min(slot) AS first_slot, max(slot) AS last_slot,
       min(distance_km) AS min_distance_km
FROM {_CLOSE_PAIRS_SQL} GROUP BY ALL
"""

CONVOYS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT fix_date, unnest([vehicle_a, vehicle_b]) AS a, unnest([vehicle_b, vehicle_a]) AS b
    FROM (SELECT slot::DATE AS fix_date, vehicle_a, vehicle_b FROM {_CLOSE_PAIRS_SQL}
          GROUP BY fix_date, vehicle_a, vehicle_b HAVING count(*) >= 6)),
reach(fix_date, vehicle_id, member) AS (
    SELECT fix_date, a, a FROM links
    UNION
    SELECT r.fix_date, r.vehicle_id, l.b
    FROM reach r JOIN links l ON l.fix_date = r.fix_date AND l.a = r.member)
SELECT fix_date, vehicle_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""
