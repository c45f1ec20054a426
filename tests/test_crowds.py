"""Test encounters and convoys on dense clusters, where many vehicles share one location."""

import random

import pytest
from pyspark.sql import functions as F

from fleetwake.operators.proximity import close_pairs, find_guaranteed_close_pairs
from fleetwake.plans import encounters
from fleetwake.sources.tables import read_table
from tests.building import KM_PER_DEGREE, at, make_df, write_tables
from tests.comparing import assert_matches_sql


def standing(vehicle_id, north_km, slots):
    return [
        (vehicle_id, 48 + north_km / KM_PER_DEGREE, 2.0, at(10 * slot))
        for slot in slots
    ]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_depot_convoys_are_independent_of_cluster_size_threshold(
    spark, tmp_path, crowd
):
    rng, fixes = random.Random(1), []
    for i in range(60):
        depot_km = rng.choice([0.0, 0.18, 5.0])
        fixes += standing(f"parked{i}", depot_km + rng.uniform(0, 0.005), range(8))
    fixes += standing("between the first two", 0.092, range(1, 7))
    fixes += standing("leaves too early", 5.0, range(5))
    fixes += standing("moves to the edge", 5.0, range(3))
    fixes += standing("moves to the edge", 5.09, range(3, 6))
    fixes += standing("sees two depots", 0.0, range(4))
    fixes += standing("sees two depots", 5.0, range(4, 8))
    data_dir = write_tables(tmp_path, gps_fixes=fixes)
    positions = encounters.get_slot_positions(read_table(spark, data_dir, "gps_fixes"))
    convoys = encounters.find_convoys(positions, crowd)
    assert_matches_sql(convoys, encounters.CONVOYS_SQL, data_dir)
    assert tuple(convoys.agg(F.count_distinct("group_id"), F.count("*")).first()) == (
        2,
        62,
    )


def test_convoys_match_reference_sql_when_cluster_membership_changes(spark, tmp_path):
    rng, fixes = random.Random(2), []
    for i in range(150):
        for slot in rng.sample(range(16), rng.randint(4, 10)):
            fixes += standing(f"v{i}", rng.choice([0.0, 0.0, 0.0, 0.15, i]), [slot])
    data_dir = write_tables(tmp_path, gps_fixes=fixes)
    positions = encounters.get_slot_positions(read_table(spark, data_dir, "gps_fixes"))
    convoys = encounters.find_convoys(positions, crowd=5)
    assert_matches_sql(convoys, encounters.CONVOYS_SQL, data_dir)
    assert not convoys.isEmpty()


def test_dense_cluster_is_connected_without_generating_all_pairs(spark):
    fixes = make_df(spark, [(f"v{i}", 0.5, 0.5, at(0)) for i in range(20_000)])
    points = encounters.get_slot_positions(fixes).withColumn("depot", F.lit("one"))
    assert find_guaranteed_close_pairs(points, 0.1, 1, "depot").count() == 19_999
    assert close_pairs(points, 0.1, party="depot").isEmpty()


@pytest.mark.parametrize(
    ("slot", "latitude", "members"),
    [
        ("step", "if(step = id % 8, 0, 1 + id / 300)", 0),
        ("id div 500 + step", "id % 7 / 1e5", 12_000),
    ],
    ids=["all pass through 0, 0", "a depot whose smallest id leaves in every slot"],
)
def test_changing_clusters_avoid_pair_explosion(
    spark, monkeypatch, slot, latitude, members
):
    def close_pairs_with_count_check(*args):
        pairs = close_pairs(*args)
        assert pairs.count() < 12_000
        return pairs

    monkeypatch.setattr(encounters, "close_pairs", close_pairs_with_count_check)
    steps = spark.range(12_000).selectExpr("id", "explode(sequence(0L, 7L)) AS step")
    positions = steps.selectExpr(
        slot, "format_string('%05d', id)", f"double({latitude})", "0d"
    )
    convoys = encounters.find_convoys(
        positions.toDF("slot", "vehicle_id", "latitude", "longitude")
    )
    assert (
        convoys.count()
        == convoys.filter(F.col("group_size") == members).count()
        == members
    )
