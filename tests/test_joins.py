"""Test that lookup joins return the same rows with each strategy and balance skewed join keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetwake.operators.joins import join_lookup
from fleetwake.schemas import STRING, LONG, make_schema
from fleetwake.settings import BROADCAST_LIMIT_BYTES, ROWS_PER_SALT_BUCKET
from tests.building import make_df, largest_partition_fraction, rows_of

SKEWED_ROWS = (
    [("hot", 7)] * 3000 + [(str(n % 50), n) for n in range(1000)] + [(None, 0)] * 200
)
LOOKUP_ROWS = [
    ("hot", 1),
    ("hot", 2),
    ("hot", 9),
    (None, 0),
    *[(str(n), 500) for n in range(40)],
]


@pytest.fixture
def rows(spark, tmp_path):
    """Write the skewed rows to 40 files, so hot-key duplicates span files as in a large table."""
    make_df(spark, SKEWED_ROWS, make_schema(key=STRING, value=LONG)).repartition(
        40
    ).write.parquet(f"{tmp_path}/t")
    return spark.read.parquet(f"{tmp_path}/t")


@pytest.fixture
def lookup(spark):
    return make_df(spark, LOOKUP_ROWS, make_schema(key=STRING, floor=LONG))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("limit", "share"), [(10**6, 100), (100, 100), (100, 10**6)])
def test_every_join_strategy_matches_plain_join(
    settings, rows, lookup, how, limit, share
):
    settings({BROADCAST_LIMIT_BYTES.name: limit, ROWS_PER_SALT_BUCKET.name: share})
    expected = Counter()
    for key, value in SKEWED_ROWS:
        floors = [
            floor
            for lookup_key, floor in LOOKUP_ROWS
            if key and key == lookup_key and value >= floor
        ]
        expected.update(
            (key, value, floor) for floor in floors or [None] * (how == "left")
        )
    joined = join_lookup(rows, lookup, ["key"], how, [F.col("value") >= F.col("floor")])
    assert Counter(rows_of(joined)) == expected


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (100, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    settings, rows, lookup, capsys, limit, strategy
):
    settings({BROADCAST_LIMIT_BYTES.name: limit})
    join_lookup(rows, lookup, ["key"]).explain()
    assert f"{strategy}Join" in capsys.readouterr().out


def test_salting_spreads_hot_key_duplicates_across_partitions(settings, rows, lookup):
    settings(
        {
            BROADCAST_LIMIT_BYTES.name: 0,
            ROWS_PER_SALT_BUCKET.name: 100,
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert largest_partition_fraction(rows.join(lookup.hint("merge"), "key")) > 0.9
    assert largest_partition_fraction(join_lookup(rows, lookup, ["key"])) < 0.35
