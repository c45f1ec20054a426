"""Test that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from fleetwake.plans import feed, maps, speeds
from fleetwake.plans.cleaning import VALID_FIXES_SQL
from tests.building import rows_of
from tests.comparing import run_sql


@pytest.fixture(params=["large_fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_vehicles_by_cell(spark, data_dir):
    exact = query_exact_rows(
        f"""SELECT floor(latitude * 100), floor(longitude * 100), period, count(*),
                   count(DISTINCT vehicle_id)
            FROM (SELECT *, unnest([ts::DATE::VARCHAR, 'all']) AS period FROM {VALID_FIXES_SQL})
            GROUP BY ALL""",
        data_dir,
    )
    assert sorted(rows_of(maps.approx_vehicles_by_cell(spark, data_dir))) == [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2)) for row in sorted(exact)
    ]


def test_daily_sketches_stay_small_and_merge_without_double_counting(spark):
    fixes = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("vehicle_id"),
        F.lit(48.0).alias("latitude"),
        F.lit(2.0).alias("longitude"),
        F.timestamp_seconds(F.floor(F.col("id") / 150_000) * 86_400).alias("ts"),
    )
    sketches = maps.build_daily_sketches(fixes)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    estimates = dict(rows_of(maps.estimate_vehicles(sketches), "period", "vehicles"))
    exact = {"1970-01-01": 150_000, "1970-01-02": 150_000, "all": 200_000}
    assert estimates == pytest.approx(exact, rel=0.03)


def test_speed_percentiles(spark, data_dir):
    sql = """SELECT vehicle_id, list(speed ORDER BY speed) FROM staged_fixes
             WHERE isfinite(speed) GROUP BY ALL"""
    sorted_speeds = dict(query_exact_rows(sql, data_dir))
    actual = rows_of(speeds.approx_speed_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (v, len(sorted_speeds[v])) for v in sorted_speeds
    )
    for vehicle, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates, strict=True):
            assert estimate in sorted_speeds[vehicle]
            assert (
                bisect_right(sorted_speeds[vehicle], estimate)
                >= (quantile - 0.005) * count - 1
            )
            assert (
                bisect_left(sorted_speeds[vehicle], estimate)
                <= (quantile + 0.005) * count + 1
            )


def test_heavy_senders(spark, data_dir):
    sql = "SELECT decode(msg_key), count(*) FROM location_messages WHERE msg_key NOTNULL GROUP BY 1"
    exact = dict(query_exact_rows(sql, data_dir))
    total = sum(exact.values())
    actual = rows_of(feed.approx_heavy_senders(spark, data_dir))
    assert {row[0] for row in actual} >= {
        key for key in exact if exact[key] >= 0.001 * total
    }
    for sender, message_count, total_messages in actual:
        assert exact[sender] >= 0.0008 * total and total_messages == total
        assert message_count == pytest.approx(exact[sender], abs=0.0002 * total)


def test_heavy_senders_when_key_cardinality_far_exceeds_counters(spark, tmp_path):
    bucket = F.col("id") % 100_000
    key = (
        F.when(bucket < 33_000, "default")
        .when(bucket < 33_100, "")
        .when(bucket < 33_179, "just too quiet")
        .otherwise(F.col("id").cast("string"))
    )
    messages = (
        spark.range(2_000_000)
        .select("id", key.cast("binary"))
        .toDF("msg_offset", "msg_key")
    )
    messages.write.parquet(f"{tmp_path}/location_messages.parquet")
    assert sorted(rows_of(feed.approx_heavy_senders(spark, str(tmp_path)))) == [
        ("", pytest.approx(2_000, abs=200), 2_000_000),
        ("default", pytest.approx(660_000, abs=200), 2_000_000),
    ]
