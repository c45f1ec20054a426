"""Check the reports' physical plans for the properties they need to scale on a cluster."""

from datetime import date

import pytest

from fleetwake.plans import (
    driving,
    enrichment,
    feed,
    fleet,
    maps,
    positions,
    quality,
    routes,
    speeds,
    stage,
    tracks,
    trips,
    visits,
)
from fleetwake.sources.tables import read_table

REPORT_JOBS = [
    driving.harsh_speed_changes,
    driving.vehicle_stops,
    enrichment.enrich_archived_messages,
    enrichment.previous_fix_motion,
    feed.feed_health_by_minute,
    feed.topic_offset_gaps,
    fleet.fleet_rollup,
    maps.speed_heatmap,
    positions.vehicles_within_radius,
    quality.enrichment_coverage,
    quality.position_spikes,
    routes.next_cell_model,
    speeds.avg_speed_trailing,
    speeds.top_vehicles_by_minute,
    stage.sink_reconciliation,
    tracks.track_resample,
    trips.vehicle_trips,
    visits.location_peak_occupancy,
]
UNSCALABLE_PLAN_PATTERNS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_cross_join_single_partition_or_row_wise_udf(
    spark, fleet_dir, plan_of, job
):
    plan = plan_of(job(spark, fleet_dir))
    assert [operator for operator in UNSCALABLE_PLAN_PATTERNS if operator in plan] == []


def test_backfill_pushes_down_date_filters(spark, fleet_dir, plan_of):
    fixes_df = read_table(spark, fleet_dir, "gps_fixes")
    plan = plan_of(enrichment.enrich_days(fixes_df, [date(2025, 2, 28)]))
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert pushed_filters and all(
        "GreaterThanOrEqual(ts" in f and "LessThan(ts" in f for f in pushed_filters
    )


def test_ranking_prunes_columns_and_applies_limit_before_shuffle(
    spark, fleet_dir, plan_of
):
    plan = plan_of(speeds.top_vehicles_by_minute(spark, fleet_dir))
    assert "ReadSchema: struct<vehicle_id:string,ts:timestamp,speed:double>" in plan
    assert "row_number(), 3, Partial" in plan


def test_filter_on_parsed_fields_does_not_reparse_json(spark, fleet_dir, plan_of):
    assert (
        plan_of(stage.sink_reconciliation(spark, fleet_dir)).count(
            "from_json(ArrayType"
        )
        == 1
    )
