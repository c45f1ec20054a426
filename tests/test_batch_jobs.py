"""Batch jobs that audit or write: running them again must be safe."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from fleetwake.plans import enrichment, feed, maps, quality, stage, store_upkeep, tracks
from fleetwake.schemas import MESSAGE_SCHEMA, VEHICLE_RECORD_SCHEMA
from fleetwake.sinks.stores import fastest_store, vehicle_store
from fleetwake.sinks.tables import open_job_stage_table
from fleetwake.sources.tables import read_table
from tests.building import at, make_df, rows_of, write_tables
from tests.comparing import assert_tables_equal

IDEMPOTENT_JOBS = [
    enrichment.enrich_backfill,
    quality.validate_fixes,
    stage.stage_catch_up,
    stage.stage_compaction,
    store_upkeep.upsert_summary_fields,
    store_upkeep.vehicle_summary_rebuild,
    store_upkeep.vehicle_totals_accumulate,
    tracks.trip_tracks_export,
    maps.approx_vehicles_by_cell,
]
OVERWRITING_JOBS = [
    enrichment.enrich_backfill,
    maps.approx_vehicles_by_cell,
    quality.validate_fixes,
    stage.stage_compaction,
    tracks.trip_tracks_export,
]


@pytest.mark.parametrize("job", OVERWRITING_JOBS, ids=lambda job: job.__name__)
def test_a_rerun_on_changed_input_leaves_nothing_of_the_first_run(
    spark, tmp_path_factory, job
):
    def data_dir(latitude, *seconds):
        fixes = [("a", latitude, 2.0, at(second)) for second in seconds]
        staged = [(*fix, 0.0, 0.0) for fix in fixes]
        return write_tables(
            tmp_path_factory.mktemp("in"), gps_fixes=fixes, staged_fixes=staged
        )

    two_days = data_dir(48.0, 0, 1, 86_400, 86_401)
    one_day = data_dir(49.0, 0, 1)
    output = str(tmp_path_factory.mktemp("out"))
    job(spark, two_days, output)
    assert_tables_equal(
        job(spark, one_day, output).toArrow(), job(spark, one_day).toArrow()
    )
    assert job(spark, data_dir(0.0), output).isEmpty()


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS, ids=lambda job: job.__name__)
def test_a_second_run_into_the_same_folder_changes_nothing(
    spark, awkward_dir, tmp_path, job
):
    first = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_tables_equal(job(spark, awkward_dir, str(tmp_path)).toArrow(), first)


def test_a_backfill_replaces_only_the_days_asked_for(spark, tmp_path):
    def fixes(latitude):
        seconds = [43_198, 43_199, 43_200, 129_599, 129_600]
        return make_df(spark, [("a", latitude, 2.0, at(second)) for second in seconds])

    path = str(tmp_path / "stage")
    enrichment.backfill(fixes(48.0), path)
    table = enrichment.backfill(fixes(49.0), path, [date(2025, 3, 2)])
    assert sorted(rows_of(table, "ts", "fix_date", "latitude")) == [
        (43_199, date(2025, 3, 1), 48),
        (43_200, date(2025, 3, 2), 49),
        (129_600, date(2025, 3, 3), 48),
    ]
    emptied = enrichment.backfill(fixes(91.0), path, [date(2025, 3, 3)])
    assert sorted(rows_of(emptied, "ts")) == [(43_199,), (43_200,)]


def test_compaction_leaves_one_file_for_each_small_day(spark, fleet_dir):
    files = stage.stage_compaction(spark, fleet_dir).inputFiles()
    per_day = Counter(Path(file).parents[1].name for file in files)
    assert set(per_day.values()) == {1} and all(
        name.startswith("fix_date=") for name in per_day
    )


def test_a_second_catch_up_inserts_nothing(spark, awkward_dir, tmp_path):
    table = open_job_stage_table(spark, str(tmp_path))
    messages = read_table(spark, awkward_dir, "enriched_messages")
    assert stage.catch_up(table, messages) == table.read().count() > 0
    assert stage.catch_up(table, messages) == 0


def test_offset_gaps_are_found_within_and_across_blocks(spark):
    block = 2**20
    places = [(0, 5), (0, 7), (0, block - 1), (0, block), (0, 9 * block), (1, 6)]
    messages = make_df(
        spark,
        [(offset, part, None, None, at(0)) for part, offset in places],
        MESSAGE_SCHEMA,
    )
    assert sorted(rows_of(feed.find_offset_gaps(messages).drop("arrived_at"))) == [
        (0, 6, 1),
        (0, 8, block - 9),
        (0, block + 1, 8 * block - 1),
    ]


def test_merging_again_keeps_every_winner(spark, awkward_dir, tmp_path):
    first = store_upkeep.fastest_store_merge(spark, awkward_dir, str(tmp_path))
    second = store_upkeep.fastest_store_merge(spark, awkward_dir, str(tmp_path))
    assert set(rows_of(first, "outcome")) == {("inserted",), ("replaced",), ("kept",)}
    assert set(rows_of(second, "outcome")) == {("kept",)}
    stored = fastest_store(spark, str(tmp_path)).read()
    assert_tables_equal(stored.toArrow(), first.drop("outcome").toArrow())


def test_a_rebuild_drops_vehicles_that_the_stage_table_lacks(
    spark, awkward_dir, tmp_path
):
    store = vehicle_store(spark, str(tmp_path))
    store.seed(make_df(spark, [("scrapped", 1.0, 1.0)], VEHICLE_RECORD_SCHEMA))
    store_upkeep.vehicle_summary_rebuild(spark, awkward_dir, str(tmp_path))
    vehicles = rows_of(store.read(), "vehicle_id")
    assert ("default",) in vehicles and ("scrapped",) not in vehicles
