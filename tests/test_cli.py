"""Test the CLI and the behavior common to all jobs it exposes."""

import pytest

from fleetwake.cli import find_jobs, main
from fleetwake.plans import enrichment, positions, speeds
from fleetwake.sinks.stores import location_store, vehicle_store
from fleetwake.streaming.end_to_end import END_TO_END_TOTALS_SQL
from tests.building import at, rows_of, write_tables
from tests.comparing import assert_matches_sql
from tests.running import results_ahead

JOBS = find_jobs()
JOBS_COUNTING_STARTING_ZONE = {
    "consumer_job",
    "consume_archived_messages",
    "stream_radius_check",
}


def command(command_line: str) -> None:
    main(command_line.split())


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    with results_ahead(request, spark, empty_dir) as results:
        yield results


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_every_job_handles_empty_tables(empty_results, job):
    expected_rows = 1 if job.__name__ in JOBS_COUNTING_STARTING_ZONE else 0
    assert empty_results[job].result().num_rows == expected_rows


def test_list_describes_every_job(capsys):
    command("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_saves_result(spark, fleet_dir, tmp_path):
    command(f"run latest_position --data-dir {fleet_dir} --save {tmp_path}/result")
    saved = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(saved, positions.LATEST_POSITION_SQL, fleet_dir)


def test_run_passes_parameters_to_job(spark, awkward_dir, tmp_path):
    save_path = f"{tmp_path}/result"
    command(
        f"run top_vehicles_by_minute --data-dir {awkward_dir} --set places=2 --save {save_path}"
    )
    assert set(rows_of(spark.read.parquet(save_path), "place")) == {(1,), (2,)}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("latest_position --topic feed", "batch job"),
        ("latest_position --output-dir out", "writes nothing"),
        ("enricher_job --every 5s", "needs --output-dir"),
        (
            "nearest_vehicles --set cut=2025-03-01",
            "no parameter cut; it has .'places'.",
        ),
        ("enrich_backfill --set rerun_days=2025-03-01,soon", "cannot read rerun_days"),
    ],
)
def test_run_rejects_unsupported_or_invalid_options(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        command(f"run {arguments} --data-dir tables")


def test_enrich_and_consume_end_to_end(spark, fleet_dir, tmp_path):
    command(
        f"enrich --raw {fleet_dir}/location_messages.parquet --enriched {tmp_path}/topic"
        f" --stage {tmp_path}/stage --checkpoint {tmp_path}/enricher"
    )
    command(
        f"consume --enriched {tmp_path}/topic?maxFilesPerTrigger=5 --stores {tmp_path}"
        f" --locations {fleet_dir}/locations.parquet --checkpoint {tmp_path}/consumer"
    )
    assert_matches_sql(
        vehicle_store(spark, str(tmp_path)).read(), END_TO_END_TOTALS_SQL, fleet_dir
    )
    assert location_store(spark, str(tmp_path)).read().count() > 1


def test_repeated_replay_is_enriched_and_reported_exactly_once(spark, tmp_path):
    write_tables(
        tmp_path, gps_fixes=[("a", 48.0, 2.0, at(s)) for s in (0.000001, 1.000001, 2)]
    )
    for _ in range(2):
        command(
            f"replay --fixes {tmp_path}/gps_fixes.parquet --raw {tmp_path}/raw --name march"
        )
    command(
        f"enrich --raw {tmp_path}/raw --enriched {tmp_path}/topic --state-store --wait 600"
        f" --stage {tmp_path}/new/staged_fixes.parquet --checkpoint {tmp_path}/enricher"
    )
    report = speeds.avg_speed_trailing(spark, f"{tmp_path}/new")
    assert rows_of(report, "vehicle_id", "ts", "fix_count") == [("a", 1.000001, 1)]


def test_backfill_processes_only_requested_days(spark, fleet_dir, tmp_path):
    command(
        f"backfill --fixes {fleet_dir}/gps_fixes.parquet --stage {tmp_path} --days 2025-02-28"
    )
    expected_sql = f"SELECT * EXCLUDE (fix_date) FROM ({enrichment.BACKFILLED_SQL})"
    written = spark.read.parquet(str(tmp_path)).drop("fix_date", "batch")
    assert_matches_sql(
        written, f"{expected_sql} WHERE fix_date = '2025-02-28'", fleet_dir
    )
