"""Tests for the date-partitioned stage table: failed writes, range reports, expiry and erasure."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetwake.cli import main
from fleetwake.plans.retention import erase_vehicles, expire, open_history_table
from fleetwake.schemas import (
    FASTEST_RECORD_SCHEMA,
    STAGED_FIX_SCHEMA,
    SUMMARY_RECORD_SCHEMA,
    STRING,
    make_schema,
)
from fleetwake.sinks import files
from fleetwake.sinks.stores import fastest_store, open_summary_store, vehicle_store
from fleetwake.sinks.tables import (
    Table,
    WriteId,
    open_stage_table,
    open_job_stage_table,
)
from fleetwake.sources.tables import read_stage
from fleetwake.streaming.stage_report import summarize_date_range
from tests.building import at, make_df, rows_of

DAY = 86_400
MARCH = {day: date(2025, 3, day) for day in range(1, 5)}


def make_stage_df(spark, *rows):
    """Build a stage DataFrame from (vehicle ID, seconds after noon on March 1, speed) tuples."""
    fixes = [
        (vehicle_id, 48.0, 2.0, at(seconds), 1.0, speed)
        for vehicle_id, seconds, speed in rows
    ]
    return make_df(spark, fixes, STAGED_FIX_SCHEMA)


@pytest.fixture
def stage(spark, tmp_path):
    table = open_job_stage_table(spark, str(tmp_path))
    daily_rows = [("a", day * DAY, 10.0 + day) for day in range(3)]
    table.append(make_stage_df(spark, *daily_rows), WriteId("load"))
    return table


def test_write_interrupted_between_partitions_is_not_visible(spark, stage, monkeypatch):
    df = make_stage_df(spark, ("b", 0, 1.0), ("b", DAY, 1.0))
    original_move = files.Folder.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(files.Folder, "move", move_then_fail)
        stage.append(df, WriteId("load", 1))
    [orphan_dir] = stage.unused()
    assert (
        list(Path(orphan_dir).glob("*.parquet"))
        and read_stage(spark, stage.path).count() == 3
    )
    for _ in range(2):
        stage.append(df, WriteId("load", 1))
    assert read_stage(spark, stage.path).count() == 5


def test_report_reads_only_partitions_in_date_range(spark, stage):
    report_df = summarize_date_range(spark, stage.path, MARCH[2], MARCH[2])
    assert {Path(file).parents[1].name for file in report_df.inputFiles()} == {
        "fix_date=2025-03-02"
    }
    assert rows_of(report_df) == [("a", 1, 1, 11)]
    assert rows_of(summarize_date_range(spark, stage.path, first=MARCH[2])) == [
        ("a", 2, 2, 11.5)
    ]


def test_report_filters_plain_parquet_by_date_range(spark, stage, tmp_path):
    stage.read().write.parquet(f"{tmp_path}/plain")
    main(
        f"report --stage {tmp_path}/plain --last 2025-03-02 --save {tmp_path}/report".split()
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/report")) == [("a", 2, 2, 10.5)]


def test_delta_stage_is_read_through_connector_with_partition_pruning(
    spark, stage, monkeypatch, capsys
):
    # Use plain Parquet in place of the Delta connector.
    monkeypatch.setattr("fleetwake.sinks.tables.DELTA_FORMAT", "parquet")
    delta_table = open_stage_table(spark, f"{stage.path}_delta", "delta")
    delta_table.append(stage.read(), WriteId("copy"))
    Path(delta_table.path, "_delta_log").mkdir()
    report_df = summarize_date_range(spark, delta_table.path, MARCH[2], MARCH[2])
    report_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(fix_date" in capsys.readouterr().out
    assert rows_of(report_df) == [("a", 1, 1, 11)]


def test_compaction_lists_files_from_previous_runs_as_unused_without_deleting(
    stage, monkeypatch, capsys
):
    original_rows = sorted(rows_of(stage.read()))
    monkeypatch.setattr(files, "_made_by_this_run", set())
    for _ in range(2):
        main(f"merge --stage {stage.path} --days 2025-03-01".split())
        assert sorted(rows_of(stage.read())) == original_rows
    main(["unused", stage.path])
    [path] = capsys.readouterr().out.split()
    shutil.rmtree(path)
    assert "batch=load-0" in path and sorted(rows_of(stage.read())) == original_rows


def test_retried_expiry_does_not_double_count_after_late_rows(spark, stage, tmp_path):
    class FailingSwapTable(Table):
        def swap(self, parts, rows, notes=None):
            raise OSError("lost")

    history = open_history_table(spark, str(tmp_path / "history"))
    retained_files = stage.read(first=MARCH[3]).inputFiles()
    with pytest.raises(OSError, match="lost"):
        expire(FailingSwapTable(**vars(stage)), history, MARCH[3])
    stage.append(
        make_stage_df(spark, ("a", 1, 30.0), ("a", 2, float("nan"))), WriteId("late")
    )
    for _ in range(2):
        main(
            f"expire --stage {stage.path} --history {history.path} --before 2025-03-03".split()
        )
    assert sorted(rows_of(history.read())) == [
        ("a", 0, MARCH[1], 3, 3, 2, 40, 30),
        ("a", DAY, MARCH[2], 1, 1, 1, 11, 11),
    ]
    assert stage.read().inputFiles() == retained_files


def test_erasure_removes_vehicle_from_all_files_and_recomputes_fastest(
    spark, stage, tmp_path
):
    store_dir = str(tmp_path)
    history = open_history_table(spark, str(tmp_path / "history"))
    extra_df = make_stage_df(
        spark, ("old", 5, 90.0), ("old", DAY, 90.0), ("b", DAY, 11.0)
    )
    stage.append(extra_df, WriteId("more"))
    expire(stage, history, MARCH[2])
    summary_store = open_summary_store(spark, store_dir)
    fastest_vehicle_store = fastest_store(spark, store_dir)
    for vehicle_id in ("old", "a"):
        summary_store.upsert(
            make_df(spark, [(vehicle_id, 1.0, 2.0, at(0))], SUMMARY_RECORD_SCHEMA)
        )
    fastest_rows = [
        (f"2025-03-02T12:0{n}:00", vehicle_id, 90.0)
        for n, vehicle_id in enumerate(["old", "old", "b"])
    ]
    fastest_vehicle_store.seed(make_df(spark, fastest_rows, FASTEST_RECORD_SCHEMA))

    ids_df = make_df(spark, [("old",), (None,)], make_schema(vehicle_id=STRING))
    snapshots = []
    for _ in range(2):
        assert (
            erase_vehicles(
                ids_df,
                stage,
                fastest_vehicle_store,
                [vehicle_store(spark, store_dir), history],
            )
            == []
        )
        snapshots.append(
            {file: pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")}
        )
    assert snapshots[0].keys() == snapshots[1].keys()
    assert {
        id for t in snapshots[0].values() for id in t["vehicle_id"].to_pylist()
    } == {"a", "b"}
    assert rows_of(summary_store.read()) == [("a", 1, 2, 0)]
    assert sorted(rows_of(fastest_vehicle_store.read())) == [
        (fastest_rows[0][0], "a", 11),
        fastest_rows[2],
    ]


def test_erasure_exits_with_error_while_files_from_previous_runs_remain(
    spark, stage, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_made_by_this_run", set())
    stage.read().write.parquet(f"{tmp_path}/ids")
    with pytest.raises(SystemExit, match="complete only once"):
        main(
            f"erase --ids {tmp_path}/ids --stage {stage.path} --stores {tmp_path}".split()
        )
    assert stage.read().isEmpty() and len(stage.unused()) == 3
