"""Skew-resistant window operations over each vehicle's rows in time order.

A factory-default id can hold a third of all fixes, so windows here are partitioned by vehicle
and a short ``slice`` of time. Slice boundaries are handled in one of two ways: nearby rows are
replicated into the adjacent slice, or only the first and last row of every slice go through a
second window per vehicle, whose size scales with the time span rather than the row count.

A *track* is a DataFrame with at most one row per ``vehicle_id`` and ``ts``. A vehicle therefore
has at most a million rows per second of a slice, however many trackers use its id.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwake.functions.times import DAY, seconds_between, shift_time, time_slot
from fleetwake.functions.values import ColumnOrName
from fleetwake.settings import SLICE_SECONDS

SLICE_WIDTHS_S = (600, 60, 10)
HOT_KEY_TASK_FRACTION = 1 / 3

SLICE_KEY = ["slice", "vehicle_id"]

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row of a partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows that precede the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def choose_slice_width(spark: SparkSession) -> int:
    """Return the widest slice that spreads one day of the hottest id over its share of tasks.

    Wider slices have fewer boundaries to handle, so the width shrinks only as parallelism grows.
    The setting ``spark.fleetwake.sliceSeconds`` overrides the choice; no result depends on it.
    """
    partition_counts = [
        int(spark.conf.get(name, None) or 0) for name in _PARTITION_SETTINGS
    ]
    hot_key_tasks = (
        max(spark.sparkContext.defaultParallelism, *partition_counts)
        * HOT_KEY_TASK_FRACTION
    )
    candidate_widths = [
        width for width in SLICE_WIDTHS_S if DAY / width >= hot_key_tasks
    ]
    return SLICE_SECONDS.read(spark) or max(
        candidate_widths, default=min(SLICE_WIDTHS_S)
    )


def repartition_by_slice(track: DataFrame) -> DataFrame:
    """Repartition by time slice and vehicle if the session uses many shuffle partitions.

    Cleaning scatters a track over all partitions. With thousands of them, an aggregation by
    location gains nothing from map-side combining and would shuffle every exploded row.
    """
    width = choose_slice_width(track.sparkSession)
    if width >= max(SLICE_WIDTHS_S):
        return track
    return track.repartition(time_slot("ts", width), "vehicle_id")


def assign_overlapping_slices(
    df: DataFrame, width_s: int, before_s: int = 0, after_s: int = 0
) -> DataFrame:
    """Add ``slice``, extending each slice by ``before_s`` of lookback and ``after_s`` of lookahead.

    A row near a boundary is replicated into the adjacent slice, with ``lent`` true on the copy.
    """
    first_slice, last_slice = (
        time_slot(shift_time("ts", offset_s), width_s)
        for offset_s in (-after_s, before_s)
    )
    sliced = df.withColumn("slice", F.explode(F.sequence(first_slice, last_slice)))
    return sliced.withColumn("lent", F.col("slice") != time_slot("ts", width_s))


def with_previous(
    track: DataFrame, columns: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Add ``slice`` and ``previous``, the ``ts`` and ``columns`` of the vehicle's preceding row.

    ``previous`` is null if that row is more than ``max_gap_s`` older. When slices are wide enough
    to replicate boundary rows, :func:`summarize_runs` can follow without reshuffling the rows.
    """
    width = choose_slice_width(track.sparkSession)
    if width >= 2 * max_gap_s:
        slice_window = Window.partitionBy(SLICE_KEY).orderBy("ts")
        lagged = (
            assign_overlapping_slices(track, width, before_s=max_gap_s)
            .withColumn("previous", F.lag(F.struct("ts", *columns)).over(slice_window))
            .filter(~F.col("lent"))
        )
    else:
        lagged = with_neighbours(track, columns).withColumn(
            "slice", time_slot("ts", width)
        )
    previous_within_gap = F.when(
        seconds_between("previous.ts", "ts") <= max_gap_s, F.col("previous")
    )
    return lagged.select(*track.columns, "slice", previous_within_gap.alias("previous"))


def with_neighbours(track: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``previous`` and ``next``, the vehicle's adjacent rows regardless of the time gap."""
    row = F.struct("ts", *columns)
    slice_window = Window.partitionBy(SLICE_KEY).orderBy("ts")
    neighbours_df = (
        track.withColumn(
            "slice", time_slot("ts", choose_slice_width(track.sparkSession))
        )
        .withColumns(
            {
                "previous": F.lag(row).over(slice_window),
                "next": F.lead(row).over(slice_window),
            }
        )
        .drop("slice")
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("ts")
    boundary_rows = neighbours_df.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(row).over(vehicle_window)),
            "next": F.coalesce("next", F.lead(row).over(vehicle_window)),
        }
    )
    return neighbours_df.filter(~is_boundary).unionByName(boundary_rows)


def summarize_runs(
    df: DataFrame,
    keys: Sequence[str],
    continues: Column,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return one row per run: ``keys``, ``start_ts``, ``end_ts``, ``fix_count`` and ``measures``.

    ``df`` comes from :func:`with_previous` and contains only rows that belong to a run. A row
    extends the preceding run if ``continues`` is true, and otherwise starts a new one. A measure
    pairs an aggregate function with its input column. The function must be able to merge its own
    partial results, as sum, min and max can.
    """
    measures = {
        "end_ts": (F.max, "ts"),
        "fix_count": (F.sum, F.lit(1)),
        **(measures or {}),
    }
    slice_window = Window.partitionBy("slice", *keys)
    run_start = F.when(continues, None).otherwise(F.col("ts"))
    partial_runs = (
        df.withColumn(
            "start_ts",
            F.max(run_start).over(cumulative_frame(slice_window.orderBy("ts"))),
        )
        .groupBy("slice", *keys, "start_ts")
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ]
        )
    )
    # Only a slice's first and last partial run can belong to a longer run. Null their slice to
    # merge them across slices; the runs in between are complete and stay partitioned by slice.
    has_next = F.lead("end_ts").over(slice_window.orderBy("start_ts")).isNotNull()
    is_complete = F.col("start_ts").isNotNull() & has_next
    return (
        partial_runs.withColumn("slice", F.when(is_complete, F.col("slice")))
        .withColumn(
            "start_ts",
            F.max("start_ts").over(cumulative_frame(slice_window.orderBy("end_ts"))),
        )
        .groupBy("slice", *keys, "start_ts")
        .agg(*[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()])
        .drop("slice")
    )


def trailing_sums(track: DataFrame, columns: Sequence[str], width_s: int) -> DataFrame:
    """Compute per-vehicle rolling sums of ``columns`` over ``(ts - width_s, ts]`` for every row.

    A sliding frame would recompute the whole window for each row, and subtracting running totals
    would lose precision on small values after a huge one. Instead a window is split into the head
    of the row's own slice, the tail of the slice in which it begins, and any whole slices between.
    Head and tail are running sums; the tail runs backwards over copies of the rows shifted to the
    time at which they leave the window.
    """
    slice_s = math.gcd(choose_slice_width(track.sparkSession), width_s)
    is_shifted = F.col("delay") > 0
    slice_window = Window.partitionBy(SLICE_KEY)
    forward_frame = cumulative_frame(slice_window.orderBy("ts"))
    backward_frame = cumulative_frame(slice_window.orderBy(F.desc("ts"), "delay"))

    def sum_head_and_tail(name: str) -> Column:
        head = F.sum(F.when(~is_shifted, F.col(name))).over(forward_frame)
        tail = F.sum(F.when(is_shifted, F.col(name)).otherwise(0)).over(backward_frame)
        return head + tail

    sums = (
        track.withColumn("delay", F.explode(F.lit([0, width_s])))
        .withColumn("ts", shift_time("ts", F.col("delay")))
        .withColumn("slice", time_slot("ts", slice_s))
        .withColumns({name: sum_head_and_tail(name) for name in columns})
        .filter(~is_shifted)
    )
    if slice_s < width_s:
        preceding_sums = _sum_preceding_slices(
            track, columns, slice_s, width_s // slice_s - 1
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"earlier_{name}") for name in columns
        }
        sums = sums.join(preceding_sums, SLICE_KEY).withColumns(totals)
    return sums.select("vehicle_id", "ts", *columns)


def _sum_preceding_slices(
    track: DataFrame, columns: Sequence[str], slice_s: int, n_slices: int
) -> DataFrame:
    """Sum each column over the preceding ``n_slices`` per vehicle, as ``earlier_<column>``."""
    preceding_window = (
        Window.partitionBy("vehicle_id").orderBy("slice").rangeBetween(-n_slices, -1)
    )
    sums = [
        F.sum(name).over(preceding_window).alias(f"earlier_{name}") for name in columns
    ]
    return (
        track.groupBy(time_slot("ts", slice_s).alias("slice"), "vehicle_id")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(*SLICE_KEY, *sums)
    )
