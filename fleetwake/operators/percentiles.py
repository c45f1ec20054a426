"""Exact percentiles of groups of any size.

Spark's ``percentile`` collects all values of a group in one task, which handles regular groups in
one shuffle. For an oversized group, a value range known to contain the target rank is instead
narrowed with a histogram on each pass. Only the bin counts are shuffled, and no task sees more than
a few thousand of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.operators.joins import join_lookup
from fleetwake.operators.sequences import cumulative_frame
from fleetwake.settings import ROWS_PER_SALT_BUCKET
from fleetwake.workspace import checkpoint_dataframe

HISTOGRAM_BINS = 8192


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fraction: float,
    least_size: int = 1,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return ``size`` and interpolated ``percentile`` per group of at least ``least_size`` rows.

    The column must be finite, and keys must not be null. ``df`` is scanned once per pass, so it
    should be cheap to read: a billion well-distributed values in one group take three passes.
    """
    values = df.select(*keys, F.col(column).alias("value"))
    size = F.count("*").alias("size")
    meets_min_size = F.col("size") >= least_size

    def compute_builtin_percentile(group_values: DataFrame) -> DataFrame:
        percentile = F.percentile("value", fraction).alias("percentile")
        return (
            group_values.repartition(*keys)
            .groupBy(*keys)
            .agg(size, percentile)
            .filter(meets_min_size)
        )

    oversized_groups = checkpoint_dataframe(
        values.groupBy(*keys)
        .agg(size, F.min("value").alias("low"), F.max("value").alias("high"))
        .filter(F.col("size") > ROWS_PER_SALT_BUCKET.read(df.sparkSession))
    )
    if oversized_groups.isEmpty():
        return compute_builtin_percentile(values)
    regular_values = join_lookup(values, oversized_groups, keys, "left").filter(
        "size IS NULL"
    )
    oversized_percentiles = _compute_histogram_percentile(
        values, keys, oversized_groups.filter(meets_min_size), fraction, bins
    )
    return compute_builtin_percentile(
        regular_values.select(values.columns)
    ).unionByName(oversized_percentiles)


def _compute_histogram_percentile(
    values: DataFrame,
    keys: Sequence[str],
    groups: DataFrame,
    fraction: float,
    bins: int,
) -> DataFrame:
    """Compute each group's percentile, given its ``size``, ``low`` and ``high`` in ``groups``."""
    search_ranges = groups.withColumns(
        {
            "rank": (F.col("size") - 1) * fraction,
            "below": F.lit(0).cast("long"),
            "within": F.col("size"),
            "next_above": F.col("high"),
        }
    )
    needs_refinement = F.col("low") < F.col("high")
    converged = search_ranges.filter(~needs_refinement)
    while not search_ranges.filter(needs_refinement).isEmpty():
        search_ranges = checkpoint_dataframe(
            _refine_search_ranges(
                values, keys, search_ranges.filter(needs_refinement), bins
            )
        )
        converged = converged.unionByName(search_ranges.filter(~needs_refinement))

    low, rank = F.col("low"), F.col("rank")
    upper = F.when(F.ceil(rank) < F.col("below") + F.col("within"), low).otherwise(
        F.col("next_above")
    )
    percentile = low + (upper - low) * (rank - F.floor(rank))
    return converged.select(*keys, "size", percentile.alias("percentile"))


def _refine_search_ranges(
    values: DataFrame, keys: Sequence[str], search_ranges: DataFrame, bins: int
) -> DataFrame:
    """Narrow each ``low`` to ``high`` range to the histogram bin that contains ``rank``.

    ``below`` and ``within`` count the values below and inside the range; ``next_above`` is the
    smallest value above it, which interpolation may need.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_key = F.when(F.col("within") <= bins, value).otherwise(
        F.floor((value - low) / (high - low) * bins)
    )
    histogram = (
        join_lookup(values, search_ranges, keys)
        .filter(value.between(low, high))
        .groupBy(*keys, "size", "rank", "below", "next_above", bin_key.alias("bin"))
        .agg(
            F.count("*").alias("within"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    below, within = F.col("below"), F.col("within")
    return (
        histogram.withColumns(
            {
                "below": below
                + F.sum(within).over(cumulative_frame(bin_window))
                - within,
                "next_above": F.coalesce(F.lead(low).over(bin_window), "next_above"),
            }
        )
        .filter(F.floor("rank").between(below, below + within - 1))
        .drop("bin")
    )
