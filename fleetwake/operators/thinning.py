"""Spatiotemporal Douglas-Peucker simplification for trips of any length.

An *anchor* is a retained fix, and a *segment* runs from one anchor to the next. The initial anchors
are trip endpoints and fixes that lie too far from the line between their neighbours to ever be
dropped. Each segment is then split at its maximum-error fix until all errors are within tolerance.
Segments too long for one task are split in Spark and the rest in NumPy, using the same rule.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    EARTH_RADIUS_KM,
    CURRENT_POSITION,
    Position,
    haversine_km,
    wrap_longitude,
)
from fleetwake.functions.times import seconds_between
from fleetwake.operators.joins import join_lookup
from fleetwake.operators.sequences import SLICE_KEY, cumulative_frame, preceding_frame
from fleetwake.operators.trips import with_trip_neighbours
from fleetwake.workspace import written

# A dropped fix and its neighbours all lie within the tolerance of one line, and so within twice
# the tolerance of the line between those neighbours. The rest allows for the earth's curvature.
_ANCHOR_TOLERANCE_FACTOR = 2.5
_ROUNDING_MARGIN = 1e-6

# A segment is keyed by the time of its first fix. Its last fix is the ``next`` of its last row.
_SEGMENT_KEY = ["since", "vehicle_id"]


def simplify_track(
    track: DataFrame, tolerance_km: float, fixes_per_task: int
) -> DataFrame:
    """Return ``vehicle_id``, ``trip_start``, ``ts`` and position of the fixes to retain.

    A dropped fix lies within ``tolerance_km`` of the position linearly interpolated in time between
    the retained fixes around it. No segment longer than ``fixes_per_task`` is collected into one
    task; that limit does not change the result.
    """
    limit_km = tolerance_km * (1 - _ROUNDING_MARGIN)
    fixes = _split_long_segments(
        _assign_segments(track, tolerance_km), limit_km, fixes_per_task
    )
    points = F.array_append(F.sort_array(F.collect_list(_point())), F.max("next"))
    segments = fixes.groupBy(*_SEGMENT_KEY, "trip_start").agg(points.alias("points"))

    @F.arrow_udf(segments.schema["points"].dataType)
    def simplify_udf(point_lists: pa.Array) -> pa.Array:
        return _simplify_segments(point_lists, limit_km)

    return segments.select("vehicle_id", "trip_start", F.inline(simplify_udf("points")))


def _point() -> Column:
    return F.struct("ts", *CURRENT_POSITION)


def _interpolation_error_km(left: Column, right: Column) -> Column:
    """Return a fix's distance from its interpolated position between ``left`` and ``right``."""
    fraction = F.try_divide(
        seconds_between(left.ts, "ts"), seconds_between(left.ts, right.ts)
    )
    delta_lat = right.latitude - left.latitude
    delta_lon = wrap_longitude(right.longitude - left.longitude)
    return haversine_km(
        Position(
            left.latitude + fraction * delta_lat, left.longitude + fraction * delta_lon
        ),
        CURRENT_POSITION,
    )


def _assign_segments(track: DataFrame, tolerance_km: float) -> DataFrame:
    """Add ``trip_start``, ``next`` (the fix itself at a trip's end) and segment start ``since``."""
    deviation_km = _interpolation_error_km(F.col("previous"), F.col("next"))
    is_near_line = deviation_km <= _ANCHOR_TOLERANCE_FACTOR * tolerance_km
    anchor_ts = F.when(is_near_line, None).otherwise(F.col("ts"))
    slice_window = cumulative_frame(Window.partitionBy(SLICE_KEY).orderBy("ts"))
    fixes = written(
        with_trip_neighbours(track)
        .withColumn("since", F.max(anchor_ts).over(slice_window))
        .withColumn("next", F.coalesce("next", _point()))
        .drop("previous")
    )
    preceding_window = preceding_frame(
        Window.partitionBy("vehicle_id").orderBy("slice")
    )
    previous_anchor_ts = F.max(F.max("since")).over(preceding_window).alias("carried")
    slices = written(fixes.groupBy(SLICE_KEY).agg(previous_anchor_ts))
    joined = join_lookup(fixes, slices, SLICE_KEY)
    return joined.withColumn("since", F.coalesce("since", "carried")).drop(
        "carried", "slice"
    )


def _split_long_segments(
    fixes: DataFrame, limit_km: float, fixes_per_task: int
) -> DataFrame:
    """Split each oversized segment at its maximum-error fix.

    If that error is within ``limit_km``, drop the segment's interior fixes instead.
    """
    completed = fixes.limit(0)
    exceeds_limit = F.col("error_km") > limit_km
    while True:
        aggregates = [
            F.count("*").alias("size"),
            F.min(_point()).alias("a"),
            F.max("next").alias("b"),
        ]
        segment_stats = fixes.groupBy(_SEGMENT_KEY).agg(*aggregates)
        if segment_stats.filter(F.col("size") > fixes_per_task).isEmpty():
            return completed.unionByName(fixes)
        oversized_segments = written(
            segment_stats.filter(F.col("size") > fixes_per_task)
        )
        joined = join_lookup(fixes, oversized_segments, _SEGMENT_KEY, "left")
        completed = completed.unionByName(
            joined.filter("size IS NULL").select(fixes.columns)
        )
        first_max_error_ts = F.max_by("ts", F.struct("error_km", -F.unix_micros("ts")))
        split_points = written(
            joined.filter("size IS NOT NULL AND ts > since")
            .withColumn("error_km", _interpolation_error_km(F.col("a"), F.col("b")))
            .groupBy(_SEGMENT_KEY)
            .agg(first_max_error_ts.alias("split"), F.max("error_km").alias("error_km"))
        )
        is_in_new_segment = exceeds_limit & (F.col("ts") >= F.col("split"))
        fixes = written(
            join_lookup(fixes, split_points, _SEGMENT_KEY)
            .filter(exceeds_limit | (F.col("ts") == F.col("since")))
            .withColumn(
                "since",
                F.when(is_in_new_segment, F.col("split")).otherwise(F.col("since")),
            )
            .select(fixes.columns)
        )


def _simplify_segments(point_lists: pa.Array, limit_km: float) -> pa.Array:
    """Return the anchors of each point list, excluding the last, which starts the next segment."""
    points = point_lists.flatten()
    offsets = point_lists.offsets.to_numpy() - point_lists.offsets[0].as_py()
    micros = points.field("ts").cast(pa.int64()).to_numpy()
    lat, lon = (np.radians(points.field(name)) for name in CURRENT_POSITION)
    haversine_limit = np.sin(limit_km / (2 * EARTH_RADIUS_KM)) ** 2

    keep_mask = np.zeros(len(points), bool)
    left_bounds = offsets[:-1]
    right_bounds = offsets[1:] - 1
    keep_mask[left_bounds] = True
    while (has_interior := right_bounds - left_bounds > 1).any():
        left_bounds = left_bounds[has_interior]
        right_bounds = right_bounds[has_interior]
        sizes = right_bounds - left_bounds - 1
        starts = np.cumsum(sizes) - sizes
        left = np.repeat(left_bounds, sizes)
        right = np.repeat(right_bounds, sizes)
        interior = left + 1 + np.arange(len(left)) - np.repeat(starts, sizes)

        fraction = (micros[interior] - micros[left]) / (micros[right] - micros[left])
        delta_lon = (lon[right] - lon[left] + np.pi) % (2 * np.pi) - np.pi
        interpolated_lat = lat[left] + fraction * (lat[right] - lat[left])
        lon_term = np.sin((lon[interior] - lon[left] - fraction * delta_lon) / 2) ** 2
        lat_term = np.sin((lat[interior] - interpolated_lat) / 2) ** 2
        error = lat_term + np.cos(lat[interior]) * np.cos(interpolated_lat) * lon_term

        max_error = np.maximum.reduceat(error, starts)
        is_max_error = error == np.repeat(max_error, sizes)
        exceeds_limit = max_error > haversine_limit
        splits = np.minimum.reduceat(np.where(is_max_error, interior, right), starts)[
            exceeds_limit
        ]
        keep_mask[splits] = True
        left_bounds = np.append(left_bounds[exceeds_limit], splits)
        right_bounds = np.append(splits, right_bounds[exceeds_limit])
    output_offsets = np.concatenate([[0], np.cumsum(keep_mask)])
    return pa.ListArray.from_arrays(output_offsets[offsets], points.filter(keep_mask))
