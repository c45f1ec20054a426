"""Fit a constant-velocity model in a sliding window around each fix, vectorised over Arrow batches.

Arrays have one row per fix and one column per neighbour, with the fix itself in the middle column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fleetwake.functions.geo import AXES, CURRENT_POSITION
from fleetwake.functions.times import HOUR, MICROS_PER_SECOND
from fleetwake.functions.values import MAX_PLAUSIBLE_SPEED, MOVING_SPEED
from fleetwake.operators.cubes import with_cartesian_coordinates
from fleetwake.operators.sequences import assign_overlapping_slices
from fleetwake.schemas import DOUBLE, STRING, LONG, make_schema

NEIGHBOURS_PER_SIDE = 3
NEIGHBOUR_WINDOW_S = 15
# A neighbour at this time offset has half the weight of the fix itself.
HALF_WEIGHT_S = 2.0
MAX_STEP_S = 60

# A segment is one hour of one tracker's data plus overlap margins: a few thousand fixes at most.
_SEGMENT_KEY = ["slice", "tracker", "vehicle_id"]
_FITTED_SCHEMA = make_schema(
    vehicle_id=STRING,
    tracker=LONG,
    micros=LONG,
    **dict.fromkeys([*CURRENT_POSITION, *AXES, "speed", "distance_km"], DOUBLE),
    is_outlier=BooleanType(),
)


def fit_motion(track: DataFrame) -> DataFrame:
    """Add the fitted ``x``, ``y``, ``z``, ``speed`` and ``distance_km``, and ``is_outlier``.

    ``track`` must have at most one fix per second for each ``vehicle_id`` and ``tracker``. A fix is
    an outlier if reaching most of its neighbours implies an implausible speed. Outliers get zero
    weight in every fit.
    """
    margin_s = 2 * NEIGHBOUR_WINDOW_S
    segments = (
        assign_overlapping_slices(track, HOUR, MAX_STEP_S + margin_s, margin_s)
        .select(
            *_SEGMENT_KEY,
            F.unix_micros("ts").alias("micros"),
            *CURRENT_POSITION,
            "lent",
        )
        .repartition(*_SEGMENT_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY, "micros")
    )
    fitted_df = with_cartesian_coordinates(segments).mapInArrow(
        _fit_batches, _FITTED_SCHEMA
    )
    return fitted_df.withColumn("ts", F.timestamp_micros("micros")).drop("micros")


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit sorted batches, buffering the last segment of each as it may continue in the next."""
    buffered = []
    for batch in batches:
        fixes = pa.concat_batches([*buffered, batch])
        segment_ids = _assign_segment_ids(fixes)
        split_idx = np.searchsorted(segment_ids, segment_ids[-1])
        buffered = [fixes[split_idx:]]
        if split_idx:
            yield _fit(fixes[:split_idx], segment_ids[:split_idx])
    for fixes in buffered:
        yield _fit(fixes, _assign_segment_ids(fixes))


def _assign_segment_ids(fixes: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        np.asarray(pc.not_equal(fixes[key][1:], fixes[key][:-1]))
        for key in _SEGMENT_KEY
    ]
    return np.concatenate([[0], np.any(key_changes, axis=0).cumsum()])


def _fit(fixes: pa.RecordBatch, segment_ids: np.ndarray) -> pa.RecordBatch:
    micros = fixes["micros"].to_numpy()
    points = np.column_stack([fixes[axis] for axis in AXES])

    unclipped_idx = np.arange(len(fixes))[:, None] + range(
        -NEIGHBOURS_PER_SIDE, NEIGHBOURS_PER_SIDE + 1
    )
    window_idx = unclipped_idx.clip(0, len(fixes) - 1)
    is_same_segment = (window_idx == unclipped_idx) & (
        segment_ids[window_idx] == segment_ids[:, None]
    )
    elapsed_s = (micros[window_idx] - micros[:, None]) / MICROS_PER_SECOND
    displacements = points[window_idx] - points[:, None]
    is_in_window = is_same_segment & (np.abs(elapsed_s) <= NEIGHBOUR_WINDOW_S)

    votes = np.where(
        _is_plausible_move(np.linalg.norm(displacements, axis=2), elapsed_s), 1, -1
    )
    is_outlier = (votes * (is_in_window & (elapsed_s != 0))).sum(1) < 0
    weights = (is_in_window & ~is_outlier[window_idx]) / (
        1 + (elapsed_s / HALF_WEIGHT_S) ** 4
    )
    offset, velocity = _fit_lines(elapsed_s, displacements, weights)
    fitted_points = points + offset
    speed = np.linalg.norm(velocity, axis=1) * HOUR

    prev_col = NEIGHBOURS_PER_SIDE - 1
    step_km = np.linalg.norm(
        fitted_points - fitted_points[window_idx[:, prev_col]], axis=1
    )
    step_s = np.where(is_same_segment[:, prev_col], -elapsed_s[:, prev_col], np.inf)
    is_valid_step = (step_s <= MAX_STEP_S) & _is_plausible_move(step_km, step_s)
    is_parked = (speed < MOVING_SPEED) & (step_km * HOUR < MOVING_SPEED * step_s)
    estimates = {
        **dict(zip(AXES, fitted_points.T, strict=True)),
        "speed": speed,
        "distance_km": np.select([~is_valid_step, is_parked], [np.nan, 0.0], step_km),
        "is_outlier": is_outlier,
    }
    columns = {
        name: fixes[name] for name in _FITTED_SCHEMA.names if name not in estimates
    }
    columns |= {
        name: pa.array(values, from_pandas=True) for name, values in estimates.items()
    }
    return pa.record_batch(columns).filter(pc.invert(fixes["lent"]))


def _is_plausible_move(distance_km: np.ndarray, elapsed_s: np.ndarray) -> np.ndarray:
    return distance_km * HOUR <= MAX_PLAUSIBLE_SPEED * np.abs(elapsed_s)


def _fit_lines(
    elapsed_s: np.ndarray, displacements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fix's offset and velocity from a weighted least-squares fit to its neighbours.

    The offset is NaN if no neighbour has positive weight; the velocity is NaN if fewer than two do.
    """
    total_weight = weights.sum(1, keepdims=True)
    norm_weights = weights / np.where(total_weight > 0, total_weight, np.nan)
    mean_time = (norm_weights * elapsed_s).sum(1, keepdims=True)
    time_variance = (norm_weights * (elapsed_s - mean_time) ** 2).sum(1, keepdims=True)
    slope_weights = (
        norm_weights
        * (elapsed_s - mean_time)
        / np.where(time_variance > 1e-9, time_variance, np.nan)
    )
    velocity = np.einsum("fn,fna->fa", slope_weights, displacements)
    return (
        np.einsum("fn,fna->fa", norm_weights, displacements)
        - np.nan_to_num(velocity) * mean_time,
        velocity,
    )
