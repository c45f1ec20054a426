"""Helpers for applying NumPy and Python functions to a column in small Arrow batch slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes the values of a slice and returns one array or list per result column.
SliceFunction = Callable[[pa.Array], Sequence]

_SLICE_LENGTH = 2**21


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a join key that distinguishes rows even when ``doc_id`` is null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    )


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    result_ddl: str,
    make_slice_fn: Callable[[], SliceFunction],
) -> DataFrame:
    """Apply :func:`map_slices` to the full, sanitized text of every row."""
    return map_slices(docs, sanitized_text(), keep, result_ddl, make_slice_fn)


def map_slices(
    df: DataFrame,
    input_col: Column,
    keep: Sequence[str],
    result_ddl: str,
    make_slice_fn: Callable[[], SliceFunction],
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``result_ddl`` columns computed from ``input_col``.

    ``input_col`` must hold non-null strings or arrays. ``make_slice_fn`` is called once per
    non-empty task. The function it returns receives about two million bytes or elements at a time
    and never a partial value, so task memory depends on the longest value, not on the row count.
    A result column replaces a ``keep`` column of the same name; other columns are not read.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_columns = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    output_columns = [*passthrough_columns, *result_schema.names]
    result_types = to_arrow_schema(result_schema).types

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slice_fn = None
        for batch in batches:
            for start, end in slice_bounds(batch.columns[-1]):
                slice_fn = slice_fn or make_slice_fn()
                *passthrough_arrays, inputs = batch.slice(start, end - start).columns
                outputs = [
                    pa.array(*values_and_type)
                    for values_and_type in zip(
                        slice_fn(inputs), result_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *outputs], names=output_columns
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform_batches(batches)
        # Python workers are reused across tasks, and idle ones would otherwise retain freed memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    input_df = df.select(*passthrough_columns, input_col.alias("_values"))
    return input_df.mapInArrow(
        process_partition, StructType([*input_df.schema[:-1], *result_schema])
    )


def slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` bounds of slices of texts or arrays small enough to process whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // _SLICE_LENGTH
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``, or else by matrix row."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. ``offsets`` must span all of ``values``."""
    sums = np.zeros(len(offsets) - 1)
    is_non_empty = offsets[1:] > offsets[:-1]
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums
