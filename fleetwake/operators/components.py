"""Connected components by iterative graph contraction.

In each iteration, tasks find the local components of each batch of edges, every vertex picks the
candidate leader with the lowest rank, and the edges are remapped to connect leaders. Leaders are
ranked by a reseeded hash each time, so even a long chain loses a constant fraction of its vertices
per iteration and the number of iterations is logarithmic.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.operators.joins import join_salted
from fleetwake.schemas import LONG, make_schema
from fleetwake.workspace import checkpoint_dataframe, materialize_compacted


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` and its ``component``, given undirected edges (``a``, ``b``).

    Vertices are structs of primitive, non-null fields. Each component is identified by an
    arbitrary one of its vertices.
    """
    members = None
    for seed in count():
        candidates = materialize_compacted(_propose_leaders(edges, seed))
        assignments = materialize_compacted(
            candidates.groupBy("vertex").agg(
                F.min_by("leader", "rank").alias("component"),
                (F.min("leader") != F.max("leader")).alias("is_contested"),
            )
        )
        leaders = assignments.select("vertex", "component")
        members = (
            leaders
            if members is None
            else _replace_with_leader(members, "component", leaders)
        )
        if assignments.filter("is_contested").isEmpty():
            return members
        edges = (
            _replace_with_leader(
                _replace_with_leader(candidates, "vertex", leaders), "leader", leaders
            )
            .select(F.least("vertex", "leader"), F.greatest("vertex", "leader"))
            .toDF("a", "b")
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )


def with_component_totals(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add per-``component`` aggregates by join; a window would send each component to one task."""
    members = checkpoint_dataframe(members)
    return join_salted(
        members, members.groupBy("component").agg(*agg_exprs), ["component"]
    )


def _propose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return a candidate ``leader`` and its ``rank`` for each ``vertex`` in each Arrow batch."""
    vertex_type = edges.schema["a"].dataType
    ranks = {f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    return (
        edges.hint("rebalance", "a")
        .sortWithinPartitions("a")
        .withColumns(ranks)
        .mapInArrow(
            _propose_leaders_per_batch,
            make_schema(vertex=vertex_type, leader=vertex_type, rank=LONG),
        )
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the vertex in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.toDF(column, "moved_to")
    remapped_df = df.join(leader_lookup, column, "left").withColumn(
        column, F.coalesce("moved_to", column)
    )
    return remapped_df.select(df.columns)


def _propose_leaders_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the minimum-rank vertex it is connected to within a batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]])
        ranks = np.concatenate([batch["a_rank"], batch["b_rank"]])
        field_codes = [
            field.dictionary_encode().indices for field in endpoints.flatten()
        ]
        _, first_idx, vertex_ids = np.unique(
            np.column_stack([ranks, *field_codes]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        leader_idx = first_idx[
            _min_connected_vertex(len(first_idx), *vertex_ids.reshape(2, -1))
        ]
        yield pa.record_batch(
            {
                "vertex": endpoints.take(first_idx),
                "leader": endpoints.take(leader_idx),
                "rank": ranks[leader_idx],
            }
        )


def _min_connected_vertex(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex in ``range(num_vertices)`` with the smallest vertex in its component."""
    labels = np.arange(num_vertices)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
