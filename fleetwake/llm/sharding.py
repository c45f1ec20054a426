"""Co-locate linked documents in evenly sized shards using balanced label propagation.

Based on Ugander and Backstrom (2013). Each iteration uses joins to count every document's
neighbours per shard and requests a move to the shard with the most. Only the request counts per
shard pair are collected to the driver. They are converted to quotas that respect shard capacity,
and each quota goes to the highest-gain requests. Unlinked documents skip propagation and fill the
remaining capacity.

Every move reduces the edge cut by at least one, so the loop always terminates. It stops when no
move can be granted.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.numbering import with_row_number
from fleetwake.operators.joins import Lookup, join_lookup
from fleetwake.workspace import materialize_compacted

# A group is large if this many groups of its size would fill a shard's share of linked documents.
_LARGE_GROUPS_PER_SHARD = 100


def assign_shards(docs: DataFrame, links: DataFrame, n_shards: int) -> DataFrame:
    """Return ``doc_id``, ``shard`` and ``slot`` (consecutive from 0 per shard) for every document.

    Shard sizes differ by at most one row, and few of the undirected ``links`` between the ids ``a``
    and ``b`` cross shards. A group too large for one shard fills it and overflows into others.

    Rows are deduplicated by ``doc_id``, with all null ids treated as one document. Duplicate links
    count once; self-links and links to null or unknown ids are ignored. Ties are broken by id
    hashes, so the result is deterministic for the same settings. Empty input returns no rows, and
    other columns, including the text, are not read.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ids = materialize_compacted(docs.select("doc_id").distinct())
    capacity = _split_evenly(ids.count(), n_shards)
    edges = materialize_compacted(_edges(links, ids))
    anchor = F.least("doc_id", F.min("neighbour")).alias("anchor")
    linked = materialize_compacted(edges.groupBy("doc_id").agg(anchor))

    assignments = materialize_compacted(_assign_initial_shards(linked, n_shards))
    for iteration in count():
        updated = _propagate_labels(assignments, edges, capacity, iteration)
        if updated is None:
            break
        assignments = updated

    unlinked = materialize_compacted(ids.join(linked, "doc_id", "anti"))
    all_assignments = materialize_compacted(
        assignments.union(
            _fill_shards(
                unlinked, capacity - _count_rows_per_shard(assignments, n_shards)
            )
        )
    )
    return with_row_number(all_assignments, "slot", ["shard"])


def link_equal_values(df: DataFrame, column: str) -> DataFrame:
    """Link each document (``a``) to the smallest ``doc_id`` (``b``) with the same ``column`` value."""
    hubs = df.groupBy(column).agg(
        F.min("doc_id").alias("b"), F.count("*").alias("n_rows")
    )
    hubs = materialize_compacted(hubs.filter("n_rows > 1").select(column, "b"))
    links = join_lookup(df.select(F.col("doc_id").alias("a"), column), hubs, [column])
    return links.filter("a != b").select("a", "b")


def grant_quotas(requests: np.ndarray, free_slots: np.ndarray) -> np.ndarray:
    """Return how many of ``requests[source, target]`` may move, given each shard's ``free_slots``.

    Requests in opposite directions are swapped and need no spare capacity. The rest use the
    available slots, including those freed by granted moves.
    """
    granted = np.minimum(requests, requests.T)
    free_slots = free_slots.copy()
    for _ in free_slots:
        pending = np.argwhere((requests > granted) & (free_slots > 0))
        if not len(pending):
            break
        for source, target in pending:
            n_moves = min(
                requests[source, target] - granted[source, target], free_slots[target]
            )
            granted[source, target] += n_moves
            free_slots[source] += n_moves
            free_slots[target] -= n_moves
    return granted


def _assign_initial_shards(linked: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards evenly, keeping large ``anchor`` groups contiguous and randomising the rest.

    If scattered, two groups could converge on the same shard. Once it is full, no single move can
    separate them.
    """
    n_linked = linked.count()
    group_sizes = linked.groupBy("anchor").count()
    large_groups = group_sizes.filter(
        F.col("count") * _LARGE_GROUPS_PER_SHARD * n_shards >= n_linked
    )
    sort_keys = materialize_compacted(
        large_groups.select("anchor", F.xxhash64("anchor").alias("run"))
    )
    keyed_docs = join_lookup(linked, sort_keys, ["anchor"], "left").fillna({"run": 0})
    return _fill_shards(keyed_docs, _split_evenly(n_linked, n_shards), ["run"])


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacity: np.ndarray, seed: int
) -> DataFrame | None:
    """Run one iteration and return the new assignments, or None if no move can be granted."""
    edge_shards = materialize_compacted(_with_shards(edges, assignments))
    pending = materialize_compacted(_build_move_requests(edge_shards, seed))
    free_slots = capacity - _count_rows_per_shard(assignments, len(capacity))
    while not pending.isEmpty():
        moves = materialize_compacted(_drop_conflicting_moves(pending, edge_shards))
        pair_counts = moves.groupBy("shard", "target").count()
        requests = np.zeros((len(capacity), len(capacity)), np.int64)
        for source, target, n_moves in pair_counts.collect():
            requests[source, target] = n_moves
        granted = grant_quotas(requests, free_slots)
        if granted.any():
            if (granted < requests).any():
                moves = _apply_move_quotas(moves, granted)
            with_targets = assignments.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            shard = F.coalesce("target", "shard").alias("shard")
            return materialize_compacted(with_targets.select("doc_id", shard))
        # Drop requests that lack capacity so they do not block others that would fit.
        pending = materialize_compacted(
            pending.join(F.broadcast(pair_counts), ["shard", "target"], "anti")
        )
    return None


def _apply_move_quotas(moves: DataFrame, granted: np.ndarray) -> DataFrame:
    """Keep the ``granted`` number of moves for each shard pair, highest gain first."""
    pair_keys = ["shard", "target"]
    quotas = np.vstack([*np.nonzero(granted), granted[granted > 0]])
    quotas = moves.sparkSession.createDataFrame(
        pa.table(list(quotas), names=[*pair_keys, "quota"])
    )
    ranked = with_row_number(
        moves.withColumn("loss", -F.col("gain")), "place", pair_keys, ["loss"]
    )
    return join_lookup(ranked, quotas, pair_keys).filter("place < quota")


def _edges(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Return distinct (``doc_id``, ``neighbour``) edges in both directions for each valid link."""
    valid_links = links.select("a", "b").filter("a != b")
    id_lookup = Lookup(ids)
    for endpoint in "ab":
        valid_links = id_lookup.join(valid_links, [endpoint], names=[endpoint])
    symmetric_edges = valid_links.selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    return symmetric_edges.distinct()


def _with_shards(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the document's shard as ``shard`` and its neighbour's shard as ``target``."""
    shards = Lookup(assignments)
    return shards.join(
        shards.join(edges, ["doc_id"]), ["neighbour"], names=["neighbour", "target"]
    )


def _build_move_requests(edge_shards: DataFrame, seed: int) -> DataFrame:
    """Return each document's best move, if its gain is positive.

    The columns are ``doc_id``, ``shard``, ``target``, ``gain`` and ``lot`` (a tie-breaking hash).
    """
    counts = edge_shards.groupBy("doc_id", "shard", "target").count()
    local_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best = F.max(F.struct("count", _seeded_hash("target", seed), "target"))
    return (
        counts.groupBy("doc_id", "shard")
        .agg(
            best["target"].alias("target"), (best["count"] - local_count).alias("gain")
        )
        .filter("gain > 0")
        .withColumn("lot", _seeded_hash("doc_id", seed))
    )


def _drop_conflicting_moves(requests: DataFrame, edge_shards: DataFrame) -> DataFrame:
    """Drop the lower-gain request when a document targets a shard its neighbour wants to leave.

    Otherwise linked documents could oscillate between shards indefinitely.
    """
    request_lookup = Lookup(requests)
    neighbour_cols = [f"its_{name}" for name in requests.columns[1:]]
    target_edges = request_lookup.join(edge_shards.drop("shard"), ["doc_id", "target"])
    conflicts = request_lookup.join(
        target_edges, ["neighbour"], names=["neighbour", *neighbour_cols]
    )
    neighbour_has_priority = F.expr(
        "its_gain > gain OR its_gain = gain AND its_lot > lot"
    )
    dropped_id = (
        F.when(neighbour_has_priority, F.col("doc_id"))
        .otherwise(F.col("neighbour"))
        .alias("doc_id")
    )
    return requests.join(conflicts.select(dropped_id).distinct(), "doc_id", "anti")


def _seeded_hash(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _count_rows_per_shard(assignments: DataFrame, n_shards: int) -> np.ndarray:
    counts = dict(assignments.groupBy("shard").count().collect())
    return np.array([counts.get(shard, 0) for shard in range(n_shards)])


def _fill_shards(
    ids: DataFrame, free_slots: np.ndarray, order: Sequence[str] = ()
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard``, exactly filling ``free_slots``.

    Documents are sorted by ``order``, with ties broken pseudo-randomly.
    """
    end_offsets = F.lit(np.cumsum(free_slots).tolist())
    shard = F.size(F.filter(end_offsets, lambda end: end <= F.col("place")))
    return with_row_number(ids, "place", order=order).select(
        "doc_id", shard.alias("shard")
    )
