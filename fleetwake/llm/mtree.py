"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of integer vectors.

The inner product is not a metric, so vectors are augmented with a component that gives them all
the same norm M. With that component set to 0 for a query q, the squared distance is
M² + |q|² - 2 score, so the nearest neighbour has the highest score. Distances are used only for
pruning, with a margin for rounding error; scores remain exact integers.
"""

from collections import deque
from typing import NamedTuple

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max

_ROUNDING_MARGIN = 1e-6
_MAX_EXACT_FLOAT_INT = 2**53


class Page(NamedTuple):
    """A tree node. Entries are data vectors in a leaf, otherwise routing vectors of ``children``."""

    rows: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: np.ndarray | None


class MTree:
    """An M-tree bulk-loaded top-down, with at most ``page_size`` entries per page."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int):
        self.ids, self.vectors = ids, vectors
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        self.length = np.sqrt(squared_norms.max())
        self._points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.pages: list[Page] = []
        # Use the origin as the root's parent, since it is equidistant from all points.
        pending = deque([(np.arange(len(ids)), np.full(len(ids), self.length))])
        while pending:
            rows, parent_distances = pending.popleft()
            if len(rows) <= page_size:
                self.pages.append(
                    Page(rows, parent_distances, np.zeros(len(rows)), None)
                )
                continue
            pivots, clusters = self._split(
                rows, min(page_size, -(-2 * len(rows) // page_size))
            )
            children = len(self.pages) + len(pending) + 1 + np.arange(len(clusters))
            radii = np.array([distances.max() for _, distances in clusters])
            self.pages.append(
                Page(rows[pivots], parent_distances[pivots], radii, children)
            )
            pending += clusters

    def _split(self, rows: np.ndarray, fan_out: int) -> tuple[np.ndarray, list[tuple]]:
        """Sample pivots (routing vectors) and return each one's nearest rows and their distances."""
        points = self._points[rows]
        rng = np.random.default_rng(len(self.pages))
        pivots = rng.choice(len(rows), fan_out, replace=False)
        # Break ties with noise so duplicate vectors are spread evenly across identical pivots.
        noise = (
            rng.random((len(rows), fan_out)) * _ROUNDING_MARGIN * (self.length**2 + 1)
        )
        nearest = (points @ points[pivots].T + noise).argmax(axis=1)
        nearest[pivots] = np.arange(fan_out)
        distances = np.linalg.norm(points - points[pivots[nearest]], axis=1)
        return pivots, [
            (rows[nearest == n], distances[nearest == n]) for n in range(fan_out)
        ]


class Search:
    """Best-first top-``k`` inner product search for a batch of queries.

    Each query has a priority queue, stored as a row of distance lower bounds to the pages it has
    discovered. Queries pop their best pages in rounds of 1, 2, 4, ... pages, and queries that pop
    the same page in a round share one read. ``n_scored`` counts the inner products computed.
    """

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._tree, self._query_ids = tree, query_ids
        norms = np.linalg.norm(queries, axis=1)
        fits_float = norms.max() * tree.length < _MAX_EXACT_FLOAT_INT / 2
        self._queries = queries.astype(np.float64 if fits_float else np.int64)
        self._squares = norms**2 + tree.length**2
        self._margins = _ROUNDING_MARGIN * (norms + tree.length)
        self._queues = np.full((len(queries), len(tree.pages)), np.inf)
        self._to_router = np.zeros_like(self._queues)
        self._queues[:, 0], self._to_router[:, 0] = 0, norms
        self._radii = norms + tree.length + self._margins
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0

    def run(self) -> "Search":
        """Populate ``scores`` and ``ids`` by descending score; unfilled slots have ``NO_SCORE``."""
        pages_per_round = 1
        while True:
            best_pages = np.argpartition(self._queues, pages_per_round - 1, axis=1)[
                :, :pages_per_round
            ]
            bounds = np.take_along_axis(self._queues, best_pages, axis=1)
            queries, slots = np.nonzero(bounds <= self._radii[:, None])
            if not len(queries):
                return self
            pages = best_pages[queries, slots]
            self._queues[queries, pages] = np.inf
            order = np.argsort(pages, kind="stable")
            page_ids, starts = np.unique(pages[order], return_index=True)
            for page_id, page_queries in zip(
                page_ids, np.split(queries[order], starts[1:])
            ):
                self._read(page_id, page_queries)
            pages_per_round = min(2 * pages_per_round, len(self._tree.pages))

    def _read(self, page_id: int, queries: np.ndarray) -> None:
        """Prune a page's entries by parent distance and covering radius, then score the rest."""
        page = self._tree.pages[page_id]
        lower_bounds = np.abs(
            self._to_router[queries, page_id, None] - page.parent_distances
        )
        is_candidate = lower_bounds - page.covering_radii <= self._radii[queries, None]
        queries = queries[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        rows = page.rows[entries]
        scores = (self._queries[queries] @ self._tree.vectors[rows].T).astype(np.int64)
        self.n_scored += scores.size
        if page.children is None:
            self._offer(queries, self._tree.ids[rows], scores)
        else:
            distances = self._distances(queries, scores)
            cells = np.ix_(queries, page.children[entries])
            self._to_router[cells] = distances
            self._queues[cells] = distances - page.covering_radii[entries]

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a leaf's scores into each query's top-k results and shrink its search radius."""
        scores[self._query_ids[queries, None] == ids] = NO_SCORE
        can_improve = (scores >= self.scores[queries, -1:]).any(axis=1)
        queries = queries[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[queries], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.ids[queries] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        kth_distances = self._distances(queries, self.scores[queries, -1:])[:, 0]
        self._radii[queries] = kth_distances + self._margins[queries]

    def _distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries, None] - 2.0 * scores, 0))
