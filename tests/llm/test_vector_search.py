"""Tests for the M-tree and sharded vector search against a brute-force top-k search."""

import math

import numpy as np
import pytest

from fleetwake.llm.mtree import MTree, Search
from fleetwake.llm.queries import best_matching_vectors
from fleetwake.llm.vector_search import quantise, top_inner_products
from tests.building import rows_of
from tests.llm.corpora import read_table_rows, make_df_from_ddl, with_clashing_columns


def brute_force_top_k(vectors, queries, k):
    expected = []
    for query in queries:
        candidates = [
            (-sum(map(math.prod, zip(vectors[query], v))), n)
            for n, v in vectors.items()
        ]
        top_k = sorted(candidate for candidate in candidates if candidate[1] != query)[
            :k
        ]
        expected += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("page_size", [2, 7, 64])
@pytest.mark.parametrize(
    "dimensions, largest", [(1, 5), (3, 2), (3, 200), (40, 60), (4, 10**9)]
)
def test_mtree_returns_exact_top_k_and_breaks_ties_by_lowest_id(
    page_size, dimensions, largest
):
    rng = np.random.default_rng(dimensions)
    ids = rng.permutation(400)
    vectors = rng.integers(-largest, largest, (400, dimensions))
    result = Search(MTree(ids, vectors, page_size), ids[:25], vectors[:25], 4).run()
    rows = [
        (ids[query], rank + 1, result.ids[query, rank], result.scores[query, rank])
        for query, rank in np.ndindex(25, 4)
    ]
    assert sorted(rows) == brute_force_top_k(
        dict(zip(ids, vectors.tolist())), ids[:25], 4
    )


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (50, 32))
    vectors = centres[rng.integers(50, size=10_000)] + rng.integers(-5, 5, (10_000, 32))
    tree = MTree(np.arange(10_000), vectors, 64)
    assert max(len(page.rows) for page in tree.pages) <= 64
    assert (
        Search(tree, np.arange(100), vectors[:100], 5).run().n_scored
        < 0.1 * 100 * 10_000
    )


def test_duplicate_vectors_produce_a_shallow_tree():
    assert len(MTree(np.arange(5000), np.ones((5000, 8), int), 64).pages) < 500


def test_results_are_invariant_to_sharding_and_blocking(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (600, 4)).tolist())
    )
    vectors_df = make_df_from_ddl(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )
    queries = vectors_df.filter("vec_id % 20 = 0")
    result = top_inner_products(
        queries, vectors_df, 5, shard_rows=100, block_rows=12, page_size=8
    )
    assert sorted(rows_of(result)) == brute_force_top_k(vectors, range(0, 600, 20), 5)


def test_embedding_search_matches_brute_force(spark, fleet_dir):
    embeddings = read_table_rows(fleet_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        n: [math.floor(256 * x) for x in embedding] for n, embedding in embeddings
    }
    expected = brute_force_top_k(vectors, [n for n in vectors if n % 50 == 0], 5)
    assert sorted(rows_of(best_matching_vectors(spark, fleet_dir))) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf], [1e30]]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0]),
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
    ]
    rows += [(2, [0.5]), (2, [9.0]), (3, []), (4, [0.0, 2.0, 1.0])]
    embeddings = with_clashing_columns(
        make_df_from_ddl(spark, rows, "vec_id long, embedding array<float>")
    )
    vectors = with_clashing_columns(quantise(embeddings))
    expected = {1: [256, -1], 2: [128], 3: [], 4: [0, 512, 256]}
    assert dict(rows_of(vectors, "vec_id", "vector")) == expected
    result = top_inner_products(vectors, vectors, 5)
    assert sorted(rows_of(result)) == brute_force_top_k(expected, expected, 5)
    single_row_df = vectors.filter("vec_id = 3")
    empty_df = vectors.limit(0)
    for queries, candidates in [
        (single_row_df, single_row_df),
        (empty_df, vectors),
        (vectors, empty_df),
    ]:
        assert rows_of(top_inner_products(queries, candidates, 5)) == []
