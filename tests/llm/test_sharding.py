"""Tests that sharding produces balanced shards, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetwake.llm.queries import document_shards
from fleetwake.llm.sharding import assign_shards, grant_quotas
from tests.building import rows_of
from tests.llm.corpora import (
    read_table_rows,
    make_df_from_ddl,
    make_text_df,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(assignments, n_shards):
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


def run_sharding(spark, ids, edges, n_shards):
    docs = with_clashing_columns(
        make_df_from_ddl(spark, [(doc_id,) for doc_id in ids], "doc_id long")
    )
    edges_df = with_clashing_columns(make_df_from_ddl(spark, edges, "a long, b long"))
    rows = rows_of(assign_shards(docs, edges_df, n_shards))
    assert Counter(row[0] for row in rows) == Counter(set(ids))
    assert_balanced_and_contiguous([row[1:] for row in rows], n_shards)
    return {doc_id: shard for doc_id, shard, _ in rows}


@pytest.mark.parametrize("seed", range(20))
def test_quotas_respect_shard_capacity(seed):
    rng = np.random.default_rng(seed)
    requests = rng.integers(30, size=(6, 6)) * (1 - np.eye(6, dtype=int))
    free_capacity = rng.integers(20, size=6) * rng.integers(2, size=6)
    granted = grant_quotas(requests, free_capacity)
    assert (np.minimum(requests, requests.T) <= granted).all() and (
        granted <= requests
    ).all()
    assert (granted.sum(axis=0) - granted.sum(axis=1) <= free_capacity).all()


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(6)
    edges = [(n, n - n % 10 + rng.randrange(10)) for n in range(1200) for _ in range(4)]
    shard_by_id = run_sharding(spark, range(1200), edges, 4)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.15 * len(edges)


def test_oversized_group_fills_most_of_one_shard(large_scale_spark):
    star_edges = [(n, 0) for n in range(1, 200)]
    pairs = [(n, n + 1) for n in range(200, 300, 2)]
    shard_by_id = run_sharding(large_scale_spark, range(600), star_edges + pairs, 6)
    assert sum(shard_by_id[n] == shard_by_id[0] for n in range(200)) >= 80
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in pairs) <= 5


@pytest.mark.parametrize(("n_groups", "n_shards"), [(3, 20), (5, 40)])
def test_colocates_medium_groups_despite_skew(spark, n_groups, n_shards):
    hot_group = range(10_000)
    groups = [range(10_000 + 400 * n, 10_400 + 400 * n) for n in range(n_groups)]
    edges = [(n, group[0]) for group in (hot_group, *groups) for n in group[1:]]
    shard_by_id = run_sharding(spark, range(30_000), edges, n_shards)
    assert [len({shard_by_id[n] for n in group}) for group in groups] == [1] * n_groups
    assert (
        sum(shard_by_id[n] == shard_by_id[0] for n in hot_group) == 30_000 // n_shards
    )


def test_handles_edge_case_rows(spark):
    edges = [(1, 2), (1, 2), (2, 1), (3, 3), (3, None), (None, None), (4, 99)]
    shard_by_id = run_sharding(spark, [1, 1, 2, 3, 4, 5, None, None], edges, 2)
    assert shard_by_id[1] == shard_by_id[2]
    assert run_sharding(spark, [], edges, 3) == {}


def test_computes_sizes_of_null_empty_and_long_texts_with_more_shards_than_rows(
    spark, tmp_path
):
    docs = make_text_df(spark, [(1, None), (2, ""), (None, "é"), (3, "x" * 3_000_000)])
    with_clashing_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = rows_of(
        document_shards(spark, str(tmp_path)), "doc_id", "size", "shard", "slot"
    )
    assert {row[0]: row[1] for row in rows} == {1: 16, 2: 16, None: 18, 3: 3_000_016}
    assert_balanced_and_contiguous([row[2:] for row in rows], 40)


def test_duplicate_corpus_texts_share_a_shard(spark, fleet_dir):
    docs = dict(read_table_rows(fleet_dir, "documents", "doc_id", "text"))
    rows = rows_of(document_shards(spark, fleet_dir))
    assert sorted(row[:4] for row in rows) == sorted(
        (n, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for n, text in docs.items()
    )
    assert_balanced_and_contiguous([row[4:6] for row in rows], 40)
    assert len({(docs[row[0]], row[4]) for row in rows}) == len(set(docs.values()))
