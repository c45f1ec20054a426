"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetwake.llm import near_duplicates
from fleetwake.llm.circulant_minhash import CirculantMinHash
from fleetwake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from fleetwake.llm.queries import near_duplicate_groups
from tests.building import rows_of
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    shingles,
    read_table_rows,
    make_text_df,
    with_clashing_columns,
)


def brute_force_groups(docs):
    shingle_sets = {
        doc_id: shingles((text or "").encode().lower().split()) for doc_id, text in docs
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if groups[a] is not groups[b] and not shingle_sets[a].isdisjoint(
            shingle_sets[b]
        ):
            if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                merged = groups[a] | groups[b]
                groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    )


def make_edge_case_corpus():
    """Build near-threshold clusters, a chain of edits, and texts dominated by a shared passage."""
    rng = random.Random(5)
    source = generate_text(rng, 120)
    passage = generate_text(rng, 64)
    chain = [generate_text(rng, 100)]
    variant = apply_random_edits(rng, source, 4)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    corpus = [
        *(
            apply_random_edits(rng, base, rng.randint(0, 5))
            for base in (source, variant)
            for _ in range(90)
        ),
        *(f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(150)),
        *(generate_text(rng, rng.randint(1, 7)) for _ in range(60)),
        *chain,
    ]
    rng.shuffle(corpus)
    return list(enumerate(corpus))


def test_signature_matches_circularly_shifted_permutation():
    minhash = CirculantMinHash(length=16, ring_bits=8)
    members = np.array([3, 77, 200, 255], np.uint64)
    [signature] = minhash.signatures(members << np.uint64(56), np.array([0, 4]))
    expected = [
        np.roll(minhash.ranking, -k)[minhash.scatter[members]].min() for k in range(16)
    ]
    assert signature.tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(2**64, size=4000, dtype=np.uint64)
    concatenated = np.concatenate([hashes[:3500], hashes[500:]])
    left, right = CirculantMinHash(2048).signatures(
        concatenated, np.array([0, 3500, 7000])
    )
    assert (left == right).mean() == pytest.approx(0.75, abs=0.03)


@pytest.mark.parametrize("crowd", [1, 16, 10_000])
def test_groups_are_invariant_to_bucket_splitting(spark, crowd):
    docs = make_edge_case_corpus()
    result = find_near_duplicates(
        make_text_df(spark, docs), SimilarityConfig(crowd=crowd)
    )
    assert sorted(rows_of(result)) == brute_force_groups(docs)


def test_groups_match_brute_force_without_broadcast_joins(large_scale_spark):
    docs = make_edge_case_corpus() + [
        (1000 + i, "one text, often copied") for i in range(200)
    ]
    result = find_near_duplicates(make_text_df(large_scale_spark, docs))
    assert sorted(rows_of(result)) == brute_force_groups(docs)


def test_corpus_groups_match_brute_force(spark, fleet_dir):
    expected = brute_force_groups(
        read_table_rows(fleet_dir, "documents", "doc_id", "text")
    )
    assert sorted(rows_of(near_duplicate_groups(spark, fleet_dir))) == expected


def test_large_cluster_and_shared_passage_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    original_screened = near_duplicates._screened
    source = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    cluster = [apply_random_edits(rng, source, rng.randint(1, 2)) for _ in range(1500)]
    overlapping_texts = [f"{generate_text(rng, 30)} {passage}" for _ in range(1500)]

    def screened_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_screened(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_screened", screened_spy)
    assert (
        find_near_duplicates(make_text_df(spark, cluster + overlapping_texts))
        .filter("kept")
        .count()
        == 1501
    )
    assert sum(pair_counts) < 20 * 3000


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 400_000)
    docs = [
        *enumerate([None, None, "", " \t\n", "Two Words", "two\x0bwords ", "É", "é"]),
        (8, "two\xa0words"),
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "a b c d e f g x y")],
        *[(20, long_text), (21, long_text + " tail")],
    ]
    conflicting_texts = ["one text", "another text"]
    chosen = min(
        conflicting_texts, key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    rows = [
        *docs,
        docs[4],
        (None, "two words"),
        *((30, text) for text in conflicting_texts),
        (31, chosen),
    ]
    input_df = with_clashing_columns(make_text_df(spark, rows))
    expected = [*docs, (30, chosen), (31, chosen)]
    groups = brute_force_groups(expected)
    assert sorted(rows_of(find_near_duplicates(input_df))) == groups
    assert (11, 4, 10, False) in groups

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    canonical_rows = [
        (doc_id, dict(expected)[doc_id]) for doc_id, _, _, is_kept in groups if is_kept
    ]
    assert Counter(rows_of(deduplicated_df, "doc_id", "text")) == Counter(
        [*canonical_rows, (None, "two words")]
    )


def test_empty_table_has_no_groups(spark):
    assert rows_of(find_near_duplicates(make_text_df(spark, []))) == []
