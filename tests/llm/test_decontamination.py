"""Tests for benchmark decontamination against a brute-force containment reference."""

import random
import re
from collections import Counter

import pytest

from fleetwake.llm.decontamination import (
    ContainmentConfig,
    find_contained_items,
    drop_contaminated,
    find_contamination,
)
from fleetwake.llm.queries import benchmark_leaks
from tests.building import rows_of
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    shingles,
    read_table_rows,
    make_df_from_ddl,
    make_text_df,
    with_clashing_columns,
)


def benchmark(spark, items):
    return make_df_from_ddl(spark, items, "item_id long, text string")


def brute_force_matches(docs, items, threshold_percent=75):
    def to_shingle_sets(rows):
        return [
            (row_id, shingles(re.sub(r"[^\w\s]|_", "", (text or "").lower()).split()))
            for row_id, text in rows
        ]

    shingled_items = to_shingle_sets(items)
    return sorted(
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in to_shingle_sets(docs)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(doc_shingles & item_shingles)
        >= threshold_percent * len(item_shingles)
    )


@pytest.mark.parametrize(
    "rule", [ContainmentConfig(), ContainmentConfig(percent=40, block_bytes=60_000)]
)
def test_detects_intact_edited_and_split_items_of_any_size(spark, rule):
    rng, docs = random.Random(4), []
    items = [
        generate_text(rng, size)
        for size in (5, 6, 8, 12, 20, 35, 70, 300)
        for _ in range(8)
    ]
    items += [
        f"which of the following is true of {generate_text(rng, 6)}" for _ in range(30)
    ]
    for item in items:
        words = item.split()
        midpoint = len(item.split()) // 2
        split_item = " ".join(
            [*words[midpoint:], generate_text(rng, 500), *words[:midpoint]]
        )
        for leaked_text in (
            item.upper().replace(" ", ", "),
            apply_random_edits(rng, item, 1),
            split_item,
        ):
            docs.append(
                f"{generate_text(rng, rng.choice([0, 30, 2000]))} {leaked_text} {generate_text(rng, 9)}"
            )
    actual = find_contained_items(
        make_text_df(spark, docs), benchmark(spark, enumerate(items)), rule
    )
    expected = brute_force_matches(enumerate(docs), enumerate(items), rule.percent)
    assert len(items) < len(expected) < len(docs)
    assert sorted(rows_of(actual, "row.doc_id", "item_id", "containment")) == expected


def test_corpus_leaks_match_brute_force(spark, fleet_dir):
    docs = read_table_rows(fleet_dir, "documents", "doc_id", "text")
    matches = brute_force_matches(
        docs, read_table_rows(fleet_dir, "benchmark", "item_id", "text")
    )
    match_counts = Counter(doc_id for doc_id, _, _ in matches)
    actual = rows_of(
        benchmark_leaks(spark, fleet_dir), "doc_id", "contaminated", "n_items"
    )
    assert match_counts and sorted(actual) == sorted(
        (doc_id, doc_id in match_counts, match_counts[doc_id]) for doc_id, _ in docs
    )


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_handles_edge_case_rows(request, session):
    spark = request.getfixturevalue(session)
    item = "a b c d e f g h"
    items = [
        (7, item),
        (7, item),
        (3, item),
        (1, None),
        (2, ""),
        (4, "yes"),
        (None, "v w x y z"),
    ]
    expected = {
        (1, None): (0, None, 0),
        (2, ""): (0, None, 0),
        (3, "a b c d e f g"): (2, 3, 0.75),
        (3, "a b c d e f"): (0, None, 0),
        (None, "Yes!"): (1, 4, 1),
        (None, "yes it is"): (0, None, 0),
        (5, "u v w x y z"): (1, None, 1),
        (6, f"{generate_text(random.Random(1), 400_000)} {item}"): (2, 3, 1),
    }
    rows = [*expected] * 2
    docs, items = map(
        with_clashing_columns, (make_text_df(spark, rows), benchmark(spark, items))
    )
    actual = rows_of(find_contamination(docs, items).drop("contaminated"))
    assert Counter(actual) == Counter((row[0], *expected[row]) for row in rows)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    unmatched = [row for row in rows if not expected[row][0]]
    assert Counter(rows_of(clean_docs, "doc_id", "text")) == Counter(unmatched)


def test_handles_empty_tables(spark):
    docs = make_text_df(spark, ["a b c d e"])
    items = benchmark(spark, [(1, "a b c d e")])
    assert rows_of(find_contamination(docs.limit(0), items)) == []
    assert rows_of(find_contamination(docs, items.limit(0))) == [(0, False, 0, None, 0)]
    assert rows_of(find_contamination(make_text_df(spark, [None]), items)) == [
        (0, False, 0, None, 0)
    ]
