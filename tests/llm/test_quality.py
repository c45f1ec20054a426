"""Tests for the positive-unlabelled (PU) quality classifier, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from fleetwake.llm.quality import (
    estimate_prior,
    fit_network,
    score_quality,
    train_quality_model,
)
from fleetwake.llm.queries import quality_scores
from fleetwake.llm.sampling import sample_per_label
from tests.building import rows_of
from tests.llm.corpora import (
    generate_text,
    read_table_rows,
    make_text_df,
    with_clashing_columns,
)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(7)

    def generate_features(is_positive):
        return rng.normal(size=(len(is_positive), 3)) + np.outer(
            is_positive, [4, -3, 0]
        )

    held_out_labels = rng.random(2000) < prior
    positives = generate_features(np.ones(2000))
    unlabelled = generate_features(rng.random(4000) < prior)
    estimate = estimate_prior(positives, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.05)
    scores = fit_network(positives, unlabelled, estimate).scores(
        generate_features(held_out_labels)
    )
    assert np.mean((scores >= 0.5) == held_out_labels) >= 0.97


def test_classifies_held_out_documents(spark, large_fleet_dir):
    labels = dict(read_table_rows(large_fleet_dir, "labels", "doc_id", "quality"))
    rows = rows_of(
        quality_scores(spark, large_fleet_dir).filter("held_out"), "doc_id", "predicted"
    )
    false_positive_rate, recall = (
        np.mean([p for n, p in rows if labels.get(n) == label]) for label in (0, 1)
    )
    assert recall >= 0.98 and false_positive_rate <= 0.05


def test_prior_includes_unsampled_texts_and_counts_duplicates_once(spark):
    rng = random.Random(8)
    positive_df = make_text_df(
        spark, [generate_text(rng, rng.randint(20, 200)) for _ in range(1000)]
    )
    # Synthetic spam. 90% of the spam texts used have a `draw` value too high to be sampled.
    spam_df = make_text_df(
        spark, [f"buy{n}!!! " * rng.randint(20, 200) for n in range(3000)]
    )
    sample_df = sample_per_label(spam_df.selectExpr("0 AS label", "text"), 3000)
    texts_by_draw = [text for _, text in sorted(rows_of(sample_df, "draw", "text"))]
    sampled = texts_by_draw[:900:9]
    unsampled = texts_by_draw[-900:]
    unlabelled_df = positive_df.union(
        make_text_df(spark, sampled + unsampled + unsampled[:1] * 500)
    )
    model = train_quality_model(positive_df, unlabelled_df, sample_rows=800)
    assert model.prior == pytest.approx(0.5, abs=0.05)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    positives = [generate_text(rng, rng.randint(20, 400)) for _ in range(500)]
    spam = [f"{generate_text(rng, 1)}!!! " * rng.randint(20, 400) for _ in range(150)]
    training_dfs = [
        make_text_df(spark, [*texts, None, ""])
        for texts in (positives[:200], positives[200:] + spam)
    ]
    model = train_quality_model(*map(with_clashing_columns, training_dfs))
    rows = [
        (1, None),
        (2, " "),
        *[(None, positives[0])] * 2,
        (3, positives[1] + " buy!!!" * 400_000),
    ]
    docs = with_clashing_columns(make_text_df(spark, rows))
    ids, scores = zip(*rows_of(score_quality(docs, model, keep=["doc_id", "score"])))
    assert ids == (1, 2, None, None, 3) and scores[:2] == (0, 0)
    assert scores[2] == scores[3] > 0.7 and scores[4] < 0.3
    assert rows_of(score_quality(docs.limit(0), model)) == []


def test_scores_are_neutral_without_positive_examples(spark):
    docs = make_text_df(spark, ["one text", "another text", None])
    model = train_quality_model(docs.limit(0), docs)
    assert rows_of(score_quality(docs, model)) == [(0, 0.5), (1, 0.5), (2, 0)]
