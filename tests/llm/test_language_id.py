"""Tests for language identification accuracy on held-out texts and for its rejection rules."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwake.llm.language_id import identify_languages, train_language_model
from fleetwake.llm.queries import document_languages
from tests.building import rows_of
from tests.llm.corpora import (
    generate_text,
    read_table_rows,
    make_df_from_ddl,
    make_text_df,
    with_clashing_columns,
)

# Three synthetic languages. The first two differ in only one syllable.
SYLLABLES = {
    "north": "ka lo mi nu pe",
    "south": "ka lo mi nu zo",
    "east": "да не ро ши ку",
}


def make_labelled_docs(spark, rng, n_words):
    langs = enumerate([*SYLLABLES] * 300)
    rows = [
        (doc_id, generate_text(rng, n_words, SYLLABLES[lang]), lang)
        for doc_id, lang in langs
    ]
    return make_df_from_ddl(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_clashing_columns(make_labelled_docs(spark, random.Random(1), 60))
    )


def test_classifies_and_accepts_held_out_documents(spark, fleet_dir):
    labels = dict(read_table_rows(fleet_dir, "documents", "doc_id", "lang"))
    rows = rows_of(document_languages(spark, fleet_dir))
    held_out = [
        (labels[n] == lang, rejected)
        for n, is_held_out, lang, _, rejected in rows
        if is_held_out
    ]
    accuracy, rejection_rate = np.mean(held_out, axis=0)
    assert len(rows) == len(labels) and accuracy >= 0.99 and rejection_rate <= 0.01


def test_scores_are_calibrated_and_rejection_improves_accuracy(spark, model):
    predictions = identify_languages(
        make_labelled_docs(spark, random.Random(2), 2), model, keep=["lang"]
    )
    outcomes = rows_of(predictions.selectExpr("lang = lang_pred", "score", "rejected"))
    correct, score, rejected = np.transpose(outcomes)
    assert correct.mean() < 0.95 and score.mean() == pytest.approx(
        correct.mean(), abs=0.06
    )
    assert correct[rejected == 0].mean() > correct.mean()


def test_accepts_text_mixing_known_languages(spark, model):
    rng = random.Random(4)
    north, east = (
        generate_text(rng, 400, SYLLABLES[lang]).split() for lang in ("north", "east")
    )
    mixed_df = make_text_df(
        spark, [" ".join(north[:split] + east[split:]) for split in range(400)]
    )
    scores, rejected = zip(
        *rows_of(identify_languages(mixed_df, model), "score", "rejected")
    )
    assert min(scores) < model.least_score and not any(rejected)


def test_rejects_ambiguous_text_unless_it_has_a_high_confidence_passage(spark, model):
    rng = random.Random(5)
    shared_words_df = make_text_df(
        spark, generate_text(rng, 300, "ka lo mi nu").split()
    )
    _, word = min(
        rows_of(
            identify_languages(shared_words_df, model, keep=["text"]), "score", "text"
        )
    )
    ambiguous = f" {word}" * 10_000
    unambiguous = " ".join(
        generate_text(rng, 1_000, SYLLABLES[lang]) for lang in ("north", "south")
    )
    strict_model = replace(model, least_score=0.9, least_passage_score=0.95)
    predictions = identify_languages(
        make_text_df(spark, [ambiguous, unambiguous + ambiguous]), strict_model
    )
    scores, rejected = zip(*rows_of(predictions, "score", "rejected"))
    assert max(scores) < strict_model.least_score and rejected == (True, False)


def test_rejection_is_based_on_full_texts_not_noisy_excerpts(spark):
    rng = random.Random(9)

    # Each synthetic text contains a run of random ideographs long enough to fill an excerpt.
    def make_noisy_text(lang):
        noise = "".join(chr(0x20000 + rng.randrange(40_000)) for _ in range(60))
        return f" {noise} ".join(
            generate_text(rng, 30, SYLLABLES[lang]) for _ in range(2)
        )

    rows = [(make_noisy_text(lang), lang) for lang in ("north", "east") * 100]
    model = train_language_model(
        make_df_from_ddl(spark, rows, "text string, lang string")
    )
    docs = make_text_df(
        spark,
        [
            make_noisy_text("north"),
            make_noisy_text("east"),
            "ποτέ δεν είδε αυτή τη γλώσσα ka " * 50,
        ],
    )
    assert rows_of(identify_languages(docs, model), "rejected") == [
        (False,),
        (False,),
        (True,),
    ]


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    docs = make_labelled_docs(spark, random.Random(1), 60)
    retrained = train_language_model(docs.union(docs.limit(200)).repartition(5))
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    mostly_east = (
        f"{generate_text(rng, 50_000)} {generate_text(rng, 400_000, SYLLABLES['east'])}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        *[(None, "да не ро")] * 2,
        (4, mostly_east),
    ]
    docs = with_clashing_columns(
        make_text_df(spark, [*rows, (5, "ποτέ δεν είδε αυτή τη γλώσσα " * 50)])
    )
    *actual, unknown_lang_row = rows_of(
        identify_languages(docs, model, keep=["doc_id", "score"])
    )
    expected_east = ("east", pytest.approx(1, abs=0.05), False)
    assert actual[:3] == [(doc_id, "und", 0, True) for doc_id in (1, 2, 3)]
    assert actual[3:] == [(doc_id, *expected_east) for doc_id in (None, None, 4)]
    assert unknown_lang_row[1] in SYLLABLES and unknown_lang_row[3]
    assert rows_of(identify_languages(docs.limit(0), model)) == []
    assert rows_of(identify_languages(make_text_df(spark, [None]), model)) == [
        (0, "und", 0, True)
    ]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0)), ("solo", ("solo", 1))]
)
def test_trains_with_zero_or_one_label(spark, lang, expected):
    docs = make_text_df(spark, ["some words", None]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    actual = rows_of(identify_languages(docs, train_language_model(docs)))
    assert actual == [(0, *expected, False), (1, "und", 0, True)]
