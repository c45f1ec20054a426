"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import math
import random

import numpy as np
import pytest

from fleetwake.llm.queries import toxicity_scores
from fleetwake.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    Matcher,
    learn_lexicon,
    score_toxicity,
)
from tests.building import rows_of
from tests.llm.corpora import (
    generate_text,
    read_table_rows,
    make_df_from_ddl,
    make_text_df,
    with_clashing_columns,
)

TERMS = ["idiot*", "loser", "ass", "shut up", "débile", "toast", "hell"]
LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def matcher():
    return Matcher(TERMS, ["idiot savant"])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        *(
            (variant, ["idiot*"])
            for variant in (
                "IDIOTS!!",
                "1d10t",
                "id!ot",
                "іdіоt",
                "ＩＤＩＯＴ",
                "ídíót",
            )
        ),
        *(
            (variant, ["loser"])
            for variant in ("l0$er", "1os3r", "lo​ser", "(loser$$$)")
        ),
        ("a$$, shut\n up", ["ass", "shut up"]),
        ("débile", ["débile"]),
        ("an idiot-savant", []),
        ("an idiot savant idiot", ["idiot*"]),
        ("classy closer, debile, heil, 70457", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_words(matcher, text, expected):
    assert [TERMS[index] for index in matcher.densities(text)] == expected


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), *[(None, "rude " * 2 + "word " * 78)] * 2]
    docs = with_clashing_columns(
        make_text_df(spark, [*rows, (3, "word " * 999_979 + "rude")])
    )
    scored = score_toxicity(
        docs, Lexicon({"rude": 0.5, "rud*": 0.25}), keep=["doc_id", "score"]
    )
    high_score, low_score = (
        pytest.approx(1 - math.exp(-density)) for density in (1.5, 0.000075)
    )
    matched_terms = ["rud*", "rude"]
    expected = [
        (1, 0, []),
        (2, 0, []),
        *[(None, high_score, matched_terms)] * 2,
        (3, low_score, matched_terms),
    ]
    assert rows_of(scored) == expected
    assert rows_of(score_toxicity(docs.limit(0))) == []
    assert rows_of(score_toxicity(make_text_df(spark, ["idiot"]), Lexicon({}))) == [
        (0, 0, [])
    ]


def test_training_adds_toxic_terms_and_downweights_benign_terms(spark):
    rng = random.Random(9)
    rows = [
        (f"{generate_text(rng, 60)} grubnik{rng.choice('aeiou')}", 1) for _ in range(40)
    ]
    rows += [(f"{generate_text(rng, 60)} jerk", 0) for _ in range(200)]
    rows += [(None, 1), ("...", 1), ("x", None)]
    lexicon = learn_lexicon(
        with_clashing_columns(make_df_from_ddl(spark, rows, LABELLED_SCHEMA))
    )
    samples = [
        f"{generate_text(rng, 60)} {word}" for word in ("GRUBN1KY", "moron", "jerk", "")
    ]
    scores = rows_of(score_toxicity(make_text_df(spark, samples), lexicon), "score")
    assert [score >= 0.5 for (score,) in scores] == [True, True, False, False]


@pytest.mark.parametrize("rows", [[], [("only clean", 0)], [("only toxic", 1)]])
def test_returns_seed_lexicon_when_a_class_is_missing(spark, rows):
    assert (
        learn_lexicon(make_df_from_ddl(spark, rows, LABELLED_SCHEMA)) == ENGLISH_INSULTS
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_fleet_dir
):
    labels = read_table_rows(large_fleet_dir, "labels", "doc_id", "toxic", "quality")
    scores = toxicity_scores(spark, large_fleet_dir).filter("held_out")
    predicted = dict(rows_of(scores, "doc_id", "predicted"))
    outcomes = [
        (predicted[n], toxic, quality) for n, toxic, quality in labels if n in predicted
    ]
    assert np.mean([flag for flag, toxic, _ in outcomes if not toxic]) <= 0.01
    assert (
        np.mean([flag for flag, toxic, quality in outcomes if toxic and quality])
        >= 0.97
    )
    # Some low-quality documents are labelled toxic but no longer contain any toxic terms.
    assert np.mean([flag for flag, toxic, _ in outcomes if toxic]) >= 0.9
