"""Tests that stratified sampling fills each label's quota with distinct texts, using synthetic data."""

from collections import Counter

from fleetwake.llm.sampling import sample_per_label
from tests.building import rows_of
from tests.llm.corpora import make_df_from_ddl


def run_sampling(spark, rows, max_rows):
    sample = sample_per_label(
        make_df_from_ddl(spark, rows, "label string, text string"), max_rows
    )
    return sorted(rows_of(sample, "label", "text"))


def test_duplicates_and_empty_texts_do_not_count_towards_quota(spark):
    rows = [
        (label, f"{label} text {n}") for label in ("north", "south") for n in range(300)
    ]
    sample = run_sampling(
        spark, rows + [rows[0], ("north", ""), ("north", None)] * 3_000, 200
    )
    assert Counter(label for label, _ in sample) == {"north": 100, "south": 100}
    assert sample == run_sampling(spark, rows, 200)


def test_fills_quota_when_initial_sample_is_too_small(spark):
    rows = [
        (str(label), f"text {n} of {label}") for label in range(50) for n in range(40)
    ]
    assert len({label for label, _ in run_sampling(spark, rows, 50)}) == 50
