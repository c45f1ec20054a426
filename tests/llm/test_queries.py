"""Tests that corpus jobs match their reference SQL and do not train on held-out labels."""

import pytest
from pyspark.sql import functions as F

from fleetwake.llm import queries
from fleetwake.llm.__main__ import JOBS, main
from tests.comparing import assert_tables_equal, run_sql

JOB_SQL = {
    "benchmark_leaks": queries.BENCHMARK_LEAKS_SQL,
    "best_matching_vectors": queries.BEST_MATCHES_SQL,
    "near_duplicate_groups": queries.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("name", JOB_SQL)
def test_cli_output_matches_reference_sql(spark, fleet_dir, tmp_path, name):
    main([name, "--data-dir", fleet_dir, "--save", f"{tmp_path}/result"])
    expected = run_sql(
        JOB_SQL[name], fleet_dir, ["documents", "benchmark", "embeddings"]
    )
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/result").toArrow(), expected)


@pytest.mark.parametrize(
    ("name", "n_folds", "held_out"),
    [("document_languages", 4, 2), ("quality_scores", 4, 2), ("toxicity_scores", 5, 0)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, fleet_dir, tmp_path, name, n_folds, held_out
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % n_folds == held_out
    label_overrides = {
        "documents": {"lang": F.lit("forged")},
        "labels": {label: 1 - F.col(label) for label in ("quality", "toxic")},
    }
    for table, columns in label_overrides.items():
        corrupted = {
            c: F.when(is_held_out, value).otherwise(F.col(c))
            for c, value in columns.items()
        }
        df = queries.read_corpus_table(spark, fleet_dir, table).withColumns(corrupted)
        df.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    results = [
        JOBS[name](spark, data_dir).toArrow() for data_dir in (fleet_dir, str(tmp_path))
    ]
    assert_tables_equal(*results)


@pytest.fixture(scope="module")
def empty_corpus(spark, fleet_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "labels", "benchmark", "embeddings"):
        df = queries.read_corpus_table(spark, fleet_dir, table)
        df.limit(0).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_no_rows(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).toArrow().num_rows == 0
