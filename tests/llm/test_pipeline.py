"""Tests for each stage of the corpus pipeline. All texts and the email address are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from fleetwake.llm.byte_pairs import decode_tokens, read_ranks
from fleetwake.workspace import written
from tests.building import rows_of
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    generate_text,
    make_df_from_ddl,
    with_clashing_columns,
)

EMAIL_ADDRESS = "someone@example.com"


def write_data_dir(spark, data_dir, docs, items):
    make_df_from_ddl(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df_from_ddl(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 100) for _ in range(30)]
    benchmark_item = generate_text(rng, 20)
    edge_cases = {
        30: None,
        31: "",
        32: "1234 5678",
        40: clean_texts[0],
        41: apply_random_edits(rng, clean_texts[1], 1),
        50: f"{generate_text(rng, 300_000)} {benchmark_item}",
        60: f"{generate_text(rng, 100)} {EMAIL_ADDRESS}",
        None: generate_text(rng, 100),
    }
    rows = [
        (n, text, "made up", "web", len(text)) for n, text in enumerate(clean_texts)
    ]
    rows += [rows[5], *((n, text, None, None, None) for n, text in edge_cases.items())]
    data_dir = write_data_dir(spark, tmp_path, rows, [(1, benchmark_item), (2, None)])

    docs, expected_ids = make_df_from_ddl(spark, rows, DOCUMENT_SCHEMA), Counter(
        row[0] for row in rows
    )
    *filters, (_, tokenise) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [[30, 31, 32], [5, 40, 41], [50], []], strict=True
    ):
        docs = written(stage(spark, with_clashing_columns(docs), data_dir))
        expected_ids -= Counter(dropped_ids)
        assert docs.dtypes == make_df_from_ddl(spark, [], DOCUMENT_SCHEMA).dtypes
        assert Counter(doc_id for (doc_id,) in rows_of(docs, "doc_id")) == expected_ids

    final_texts = dict(rows_of(docs, "doc_id", "text"))
    assert (
        EMAIL_ADDRESS not in final_texts[60]
        and "@" in final_texts[60]
        and final_texts[7] == clean_texts[7]
    )
    assert rows_of(docs.filter("doc_id = 60"), "n_chars") == [(len(final_texts[60]),)]
    decoded = decode_tokens(
        tokenise(spark, with_clashing_columns(docs), data_dir), read_ranks()
    )
    assert {
        doc_id: content.decode() for doc_id, content in rows_of(decoded)
    } == final_texts


def test_later_stages_pass_through_null_and_empty_texts(spark, tmp_path):
    rows = [(None,) * 5, (1, "", None, None, 0), (2, None, "en", "web", 7)]
    data_dir = write_data_dir(spark, tmp_path, rows, [(1, "a b c d e")])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert (
            stage(
                spark, make_df_from_ddl(spark, rows, DOCUMENT_SCHEMA), data_dir
            ).count()
            == 3
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert "token_ids" in tokens.columns and tokens.isEmpty()
