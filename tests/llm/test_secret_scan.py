"""Tests for secret span detection and ownership. All keys, tokens and passwords are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from fleetwake.llm.queries import secret_spans
from fleetwake.llm.secret_scan import scan_secrets
from tests.building import rows_of
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    read_table_rows,
    make_df_from_ddl,
    with_clashing_columns,
)

REPOSITORY_DOCUMENT_SCHEMA = "doc_id long, text string, owner string, repository string"
COPIED = "9f8e7d6c5b4a39281706f5e4d3c2"
LEAKED = "0a1b2c3d4e5f60718293a4b5c6d7"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def assert_spans_match_patterns(spark, data_dir):
    result = {row[0]: row[1:] for row in rows_of(secret_spans(spark, data_dir))}
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert len(result) == len(docs)
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_PATTERNS
            )
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        )
        *counts, digest, actual_spans, _ = result[doc_id]
        expected_spans = ",".join(label for _, _, label in spans)
        assert counts == [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in actual_spans.split(",") if not s.startswith("owned"))
            == expected_spans
        )


def test_corpus_spans_match_reference_patterns(spark, fleet_dir):
    assert_spans_match_patterns(spark, fleet_dir)


def test_fuzzed_text_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        *" =:\"'\n😀é",
        "ToKen",
        "paſſword",
        "API_key=",
        "secret: ",
        "AKIA",
        "QRSTUVWX",
    ]
    fragments += ["abcdefabcdef", "0123456789ab", "x.y"]
    rows = [
        (n, "".join(rng.choices(fragments, k=25)), None, "s", 0) for n in range(2000)
    ]
    docs = make_df_from_ddl(
        spark, [*rows, (-1, None, None, None, None)], DOCUMENT_SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_spans_match_patterns(spark, str(tmp_path))


def test_assignment_span_covers_full_match_and_leak_span_covers_only_value(
    spark, tmp_path
):
    docs = make_df_from_ddl(
        spark,
        [(1, f'😀 Token = "{LEAKED}" passwd: short', None, "s", 0)],
        DOCUMENT_SCHEMA,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:2:39,hex:11:39"
    assert rows_of(secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},owned:11:39",
            1,
        )
    ]


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_classifies_examples_by_owner_count_not_repository_count(request, session):
    rows = [
        *((n, COPIED, f"owner {n}", "docs") for n in range(3)),
        *((10 + n, LEAKED, "careless", f"service {n % 40}") for n in range(80)),
        (100, "password = changeme1", "tidy", "app"),
        (
            101,
            "use q7Zp2LmX9vRt4Kc8Wn3Hs6 or an_ordinary_long_identifier_2",
            "tidy",
            "app",
        ),
    ]
    findings = dict(
        rows_of(
            scan_secrets(
                make_df_from_ddl(
                    request.getfixturevalue(session), rows, REPOSITORY_DOCUMENT_SCHEMA
                )
            )
        )
    )
    assert {
        n: [tuple(finding.values()) for finding in findings[n]]
        for n in (0, 10, 100, 101)
    } == {
        0: [(0, 28, "hex", 3, 3, "example")],
        10: [(0, 28, "hex", 1, 40, "live")],
        100: [(11, 20, "assign", 1, 1, "weak")],
        101: [(4, 26, "opaque", 1, 1, "live")],
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "", "o", "r"),
        *[(None, LEAKED, None, None)] * 3,
        (None, "nothing", None, None),
        (3, "é " * 1_500_000 + LEAKED, None, "r"),
    ]
    docs = with_clashing_columns(
        make_df_from_ddl(spark, rows, REPOSITORY_DOCUMENT_SCHEMA)
    )
    actual = [
        (n, *(tuple(f.values()) for f in findings))
        for n, findings in rows_of(scan_secrets(docs))
    ]
    assert Counter(actual) == {
        **dict.fromkeys(
            [(1,), (2,), (None,), (3, (3_000_000, 3_000_028, "hex", 1, 2, "live"))], 1
        ),
        (None, (0, 28, "hex", 1, 2, "live")): 3,
    }
    assert rows_of(scan_secrets(docs.limit(0))) == []
