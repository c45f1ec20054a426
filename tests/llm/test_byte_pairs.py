"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import gc
import hashlib
import random
import struct
import sys
import time
import weakref
from types import FunctionType, ModuleType

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm.byte_pairs import (
    SPLIT_PATTERN,
    Encoder,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from fleetwake.llm.queries import token_digests
from tests.building import rows_of
from tests.llm.corpora import (
    read_table_rows,
    make_df_from_ddl,
    make_text_df,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0 　'.,!aAstz09é¡€中😀", "'ll", " the", "  "]
)


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def measure_retained_bytes(root):
    """Return the total size in bytes of the data reachable from ``root``."""
    visited, stack = {}, [root]
    while stack:
        obj = stack.pop()
        if id(obj) not in visited and not isinstance(
            obj, type | FunctionType | ModuleType
        ):
            visited[id(obj)] = obj
            stack += gc.get_referents(obj)
    return sum(map(sys.getsizeof, visited.values()))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def encoders(ranks):
    return Encoder(ranks), make_reference_encoding(ranks)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_FRAGMENTS | st.characters(exclude_categories=["Cs", "Cn"])
        ).map("".join)
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(encoders, samples):
    encoder, reference = encoders
    actual = encoder.encode(pa.array(samples, pa.string())).to_pylist()
    assert actual == [reference.encode_ordinary(sample) for sample in samples]


def test_token_ids_match_tiktoken_for_recent_unicode_letters_and_numbers(encoders):
    encoder, reference = encoders
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # Pre-tokenization groups an apostrophe with a preceding symbol, but not with a letter or number.
    samples = [
        f"é{character}'s\n"
        for character in alphanumerics
        if not character.isprintable()
    ]
    actual = encoder.encode(pa.array(samples, pa.string())).to_pylist()
    assert actual == [reference.encode_ordinary(sample) for sample in samples]


@pytest.mark.parametrize("seed", range(10))
def test_merges_match_tiktoken_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *merged_tokens]
        )
    }
    samples = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(300)]
    actual = Encoder(ranks).encode(pa.array(samples)).to_pylist()
    assert actual == make_reference_encoding(ranks).encode_ordinary_batch(samples)


def test_encoding_time_is_linear_in_pretoken_length(encoders):
    def time_encoding(length):
        start = time.process_time()
        encoders[0].encode(pa.array(["ab" * length, "=" * length]))
        return time.process_time() - start

    assert time_encoding(100_000) < 30 * time_encoding(10_000)


def test_encoder_memory_is_bounded_for_texts_without_spaces(ranks, encoders):
    encoder = Encoder(ranks)
    baseline_bytes = measure_retained_bytes(encoder)
    for index in range(50):
        text = f"the readings {index}{',1' * 50_000}"
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encoders[1].encode_ordinary(text)
        ]
    assert measure_retained_bytes(encoder) - baseline_bytes < 16 * 2**20


def test_encoder_is_freed_when_last_reference_is_deleted(ranks):
    encoder = Encoder(ranks)
    encoder.encode(pa.array(["unremembered words"]))
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_edge_case_rows_round_trip(spark, ranks, encoders):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "é x\n" * 600_000),
    ]
    docs = with_clashing_columns(make_text_df(spark, rows))
    encoded = encode_texts(docs, ranks, keep=["doc_id", "token_ids"])
    assert rows_of(encoded, "doc_id", "n_tokens", "round_trips") == [
        (doc_id, len(encoders[1].encode_ordinary(text or "")), True)
        for doc_id, text in rows
    ]
    decoded = rows_of(decode_tokens(encoded, ranks))
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert encode_texts(docs.limit(0), ranks).isEmpty()


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [10**6], [-1], [64, None]]
    df = make_df_from_ddl(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    assert rows_of(decode_tokens(df, ranks), "decoded") == [
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        read_ranks(str(tmp_path / "ranks"))


def test_corpus_token_digests_match_tiktoken(spark, fleet_dir, encoders):
    def compute_digests(text):
        token_ids = encoders[1].encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    docs = read_table_rows(fleet_dir, "documents", "doc_id", "text")
    expected = sorted((doc_id, *compute_digests(text or "")) for doc_id, text in docs)
    assert sorted(rows_of(token_digests(spark, fleet_dir))) == expected
