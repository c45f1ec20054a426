"""Tests for replacing PII with surrogates. All names, addresses and numbers are fake."""

import hmac
import ipaddress
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from fleetwake.llm import surrogates
from fleetwake.llm.entities import GIVEN_NAMES
from fleetwake.llm.queries import pseudonymised_documents
from fleetwake.llm.surrogates import replace_personal_data
from tests.building import rows_of
from tests.llm.corpora import read_table_rows, make_text_df, with_clashing_columns

KEY = b"made up for the test"
MENTIONS = {
    "Jo.Doé+7@mail7.example.com": "email",
    "иван@пример.рф": "email",
    "DE00 1234 5678 9012 3456 78": "iban",
    "203.0.113.77": "ip",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:FF00:0042:8329": "ipv6",
    "fe80::1ff:fe23": "ipv6",
    "00:00:5e:00:53:af": "mac",
    "417 Quill Pen Road": "street",
    "000-12-3456": "ssn",
    "4000 1234 5678 9010": "card",
    "4000123456789010": "card",
    "+1 (017) 555-0143": "phone",
    "555.010.0199": "phone",
    "+44 20 7946 0958": "phone",
}


def replaced(spark, samples, key=KEY):
    return [
        row[1]
        for row in sorted(
            rows_of(replace_personal_data(make_text_df(spark, samples), key))
        )
    ]


def shape(text):
    for char_class, placeholder in [
        (r"\d", "9"),
        ("[a-zé]", "a"),
        ("[A-Z]", "A"),
        (r"\p{Cyrillic}", "я"),
    ]:
        text = regex.sub(char_class, placeholder, text)
    return text


def test_surrogates_preserve_entity_kind_and_format(spark):
    result = replace_personal_data(
        make_text_df(spark, [f"see {mention}, ok." for mention in MENTIONS]), KEY
    )
    replacements = {}
    for (_, text, [entity]), (mention, kind) in zip(
        sorted(rows_of(result)), MENTIONS.items()
    ):
        replacements[mention] = entity["replacement"]
        assert (text, entity["kind"]) == (f"see {replacements[mention]}, ok.", kind)
        assert replacements[mention] != mention and shape(
            replacements[mention]
        ) == shape(mention)

    card = replacements["4000123456789010"]
    iban = replacements["DE00 1234 5678 9012 3456 78"].replace(" ", "")
    assert (
        replacements["4000 1234 5678 9010"].replace(" ", "") == card and card[0] == "4"
    )
    assert (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert (
        ipaddress.ip_address(replacements["203.0.113.77"])
        and replacements["+44 20 7946 0958"][:3] == "+44"
    )
    for address in (mention for mention, kind in MENTIONS.items() if kind == "ipv6"):
        assert (
            ipaddress.IPv6Address(replacements[address])
            and replacements[address][:4] == address[:4]
        )
    assert re.fullmatch("00:00:5e(:[0-9a-f]{2}){3}", replacements["00:00:5e:00:53:af"])


def test_street_surrogates_preserve_only_street_designators(spark):
    patterns = {
        "417 Quillpen Road": r"[1-9]{3} (?!Quillpen)[A-Z][a-z]{7} Road",
        "12, rue de la Plumette": r"[1-9]{2}, rue de la (?!Plumette)[A-Z][a-z]{7}",
        "Federkielstraße 7a": r"(?!Federkiel)[A-Z][a-z]{8}straße [1-9][a-z]",
        "Calle del Plumero, 30": r"Calle del (?!Plumero)[A-Z][a-z]{6}, [1-9]{2}",
    }
    actual = replaced(spark, [f"at {street}; again {street}." for street in patterns])
    for text, pattern in zip(actual, patterns.values(), strict=True):
        assert re.fullmatch(rf"at ({pattern}); again \1\.", text)


def test_code_times_and_counts_are_not_detected_as_addresses(spark):
    non_pii_texts = [
        "std::vector, feed::add, a::b and x[2000::2]",
        "at 2025:03:01 12:30:45, or 01:02:03:04:05:06:07",
        "12 Angry Men, 3 Wide Streets, the Road 66 and Platz 1",
    ]
    assert replaced(spark, non_pii_texts) == non_pii_texts


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    text = (
        "Mary Smithers met Dr. John Quill. Later Quill thanked MARY and Mrs Smithers."
    )
    english, repeated_name, russian = replaced(
        spark, [text, "Mr Quill", "Анна Петрова и Иван Сидоров"]
    )
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Later \4 thanked (\w+) and Mrs \2\."
    mary, smithers, john, quill, mary_upper = re.fullmatch(pattern, english).groups()
    assert (
        mary in GIVEN_NAMES["Latin", "female"] and john in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        mary_upper == mary.upper()
        and repeated_name == f"Mr {quill}"
        and shape(smithers) == "Aaaaaaaa"
    )
    assert not {mary, smithers, john, quill} & {"Mary", "Smithers", "John", "Quill"}
    anna, ivan = re.fullmatch(
        "(.+) [А-Я][а-я]{3}ова и (.+) [А-Я][а-я]{4}ов", russian
    ).groups()
    assert (
        anna in GIVEN_NAMES["Cyrillic", "female"]
        and ivan in GIVEN_NAMES["Cyrillic", "male"]
    )


def test_surrogates_are_deterministic_per_key(spark):
    samples = ["a.person@example.com", "A.PERSON@EXAMPLE.COM"]
    lowercase, uppercase = replaced(spark, samples)
    assert uppercase == lowercase.upper() and replaced(spark, samples[:1]) == [
        lowercase
    ]
    assert replaced(spark, samples[:1], b"another key") != [lowercase]


@pytest.mark.parametrize("key", [KEY, b"k" * 100])
def test_hmac_sha256_matches_stdlib(spark, key):
    [(digest,)] = rows_of(
        spark.range(1).select(surrogates._hmac_sha256(key, F.lit("é")))
    )
    assert digest == hmac.digest(key, "é".encode(), "sha256")


def test_surrogates_stay_unique_when_format_space_is_exhausted(large_scale_spark):
    addresses = [
        f"1.{a}.{b}.{c}" for a in range(10) for b in range(10) for c in range(10)
    ]
    names = [
        f"Mr {first}{second}" for first in "BCDFGHJKLMNPRSTVWZ" for second in "aeio"
    ]
    samples = addresses + names
    actual = replaced(large_scale_spark, samples + samples[:1] * 500)
    assert len(set(actual)) == len(samples) and not set(actual) & set(samples)
    assert set(actual[len(samples) :]) == {actual[0]}
    assert {shape(address) for address in actual[: len(addresses)]} == {"9.9.9.9"}


def test_handles_edge_case_rows(spark):
    non_pii_text = "Mary. Version 1.2.3.4.5 of 2025-03-01: 3.1415926535897932 or ab1234567890123456cd"
    long_text = "x" * 1_000_000 + " Long words." * 100_000
    unchanged = [(1, None), (2, ""), (3, non_pii_text), (None, "plain")]
    rows = [
        *unchanged,
        *[(None, "10.0.0.1")] * 2,
        (3, "10.0.0.1"),
        (4, f"{long_text} 10.0.0.1"),
    ]
    docs = with_clashing_columns(make_text_df(spark, rows))
    result = replace_personal_data(docs, KEY, keep=docs.columns)
    assert sorted(result.columns) == sorted(docs.columns)
    [surrogate_ip] = replaced(spark, ["10.0.0.1"])
    expected = [
        (doc_id, text and text.replace("10.0.0.1", surrogate_ip))
        for doc_id, text in rows
    ]
    assert Counter(rows_of(result, "doc_id", "text")) == Counter(expected)
    assert rows_of(replace_personal_data(docs.limit(0), KEY)) == []


def test_replaces_only_pii_in_corpus_without_python_udfs(spark, fleet_dir, capsys):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\b\d+(?:\.\d+){3}"
    )
    result = pseudonymised_documents(spark, fleet_dir)
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    actual = dict(rows_of(result, "doc_id", "text"))
    for doc_id, text in read_table_rows(fleet_dir, "documents", "doc_id", "text"):
        assert pii_pattern.split(actual[doc_id]) == pii_pattern.split(text)
        assert not set(pii_pattern.findall(actual[doc_id])) & set(
            pii_pattern.findall(text)
        )
