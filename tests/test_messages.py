"""Tests for message serialization and parsing. The malformed payloads are synthetic."""

import math
from datetime import UTC, datetime

import pytest

from fleetwake.schemas import MESSAGE_SCHEMA, STAGED_FIX_SCHEMA
from fleetwake.sources.messages import (
    decode_enriched_fixes,
    enriched_messages,
    decode_raw_fixes,
)
from tests.building import NOON, at, make_df, rows_of

NULL_ROW = (None, None, None, None)

PAYLOAD_CASES = {
    b'{"vehicle_id": "a", "latitude": 1.5, "longitude": 2, "timestamp": "2025-03-01T12:00:00"}': (
        ("a", 1.5, 2.0, NOON)
    ),
    b'\n{"longitude": -1e2,\n "more": {"latitude": 5}, "vehicle_id": " \\u00e9\\" "} ': (
        (' é" ', None, -100.0, None)
    ),
    b'{"vehicle_id": 18, "latitude": "n/a", "longitude": "12,5"}': (
        "18",
        None,
        None,
        None,
    ),
    b'{"vehicle_id": "", "latitude": true, "longitude": "2.5"}': ("", None, None, None),
    b'{"vehicle_id": true, "latitude": 1e999}': (None, math.inf, None, None),
    b'{"vehicle_id": ["a"], "latitude": [1], "longitude": 3}': (None, None, 3.0, None),
    b'{"vehicle_id": {"a": 1}, "latitude": 1}': (None, 1.0, None, None),
    b'{"latitude": "Infinity", "longitude": "-Infinity"}': NULL_ROW,
    b'{"latitude": "+INF", "longitude": -1e999}': (None, None, -math.inf, None),
    b'{"vehicle_id": 12345678.5}': ("12345678.5", None, None, None),
    b'{"more": {"vehicle_id": 2.0}, "vehicle_id" :\n1.50}': ("1.50", None, None, None),
    b'{"vehicle_id": -0}': ("-0", None, None, None),
    b'{"vehicle_id": 1e999}': ("1e999", None, None, None),
    b'{"vehicle_id": "1.50"}': ("1.50", None, None, None),
    b'{"vehicle_id":"a","latitude":1},{}] junk': NULL_ROW,
    b'{"vehicle_id":"a"},{"_seal":0}]': NULL_ROW,
    b'{"vehicle_id": "a", "_seal": "an extra field"}': ("a", None, None, None),
    b'{"vehicle_id": "true"}': ("true", None, None, None),
    b'{"vehicle_id": "[a]"}': ("[a]", None, None, None),
    b'{"Vehicle_ID": "a", "latitude": 1}': (None, 1.0, None, None),
    b'{"vehicle_id": "a", "latitude": 1, "longi': NULL_ROW,
    b'{"vehicle_id": "a", "more": {"b": 1}': NULL_ROW,
    b'{"vehicle_id": "a"} and more': NULL_ROW,
    b'{"vehicle_id": "a"}]': NULL_ROW,
    b'{"vehicle_id": "a"}, {"vehicle_id": "b"}': NULL_ROW,
    b'[{"vehicle_id": "a"}]': NULL_ROW,
    b"{'vehicle_id': 'a'}": NULL_ROW,
    b"\xff\xfe": NULL_ROW,
    b"null": NULL_ROW,
    b"": NULL_ROW,
    None: NULL_ROW,
}

TIMESTAMP_CASES = {
    '"2025-03-01T12:00:00.123456"': at(0.123456),
    '"2025-03-01T12:00:00.5Z"': at(0.5),
    '"2025-03-01T13:00:00+01:00"': NOON,
    '"2025-03-01T08:30:00.000001-03:30"': at(0.000001),
    '"2025-03-01T12:00"': NOON,
    '"2025-03-01T13:00+01:00"': NOON,
    '"2025-03-01"': at(-12 * 3600),
    '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    "1740830400": NOON,
    "-1": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    '"1740830400"': None,
    "1740830400.5": None,
    "99999999999999999999": None,
    '"2025-02-30T12:00:00"': None,
    '"2025-13-40T25:61:00"': None,
    '"12:00:00"': None,
    '"2025"': None,
    '"now"': None,
    "true": None,
}


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [(offset, 0, None, payload, NOON) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def decoded(spark, payloads):
    fixes_df = decode_raw_fixes(
        make_messages_df(spark, payloads), keep=["msg_offset"]
    ).orderBy("msg_offset")
    return [tuple(row.values())[1:] for row in fixes_df.toArrow().to_pylist()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_field_is_null_and_malformed_json_nulls_all_fields(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    assert (
        dict(zip(PAYLOAD_CASES, decoded(spark, PAYLOAD_CASES), strict=True))
        == PAYLOAD_CASES
    )


def test_parses_iso_8601_and_integer_epoch_seconds_as_utc(spark):
    fixes = decoded(
        spark, [f'{{"timestamp": {text}}}'.encode() for text in TIMESTAMP_CASES]
    )
    assert (
        dict(zip(TIMESTAMP_CASES, (fix[3] for fix in fixes), strict=True))
        == TIMESTAMP_CASES
    )


def test_nan_is_preserved_in_raw_fixes_and_null_in_enriched_fixes(spark):
    payload = (
        b'{"vehicle_id": "a", "latitude": NaN, "speed": "NaN", "distance_km": 1e999}'
    )
    assert math.isnan(decoded(spark, [payload])[0][1])
    assert rows_of(decode_enriched_fixes(make_messages_df(spark, [payload]))) == [
        ("a", *[None] * 5)
    ]


def test_enriched_messages_round_trip_with_timestamps_truncated_to_milliseconds(spark):
    row = ('車 "1"', 48.1234567890123, -1e-9, at(0.999999), 0.1, 360.0)
    messages_df = enriched_messages(make_df(spark, [row], STAGED_FIX_SCHEMA))
    assert rows_of(decode_enriched_fixes(messages_df, keep=["msg_key"])) == [
        ('車 "1"'.encode(), '車 "1"', 48.1234567890123, -1e-9, 0.999, 0.1, 360.0)
    ]
