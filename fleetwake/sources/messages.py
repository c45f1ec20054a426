"""JSON encoding and decoding for the raw and enriched topics.

Parsing is permissive per field but strict per payload: a missing, mistyped or unparseable field
becomes null without affecting the others, while a payload that is not exactly one complete JSON
object yields all nulls. Field names are case-sensitive and extra fields are ignored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetwake.functions.values import materialize_columns, finite_or_null
from fleetwake.schemas import (
    ENRICHED_VALUE_SCHEMA,
    TIMESTAMP,
    DOUBLE,
    RAW_VALUE_SCHEMA,
    STAGED_FIX_SCHEMA,
    STRING,
)

_PAYLOAD_SQL = "string(msg_value)"
_PAYLOAD_HASH_SQL = "xxhash64(msg_value)"
_READ_OPTIONS = "map('allowSingleQuotes', 'false')"
# Timestamp format of each topic.
_RAW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ENRICHED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

_DATE = r"\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_LOCAL_MINUTE = rf"{_DATE}[T ]\d\d:\d\d"
_LOCAL_TIME = rf"{_LOCAL_MINUTE}:\d\d(?:\.\d+)?"
_ZONED_TIME = _LOCAL_TIME + _ZONE
_INTEGER = r"-?\d{1,12}"
_NORMALIZED_NUMBER = r'(?:0|-?\d+\.\d+(?:E-?\d+)?|"(?:-?Infinity|NaN)")'
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _matches(token: str, pattern: str) -> str:
    return rf"{token} RLIKE r'\A{pattern}\z'"


def _was_quoted(name: str) -> str:
    """Return SQL that checks whether a field is a JSON string.

    This reparses the payload, so it is evaluated only for rare, ambiguous values.
    """
    value = f"from_json({_PAYLOAD_SQL}, '`{name}` variant', {_READ_OPTIONS}).`{name}`"
    return f"schema_of_variant({value}) = 'STRING'"


def _raw_field_text(name: str) -> str:
    """Return SQL that gets a number's original text by quoting it and reparsing the payload."""
    quoted = (
        rf"""regexp_replace({_PAYLOAD_SQL}, r'("{name}"\s*:\s*)([\w.+-]+)', '$1"$2"')"""
    )
    return f"from_json({quoted}, '`{name}` string', {_READ_OPTIONS}).`{name}`"


def _parse_string(token: str, name: str) -> str:
    """Return SQL that accepts a string, or a number as its original text.

    By default Spark also stringifies booleans, arrays and objects, and reformats non-integers.
    """
    is_ambiguous = f"{token} IN ('true', 'false') OR left({token}, 1) IN ('{{', '[')"
    return f"""CASE
        WHEN {token} < 'A' AND {_matches(token, _NORMALIZED_NUMBER)} THEN {_raw_field_text(name)}
        WHEN NOT ({is_ambiguous}) OR {_was_quoted(name)} THEN {token}
    END"""


def _parse_double(number: str, name: str) -> str:
    """Return SQL that accepts a number or NaN.

    By default Spark also parses strings such as "+INF" as infinity.
    """
    is_quoted_inf = f"abs({number}) = double('inf') AND {_was_quoted(name)}"
    return f"CASE WHEN {is_quoted_inf} THEN NULL ELSE {number} END"


def _parse_timestamp(token: str, name: str) -> str:
    """Return SQL that parses an ISO 8601 string (UTC by default) or integer epoch seconds."""
    zone_suffix = f"if(btrim(substr({token}, 12), '0123456789:.') = '', 'Z', '')"
    is_quoted = (
        f"contains({_PAYLOAD_SQL}, '\"' || {token} || '\"') AND {_was_quoted(name)}"
    )
    return f"""CASE
        WHEN {_matches(token, f"{_LOCAL_TIME}{_ZONE}?")}
            THEN try_cast({token} || {zone_suffix} AS timestamp_ltz)
        WHEN {_matches(token, _INTEGER)} AND NOT ({is_quoted})
             AND try_cast({token} AS bigint) BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}
            THEN timestamp_seconds(try_cast({token} AS bigint))
        WHEN {_matches(token, f"{_LOCAL_MINUTE}{_ZONE}?")}
            THEN try_cast(overlay({token}, ':00', 17, 0) || {zone_suffix} AS timestamp_ltz)
        WHEN {_matches(token, _DATE)}
            THEN try_cast({token} || 'T00:00:00Z' AS timestamp_ltz)
    END"""


# Spark SQL builders that correct for from_json's leniency. Timestamps are read as strings first.
_PARSERS = {STRING: _parse_string, DOUBLE: _parse_double, TIMESTAMP: _parse_timestamp}


def _token_type(field: StructField) -> str:
    return (STRING if field.dataType == TIMESTAMP else field.dataType).simpleString()


def _parse_field(field: StructField) -> str:
    value = _PARSERS[field.dataType](f"get(_items, 0).`{field.name}`", field.name)
    return f"CASE WHEN get(_items, 1)._seal = {_PAYLOAD_HASH_SQL} THEN {value} END AS `{field.name}`"


def decode(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``msg_value`` into one row: the ``keep`` columns, then the ``schema`` fields."""
    fields_ddl = ", ".join(f"`{field.name}` {_token_type(field)}" for field in schema)
    # from_json ignores trailing content. To detect it, wrap the payload in an array followed by a
    # sentinel it cannot contain (its own hash). The sentinel is the second element only if the
    # payload is exactly one complete JSON value.
    json_array = (
        f"""'[' || {_PAYLOAD_SQL} || ',{{"_seal":' || {_PAYLOAD_HASH_SQL} || '}}]'"""
    )
    item_type = f"struct<{fields_ddl}, _seal bigint>"
    items_expr = (
        f"from_json({json_array}, 'array<{item_type}>', {_READ_OPTIONS}) AS _items"
    )
    parsed = messages.selectExpr("*", items_expr).selectExpr(
        *keep, *map(_parse_field, schema)
    )
    return materialize_columns(parsed, schema.names)


def decode_raw_fixes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode raw messages into ``vehicle_id``, ``latitude``, ``longitude`` and ``ts``."""
    return decode(messages, RAW_VALUE_SCHEMA, keep).withColumnRenamed("timestamp", "ts")


def decode_enriched_fixes(
    messages: DataFrame,
    columns: Sequence[str] = (*STAGED_FIX_SCHEMA.names,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode enriched messages into stage table ``columns``. Non-finite numbers become null."""
    field_by_column = dict(
        zip(STAGED_FIX_SCHEMA.names, ENRICHED_VALUE_SCHEMA, strict=True)
    )
    fields = [field_by_column[column] for column in columns]
    values = [
        finite_or_null(f.name) if f.dataType == DOUBLE else F.col(f.name)
        for f in fields
    ]
    return (
        decode(messages, StructType(fields), keep)
        .select(*keep, *values)
        .toDF(*keep, *columns)
    )


def _encode(
    fixes: DataFrame, schema: StructType, time_format: str, keep: Sequence[str] = ()
) -> DataFrame:
    value = F.to_json(
        F.struct(*schema.names), {"timeZone": "UTC", "timestampFormat": time_format}
    )
    # Spark serializes infinity as a string, which consumers do not accept as a number.
    double_cols = [field.name for field in schema if field.dataType == DOUBLE]
    quoted_inf_pattern = f'("(?:{"|".join(double_cols)})":)"(-?)Infinity"'
    with_numeric_inf = F.regexp_replace(value, quoted_inf_pattern, r"$1$2\1e999")
    value = F.when(
        F.lit(math.inf).isin(*map(F.abs, double_cols)), with_numeric_inf
    ).otherwise(value)
    key = F.col("vehicle_id").cast("binary").alias("msg_key")
    renamed = fixes.withColumnRenamed("ts", "timestamp")
    return renamed.select(key, value.cast("binary").alias("msg_value"), *keep)


def encode_raw_messages(fixes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode each fix as a tracker message keyed by vehicle, followed by the ``keep`` columns."""
    return _encode(fixes, RAW_VALUE_SCHEMA, _RAW_TIME_FORMAT, keep)


def enriched_messages(staged_fixes: DataFrame) -> DataFrame:
    """Encode stage table rows as messages keyed by vehicle, truncating times to milliseconds."""
    return _encode(staged_fixes, ENRICHED_VALUE_SCHEMA, _ENRICHED_TIME_FORMAT)


def _decoded_sql(table: str, double_cols: Sequence[str], finite_only: bool) -> str:
    """Return the DuckDB SQL equivalent of :func:`decode`."""

    def parse_double_sql(name: str) -> str:
        value = f"try_cast(doc ->> '{name}' AS DOUBLE)"
        return f"""CASE WHEN (json_type(doc, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                              OR (doc ->> '{name}') = 'NaN')
                         AND (isfinite({value}) OR NOT {finite_only}) THEN {value} END AS {name}"""

    return f"""(
    SELECT msg_partition, msg_offset, msg_key, msg_value,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           CASE WHEN json_type(doc, 'vehicle_id') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                THEN doc ->> 'vehicle_id' END AS vehicle_id,
           CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp((doc ->> 'timestamp')::BIGINT * 1000000)
                WHEN regexp_full_match(doc ->> 'timestamp', '{_ZONED_TIME}')
                THEN make_timestamp(epoch_us(try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ)))
                WHEN regexp_full_match(doc ->> 'timestamp', '{_LOCAL_TIME}')
                THEN try_cast(doc ->> 'timestamp' AS TIMESTAMP) END AS ts,
           {", ".join(map(parse_double_sql, double_cols))}
    FROM (SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value) END AS doc
          FROM {table}))"""


RAW_FIXES_SQL = _decoded_sql(
    "location_messages", ["latitude", "longitude"], finite_only=False
)
COMPLETE_RAW_FIXES_SQL = f"""(
    SELECT * FROM {RAW_FIXES_SQL}
    WHERE COLUMNS(['vehicle_id', 'latitude', 'longitude', 'ts']) IS NOT NULL)"""
ENRICHED_FIXES_SQL = _decoded_sql(
    "enriched_messages",
    ["latitude", "longitude", "distance_km", "speed"],
    finite_only=True,
)


def enriched_fixes_sql(*required: str) -> str:
    """Return DuckDB SQL for enriched fixes with non-null ``vehicle_id`` and ``required`` columns."""
    predicate = " AND ".join(
        f"{name} IS NOT NULL" for name in ("vehicle_id", *required)
    )
    return f"(SELECT * FROM {ENRICHED_FIXES_SQL} WHERE {predicate})"
