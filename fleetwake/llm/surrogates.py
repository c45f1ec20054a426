"""Pseudonymise personal data (PII) with keyed surrogates, using only DataFrame functions.

Every mention is normalised to its entity's *value*: the digits of a number, or a lowercased address
or name. Each distinct value in the corpus gets one surrogate, derived from an HMAC of the value,
which is then formatted to match each mention. An entity is therefore replaced consistently across
all documents. A surrogate that collides with a real value in the corpus or with another entity's
surrogate is regenerated, so distinct entities stay distinct.
"""

import hashlib
import hmac
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.batches import row_key
from fleetwake.llm.entities import (
    ALPHABETS,
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    PARTICLES,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    STREET_TYPES,
    classify_mention,
    build_mention_pattern,
)
from fleetwake.operators.joins import join_lookup
from fleetwake.workspace import written, materialize_compacted

_NUMERIC_KINDS = ["iban", "ssn", "card", "phone"]
_ENTITY_KEY = ["kind", "value"]
# These parts of a value are preserved because they identify its type rather than its owner.
_PRESERVED_PREFIXES = {
    "iban": "^....",
    "ipv6": "^....",
    "mac": "^..:..:..",
    "card": "^.",
    "phone": r"^\+(?:[17]|\d\d)",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "family_name": f"(?<=..)(?:{'|'.join(GENDERED_SUFFIXES)})$",
}
_PRESERVED_STREET_PARTS = (
    f"(?i)^(?:{'|'.join([*STREET_TYPES, *STREET_PREFIXES, *PARTICLES])})$"
    f"|(?:{'|'.join(STREET_SUFFIXES)})$"
)
# Kinds in which some characters must be replaced from a subset of their usual alphabet.
_RESTRICTED_ALPHABETS = {
    "ipv6": ("[a-z]", "abcdef"),
    "mac": ("[a-z]", "abcdef"),
    "street": ("[0-9]", "123456789"),
}
_DRAWS_AFTER_COLLISION = 8
_DRAWS_IN_FORMAT = 17


def replace_personal_data(
    docs: DataFrame, key: bytes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, pseudonymised ``text`` and ordered ``surrogates`` for each row.

    Each entry of ``surrogates`` has the ``kind`` and ``replacement`` of one mention. E-mail, IP and
    MAC addresses, IBANs, social security, card and phone numbers keep their punctuation, length and
    country; check digits are recomputed. Street addresses keep words such as "Road" or "rue de".
    Letters keep their script and case. Family names keep gendered suffixes. A listed given name
    maps to another of the same script and gender through a collision-free keyed rotation. If a
    format runs out of unused values, the surrogate is lengthened. Spark exposes values derived from
    ``key`` in query plans, so treat the event logs as sensitive too.

    Null or empty texts and texts without personal data are unchanged; long texts are not truncated.
    If two entities generate the same surrogate, the smaller value gets it. Duplicate rows and nulls
    in ``keep`` columns are preserved, and empty input returns no rows. An output column replaces a
    ``keep`` column of the same name, and other columns are ignored.
    """
    if not key:
        raise ValueError("surrogates need a key")
    keep_cols = [name for name in keep if name.lower() not in ("text", "surrogates")]
    text = F.col("text").cast("string")
    keyed_docs = docs.select(
        row_key().alias("row"), F.struct(*keep_cols).alias("kept"), text.alias("text")
    )
    mentions = written(_extract_mentions(keyed_docs))
    surrogates = _assign_surrogates(
        materialize_compacted(mentions.select(_ENTITY_KEY).distinct()), key
    )
    replacement = F.struct(
        "place", "kind", _match_mention_format().alias("replacement")
    )
    replacements_by_row = (
        join_lookup(mentions, surrogates, _ENTITY_KEY)
        .select("row", replacement.alias("each"))
        .distinct()
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("each")).alias("found"))
    )
    segments = F.split("text", build_mention_pattern(F.col("text")), F.lit(-1))
    interleaved = F.zip_with(
        segments,
        "found.replacement",
        lambda segment, new: F.concat_ws("", segment, new),
    )
    surrogate_list = F.transform("found", lambda x: x.dropFields("place"))
    return join_lookup(
        keyed_docs, materialize_compacted(replacements_by_row), ["row"], "left"
    ).select(
        "kept.*",
        F.when(F.col("found").isNull(), text)
        .otherwise(F.array_join(interleaved, ""))
        .alias("text"),
        F.coalesce(surrogate_list, F.array()).alias("surrogates"),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return ``row``, ``place`` (index), ``mention``, ``kind`` and ``value`` for every mention."""
    matches = F.regexp_extract_all("text", build_mention_pattern(F.col("text")), 0)
    lower = F.lower("mention")
    value = F.when(
        F.col("kind").isin(_NUMERIC_KINDS), F.regexp_replace(lower, "[^+a-z0-9]", "")
    )
    return (
        docs.select("row", F.posexplode(matches).alias("place", "mention"))
        .withColumn("kind", classify_mention(F.col("mention")))
        .withColumn("value", value.otherwise(lower))
    )


def _assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` that differs from other entities' values and surrogates of that kind."""
    is_given_name = F.col("kind") == "given_name"
    assigned_dfs = [
        entities.filter(is_given_name).withColumn("surrogate", _next_given_name(key))
    ]
    reserved = entities.toDF("kind", "surrogate")
    pending = entities.filter(~is_given_name)
    draws = range(1)
    for first_draw in count(1, _DRAWS_AFTER_COLLISION):
        candidates = _generate_candidates(pending, draws, key).join(
            reserved, ["kind", "surrogate"], "anti"
        )
        assigned = materialize_compacted(
            candidates.groupBy("kind", "surrogate")
            .agg(F.min(F.struct("draw", "value")).alias("claim"))
            .groupBy("kind", F.col("claim.value").alias("value"))
            .agg(F.min_by("surrogate", "claim.draw").alias("surrogate"))
        )
        assigned_dfs.append(assigned)
        pending = materialize_compacted(pending.join(assigned, _ENTITY_KEY, "anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        draws = range(first_draw, first_draw + _DRAWS_AFTER_COLLISION)


def _next_given_name(key: bytes) -> Column:
    """Return the name after ``value`` in its HMAC-sorted list of given names, wrapping around."""
    successors = {}
    for names in GIVEN_NAMES.values():
        digests = {
            name.lower(): hmac.digest(key, name.encode(), "sha256") for name in names
        }
        sorted_names = sorted(digests, key=digests.get)
        successors |= zip(sorted_names, sorted_names[1:] + sorted_names[:1])
    name_arrays = [
        F.split(F.lit(" ".join(names)), " ")
        for names in (successors, successors.values())
    ]
    return F.map_from_arrays(*name_arrays)[F.col("value")]


def _generate_candidates(entities: DataFrame, draws: range, key: bytes) -> DataFrame:
    """Return ``kind``, ``value``, ``draw`` and a format-preserving ``surrogate`` for each draw."""
    value, kind, draw, candidate = (
        F.col(name) for name in ("value", "kind", "draw", "drawn")
    )
    prefix, suffix = (
        _extract_preserved_part(patterns)
        for patterns in (_PRESERVED_PREFIXES, _PRESERVED_SUFFIXES)
    )
    n_preserved = F.length(prefix) + F.length(suffix)
    middle = F.substring(value, F.length(prefix) + 1, F.length(value) - n_preserved)
    padding = F.repeat(
        F.when(kind.isin(_NUMERIC_KINDS), "0").otherwise("x"),
        draw - _DRAWS_IN_FORMAT + 1,
    )
    surrogate = (
        F.when(kind == "ip", _random_ipv4_like(value))
        .when(kind == "card", _with_luhn_digit(candidate))
        .when(kind == "iban", _with_iban_digits(candidate))
        .when(kind == "street", _restore_street_words(candidate, value))
        .otherwise(candidate)
    )
    return (
        entities.withColumn("draw", F.explode(F.lit(list(draws))))
        .withColumn("seed", _hmac_sha256(key, F.concat_ws(":", kind, draw, value)))
        .withColumn(
            "drawn",
            F.concat(
                prefix,
                _map_characters(F.concat(middle, padding), _random_character_like),
                suffix,
            ),
        )
        .select(*_ENTITY_KEY, "draw", surrogate.alias("surrogate"))
    )


def _extract_preserved_part(patterns: dict[str, str]) -> Column:
    parts = [
        F.when(F.col("kind") == kind, F.regexp_extract("value", pattern, 0))
        for kind, pattern in patterns.items()
    ]
    return F.coalesce(*parts, F.lit(""))


def _hmac_sha256(key: bytes, message: Column) -> Column:
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def _random_below(limit: Column | int, place: Column) -> Column:
    """Hash the row's ``seed`` and the index ``place`` to an integer in [0, ``limit``)."""
    return F.pmod(F.xxhash64("seed", place), F.lit(limit)).cast("int")


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each character of ``text`` and its zero-based index."""
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _random_character_like(character: Column, place: Column) -> Column:
    """Return a random character from the same alphabet, leaving punctuation unchanged."""

    def sample_from(alphabet: str) -> Column:
        return F.substring(F.lit(alphabet), _random_below(len(alphabet), place) + 1, 1)

    restricted = [
        F.when(
            (F.col("kind") == kind) & character.rlike(pattern), sample_from(alphabet)
        )
        for kind, (pattern, alphabet) in _RESTRICTED_ALPHABETS.items()
    ]
    defaults = [
        F.when(character.rlike(pattern), sample_from(alphabet))
        for pattern, alphabet in ALPHABETS.items()
    ]
    return F.coalesce(*restricted, *defaults, character)


def _restore_street_words(candidate: Column, street: Column) -> Column:
    """Copy the generic street words and suffixes from ``street`` back into ``candidate``."""

    def restore_word(new: Column, old: Column) -> Column:
        preserved = F.regexp_extract(old, _PRESERVED_STREET_PARTS, 0)
        return F.concat(F.left(new, F.length(new) - F.length(preserved)), preserved)

    return F.array_join(
        F.zip_with(F.split(candidate, " "), F.split(street, " "), restore_word), " "
    )


def _random_ipv4_like(address: Column) -> Column:
    """Generate an IPv4 address with the same octet lengths, widening the range once exhausted."""

    def generate_octet(octet: Column, place: Column) -> Column:
        min_value, n_choices = (
            F.lit(by_length)[F.length(octet) - 1]
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        extra_draws = F.col("draw") - _DRAWS_IN_FORMAT
        widened_limit = 254 * (F.floor(extra_draws / _DRAWS_AFTER_COLLISION) + 1)
        same_length_octet = min_value + _random_below(n_choices, place)
        return F.when(extra_draws < 0, same_length_octet).otherwise(
            1 + _random_below(widened_limit, place)
        )

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with its Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    terms = F.transform(
        F.split(F.reverse(payload), ""), lambda d, i: d.cast("int") * (2 - i % 2)
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, t: acc + t + (t > 9).cast("int"))
    return F.concat(payload, F.pmod(-total, F.lit(10)))


def _with_iban_digits(iban: Column) -> Column:
    """Replace the third and fourth characters of ``iban`` with its mod-97 check digits."""
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    digits = _map_characters(
        F.concat(account, country, F.lit("00")), lambda c, _: F.conv(c, 36, 10)
    )
    remainder = F.aggregate(
        F.split(digits, ""), F.lit(0), lambda acc, d: (acc * 10 + d.cast("int")) % 97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_mention_format() -> Column:
    """Format ``surrogate`` with the separators and letter case of ``mention``."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    is_uppercase = mention == F.upper(mention)

    def substitute_character(character: Column, place: Column) -> Column:
        surrogate_pos = F.regexp_count(F.left(mention, place + 1), F.lit("[+A-Z0-9]"))
        new = F.upper(F.substring(surrogate, surrogate_pos, 1))
        return F.when(character.rlike("[+A-Z0-9]"), new).otherwise(character)

    def match_case(new: Column, old: Column) -> Column:
        return F.when(is_uppercase | (old != F.lower(old)), F.upper(new)).otherwise(new)

    extra_digits = F.substr(surrogate, F.length("value") + 1)
    formatted_text = F.array_join(
        F.zip_with(F.split(surrogate, ""), F.split(mention, ""), match_case), ""
    )
    formatted_number = F.concat(
        _map_characters(mention, substitute_character), extra_digits
    )
    return F.when(F.col("kind").isin(_NUMERIC_KINDS), formatted_number).otherwise(
        formatted_text
    )
