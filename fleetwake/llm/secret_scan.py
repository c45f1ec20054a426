"""Detect credentials and distinguish live secrets from copied examples by owner count.

A key from a tutorial appears under many owners. A leaked key appears under one, however many of
that owner's repositories contain it. Candidates are therefore counted across the whole corpus by
distinct owner and repository. Only the SHA-256 of a candidate leaves the task that found it.
"""

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.batches import map_texts, row_key
from fleetwake.operators.joins import join_lookup
from fleetwake.workspace import written, materialize_compacted

# Candidate kind -> (regex whose only capture group is the value, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Any long run of token characters. A candidate only if it looks random and overlaps no other match.
OPAQUE = "opaque"
_OPAQUE_RUN = re.compile(r"[A-Za-z0-9+_-]{20,}")
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|change_?me|your_|xxxx|123456|abcdefg", re.I
)
_LETTER_BESIDE_DIGIT = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
_CANDIDATE_PREFILTER = "|".join(
    [
        *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        r"[0-9][A-Za-z0-9+_-]{10}|[A-Za-z0-9+_-]{10}[0-9]",
    ]
)
_MIN_BITS_PER_CHARACTER = 2.5
_MIN_OPAQUE_TRANSITIONS = 4

_CANDIDATES_SCHEMA = """candidates array<struct<
    start long, end long, kind string, match_start long, value_sha256 binary, looks_live boolean>>"""


def scan_secrets(
    docs: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    min_example_owners: int = 3,
    with_match_start: bool = False,
) -> DataFrame:
    """Scan for secrets and return ``doc_id`` and ``findings``, sorted by span, for every row.

    A finding has ``start`` and ``end`` (code points, end exclusive), ``kind``, the ``n_owners`` and
    ``n_repositories`` counts for its value across all of ``docs``, and a ``verdict``:

    - ``example``: the value appears under at least ``min_example_owners`` owners;
    - ``live``: it has fewer owners, looks random and is not a placeholder;
    - ``weak``: it has fewer owners, but looks like a word or a placeholder.

    ``start`` and ``end`` delimit the value. ``with_match_start`` adds ``match_start``, the offset
    of the full match: the keyword for an assignment, and ``start`` for the other kinds.

    Repository names are scoped to their owner. All null owners count as one owner, and an owner's
    null repositories as one repository. Null or empty texts have no findings; long texts are not
    truncated. Equal spans are sorted by kind. Duplicate rows are preserved but do not inflate the
    counts, a null ``doc_id`` passes through, empty input returns no rows, and other columns are
    ignored.
    """
    keyed_docs = docs.select(
        row_key().alias("row"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        "text",
    )
    scanned = written(
        map_texts(
            keyed_docs,
            keyed_docs.columns[:-1],
            _CANDIDATES_SCHEMA,
            lambda: _find_candidates,
        )
    )
    candidates = scanned.select("row", "owner", "repository", F.inline("candidates"))
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )
    finding = F.struct(
        "start", "end", "kind", "n_owners", "n_repositories", verdict.alias("verdict")
    )
    if with_match_start:
        finding = finding.withField("match_start", F.col("match_start"))
    findings = (
        join_lookup(
            candidates,
            materialize_compacted(count_owners_and_repositories(candidates)),
            ["value_sha256"],
        )
        .select("row", finding.alias("finding"))
        .distinct()
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("finding")).alias("findings"))
    )
    return join_lookup(
        scanned.select("row"), materialize_compacted(findings), ["row"], "left"
    ).select("row.doc_id", F.coalesce("findings", F.array()).alias("findings"))


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Return the distinct counts ``n_owners`` and ``n_repositories`` per ``value_sha256``.

    Each level is partially aggregated before its shuffle, so a heavily skewed value or owner
    contributes only one row per task.
    """
    return (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def _find_candidates(texts: pa.Array) -> list[list]:
    """Find candidates per text. A linear Arrow prefilter lets most texts skip the Python search."""
    prefilter_mask = pc.match_substring_regex(texts, _CANDIDATE_PREFILTER).to_pylist()
    return [
        [
            _extract_candidates(t.as_py()) if matched else []
            for t, matched in zip(texts, prefilter_mask)
        ]
    ]


def _extract_candidates(text: str) -> list[tuple]:
    spans = [
        (*match.span(1), kind, match.start())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    is_covered = bytearray(len(text))
    for start, end, *_ in spans:
        is_covered[start:end] = b"\1" * (end - start)
    spans += [
        (*match.span(), OPAQUE, match.start())
        for match in _OPAQUE_RUN.finditer(text)
        if 1 not in is_covered[match.start() : match.end()]
        and len(_LETTER_BESIDE_DIGIT.findall(match[0])) >= _MIN_OPAQUE_TRANSITIONS
    ]
    values = [text[start:end] for start, end, *_ in spans]
    return [
        (*span, hashlib.sha256(value.encode()).digest(), _is_likely_secret(value))
        for span, value in zip(spans, values)
    ]


def _is_likely_secret(value: str) -> bool:
    """Return whether a value has a generated key's entropy and is not a word or placeholder."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_high_entropy = (
        -sum(p * math.log2(p) for p in probabilities) >= _MIN_BITS_PER_CHARACTER
    )
    is_generated = (
        value.startswith("AKIA") or _LETTER_BESIDE_DIGIT.search(value) is not None
    )
    return has_high_entropy and is_generated and not _PLACEHOLDER.search(value)
