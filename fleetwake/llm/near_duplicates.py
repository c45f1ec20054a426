"""Groups of near-duplicate documents, by circulant MinHash, banding and exact Jaccard checks.

1. Equal texts are reduced to one *original* each.
2. Originals that agree in a band of their signatures share a bucket.
3. A crowded bucket comes from a large family of near copies or from a common passage. It is
   neither capped nor paired up: its members are bucketed anew by their rarest shingles. That
   prefix filter parts documents that share only a passage, and loses no similar pair.
4. Pairs within buckets are checked on their full shingle sets in three waves: each member with
   its likeliest bucket leader, then with its other leaders, then with all other members. A wave
   leaves out pairs that are already connected, so a family of n copies costs about n checks.
"""

import hashlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.values import materialize_columns
from fleetwake.llm.batches import (
    to_list_array,
    map_texts,
    counts_to_offsets,
    sanitized_text,
)
from fleetwake.llm.circulant_minhash import CirculantMinHash
from fleetwake.llm.odds import binomial_lower_bound
from fleetwake.llm.words import Words, shingle_set
from fleetwake.operators.components import connected_components
from fleetwake.operators.joins import Lookup, join_lookup, join_salted
from fleetwake.workspace import written, materialize_compacted

# A pair is dropped unchecked if a linked pair would agree in so few coordinates this rarely.
_SCREENING_MISS_PROBABILITY = 1e-9
_MEMBERS_PER_SALT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of shingles have a Jaccard similarity of ``percent``.

    With the default bands, a pair just at 75 percent shares no bucket five times in a million, and
    a pair at 80 percent five times in a hundred million. ``crowd`` is the number of members beyond
    which a bucket is divided by rare shingles; it changes the work and not the links.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    crowd: int = 16

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    def reach(self, shared: Column) -> Column:
        """The largest partner that ``shared`` shingles can link with a set of ``size``."""
        return F.floor(shared * (100 + self.percent) / self.percent) - F.col("size")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Words lie between ASCII white space, with A to Z in lower case. A text of fewer words than a
    shingle is one shingle. ``component_id`` is the smallest id that a chain of links reaches, and
    the document with that id is ``kept``.

    A null or blank text has no shingles and no links; a long one is used whole. A pair exactly at
    the threshold is linked. Rows that share a ``doc_id`` are one document, whose text is the one
    with the smallest SHA-256. Rows with a null ``doc_id`` cannot be named in a group and are left
    out. An empty table gives no rows, and other columns are ignored.
    """
    return _group_near_duplicates(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of :func:`find_near_duplicates`.

    Of rows that share the kept ``doc_id`` and text, the first in print order stays. Rows with a
    null ``doc_id`` belong to no group and all stay.
    """
    groups = _group_near_duplicates(docs, similarity)
    affected = groups.filter("NOT kept OR n_rows > 1").select(
        "doc_id", "kept", "digest"
    )
    affected = materialize_compacted(affected)
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    untouched = join_lookup(rows, affected.drop("digest"), ["doc_id"], "left").filter(
        "kept IS NULL"
    )
    repeated = _rows_of(rows, affected.filter("kept")).groupBy("doc_id")
    once = repeated.agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
    return untouched.select("row.*").union(once.select("row.*"))


def _group_near_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The result of :func:`find_near_duplicates`, with each id's ``digest`` and ``n_rows``."""
    named = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    sketches = written(_compute_sketches(named, similarity))
    documents = materialize_compacted(
        sketches.groupBy("doc_id")
        .agg(
            F.min(F.struct("digest", "size")).alias("text"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "text.*", "n_rows")
    )
    first_ids = (
        documents.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    distinct = sketches.drop("doc_id").dropDuplicates(["digest"])
    originals = materialize_compacted(distinct.join(first_ids, "digest"))

    linked = _find_components(named, originals, similarity)
    component_id = F.coalesce("first", "doc_id")
    firsts = materialize_compacted(
        linked.groupBy("component").agg(F.min("doc_id").alias("first"))
    )
    by_text = originals.join(
        join_lookup(linked, firsts, ["component"]), "doc_id", "left"
    )
    by_text = by_text.select("digest", component_id.alias("first"))
    return join_salted(documents, by_text, ["digest"], "left").withColumns(
        {
            "n_shingles": F.col("size"),
            "component_id": component_id,
            "kept": component_id == F.col("doc_id"),
        }
    )


def _find_components(
    docs: DataFrame, originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """``doc_id`` and ``component``, one of its members, of the originals that have a link."""
    banded = materialize_compacted(_band_buckets(originals, similarity))
    suspects = banded.groupBy("doc_id").agg(F.max("is_crowded").alias("is_crowded"))
    suspects = materialize_compacted(suspects.join(originals, "doc_id"))
    texts = _rows_of(docs, suspects.select("doc_id", "digest", "is_crowded"))
    texts = materialize_compacted(
        texts.select("doc_id", "is_crowded", "text").distinct()
    )
    members = materialize_compacted(
        banded.filter("NOT is_crowded")
        .drop("is_crowded")
        .unionByName(_rare_shingle_buckets(texts.filter("is_crowded"), similarity))
    )
    members = materialize_compacted(_with_leaders(members))

    graph = _LinkGraph(texts, similarity)
    signatures = Lookup(suspects["doc_id", "signature"])
    led = materialize_compacted(
        _screened(_leader_candidate_pairs(members), signatures, similarity)
    )
    graph.check(led.groupBy("a").agg(F.max(F.struct("agreement", "b"))["b"].alias("b")))
    graph.check(graph.unchecked(graph.unconnected(led)))
    others = _screened(_cross_component_pairs(members, graph), signatures, similarity)
    graph.check(graph.unchecked(others))
    return graph.components


class _LinkGraph:
    """The pairs checked so far, and the components that the confirmed ones form."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        self._texts = texts.select(
            "doc_id", sanitized_text().cast("binary").alias("text")
        )
        self._similarity = similarity
        self._failed = texts.limit(0).selectExpr("doc_id AS a", "doc_id AS b")
        self.components = self._failed.toDF("doc_id", "component")
        self._lookup = Lookup(self.components)

    def check(self, pairs: DataFrame) -> None:
        """Compare the full shingle sets of ``pairs``, and join the components of those linked."""
        pairs = materialize_compacted(pairs.select("a", "b"))
        if pairs.isEmpty():
            return
        checked = materialize_compacted(
            _verify_pairs(pairs, self._texts, self._similarity)
        )
        failed = checked.filter("NOT is_link").selectExpr("stack(2, a, b, b, a)")
        self._failed = self._failed.union(failed)
        if not checked.filter("is_link").isEmpty():
            self._connect(checked.filter("is_link"))

    def with_component(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add, as ``name``, the component of the document in ``column``."""
        known = self._lookup.join(rows, [column], "left", names=[column, name])
        return known.withColumn(name, F.coalesce(name, column))

    def unconnected(self, pairs: DataFrame) -> DataFrame:
        """The ``pairs`` whose components, ``of_a`` and ``of_b``, differ."""
        placed = self.with_component(
            self.with_component(pairs, "a", "of_a"), "b", "of_b"
        )
        return placed.filter("of_a != of_b")

    def unchecked(self, pairs: DataFrame) -> DataFrame:
        """The ``pairs`` that have not failed a check yet."""
        return pairs.join(self._failed, ["a", "b"], "anti")

    def _connect(self, links: DataFrame) -> None:
        """Merge whole components, so that the links of earlier waves are not followed again."""
        ends = [F.struct(F.col(f"of_{end}").alias("id")).alias(end) for end in "ab"]
        merged = connected_components(self.unconnected(links).select(ends))
        moves = materialize_compacted(
            merged["vertex.id", "component.id"].toDF("component", "merged")
        )
        known = join_lookup(self.components, moves, ["component"], "left")
        others = known.filter("doc_id != component OR merged IS NULL")
        others = others.select(
            "doc_id", F.coalesce("merged", "component").alias("component")
        )
        self.components = materialize_compacted(others.union(moves))
        self._lookup = Lookup(self.components)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text end to end, and the offsets of the texts."""
    words = Words.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    hashes, offsets = words.shingle_hashes(width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], counts_to_offsets(is_new)[offsets]


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each row's text ``digest``, set ``size`` and ``signature``, cut to 16 bits a coordinate."""

    def prepare():
        minhash = CirculantMinHash(similarity.bands * similarity.band_rows)

        def sketch(texts: pa.Array):
            hashes, offsets = _hash_shingles(texts, similarity.shingle_words)
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
            signatures = minhash.signatures(hashes, offsets).astype(np.int16)
            return digests, np.diff(offsets), to_list_array(signatures)

        return sketch

    return map_texts(
        docs, ["doc_id"], "digest binary, size long, signature array<short>", prepare
    )


def _rows_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have the ``doc_id`` and text ``digest`` of a ``wanted`` row."""
    is_same_text = F.unhex(F.sha2(sanitized_text(), 256)) == F.col("digest")
    # As a plain equality this would become a join key, and be computed for every text.
    return join_lookup(docs, wanted, ["doc_id"]).filter(
        F.coalesce(is_same_text, F.lit(False))
    )


def _band_buckets(originals: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """``bucket``, ``doc_id``, ``size``, ``reach``, ``is_crowded`` for buckets of several texts."""
    rows = similarity.band_rows
    keys = [
        F.xxhash64(F.lit(band), F.slice("signature", band * rows + 1, rows))
        for band in range(similarity.bands)
    ]
    members = originals.select(
        F.explode(F.array(*keys)).alias("bucket"), "doc_id", "size"
    )
    shared = members.groupBy("bucket").count().filter("count > 1")
    shared = shared.select(
        "bucket", (F.col("count") > similarity.crowd).alias("is_crowded")
    )
    reach = similarity.reach(F.col("size"))
    return join_lookup(members, materialize_compacted(shared), ["bucket"]).withColumn(
        "reach", reach
    )


def _rare_shingle_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """``bucket``, ``doc_id``, ``size`` and ``reach`` for the rarest shingles of each text.

    With all shingles ordered from rare to common, two texts overlap at most in what is left of
    either from their first common shingle on. That rest bounds the ``reach`` in the shingle's
    bucket, and a shingle so common that the rest is too short for any link needs no bucket.
    """

    def shingles(slice_: pa.Array):
        hashes, offsets = _hash_shingles(slice_, similarity.shingle_words)
        return np.diff(offsets), to_list_array(hashes.view(np.int64), offsets)

    sets = map_texts(
        texts, ["doc_id"], "size long, shingles array<long>", lambda: shingles
    )
    holders = sets.select(F.explode("shingles").alias("bucket"), "doc_id", "size")
    shared = materialize_compacted(
        holders.groupBy("bucket").count().filter("count > 1")
    )
    from_common = Window.partitionBy("doc_id").orderBy(
        F.desc("count"), F.desc("bucket")
    )
    return (
        join_lookup(holders, shared, ["bucket"])
        .withColumn("rest", F.row_number().over(from_common).cast("long"))
        .filter(100 * F.col("rest") >= similarity.percent * F.col("size"))
        .select(
            "bucket", "doc_id", "size", similarity.reach(F.col("rest")).alias("reach")
        )
    )


def _with_leaders(members: DataFrame) -> DataFrame:
    """Add each bucket's ``n_members`` and its ``leader``, the member with most reach to spare.

    In a family of edited copies that is the one closest to their common source. Of a linked pair
    the smaller set reaches its own size, so a bucket whose leader does not can be dropped.
    """
    rank = F.struct(F.col("size") / F.col("reach"), "doc_id", "size", "reach")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n_members"), F.min(rank).alias("best"))
        .filter("n_members > 1 AND best.reach >= best.size")
        .select("bucket", "n_members", "best.doc_id", "best.size", "best.reach")
        .toDF("bucket", "n_members", "leader", "leader_size", "leader_reach")
    )
    return join_lookup(members, materialize_compacted(buckets), ["bucket"])


def _leader_candidate_pairs(members: DataFrame) -> DataFrame:
    """Each member ``a`` with each leader ``b`` that it could be linked with."""
    possible = members.filter(
        "doc_id != leader AND size <= leader_reach AND leader_size <= reach"
    )
    return possible.selectExpr("doc_id AS a", "leader AS b").distinct()


def _cross_component_pairs(members: DataFrame, graph: _LinkGraph) -> DataFrame:
    """The pairs ``a``, ``b`` of different components that are within reach in some bucket.

    Two *insiders*, who are connected with their bucket's leader, never get the same join key. The
    larger sides of a big bucket are dealt into shares, each of which meets all the smaller sides.
    """
    placed = graph.with_component(members, "doc_id", "component")
    placed = graph.with_component(placed, "leader", "of_leader")
    placed = placed.withColumn("is_insider", F.col("component") == F.col("of_leader"))
    unsettled = materialize_compacted(
        placed.filter("NOT is_insider").select("bucket").distinct()
    )
    placed = join_lookup(placed, unsettled, ["bucket"])

    member = F.struct("size", "doc_id", "reach", "component")
    shares = F.ceil(F.col("n_members") / _MEMBERS_PER_SALT)
    smaller = placed.filter("reach >= size").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"),
        F.col("is_insider").alias("side"),
        member.alias("smaller"),
    )
    sides = F.when(F.col("is_insider"), F.lit([False])).otherwise(F.lit([False, True]))
    larger = placed.select(
        "bucket",
        F.pmod(F.xxhash64("doc_id"), shares).alias("share"),
        F.explode(sides).alias("side"),
        member.alias("larger"),
    )
    return (
        smaller.join(larger, ["bucket", "share", "side"])
        .filter("smaller < larger AND smaller.component != larger.component")
        .filter("larger.size <= smaller.reach AND smaller.size <= larger.reach")
        .selectExpr("larger.doc_id AS a", "smaller.doc_id AS b")
        .distinct()
    )


def _screened(
    pairs: DataFrame, signatures: Lookup, similarity: SimilarityConfig
) -> DataFrame:
    """The pairs whose signatures show enough ``agreement`` for their texts to be fetched."""
    length = similarity.bands * similarity.band_rows
    least = binomial_lower_bound(
        length, similarity.percent / 100, _SCREENING_MISS_PROBABILITY
    )
    agreement = F.size(
        F.array_remove(F.zip_with("of_a", "of_b", lambda a, b: a == b), False)
    )
    for end in "ab":
        pairs = signatures.join(pairs, [end], names=[end, f"of_{end}"])
    scored = materialize_columns(
        pairs.select("a", "b", agreement.alias("agreement")), ["agreement"]
    )
    return scored.filter(F.col("agreement") >= least)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """``a``, ``b`` and ``is_link``, decided on the shingles themselves and not on hashes."""

    def compare(batches):
        @lru_cache(maxsize=2)
        def shingles(text: bytes) -> set:
            return shingle_set(text.lower().split(), similarity.shingle_words)

        def is_link(one: pa.Scalar, other: pa.Scalar) -> bool:
            a = shingles(one.as_py())
            b = shingles(other.as_py())
            common = len(a & b)
            return 100 * common >= similarity.percent * (len(a) + len(b) - common)

        for batch in batches:
            verdicts = pa.array(map(is_link, batch["of_a"], batch["of_b"]), pa.bool_())
            yield batch.select(["a", "b"]).append_column("is_link", verdicts)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = join_lookup(texts, materialize_compacted(ids), ["doc_id"])
    # Leaders, who have the most partners, are on the side of b.
    with_texts = join_salted(pairs, needed.toDF("b", "of_b"), ["b"])
    with_texts = with_texts.join(needed.toDF("a", "of_a"), "a")
    return with_texts.mapInArrow(
        compare, pairs.withColumn("is_link", F.lit(True)).schema
    )
