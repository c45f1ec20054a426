"""Benchmark decontamination using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document even if the
item is copied verbatim. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by
size, and each partition's bounds convert the containment threshold into a Jaccard threshold. To
keep that threshold high enough to search, documents are split into segments proportional to each
partition's item size.

Suppose an item has q shingles, a fraction t of which occur in a document whose segments have at
most u shingles. In each signature coordinate, the item's MinHash matches some segment's with
probability at least t q / (q + u - 1), regardless of where the shingles occur. Candidates that
match in enough coordinates are then verified exactly. The corpus is only scanned, never shuffled.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.batches import map_texts, segment_positions, row_key, sanitized_text
from fleetwake.llm.odds import binomial_lower_bound
from fleetwake.llm.words import tokenize_words, shingle_set
from fleetwake.operators.joins import join_lookup
from fleetwake.workspace import written, materialize_compacted

_SEGMENT_PER_ITEM_SHINGLE = 2
_INDEX_BYTES_PER_COORDINATE = 12
_MATCHES_SCHEMA = "matches array<struct<item_id long, containment double>>"


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. A match requires at least ``percent`` of an item's distinct shingles.

    ``miss`` bounds the false negative probability. The benchmark is searched in blocks of about
    ``block_bytes`` of text and index data, with one corpus scan per block.
    """

    percent: int = 75
    shingle_words: int = 5
    miss: float = 1e-6
    block_bytes: int = 64 * 2**20

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 < self.miss < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"not a usable containment: {self}")

    def jaccard(self, item_size: int, segment_size: int) -> float:
        """Lower bound on the per-coordinate probability that a contained item matches a segment."""
        return self.percent / 100 * item_size / (item_size + segment_size)

    @property
    def coordinates(self) -> int:
        """Signature length: 4/3 of the length needed for one collision in the worst case."""
        min_jaccard = self.jaccard(1, _SEGMENT_PER_ITEM_SHINGLE)
        return math.ceil(4 / 3 * math.log(self.miss) / math.log(1 - min_jaccard))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Flag the documents that contain benchmark items.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``item_id`` and ``containment`` for each row.
    ``n_items`` counts the matched items. The last two columns describe the item with the highest
    containment (ties go to the smallest id), or are null and 0 if there is none. Matching ignores
    case and punctuation. An item shorter than one shingle only matches a text of just those words.

    Null and empty texts never match, on either side, and long texts are not truncated. Duplicate
    rows and null ids are preserved, and items that share an id count once. An empty corpus returns
    no rows and an empty benchmark flags nothing. Other columns are ignored.
    """
    best_id = F.min(F.struct(-F.col("containment"), "item_id"))["item_id"]
    summary = (
        find_contained_items(docs, benchmark, config)
        .groupBy("row")
        .agg(
            F.count("*").alias("n"),
            best_id.alias("item_id"),
            F.max("containment").alias("most"),
        )
    )
    row_keys = docs.select(row_key().alias("row"))
    return join_lookup(
        row_keys, materialize_compacted(summary), ["row"], "left"
    ).select(
        "row.doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.zeroifnull("n").alias("n_items"),
        "item_id",
        F.zeroifnull("most").alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, keeping all columns."""
    match_counts = find_contained_items(docs, benchmark, config).groupBy("row").count()
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("columns"))
    joined = join_lookup(
        keyed_docs, materialize_compacted(match_counts), ["row"], "left"
    )
    return joined.filter(F.col("count").isNull()).select("columns.*")


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``row`` (a struct with ``doc_id``), ``item_id`` and exact ``containment`` per match."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    item_bytes = (
        F.octet_length("text") + _INDEX_BYTES_PER_COORDINATE * config.coordinates
    )
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // config.block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    keyed_docs = docs.select(row_key().alias("row"), "text")

    def search_block(block_id: int) -> DataFrame:
        index = ItemIndex(items.filter(block == block_id).toArrow(), config)
        matches = map_texts(
            keyed_docs,
            ["row"],
            _MATCHES_SCHEMA,
            lambda: lambda texts: [index.matches(texts)],
        )
        return written(matches.select("row", F.inline("matches")))

    matches = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    return matches.groupBy("row", "item_id").agg(
        F.max("containment").alias("containment")
    )


class ItemIndex:
    """MinHash index of a benchmark block, partitioned by shingle count in powers of two."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._containment = config
        self._ids = items["item_id"].to_pylist()
        self._words = tokenize_words(items["text"].combine_chunks())
        self._partitions = []
        sizes = np.array(
            [len(self._shingles(item)) for item in range(len(self._ids))], int
        )
        if sizes.any():
            hashes, offsets = self._words.shingle_hashes(config.shingle_words)
            indices = np.flatnonzero(sizes)
            signatures = _compute_signatures(
                hashes, offsets[indices], config.coordinates
            )
            bounds = 2 ** np.log2(sizes[indices]).astype(int)
            self._partitions = [
                _Partition(
                    bound, indices[bounds == bound], signatures[:, bounds == bound]
                )
                for bound in np.unique(bounds).tolist()
            ]

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the id and exact containment of the items found in each text."""
        config = self._containment
        words = tokenize_words(texts)
        hashes, offsets = words.shingle_hashes(config.shingle_words)
        candidates = defaultdict(list)
        for partition in self._partitions:
            for text_idx, items in partition.candidates(hashes, offsets, config):
                candidates[text_idx] += items
        matches = [[] for _ in texts]
        for text_idx, items in candidates.items():
            text_shingles = shingle_set(words.of_text(text_idx), config.shingle_words)
            for item in items:
                item_shingles = self._shingles(item)
                overlap = len(item_shingles & text_shingles)
                if 100 * overlap >= config.percent * len(item_shingles):
                    matches[text_idx].append(
                        (self._ids[item], overlap / len(item_shingles))
                    )
        return matches

    def _shingles(self, item: int) -> set[tuple]:
        return shingle_set(self._words.of_text(item), self._containment.shingle_words)


class _Partition:
    """Signature index for items with a shingle count in ``[least_size, 2 * least_size)``."""

    def __init__(self, least_size: int, items: np.ndarray, signatures: np.ndarray):
        self._least_size = least_size
        coordinate, column = np.indices(signatures.shape).reshape(2, -1)
        keys = coordinate << 32 | signatures.ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[column[order]].astype(np.int32)
        # A sparse prefilter on the low MinHash bits lets most lookups skip the binary search.
        self._low_bits = np.uint32(2 ** min(len(keys).bit_length() + 6, 24) - 1)
        self._may_hold = np.zeros(self._low_bits + 1, bool)
        self._may_hold[signatures & self._low_bits] = True

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, config: ContainmentConfig
    ):
        """Yield the text index and candidate item indices for each text that has candidates."""
        segment_size = _SEGMENT_PER_ITEM_SHINGLE * self._least_size
        sizes = np.diff(offsets)
        n_segments = -(-sizes // segment_size)
        segment_to_text = np.repeat(np.arange(len(sizes)), n_segments)
        starts = offsets[segment_to_text] + segment_size * segment_positions(n_segments)
        signatures = _compute_signatures(hashes, starts, config.coordinates).ravel()

        positions = np.flatnonzero(self._may_hold.take(signatures & self._low_bits))
        coordinate, segment = np.divmod(positions, max(len(starts), 1))
        keys = coordinate << 32 | signatures[positions]
        is_indexed = (
            self._keys.take(np.searchsorted(self._keys, keys), mode="clip") == keys
        )
        keys = keys[is_indexed]
        text_indices = segment_to_text[segment[is_indexed]]
        for text_idx in np.unique(text_indices).tolist():
            hit_prob = config.jaccard(
                self._least_size, min(segment_size, int(sizes[text_idx]))
            )
            items, n_hits = np.unique(
                self._holders(keys[text_indices == text_idx]), return_counts=True
            )
            candidates = items[
                n_hits
                >= binomial_lower_bound(config.coordinates, hit_prob, config.miss)
            ]
            if len(candidates):
                yield text_idx, candidates.tolist()

    def _holders(self, keys: np.ndarray) -> np.ndarray:
        """Look up ``keys``, returning each item once per distinct key found in its signature."""
        keys = np.unique(keys)
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - starts
        return self._items[np.repeat(starts, counts) + segment_positions(counts)]


def _compute_signatures(
    hashes: np.ndarray, starts: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Compute MinHash signatures, one column per segment of ``hashes`` delimited by ``starts``."""
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=n_coordinates, dtype=np.uint32)
        | 1
    )
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    )
