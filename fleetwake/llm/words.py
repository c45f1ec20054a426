"""Array-based word tokenization and shingling for a batch of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetwake.llm.batches import counts_to_offsets, segment_positions, segment_sums

# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    String operations run once per vocabulary entry rather than once per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.Array) -> "Words":
        """Build from one list of words per text, dropping empty words."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelled(
            encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that become empty."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        n_dropped_before = np.searchsorted(np.flatnonzero(~is_nonempty), self.offsets)
        return Words(
            vocabulary, self.codes[is_nonempty], self.offsets - n_dropped_before
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per vocabulary entry) over the words of each text."""
        return segment_sums(values[self.codes], self.offsets)

    def of_text(self, index: int) -> list[str]:
        """Return the words of the text at ``index``."""
        codes = self.codes[self.offsets[index] : self.offsets[index + 1]]
        return self.vocabulary.take(codes).to_numpy(zero_copy_only=False).tolist()

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute 64-bit hashes of the :func:`shingle_set` shingles, keeping order and duplicates.

        Returns the concatenated hashes of all texts and each text's offset into them.
        """
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        counts = self.counts
        # Zero-pad each text so its shingles do not extend into the next one.
        padded = np.insert(
            word_hashes[self.codes], np.repeat(self.offsets[1:], width), 0
        )
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIER
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        starts = np.repeat(
            counts_to_offsets(counts + width)[:-1], n_shingles
        ) + segment_positions(n_shingles)
        return hashes[starts], counts_to_offsets(n_shingles)


def tokenize_words(texts: pa.Array, unwanted: str = r"[^\pL\pM\pN]+") -> Words:
    """Split texts on whitespace, lowercase the words and strip matches of ``unwanted``."""
    words = Words.of(pc.utf8_split_whitespace(texts))
    lower = pc.utf8_lower(words.vocabulary)
    return words.respelled(pc.replace_substring_regex(lower, unwanted, ""))


def shingle_set(words: Sequence, width: int) -> set[tuple]:
    """Return the distinct ``width``-word shingles: one for shorter input, none for empty input."""
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))
