"""Byte-level BPE encoding and decoding using a published table of token ranks.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens. The merges therefore need not be replayed over a piece of text. An
Aho-Corasick automaton finds the longest token at every byte, and the encoder backtracks to shorter
ones while adjacent tokens are incompatible. It backtracks from each position at most once, so the
running time is linear in the length of the piece. The automaton operates on strings, so bytes are
represented as Latin-1 characters.
"""

import base64
import os
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.batches import (
    to_list_array,
    map_slices,
    map_texts,
    counts_to_offsets,
)

# The default rank file and its pre-tokenization pattern.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_CACHE_BYTES = 12 * 2**20
_OFFSET_BYTES_PER_WORD = 12
_PAIR_CACHE_SIZE = 2**17
_CHARACTER_CACHE_SIZE = 2**16
_LETTER_OR_NUMBER = regex.compile(r"[\p{L}\p{N}]")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load ranks from a file of base64 tokens, by default ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
    ) as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``token_ids``, ``n_tokens`` and ``round_trips``.

    Each match of ``SPLIT_PATTERN`` is encoded separately, and there are no special tokens.
    ``round_trips`` indicates whether decoding the ids reproduces the bytes of the text.

    Null or empty texts produce no tokens, and long texts are not truncated. Merges of equal rank
    are applied left to right. Duplicate rows and nulls in ``keep`` columns are preserved, empty
    input produces no rows, and a result column replaces a ``keep`` column of the same name.
    No shuffle is required.
    """

    def make_encode_fn():
        encoder, decoder = Encoder(ranks), Decoder(ranks)

        def encode(texts: pa.Array):
            ids = encoder.encode(texts)
            return (
                ids,
                ids.value_lengths(),
                pc.equal(decoder.decode(ids), texts.cast(pa.binary())),
            )

        return encode

    result_ddl = "token_ids array<int>, n_tokens long, round_trips boolean"
    return map_texts(docs, keep, result_ddl, make_encode_fn)


def decode_tokens(
    df: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``decoded``, the bytes for its ``token_ids``.

    A null list is treated as empty. A list containing a null or an unknown id decodes to null.
    """

    def make_decode_fn():
        decoder = Decoder(ranks)
        return lambda token_ids: [decoder.decode(token_ids)]

    token_ids = F.coalesce("token_ids", F.array()).cast("array<long>")
    return map_slices(df, token_ids, keep, "decoded binary", make_decode_fn)


class Encoder:
    """Per-task BPE encoder with bounded caches for words and token pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, self._ranks)
        )
        self._remembered = self._encode_words(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Each distinct word is encoded only once."""
        words, text_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words`` and update the LRU word cache."""
        is_hit = pc.is_in(self._remembered["word"], words)
        cache_hits = self._remembered.filter(is_hit)
        uncached_words = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        used_entries = pa.concat_tables(
            [cache_hits, self._encode_words(uncached_words)]
        ).combine_chunks()
        unused_entries = self._remembered.filter(pc.invert(is_hit))
        self._remembered = _truncate_to_cache_limit(
            pa.concat_tables([used_entries, unused_entries])
        )
        return (
            used_entries["ids"]
            .take(pc.index_in(words, used_entries["word"]))
            .combine_chunks()
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        packed_ids = list(map(self._encode_word, words.to_numpy(zero_copy_only=False)))
        offsets = counts_to_offsets(np.fromiter(map(len, packed_ids), int)) // 4
        ids = to_list_array(np.frombuffer(b"".join(packed_ids), "<i4"), offsets)
        return pa.table({"word": words, "ids": ids})

    def _encode_word(self, word: bytes) -> bytes:
        tokens = []
        for match in self._pieces(word.decode()):
            piece = match.encode().decode("latin-1")
            tokens += [piece] if piece in self._ranks else self._backtrack(piece)
        return pack(f"<{len(tokens)}i", *map(self._ranks.get, tokens))

    def _pieces(self, word: str) -> list[str]:
        """Split ``word`` into matches of ``SPLIT_PATTERN``, which cover the entire word."""
        if word.isascii() or word.isprintable():
            return self._split(word)
        lengths = map(len, self._split("".join(map(_mask_unsupported_character, word))))
        return [
            word[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
        ]

    def _backtrack(self, piece: str) -> list[str]:
        """Find the unique tokenization of ``piece`` in which all adjacent tokens are compatible."""
        longest_token_at = [""] * len(piece)
        for last_index, token in self._automaton.iter(piece):
            longest_token_at[last_index + 1 - len(token)] = token
        prefix_tokens = self._shorter
        are_compatible = self._are_compatible
        tokens = [""]
        failed_positions = set()
        start = 0
        token = longest_token_at[0]
        while True:
            end = start + len(token)
            if not token:
                failed_positions.add(start)
                start -= len(tokens[-1])
                token = prefix_tokens[tokens.pop()]
            elif end in failed_positions or not are_compatible(tokens[-1], token):
                token = prefix_tokens[token]
            elif end == len(piece):
                return [*tokens[1:], token]
            else:
                tokens.append(token)
                start, token = end, longest_token_at[end]

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ids = pa.array(ranks.values(), pa.int64())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list to bytes, or to null if it contains a null or an unknown id."""
        tokens = self._tokens.take(pc.index_in(token_ids.flatten(), self._ids))
        offsets = pa.array(
            counts_to_offsets(token_ids.value_lengths().to_numpy()), pa.int32()
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def _is_valid_token_pair(ranks: dict[str, int], left: str, right: str) -> bool:
    """Check that BPE-encoding ``left + right`` yields the same tokens. ``left`` may be empty."""
    parts = list(left + right)
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts == ([left, right] if left else [right])


def _truncate_to_cache_limit(cache: pa.Table) -> pa.Table:
    """Keep the leading cache entries that fit within the size limit.

    The limit is in bytes because text without spaces can produce arbitrarily long words.
    """
    entry_sizes = pc.binary_length(cache["word"]).to_numpy() + _OFFSET_BYTES_PER_WORD
    entry_sizes += 4 * pc.list_value_length(cache["ids"]).to_numpy().astype(np.int64)
    return cache.filter(np.cumsum(entry_sizes) <= _WORD_CACHE_BYTES).combine_chunks()


@lru_cache(_CHARACTER_CACHE_SIZE)
def _mask_unsupported_character(character: str) -> str:
    """Replace a letter or number with ``?`` if ``regex`` supports it but tiktoken does not yet.

    Arrow serves as a proxy for tiktoken, as both follow Unicode 16.
    """
    is_unsupported = (
        _LETTER_OR_NUMBER.match(character)
        and not pc.utf8_is_printable(character).as_py()
    )
    return "?" if is_unsupported else character


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offset into them.

    Splits only where ``SPLIT_PATTERN`` is guaranteed to: at the end of a run of letters, and before
    a space that is not followed by whitespace.
    """
    content = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    byte_values = np.frombuffer(content, np.uint8)
    text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy())
    is_letter = (byte_values | 32) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_non_whitespace = (
        (byte_values > ord(" "))
        & (byte_values != 0xC2)
        & (byte_values - np.uint8(0xE1) > 2)
    )
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 128)
    is_boundary[:-2] |= (byte_values[:-1] == ord(" ")) & is_non_whitespace[1:]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, boundaries.searchsorted(text_starts)
