"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows fastText (Joulin et al., 2017). Character n-grams are hashed into buckets, each
bucket has an embedding, and a text is represented by the mean of its n-gram embeddings. It is
trained with SGD on excerpts from a bounded sample, then applied to full texts.

Part of the sample is held out to calibrate a temperature that decreases with text length, a minimum
confidence score, and a minimum fraction of known n-grams (familiarity). The last is needed because
softmax alone would confidently misclassify an unseen language. Document thresholds are calibrated
on full texts; thresholds for passages and unusually short texts are calibrated on excerpts.

A long quotation in another language splits the probability between the two languages, even if no
passage is ambiguous. Low-confidence texts are therefore rescored by passage before being rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.batches import (
    to_list_array,
    map_texts,
    counts_to_offsets,
    segment_positions,
    segment_sums,
    slice_bounds,
)
from fleetwake.llm.sampling import sample_per_label
from fleetwake.llm.words import HASH_MULTIPLIER, Words, tokenize_words

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_BUCKET_BITS = 21
_EMBEDDING_DIM = 12
_EXCERPT_LENGTHS = (12, 24, 48, 96, 256)
_CALIBRATION_STRIDE = 5
_PASSAGE_WORDS = 32
_BATCH_SIZE = 48
_STEPS = 1500
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifier parameters and calibrated rejection thresholds.

    ``embeddings`` has one column for each of the sorted ``buckets`` seen in training. A text with
    fewer than ``fragment_ngrams`` n-grams is a fragment: it is shorter than nearly all full
    calibration texts and uses separate thresholds.
    """

    languages: list[str]
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    least_score: float = 0.0
    least_passage_score: float = 0.0
    least_familiarity: float = 0.0
    fragment_ngrams: float = 0.0
    least_fragment_score: float = 0.0
    least_fragment_familiarity: float = 0.0


class _ModelOutput(NamedTuple):
    """Per-text logits, n-gram count and fraction of n-grams seen in training."""

    logits: np.ndarray
    n_ngrams: np.ndarray
    familiarity: np.ndarray

    def probabilities(self, sharpness: float, length_power: float) -> np.ndarray:
        scaled = (
            self.logits * sharpness * (self.n_ngrams[:, None] / 100) ** length_power
        )
        return _softmax(scaled)


def train_language_model(
    docs: DataFrame, sample_rows: int = 8_000, max_error: float = 0.02
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using at most ``sample_rows`` distinct texts.

    Each language gets the same quota, and each text yields five excerpts of 12 to 256 characters
    at random offsets. Calibration texts are also scored in full, and rejection thresholds are set
    so that the error rate on accepted texts is at most ``max_error``. Rows with a null ``lang`` or
    no letters are ignored; if no rows remain, the model has no languages.
    """
    sample = sample_per_label(
        docs.select(F.col("lang").alias("label"), "text"), sample_rows
    )
    sample = sample.withColumns(
        {
            "label": F.col("label").cast("string"),
            "calibrates": F.pmod(F.xxhash64("draw"), F.lit(_CALIBRATION_STRIDE)) == 0,
        }
    )
    lengths = F.lit(list(_EXCERPT_LENGTHS))
    excerpts = sample.select(
        "label",
        "calibrates",
        F.explode(F.transform(lengths, _extract_excerpt)).alias("text"),
    )
    excerpts = excerpts.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "lot", F.xxhash64("*")
    )
    excerpts = excerpts.toArrow().sort_by("lot")

    training = excerpts.filter(~pc.field("calibrates"))
    calibration = excerpts.filter(pc.field("calibrates"))
    # A rare language may fall entirely in the calibration split; if so, train on those rows.
    in_training = pc.field("label").isin(training["label"].unique())
    model = _fit(pa.concat_tables([training, calibration.filter(~in_training)]))
    calibration = calibration.filter(in_training)
    if not calibration.num_rows:
        return model
    training_labels = training["label"].unique().to_pylist()
    calibration_docs = sample.filter(
        F.col("calibrates") & F.col("label").isin(training_labels)
    )
    return _calibrate(model, calibration, calibration_docs, max_error)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each row without a shuffle.

    Returns the ``keep`` columns plus ``lang_pred``, ``score`` and ``rejected``. ``lang_pred`` is
    the most likely trained language (ties are broken by name) and ``score`` is its calibrated
    probability. A text is ``rejected`` if too few of its n-grams are known, or if its score is too
    low and it consists mostly of low-confidence passages. Null texts and texts without letters are
    labelled ``und`` with score 0 and rejected. A model with no languages also labels all other
    texts ``und``, but does not reject them.

    Long texts are not truncated. Duplicate rows and nulls in ``keep`` columns are preserved, empty
    input returns no rows, and an output column replaces a ``keep`` column of the same name.
    """

    def make_batch_fn():
        predictor = _LanguagePredictor(model)

        def identify_batch(texts: pa.Array):
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            if not model.languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts)), ~has_letter
            output = predictor.read(_tokenize_alphabetic(texts))
            probs = output.probabilities(model.sharpness, model.length_power)
            labels = np.where(
                has_letter, np.take(model.languages, probs.argmax(1)), UNDETERMINED
            )
            scores = probs.max(axis=1) * has_letter
            is_fragment = output.n_ngrams < model.fragment_ngrams
            is_unfamiliar = output.familiarity < np.where(
                is_fragment, model.least_fragment_familiarity, model.least_familiarity
            )
            min_scores = np.where(
                is_fragment, model.least_fragment_score, model.least_score
            )
            is_uncertain = has_letter & (scores < min_scores)
            if is_uncertain.any():
                is_uncertain[is_uncertain] = ~_has_confident_passages(
                    texts.filter(is_uncertain), predictor
                )
            return labels.tolist(), scores, ~has_letter | is_unfamiliar | is_uncertain

        return identify_batch

    return map_texts(
        docs, keep, "lang_pred string, score double, rejected boolean", make_batch_fn
    )


class _LanguagePredictor:
    """Runs model inference, embedding each distinct word once per batch."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._embeddings = np.pad(model.embeddings, ((0, 0), (1, 0)))
        self._columns = np.zeros(2**_BUCKET_BITS, np.int32)
        self._columns[model.buckets] = 1 + np.arange(len(model.buckets))

    def read(self, words: Words) -> _ModelOutput:
        sums = np.zeros((_EMBEDDING_DIM + 2, len(words.vocabulary)))
        for buckets, offsets in _ngram_buckets(words.vocabulary):
            columns = self._columns.take(buckets).astype(np.intp)
            sums[0] += np.diff(offsets)
            sums[1] += segment_sums(columns > 0, offsets)
            for total, dimension in zip(sums[2:], self._embeddings):
                total += segment_sums(dimension.take(columns), offsets)
        n_ngrams, *totals = map(words.totals, sums)
        familiarity, *means = np.stack(totals) / np.maximum(n_ngrams, 1)
        return _ModelOutput(
            np.transpose(means) @ self.model.weights, n_ngrams, familiarity
        )


def _has_confident_passages(
    texts: pa.Array, predictor: _LanguagePredictor
) -> np.ndarray:
    """Check whether high-confidence passages make up at least half of each text.

    The last passage includes any remaining words. Passages are weighted by distinct word count so
    that repetitive filler cannot outweigh prose.
    """
    model = predictor.model
    words = _tokenize_alphabetic(texts)
    n_passages = np.maximum(words.counts // _PASSAGE_WORDS, 1)
    starts = np.repeat(
        words.offsets[:-1], n_passages
    ) + _PASSAGE_WORDS * segment_positions(n_passages)
    passages = words._replace(offsets=np.append(starts, words.offsets[-1]))
    scores = (
        predictor.read(passages)
        .probabilities(model.sharpness, model.length_power)
        .max(axis=1)
    )
    passage_ids = np.repeat(np.arange(len(starts)), passages.counts)
    n_distinct = np.bincount(
        np.unique(passage_ids << 32 | words.codes) >> 32, minlength=len(starts)
    )
    votes = np.where(scores >= model.least_passage_score, n_distinct, -n_distinct)
    return segment_sums(votes, counts_to_offsets(n_passages)) >= 0


def _extract_excerpt(length):
    n_starts = F.greatest(F.length("text") - length, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("draw", length), n_starts).cast("int") + 1
    return F.make_valid_utf8(F.substring("text", start, length))


def _tokenize_alphabetic(texts: pa.Array) -> Words:
    return tokenize_words(texts, unwanted=r"[^\pL\pM]+")


def _ngram_buckets(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hash buckets of every "<word>" and the per-word offsets."""
    padded = (
        "<"
        + "><".join(vocabulary.to_numpy(zero_copy_only=False))
        + ">" * _LONGEST_NGRAM
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    chars_remaining = np.repeat(lengths, lengths) - segment_positions(lengths)
    hashes = np.zeros(len(chars_remaining), np.uint64)
    for n in range(1, _LONGEST_NGRAM + 1):
        hashes = (hashes + code_points[n - 1 : n - 1 + len(hashes)]) * HASH_MULTIPLIER
        buckets = hashes[chars_remaining >= n] >> np.uint64(64 - _BUCKET_BITS)
        yield buckets.view(np.int64), counts_to_offsets(np.maximum(lengths - n + 1, 0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Batch(NamedTuple):
    """A mini-batch: distinct ``buckets``, a flat (excerpt, bucket) index per n-gram, and labels."""

    buckets: np.ndarray
    cells: np.ndarray
    truth: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> "_Batch":
        words = _tokenize_alphabetic(texts)
        word_to_text = np.repeat(np.arange(len(texts)), words.counts)
        ngrams = list(_ngram_buckets(words.vocabulary.take(words.codes)))
        rows = np.concatenate(
            [np.repeat(word_to_text, np.diff(offsets)) for _, offsets in ngrams]
        )
        all_buckets = np.concatenate([buckets for buckets, _ in ngrams]).astype(
            np.int32
        )
        buckets, columns = np.unique(all_buckets, return_inverse=True)
        return cls(buckets, (rows * len(buckets) + columns).astype(np.int32), labels)

    def shares(self) -> np.ndarray:
        """Return the relative frequency of each n-gram bucket in each excerpt."""
        counts = np.bincount(self.cells, minlength=len(self.truth) * len(self.buckets))
        counts = counts.reshape(len(self.truth), -1).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _fit(excerpts: pa.Table) -> LanguageModel:
    """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    languages, labels = np.unique(excerpts["label"].to_numpy(), return_inverse=True)
    texts = excerpts["text"].combine_chunks()
    starts = range(0, len(labels), _BATCH_SIZE)
    slices = [slice(start, start + _BATCH_SIZE) for start in starts]
    batches = [
        _Batch.of(texts[batch_slice], labels[batch_slice]) for batch_slice in slices
    ]
    buckets = np.unique(
        np.concatenate([np.zeros(0, int), *(batch.buckets for batch in batches)])
    )
    embeddings = np.zeros((len(buckets), _EMBEDDING_DIM), np.float32)
    weights = np.random.default_rng(0).standard_normal(
        (_EMBEDDING_DIM, len(languages)), np.float32
    )

    n_steps = max(_STEPS, 2 * len(batches)) if batches else 0
    for step in range(n_steps):
        batch, lr = batches[step % len(batches)], _LEARNING_RATE * (1 - step / n_steps)
        rows = np.searchsorted(buckets, batch.buckets)
        frequencies = batch.shares()
        means = frequencies @ embeddings[rows]
        errors = _softmax(means @ weights)
        errors[np.arange(len(errors)), batch.truth] -= 1
        embeddings[rows] -= lr * frequencies.T @ (errors @ weights.T)
        weights -= lr / len(errors) * means.T @ errors
    return LanguageModel(languages.tolist(), buckets, embeddings.T.copy(), weights)


def _calibrate(
    model: LanguageModel, excerpts: pa.Table, docs: DataFrame, max_error: float
) -> LanguageModel:
    """Return ``model`` with temperature and thresholds calibrated on ``excerpts`` and ``docs``."""
    texts = excerpts["text"].combine_chunks()
    predictor = _LanguagePredictor(model)
    outputs = [
        predictor.read(_tokenize_alphabetic(texts[start:end]))
        for start, end in slice_bounds(texts)
    ]
    excerpt_output = _ModelOutput(*map(np.concatenate, zip(*outputs)))
    excerpt_labels = np.searchsorted(model.languages, excerpts["label"].to_pylist())
    doc_output, doc_labels = _score_full_documents(docs, model)
    combined_output = _ModelOutput(
        *map(np.concatenate, zip(excerpt_output, doc_output))
    )
    labels = np.concatenate([excerpt_labels, doc_labels])

    def log_loss(temperature: tuple[float, float]) -> float:
        probs = combined_output.probabilities(*temperature)[
            np.arange(len(labels)), labels
        ]
        return -np.log(probs + 1e-12).mean()

    temperature = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(0, 0.5, 6)), key=log_loss
    )
    excerpt_probs, doc_probs = (
        output.probabilities(*temperature) for output in (excerpt_output, doc_output)
    )
    excerpt_threshold = _find_score_threshold(
        excerpt_probs, excerpt_labels, max_error, fallback=0.0
    )
    # Full documents give no evidence below their lowest score, so use the excerpt threshold there.
    fallback = min(doc_probs.max(axis=1).min(), excerpt_threshold)
    # Jumbled words can favour one language by chance, so passages need a stricter threshold.
    typical_score = max(float(np.median(excerpt_probs.max(axis=1))), excerpt_threshold)
    return replace(
        model,
        sharpness=temperature[0],
        length_power=temperature[1],
        least_score=_find_score_threshold(doc_probs, doc_labels, max_error, fallback),
        least_passage_score=(excerpt_threshold + typical_score) / 2,
        least_familiarity=_find_familiarity_threshold(doc_output),
        fragment_ngrams=float(np.quantile(doc_output.n_ngrams, 0.01)),
        least_fragment_score=excerpt_threshold,
        least_fragment_familiarity=_find_familiarity_threshold(excerpt_output),
    )


def _score_full_documents(
    docs: DataFrame, model: LanguageModel
) -> tuple[_ModelOutput, np.ndarray]:
    """Return model output and true labels for texts with letters, without collecting the texts."""

    def make_batch_fn():
        predictor = _LanguagePredictor(model)

        def score_batch(texts: pa.Array):
            logits, *ngram_stats = predictor.read(_tokenize_alphabetic(texts))
            return to_list_array(logits), *ngram_stats

        return score_batch

    schema = "logits array<double>, n_ngrams double, familiarity double"
    with_letters = docs.filter(F.col("text").rlike(r"\p{L}"))
    table = map_texts(with_letters, ["label", "draw"], schema, make_batch_fn).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    logits, *ngram_stats = (table[name].to_numpy() for name in _ModelOutput._fields)
    labels = np.searchsorted(model.languages, table["label"].to_pylist())
    return _ModelOutput(np.stack(logits), *ngram_stats), labels


def _find_score_threshold(
    probs: np.ndarray, labels: np.ndarray, max_error: float, fallback: float
) -> float:
    """Find the score above which the error rate is at most ``max_error``.

    Uses ``fallback`` if nothing needs rejecting. The result is clipped to ``[0.5, 1 - max_error]``.
    """
    order = np.argsort(-probs.max(axis=1), kind="stable")
    is_error = (probs.argmax(axis=1) != labels)[order]
    within_tolerance = np.cumsum(is_error) <= max_error * np.arange(1, len(labels) + 1)
    n_accepted = np.flatnonzero(np.append(True, within_tolerance))[-1]
    threshold = np.append(probs.max(axis=1)[order], fallback)[n_accepted]
    return float(np.clip(threshold, 0.5, 1 - max_error))


def _find_familiarity_threshold(output: _ModelOutput) -> float:
    return float(np.quantile(output.familiarity, 0.01)) / 2
