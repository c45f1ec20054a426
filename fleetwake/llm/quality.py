"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

Unlabelled text is a mixture of good and bad. Given the fraction of good text, the class *prior*,
the loss on bad text equals the loss on the mixture minus the prior times the loss on trusted text.
Kiryo et al. (2017) minimise this unbiased risk while keeping that difference non-negative to
prevent overfitting. The prior is estimated first, by best bin estimation (Garg et al., 2021): in
the top-scoring bin, the fraction of unlabelled texts over that of trusted texts approximates it.

The model is a small neural network over language-independent, document-level statistics.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.batches import to_list_array, map_texts
from fleetwake.llm.sampling import hash_to_draw, sample_per_label
from fleetwake.llm.words import Words

# Character classes used for ratio features: letters, uppercase, digits, prose punctuation.
_CHARACTER_CLASSES = [r"\pL\pM", r"\p{Lu}", r"\pN", r""".,;:?'"()\-、。，"""]
_HIDDEN_UNITS = 16
_STEPS = 400
_BATCH_ROWS = 1024
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.012


class Network(NamedTuple):
    """One hidden layer over standardised features. The last weight of each layer is its bias."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass, returning both layers' inputs and the positive-class probability."""
        inputs = _add_bias_column(np.arcsinh((features - self.centre) / self.spread))
        activations = _add_bias_column(np.tanh(inputs @ self.hidden))
        return inputs, activations, (1 + np.tanh(activations @ self.output / 2)) / 2

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self.layers(features)[-1]


class QualityModel(NamedTuple):
    """The class prior and the classifier, which is None if there was too little training data."""

    prior: float
    network: Network | None


def train_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on at most ``sample_rows`` distinct ``text`` values, half from each table.

    If not provided, ``prior`` is estimated from all distinct texts in ``unlabelled``, not just the
    sample. Null and empty texts are ignored. If either class has fewer than two usable texts,
    training is skipped and the model predicts a constant 0.5.
    """
    labelled_dfs = [
        df.select(F.lit(is_trusted).alias("label"), "text")
        for df, is_trusted in ((trusted, True), (unlabelled, False))
    ]
    sample = sample_per_label(labelled_dfs[0].union(labelled_dfs[1]), sample_rows)

    def extract_features(texts: pa.Array):
        return [to_list_array(text_features(texts))]

    table = map_texts(
        sample, ["label", "draw"], "features array<double>", lambda: extract_features
    )
    table = table.toArrow().sort_by("draw")
    is_trusted = table["label"].to_numpy()
    if min(is_trusted.sum(), (~is_trusted).sum()) < 2:
        return QualityModel(0.5, None)
    features = np.stack(table["features"].to_numpy())
    positives = features[is_trusted]
    mixture = features[~is_trusted]
    if prior is None:
        draws = table["draw"].to_numpy()[~is_trusted]
        prior = estimate_prior(
            positives, mixture, partial(_compute_score_histogram, unlabelled, draws)
        )
    return QualityModel(prior, fit_network(positives, mixture, prior))


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability of good quality, for every row.

    Null or blank texts score 0, long texts are not truncated, and identical texts score the same.
    Duplicate rows and nulls in ``keep`` columns are preserved, empty input returns no rows, and
    ``score`` overwrites a ``keep`` column of the same name. No shuffle is required.
    """

    def score_batch(texts: pa.Array):
        features = text_features(texts)
        scores = (
            model.prior if model.network is None else model.network.scores(features)
        )
        return [np.where(features[:, 0] > 0, scores, 0.0)]

    return map_texts(docs, keep, "score double", lambda: score_batch)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute a feature vector for each text. The first feature is log(1 + word count)."""
    words = Words.of(pc.utf8_split_whitespace(texts))
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(words.totals(lengths), 1)
    letters, uppercase, digits, punctuation = (
        words.totals(lengths - _length_excluding_chars(words.vocabulary, char_class))
        / n_characters
        for char_class in _CHARACTER_CLASSES
    )

    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    word_keys = text_indices << 32 | words.codes
    unique_keys, counts = np.unique(word_keys, return_counts=True)

    def rate_per_word(
        keys: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(keys >> 32, weights, len(texts)) / n_words

    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log(n_characters / n_words),
            np.log(n_words / (pc.count_substring(texts, "\n").to_numpy() + 1)),
            *(letters, uppercase, digits, punctuation),
            1 - letters - digits - punctuation,
            words.totals(lengths <= 3) / n_words,
            rate_per_word(unique_keys),
            rate_per_word(unique_keys, counts * (counts - 1.0)) / n_words,
            rate_per_word(word_keys[1:][word_keys[1:] == word_keys[:-1]]),
        ]
    )


def estimate_prior(
    positives: np.ndarray,
    mixture: np.ndarray,
    histogram_fn: Callable[[list[Network], np.ndarray], np.ndarray] | None = None,
) -> float:
    """Estimate the fraction of positives in ``mixture``, or in the table it was sampled from.

    Uses two-fold cross-fitting: each fold is scored by a network trained on the other to separate
    positive from unlabelled rows. At any threshold, the fraction of mixture rows above it divided
    by the fraction of positives above it is an upper bound on the prior. The threshold is chosen
    to minimise that ratio plus its sampling error.

    ``histogram_fn`` takes the networks for the even and odd rows and the sorted thresholds, and
    counts the rows of the full table whose scores meet 0, 1, 2, ... of the thresholds.
    """
    folds = [(positives[fold::2], mixture[fold::2]) for fold in (0, 1)]
    networks = [fit_network(*fold, prior=None) for fold in reversed(folds)]
    positive_scores, mixture_scores = (
        np.sort(
            np.concatenate(
                [network.scores(rows) for network, rows in zip(networks, splits)]
            )
        )
        for splits in zip(*folds)
    )
    if histogram_fn is None:
        bins = np.searchsorted(positive_scores, mixture_scores, "right")
        counts = np.bincount(bins, minlength=len(positives) + 1)
    else:
        counts = histogram_fn(networks, positive_scores)
    positive_tail = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positives
    )
    mixture_tail = 1 - np.cumsum(counts[:-1]) / counts.sum()
    error = sum(
        np.sqrt(np.log(40) / (2 * n_rows)) for n_rows in (len(positives), counts.sum())
    )
    best_bin = np.argmin((mixture_tail + error) / positive_tail)
    return float(np.clip(mixture_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99))


def _compute_score_histogram(
    docs: DataFrame, draws: np.ndarray, networks: list[Network], thresholds: np.ndarray
) -> np.ndarray:
    """Count the texts in ``docs`` whose scores meet 0, 1, 2, ... of the ``thresholds``.

    Duplicates count once, as in training. Sampled texts, identified by their ``draws``, are scored
    out of fold. The remaining texts are split between the two networks by hash.
    """

    def assign_bins(texts: pa.Array):
        features = text_features(texts)
        return [
            np.searchsorted(thresholds, net.scores(features), "right")
            for net in networks
        ]

    hashed = docs.select(F.col("text").cast("string")).filter(F.col("text") != "")
    hashed = hashed.withColumn("text_hash", F.xxhash64("text"))
    folds = pa.table({"draw": draws, "half": np.arange(len(draws)) % 2})
    is_even = F.coalesce("half", F.pmod("text_hash", F.lit(2))) == 0
    bins = (
        map_texts(hashed, ["text_hash"], "even long, odd long", lambda: assign_bins)
        .select("*", hash_to_draw("text_hash"))
        .join(F.broadcast(docs.sparkSession.createDataFrame(folds)), "draw", "left")
        .groupBy("text_hash")
        .agg(F.min(F.when(is_even, F.col("even")).otherwise(F.col("odd"))).alias("bin"))
    )
    counts = bins.groupBy("bin").count().toArrow()
    return np.bincount(
        counts["bin"].to_numpy(), counts["count"].to_numpy(), len(thresholds) + 1
    )


def fit_network(
    positives: np.ndarray, mixture: np.ndarray, prior: float | None
) -> Network:
    """Train a network with Adam to minimise the non-negative PU risk under logistic loss.

    If ``prior`` is None, mixture rows are treated as negatives, with balanced class weights.
    """
    rng = np.random.default_rng(0)
    network = Network(
        mixture.mean(axis=0),
        np.maximum(mixture.std(axis=0), 0.02),
        rng.normal(0, 0.1, (mixture.shape[1] + 1, _HIDDEN_UNITS)),
        rng.normal(0, 0.1, _HIDDEN_UNITS + 1),
    )
    optimisers = [_Adam(network.hidden), _Adam(network.output)]
    for step in range(_STEPS):
        batches = [_sample_batch(rows, rng) for rows in (positives, mixture)]
        inputs, activations, scores = network.layers(np.vstack(batches))
        d_logits = _risk_gradients(*np.split(scores, [len(batches[0])]), prior)
        d_hidden = np.outer(d_logits, network.output[:-1]) * (
            1 - activations[:, :-1] ** 2
        )
        for optimiser, gradient in zip(
            optimisers, (inputs.T @ d_hidden, activations.T @ d_logits)
        ):
            optimiser.descend(gradient, _LEARNING_RATE * (1 - step / _STEPS))
    return network


def _risk_gradients(
    positives: np.ndarray, mixture: np.ndarray, prior: float | None
) -> np.ndarray:
    """Return the gradient of the risk with respect to each scored row's logit, positives first."""
    pos_grad = np.concatenate(
        [(positives - 1) / len(positives), np.zeros(len(mixture))]
    )
    neg_grad = np.concatenate(
        [-(prior or 0) * positives / len(positives), mixture / len(mixture)]
    )
    if prior is None:
        return pos_grad + neg_grad
    mixture_loss, trusted_loss = (
        -np.log(1 - p + 1e-12).mean() for p in (mixture, positives)
    )
    # The true loss on bad text cannot be negative, so correct such an estimate by gradient ascent.
    return (
        prior * pos_grad + neg_grad
        if mixture_loss >= prior * trusted_loss
        else -neg_grad
    )


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) with light weight decay. Updates weights in place."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient + _WEIGHT_DECAY * self._weights
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self._weights -= learning_rate * self._mean / (1 - 0.9**self._steps) / rms


def _sample_batch(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    return (
        rows
        if len(rows) <= _BATCH_ROWS
        else rows[rng.integers(len(rows), size=_BATCH_ROWS)]
    )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _length_excluding_chars(words: pa.Array, char_class: str) -> np.ndarray:
    return pc.utf8_length(
        pc.replace_substring_regex(words, f"[{char_class}]+", "")
    ).to_numpy()
