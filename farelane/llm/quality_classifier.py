"""A positive-unlabelled (PU) quality classifier, trained only on trusted and unlabelled documents.

Unlabelled data is a mixture of positive (good) and negative (bad) documents; the positive fraction
is the class prior. The loss on negatives can therefore be estimated without negative labels, as the
unlabelled loss minus the prior times the trusted loss. A negative estimate would only reward
overfitting, so it is clamped at zero (non-negative PU risk; Kiryo et al., 2017). The prior is
estimated from the purest score bin of the unlabelled data (best-bin estimation; Garg et al., 2021).
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelane.llm import columns
from farelane.llm.arrays import Texts, Words, to_list_array, find_runs
from farelane.llm.runtime import with_computed_columns
from farelane.llm.sampling import presample_documents

# Byte classes whose frequencies are features. Other bytes are lowercase letters or non-ASCII.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_WORD_BUCKETS = 128
_NUM_SHAPE_FEATURES = len(_BYTE_CLASSES) + 6
NUM_FEATURES = _NUM_SHAPE_FEATURES + _NUM_WORD_BUCKETS

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear model over text features, with the class prior (fraction of good documents)."""

    weights: np.ndarray
    bias: float
    prior: float


def fit(
    trusted: DataFrame,
    unlabelled: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on at most `sample_rows` full texts per table, estimating `prior` if not given.

    Features come from `text` only. If either table is empty, training is skipped and every text
    scores the given prior, or 0.5 by default.
    """
    return fit_features(
        _sample_features(trusted, sample_rows),
        _sample_features(unlabelled, sample_rows),
        prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` from 0 to 1; higher means the full text is more like the trusted documents.

    Null texts are scored as empty strings. See the package docstring for the handling of null ids,
    duplicate rows, empty tables and other columns.
    """

    def score_batch(texts: pa.Array) -> tuple:
        return (
            _sigmoid(
                (extract_features(texts) * model.weights).sum(axis=1) + model.bias
            ),
        )

    return with_computed_columns(docs, columns.text(), score_batch, "score double")


def extract_features(strings: pa.Array) -> np.ndarray:
    """Return one row per text of byte-class, length, repetition and hashed word features."""
    texts = Texts.of(strings)
    words, n_texts = Words.of(texts), len(strings)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    n_words = np.maximum(words.counts, 1)

    window_starts, rows = words.windows(2)
    adjacent_repeats = np.bincount(
        rows[words.hashes[window_starts] == words.hashes[window_starts + 1]],
        minlength=n_texts,
    )
    window_starts, rows = words.windows(3)
    trigram_keys = np.sort(
        rows.astype(np.uint64) << 40 | words.hash_runs(window_starts, 3) >> 24
    )
    starts, lengths = find_runs(trigram_keys)
    trigram_repeats = np.bincount(
        (trigram_keys[starts] >> 40).astype(np.int64), lengths - 1, n_texts
    )
    word_buckets = (words.hashes % _NUM_WORD_BUCKETS).astype(np.int64)
    return np.column_stack(
        [
            np.sqrt(
                _compute_normalized_histograms(
                    texts.sizes, byte_to_class[texts.data], len(_BYTE_CLASSES) + 1
                )
            ),
            np.log1p(words.counts),
            np.log1p(texts.sizes / n_words),
            words.counts == 0,
            adjacent_repeats / n_words,
            trigram_repeats / n_words,
            np.sqrt(
                _compute_normalized_histograms(
                    words.counts, word_buckets, _NUM_WORD_BUCKETS
                )
            ),
        ]
    )


def _compute_normalized_histograms(
    sizes: np.ndarray, bin_ids: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the relative frequency of each bin in each consecutive segment of `bin_ids`."""
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += bin_ids
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _sample_features(docs: DataFrame, sample_rows: int) -> np.ndarray:
    def featurize_batch(texts: pa.Array) -> tuple:
        values = extract_features(texts).astype(np.float32).ravel()
        return (to_list_array(values, np.arange(len(texts) + 1) * NUM_FEATURES),)

    featurized = with_computed_columns(
        presample_documents(docs, sample_rows),
        col("text"),
        featurize_batch,
        "features array<float>",
    )
    sample = (
        featurized.select("draw", "features")
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )


def fit_features(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Minimize the non-negative PU risk with sigmoid loss on rows from `extract_features`."""
    if not len(trusted) or not len(unlabelled):
        prior = 0.5 if prior is None else prior
        return QualityModel(
            np.zeros(NUM_FEATURES), math.log(prior / (1 - prior)), prior
        )
    mean = unlabelled.mean(axis=0)
    # Hashed word features keep their small scale, so they only matter given strong evidence.
    scale = np.where(
        np.arange(NUM_FEATURES) < _NUM_SHAPE_FEATURES, unlabelled.std(axis=0) + 0.02, 1
    )
    x_positive, x_unlabelled = (
        np.pad((rows - mean) / scale, ((0, 0), (0, 1)), constant_values=1)
        for rows in (trusted, unlabelled)
    )
    prior = estimate_prior(x_positive, x_unlabelled) if prior is None else prior

    def risk_gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = _sigmoid(x_positive @ weights)
        unlabelled_scores = _sigmoid(x_unlabelled @ weights)
        positive_grad = (
            prior
            * (positive_scores * (1 - positive_scores))
            @ x_positive
            / len(x_positive)
        )
        negative_grad = (
            unlabelled_scores * (1 - unlabelled_scores)
        ) @ x_unlabelled / len(x_unlabelled) - positive_grad
        negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        return negative_grad - positive_grad if negative_risk >= 0 else -positive_grad

    *weights, bias = _minimize_with_adam(risk_gradient, x_positive.shape[1])
    weights = np.array(weights) / scale
    return QualityModel(weights, float(bias - weights @ mean), prior)


def estimate_prior(x_positive: np.ndarray, x_unlabelled: np.ndarray) -> float:
    """Estimate the fraction of unlabelled rows that come from the positive distribution.

    A logistic regression separates the two samples, using two-fold out-of-fold scoring. Nearly all
    rows above a high threshold are positive, so the prior is the ratio of the unlabelled and
    positive fractions above it.
    """
    if min(len(x_positive), len(x_unlabelled)) < 2:
        return 0.5
    positive_scores = np.empty(len(x_positive))
    unlabelled_scores = np.empty(len(x_unlabelled))
    for fold in (0, 1):
        weights = _fit_logistic_regression(
            x_positive[1 - fold :: 2], x_unlabelled[1 - fold :: 2]
        )
        positive_scores[fold::2] = x_positive[fold::2] @ weights
        unlabelled_scores[fold::2] = x_unlabelled[fold::2] @ weights
    thresholds = np.sort(positive_scores)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(x_positive)
    unlabelled_tail = 1 - np.searchsorted(np.sort(unlabelled_scores), thresholds) / len(
        x_unlabelled
    )
    confidence_margin = sum(
        math.sqrt(math.log(40) / (2 * len(rows))) for rows in (x_positive, x_unlabelled)
    )
    best_index = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 0.99)
    )


def _fit_logistic_regression(
    x_positive: np.ndarray, x_unlabelled: np.ndarray
) -> np.ndarray:
    def loss_gradient(weights: np.ndarray) -> np.ndarray:
        positive_grad = _sigmoid(-(x_positive @ weights)) @ x_positive / len(x_positive)
        return (
            _sigmoid(x_unlabelled @ weights) @ x_unlabelled / len(x_unlabelled)
            - positive_grad
        )

    return _minimize_with_adam(loss_gradient, x_positive.shape[1])


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run full-batch Adam from zero weights, with weight decay on all but the last (the bias)."""
    weights, first_moment, second_moment = np.zeros((3, n_weights), np.float32)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights)
        grad[:-1] += _WEIGHT_DECAY * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
