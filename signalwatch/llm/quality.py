"""A document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's *raw score* is a weighted sum of surface text features. The probability that one
document is preferred to another is the sigmoid of their raw score difference, so the weights are
fitted with logistic loss on feature differences. Differences do not determine the intercept, so
the decision threshold is set at a quantile of the raw scores over the whole corpus.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.llm import arrays
from signalwatch.llm.frames import make_text_udf
from signalwatch.llm.words import Words
from signalwatch.runtime import materialize

# The score of a document that lies exactly on the decision threshold.
PASS_THRESHOLD = 0.7
_PASS_LOG_ODDS = math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))

# Byte classes whose relative frequencies are features. The first matching pattern takes precedence.
_BYTE_KINDS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"\d",
    rb"\n",
    rb"\s",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb".",
)
_UPPER, _DIGIT, _PUNCTUATION = 1, 2, 5
_KIND_OF_BYTE = bytes(
    next(
        kind
        for kind, pattern in enumerate(_BYTE_KINDS)
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_N_FEATURES = 2 * (len(_BYTE_KINDS) + 9) + 2
# Lower bound on the scale used to normalize features, which lie in [0, 1]. Without it, a feature
# that is nearly constant in the labelled data would dominate the score of a text where it differs.
_MIN_SCALE = 0.1
# Raw scores are clipped to this magnitude and binned at width 1/32 to bound the histogram size.
_STEPS_PER_UNIT, _MAX_MERIT = 32, 1024


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and threshold selection.

    ``max_per_label`` caps the training documents per class; larger classes are sampled by a hash
    of the id. Each sampled document appears in at least ``rivals`` training pairs.
    ``reject_share`` is the corpus quantile below which documents are rejected. If unset, the
    quantile that best matches the labels is used.
    """

    max_per_label: int = 20_000
    rivals: int = 8
    ridge: float = 1e-4
    reject_share: float | None = None


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the raw score threshold (``line``) and the corpus fraction below it."""

    weights: tuple[float, ...]
    line: float
    reject_share: float

    def score(self, docs: DataFrame, features: Column | None = None) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``: 1 at or above :data:`PASS_THRESHOLD`, else 0.

        All rows are kept, and existing columns with these names are overwritten. The score depends
        only on the text, and is 0 if it is null or has no words. Empty input gives empty output.
        Pass ``features`` to reuse the output of :func:`extract_document_features`.
        """
        features = text_features("text") if features is None else features
        log_odds = _raw_score(features, self.weights) - self.line + _PASS_LOG_ODDS
        scored_df = docs.withColumn(
            "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= PASS_THRESHOLD).cast("int")
        )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Materialize a narrow table of ``doc_id`` and ``features`` in one pass over the texts."""
    return materialize(docs.select("doc_id", text_features("text").alias("features")))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model that ranks documents with ``labels.quality`` 1 above those with 0.

    Other label values and labels for unknown documents or texts without words are ignored.
    Duplicate labels count once. If either class is missing, no training pairs can be formed and
    the model passes every text that has words.
    """
    features_df = features_df.filter(F.col("features").isNotNull())
    positives, negatives = (
        _sample_features(features_df, labels, label, settings.max_per_label)
        for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return QualityModel((0.0,) * _N_FEATURES, line=-1.0, reject_share=0.0)
    weights = fit_bradley_terry(
        _preference_differences(positives, negatives, settings.rivals), settings.ridge
    )
    quantile_levels, thresholds = _raw_score_quantiles(
        features_df, tuple(weights.tolist())
    )
    if settings.reject_share is None:
        best_idx = _select_best_threshold(
            thresholds, np.sort(positives @ weights), np.sort(negatives @ weights)
        )
    else:
        best_idx = np.argmin(np.abs(quantile_levels - settings.reject_share))
    return QualityModel(
        tuple(weights.tolist()),
        float(thresholds[best_idx]),
        float(quantile_levels[best_idx]),
    )


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights that minimize L2-regularized logistic loss on winner-minus-loser features."""
    scale = np.maximum(
        np.sqrt(np.mean(np.square(differences), axis=0, dtype=float)), _MIN_SCALE
    )
    scaled_diffs = differences / scale
    weights = np.zeros(differences.shape[1])

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled_diffs @ coefs).mean() + ridge * (coefs @ coefs) / 2
        )

    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, scaled_diffs @ weights))
        hessian = (
            scaled_diffs.T
            * (error_prob * (1 - error_prob))
            @ scaled_diffs
            / len(scaled_diffs)
        )
        neg_gradient = error_prob @ scaled_diffs / len(scaled_diffs) - ridge * weights
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
        if step @ neg_gradient < 1e-12:
            break
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights / scale


def _sample_features(
    features_df: DataFrame, labels: DataFrame, quality: int, max_rows: int
) -> np.ndarray:
    labelled_df = features_df.join(
        labels.filter(F.col("quality") == quality), "doc_id", "left_semi"
    )
    # Downsample before the limit, or every partition would send its top ``max_rows`` to one task.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(labelled_df.count(), 1)))
    sample = (
        labelled_df.filter(sample_key < 2 * max_rows)
        .distinct()
        .orderBy(sample_key, "doc_id", "features")
    )
    sample = sample.limit(max_rows).toArrow()
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )


def _preference_differences(
    positives: np.ndarray, negatives: np.ndarray, n_rotations: int
) -> np.ndarray:
    """Pair the shuffled samples by index, rotating the negatives, and return their differences."""
    rotation, index = np.indices(
        (n_rotations, max(len(positives), len(negatives)))
    ).reshape(2, -1)
    return (
        positives[index % len(positives)]
        - negatives[(index + rotation) % len(negatives)]
    )


def _select_best_threshold(
    thresholds: np.ndarray, pos_scores: np.ndarray, neg_scores: np.ndarray
) -> int:
    """Return the threshold index with fewest errors on the sorted scores; log loss breaks ties."""
    errors = (
        np.searchsorted(pos_scores, thresholds)
        + len(neg_scores)
        - np.searchsorted(neg_scores, thresholds)
    )

    def log_loss(index: int) -> float:
        return np.logaddexp(
            0,
            np.concatenate(
                [thresholds[index] - pos_scores, neg_scores - thresholds[index]]
            ),
        ).sum()

    return min(np.flatnonzero(errors == errors.min()), key=log_loss)


def _raw_score(features: Column, weights: tuple[float, ...]) -> Column:
    products = F.zip_with(
        features, F.lit(np.array(weights)), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _raw_score_quantiles(
    features_df: DataFrame, weights: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return cumulative corpus fractions from 0 to 1, and the raw score threshold for each."""
    raw_score = _raw_score(F.col("features"), weights)
    raw_score = F.greatest(F.least(raw_score, F.lit(_MAX_MERIT)), F.lit(-_MAX_MERIT))
    histogram = (
        features_df.groupBy(F.floor(raw_score * _STEPS_PER_UNIT)).count().collect()
    )
    bins, counts = np.array(sorted(histogram)).T
    cut_points = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    return arrays.counts_to_offsets(counts) / counts.sum(), cut_points / _STEPS_PER_UNIT


def text_features(text: Column | str) -> Column:
    """Compute byte and word class ratios, repetition and length; null for a text without words."""
    return make_text_udf(_compute_features, "array<float>")(text)


def _compute_features(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    n_bytes = np.diff(words.offsets)
    n_words = np.maximum(words.counts, 1)
    byte_kinds = np.frombuffer(words.data.translate(_KIND_OF_BYTE), np.uint8)
    bin_idx = np.repeat(np.arange(len(texts)) * len(_BYTE_KINDS), n_bytes) + byte_kinds
    kind_counts = np.bincount(bin_idx, minlength=len(texts) * len(_BYTE_KINDS)).reshape(
        len(texts), -1
    )

    lengths = words.stops - words.starts
    first_kind = byte_kinds[words.starts]
    last_kind = byte_kinds[words.stops - 1]
    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False
    word_masks = (
        lengths <= 3,
        lengths >= 12,
        first_kind == _UPPER,
        first_kind > _DIGIT,
        last_kind == _PUNCTUATION,
        last_kind > _PUNCTUATION,
        repeats_previous[:-1],
    )
    repetition = [
        1 - np.diff(words.shingle_sets(width)[1]) / np.maximum(n_words - width + 1, 1)
        for width in (1, 3)
    ]
    ratios = np.column_stack(
        [
            kind_counts / np.maximum(n_bytes, 1)[:, None],
            *(arrays.run_sums(mask, words.bounds) / n_words for mask in word_masks),
            *repetition,
        ]
    )
    length_features = np.column_stack(
        [1 / np.sqrt(n_words), n_words / np.maximum(n_bytes, 1)]
    )
    values = (
        np.hstack([ratios, np.sqrt(ratios), length_features]).astype(np.float32).ravel()
    )
    offsets = pa.array(np.arange(len(texts) + 1) * _N_FEATURES, pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(words.counts == 0))
