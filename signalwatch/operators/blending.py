"""Blend the classifier's ``probability`` with the sequence model's ``recon_error``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, LABEL, RECEIVER
from signalwatch.defaults import CLASSIFIER_WEIGHT
from signalwatch.functions.text import double_sql
from signalwatch.operators.percentiles import (
    approximate_percentiles,
    exact_percentiles,
    explode_percentiles,
)

CLIP_QUANTILES = (0.01, 0.99)
# Column types of a detector's per-epoch output.
SCORE_TYPES = {
    **dict.fromkeys(
        ("probability", "recon_error", "confidence", "threshold"), "double"
    ),
    "predicted": "int",
}


class ErrorBounds(NamedTuple):
    """Bounds for scaling errors to [0, 1]. Clipping stops outliers from dominating the scale."""

    lo: float
    hi: float


def exact_bounds(scores_df: DataFrame) -> ErrorBounds:
    """Return the batch's 1st and 99th error percentiles. Scans ``scores_df`` more than once."""
    lo, hi = exact_percentiles(scores_df, "recon_error", CLIP_QUANTILES)
    return ErrorBounds(lo or 0.0, hi or 0.0)


def approximate_bounds(
    scores_df: DataFrame, relative_error: float = 1e-4
) -> ErrorBounds:
    """Approximate :func:`exact_bounds` in a single pass using a quantile sketch."""
    quantiles = scores_df.approxQuantile("recon_error", CLIP_QUANTILES, relative_error)
    return ErrorBounds(*quantiles or (0.0, 0.0))


def confidence(classifier_weight: float | Column = CLASSIFIER_WEIGHT) -> Column:
    probability = F.col("probability")
    error = F.col("scaled_error")
    return classifier_weight * probability + (1 - classifier_weight) * error


def blend_branch_scores(
    scores_df: DataFrame,
    bounds: ErrorBounds | None = None,
    classifier_weight: float = CLASSIFIER_WEIGHT,
) -> DataFrame:
    """Add ``scaled_error`` and ``confidence``. By default, bounds are computed from the batch."""
    lo, hi = bounds or exact_bounds(scores_df)
    clipped = F.least(F.greatest("recon_error", F.lit(lo)), F.lit(hi))
    return scores_df.withColumn(
        "scaled_error", (clipped - lo) / (hi - lo + 1e-9)
    ).withColumn("confidence", confidence(classifier_weight))


def is_flagged(threshold: float) -> Column:
    return F.col("confidence") >= threshold


def with_predicted_label(blended_df: DataFrame, threshold: float) -> DataFrame:
    """Add the ``threshold`` and the resulting ``predicted`` label."""
    columns = {
        "threshold": F.lit(threshold),
        "predicted": is_flagged(threshold).cast("int"),
    }
    return blended_df.withColumns(columns)


def select_predictions(blended_df: DataFrame, threshold: float) -> DataFrame:
    """Select the output columns: each epoch's key, predicted label and confidence."""
    return blended_df.select(
        *EPOCH_KEY, is_flagged(threshold).cast("int").alias(LABEL), "confidence"
    )


def receiver_error_percentiles(
    scores_df: DataFrame,
    percentiles: tuple[int, ...] = (1, 50, 97, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each receiver's error percentiles, by default bounds, median and alarm level."""
    sketch = approximate_percentiles("recon_error", percentiles, accuracy)
    return explode_percentiles(
        scores_df.groupBy(*RECEIVER).agg(sketch.alias("sketch")), "sketch"
    )


def fit_logistic_blend(
    labelled_df: DataFrame, tolerance: float = 1e-6
) -> dict[str, float]:
    """Fit logistic regression weights for the two branch scores, with a unit L2 penalty.

    Uses Newton's method, which needs about eight aggregations. MLlib's logistic regression is
    unsuitable because it leaves the intercept unpenalised and so diverges on single-class data.
    """
    terms = {
        "intercept": "1",
        "probability": "probability",
        "scaled_error": "scaled_error",
    }
    features = list(terms.values())
    sum_exprs = [
        f"greatest(margin, 0) + log1p(exp(-abs(margin))) - {LABEL} * margin",
        *(f"(chance - {LABEL}) * {x}" for x in features),
        *(f"chance * (1 - chance) * {x} * {y}" for x in features for y in features),
    ]

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = " + ".join(
            f"{double_sql(weight)} * {x}" for weight, x in zip(weights, features)
        )
        totals = np.array(
            labelled_df.selectExpr("*", f"{margin} AS margin")
            .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
            .selectExpr(*(f"coalesce(sum({expr}), 0)" for expr in sum_exprs))
            .collect()[0]
        )
        gradient = totals[1:4] + weights
        hessian = totals[4:].reshape(3, 3) + np.eye(3)
        return totals[0] + weights @ weights / 2, -np.linalg.solve(hessian, gradient)

    weights = np.zeros(3)
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > tolerance:
        next_loss, next_step = compute_loss_and_step(weights + step)
        if next_loss <= loss * (1 + 1e-12):
            weights, loss, step = weights + step, next_loss, next_step
        else:
            step = step / 2
    return dict(zip(terms, (weights + step).tolist()))
