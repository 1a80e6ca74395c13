"""Detection metrics. Spoofed is the positive class, and division by zero returns 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalwatch.columns import LABEL

_MIN_LIKELIHOOD = 1e-15


def safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1(tp_col: str = "tp") -> Column:
    """Compute F1 from confusion matrix counts. Pass ``"tn"`` to score the genuine class."""
    return safe_divide(F.expr(f"2 * {tp_col}"), F.expr(f"2 * {tp_col} + fp + fn"))


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates for a boolean prediction."""
    is_spoofed = F.col(LABEL) == 1
    return [
        F.count_if(~is_spoofed & ~predicted).alias("tn"),
        F.count_if(~is_spoofed & predicted).alias("fp"),
        F.count_if(is_spoofed & ~predicted).alias("fn"),
        F.count_if(is_spoofed & predicted).alias("tp"),
    ]


def log_loss(probability: Column) -> Column:
    """Compute per-epoch log loss (natural log), clipping the likelihood to keep the loss finite."""
    likelihood = F.when(F.col(LABEL) == 1, probability).otherwise(1 - probability)
    return -F.log(F.greatest(likelihood, F.lit(_MIN_LIKELIHOOD)))
