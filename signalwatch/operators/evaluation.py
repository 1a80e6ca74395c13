"""Metrics for evaluating scores against labels. ``labelled_df`` has a 0/1 label on every epoch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import LABEL
from signalwatch.defaults import DEFAULT_THRESHOLD
from signalwatch.functions.metrics import f1, log_loss, confusion_counts, safe_divide
from signalwatch.operators.blending import is_flagged
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.percentiles import exact_percentiles
from signalwatch.runtime import materialize
from signalwatch.sources.tables import create_small_table

ALARM_FRACTION = 0.97


def filter_labelled(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter(f"{LABEL} IN (0, 1)")


def count_outcomes(
    labelled_df: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts and F1 of ``confidence`` at the given threshold."""
    return (
        labelled_df.groupBy(*by)
        .agg(*confusion_counts(is_flagged(threshold)))
        .withColumn("f1", f1())
    )


def _weighted_average(genuine: Column, spoofed: Column) -> Column:
    weighted_sum = genuine * F.expr("tn + fp") + spoofed * F.expr("tp + fn")
    return safe_divide(weighted_sum, F.expr("tn + fp + fn + tp"))


def confusion_matrix(labelled_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row with the confusion counts, F1 and support-weighted F1."""
    return count_outcomes(labelled_df, threshold).select(
        F.lit(threshold).alias("threshold"),
        "*",
        _weighted_average(f1("tn"), f1()).alias("weighted_f1"),
    )


def classification_report(labelled_df: DataFrame, threshold: float) -> DataFrame:
    """Return per-class and averaged precision, recall, F1 and support, plus overall accuracy."""

    def ratio(numerator: str, denominator: str) -> Column:
        return safe_divide(F.expr(numerator), F.expr(denominator))

    genuine = (ratio("tn", "tn + fn"), ratio("tn", "tn + fp"), f1("tn"))
    spoofed = (ratio("tp", "tp + fp"), ratio("tp", "tp + fn"), f1())
    total_sql = "tn + fp + fn + tp"
    null_col = F.expr("double(NULL)")
    report_rows = {
        "Genuine": (*genuine, F.expr("tn + fp")),
        "Spoofed": (*spoofed, F.expr("tp + fn")),
        "accuracy": (
            null_col,
            null_col,
            ratio("tn + tp", total_sql),
            F.expr(total_sql),
        ),
        "macro avg": (
            *((a + b) / 2 for a, b in zip(genuine, spoofed)),
            F.expr(total_sql),
        ),
        "weighted avg": (*map(_weighted_average, genuine, spoofed), F.expr(total_sql)),
    }
    stack_args = [
        column
        for name, metrics in report_rows.items()
        for column in (F.lit(name), *metrics)
    ]
    output_cols = ("entry", "precision_value", "recall_value", "f1", "support")
    return count_outcomes(labelled_df, threshold).select(
        F.stack(F.lit(len(report_rows)), *stack_args).alias(*output_cols)
    )


def classifier_metrics(
    labelled_df: DataFrame, by: Sequence[str] = ("fold",)
) -> DataFrame:
    """Compute F1 at threshold 0.5 and log loss using only the classifier's ``probability``."""
    probability = F.col("probability")
    return (
        labelled_df.groupBy(*by)
        .agg(
            F.count("*").alias("n_epochs"),
            F.avg(log_loss(probability)).alias("log_loss"),
            *confusion_counts(probability >= DEFAULT_THRESHOLD),
        )
        .select(
            *by,
            "n_epochs",
            F.expr("tp + fn AS positives"),
            f1().alias("f1"),
            "log_loss",
        )
    )


def ranking_metrics(
    labelled_df: DataFrame, score_col: str, by: str, groups: Sequence[str]
) -> DataFrame:
    """Compute exact ROC AUC and average precision per ``by`` group; null unless both classes occur."""
    placeholder_df = create_small_table(
        labelled_df.sparkSession, zip(groups), f"{by} string"
    )
    score_counts_df = (
        labelled_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(by, (-F.col(score_col)).alias("falling"))
        .agg(
            F.expr(f"double(count_if({LABEL} = 1)) AS positives"),
            F.expr(f"double(count_if({LABEL} = 0)) AS negatives"),
        )
    )
    partitioner = BlockPartitioner(materialize(score_counts_df), [by], ["falling"])
    curve_df = partitioner.with_running_sums(
        partitioner.rows, {"tp": F.col("positives"), "fp": F.col("negatives")}
    )
    metric_exprs = {
        "roc_auc": "sum(negatives * (tp - positives / 2)) / sum(positives) / sum(negatives)",
        "average_precision": "sum(positives * try_divide(tp, tp + fp)) / sum(positives)",
    }
    has_both_classes = "sum(positives) > 0 AND sum(negatives) > 0"
    return curve_df.groupBy(by).agg(
        *(
            F.expr(f"if({has_both_classes}, {sql}, NULL) AS {name}")
            for name, sql in metric_exprs.items()
        )
    )


def alarm_level(genuine_errors_df: DataFrame) -> float | None:
    """Return the alarm threshold: the 97th percentile of ``recon_error`` over genuine epochs."""
    return exact_percentiles(genuine_errors_df, "recon_error", [ALARM_FRACTION])[0]


def alarm_level_report(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the alarm threshold and the number of epochs above it in each class."""
    is_genuine = F.col(LABEL) == 0
    is_spoofed = F.col(LABEL) == 1
    threshold = F.lit(alarm_level(labelled_df.filter(is_genuine))).cast("double")
    exceeds_threshold = F.col("recon_error") > threshold
    return labelled_df.agg(
        threshold.alias("lstm_thresh"),
        F.count_if(is_genuine).alias("genuine_epochs"),
        F.count_if(is_spoofed).alias("spoofed_epochs"),
        F.count_if(is_genuine & exceeds_threshold).alias("genuine_above"),
        F.count_if(is_spoofed & exceeds_threshold).alias("spoofed_above"),
    )
