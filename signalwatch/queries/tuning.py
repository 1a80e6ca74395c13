"""Score blending, threshold tuning and evaluation on a previous detector's archived scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, LABEL
from signalwatch.operators import blending, episodes, evaluation, thresholds
from signalwatch.operators.evaluation import filter_labelled
from signalwatch.plans.score import get_complete_scores, label_archive
from signalwatch.runtime import materialize, scratch_path
from signalwatch.sources.predictions import read_predictions
from signalwatch.sources.tables import archived_scores, read_table, create_small_table


def _read_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "score_archive")


def _load_blended_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return blending.blend_branch_scores(
        get_complete_scores(_read_archive(spark, sf_dir))
    )


def _load_labelled_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_labelled(_load_blended_scores(spark, sf_dir))


def _load_scores_and_tune_threshold(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, float]:
    labelled_df = _load_labelled_scores(spark, sf_dir)
    return labelled_df, thresholds.tune(labelled_df)


def blend_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each epoch's scaled reconstruction error and blended confidence."""
    return _load_blended_scores(spark, sf_dir).select(
        *EPOCH_KEY, "scaled_error", "confidence"
    )


def approx_blend_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blend scores using approximate scaling bounds from a single-pass quantile sketch."""
    scores = get_complete_scores(_read_archive(spark, sf_dir))
    bounds = blending.approximate_bounds(scores)
    bound_cols = (F.lit(value).alias(name) for name, value in bounds._asdict().items())
    return blending.blend_branch_scores(scores, bounds).select(
        *EPOCH_KEY, *bound_cols, "confidence"
    )


def approx_error_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute four approximate reconstruction error percentiles for each receiver."""
    errors = archived_scores(_read_archive(spark, sf_dir), "recon_error")
    return blending.receiver_error_percentiles(errors)


def fitted_blend_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit logistic regression weights that combine the two branch scores into a probability."""
    weights = blending.fit_logistic_blend(_load_labelled_scores(spark, sf_dir))
    return create_small_table(spark, weights.items(), "term string, coefficient double")


def blend_weight_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best threshold and F1 for each candidate classifier weight in the blend."""
    return thresholds.blend_weight_search(_load_labelled_scores(spark, sf_dir))


def write_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write prediction files at the tuned threshold and return their rows."""
    return read_predictions(
        label_archive(_read_archive(spark, sf_dir), scratch_path(spark))
    )


def anomaly_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the reconstruction error threshold and summarize the epochs it would flag."""
    errors = archived_scores(
        filter_labelled(_read_archive(spark, sf_dir)), "recon_error"
    )
    return evaluation.alarm_level_report(
        materialize(errors.select(LABEL, "recon_error"))
    )


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute detection metrics at each of the 180 candidate thresholds."""
    return thresholds.threshold_sweep(_load_labelled_scores(spark, sf_dir))


def best_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threshold with the highest F1."""
    return thresholds.best_threshold(_load_labelled_scores(spark, sf_dir))


def receiver_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the improvement of per-receiver thresholds over the global threshold."""
    return thresholds.receiver_thresholds(
        *_load_scores_and_tune_threshold(spark, sf_dir)
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix at the tuned threshold."""
    return evaluation.confusion_matrix(*_load_scores_and_tune_threshold(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class at the tuned threshold."""
    return evaluation.classification_report(
        *_load_scores_and_tune_threshold(spark, sf_dir)
    )


def fold_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the classifier's F1 and log loss for each cross-validation fold."""
    fold_scores = filter_labelled(_read_archive(spark, sf_dir)).filter(
        "fold IS NOT NULL"
    )
    return evaluation.classifier_metrics(archived_scores(fold_scores, "probability"))


def branch_ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for both branches and their blend."""
    score_cols = ["probability", "recon_error", "confidence"]
    scores = _load_labelled_scores(spark, sf_dir).unpivot(
        LABEL, score_cols, "score_name", "score"
    )
    return evaluation.ranking_metrics(scores, "score", "score_name", score_cols)


def alarm_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge flagged epochs into alarm episodes for operator review."""
    blended_df = _load_blended_scores(spark, sf_dir)
    return episodes.alarm_episodes(
        blended_df, thresholds.tune(filter_labelled(blended_df))
    )


def attack_detection_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each labelled attack was detected, along with its detection delay."""
    return episodes.detection_delays(*_load_scores_and_tune_threshold(spark, sf_dir))
