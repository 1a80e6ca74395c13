"""Inference queries for the saved detector and its individual components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalwatch.columns import EPOCH_KEY, RECEIVER
from signalwatch.models.attribution import BASELINE_ISOLATION_SCORE, explain
from signalwatch.models.detector import Detector, StoredDetector
from signalwatch.operators.cleaning import clean
from signalwatch.operators.evaluation import count_outcomes
from signalwatch.operators.features import align_features, epoch_vectors
from signalwatch.plans import prepare, score
from signalwatch.runtime import materialize, scratch_path
from signalwatch.sources.logs import read_log_table
from signalwatch.sources.predictions import read_predictions
from signalwatch.sources.tables import read_table


def _detector(spark: SparkSession, sf_dir: str) -> Detector:
    return StoredDetector.in_tables(spark, sf_dir).load()


def _load_detector_and_field_vectors(
    spark: SparkSession, sf_dir: str
) -> tuple[StoredDetector, DataFrame]:
    detector = StoredDetector.in_tables(spark, sf_dir)
    measurements = clean(read_log_table(spark, sf_dir, "field_log"))
    vectors = epoch_vectors(measurements, rolling_rows=detector.rolling_rows)
    return detector, align_features(vectors, detector.features)


def score_field_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the prediction files for the field log and return their rows."""
    log = read_log_table(spark, sf_dir, "field_log")
    detector = _detector(spark, sf_dir)
    return read_predictions(score.score_log(log, detector, scratch_path(spark)))


def score_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the prediction files for the uploaded files and return their rows."""
    files = read_table(spark, sf_dir, "log_files")
    detector = _detector(spark, sf_dir)
    return read_predictions(score.score_uploads(files, detector, scratch_path(spark)))


def evaluate_saved_detector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count correct and incorrect predictions on the training log for each receiver."""
    detector = _detector(spark, sf_dir)
    scores = detector.score(read_log_table(spark, sf_dir, "train_log"))
    return count_outcomes(scores, detector.threshold, by=RECEIVER)


def bundle_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the detector to a model directory, reload it and return its checksums."""
    model_dir = scratch_path(spark)
    _detector(spark, sf_dir).save(model_dir)
    return Detector.load(spark, model_dir).checksums()


def aligned_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each field epoch's features in the order and precision the detector expects."""
    return _load_detector_and_field_vectors(spark, sf_dir)[1]


def isolation_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the isolation forest anomaly score for each field epoch."""
    detector, vectors = _load_detector_and_field_vectors(spark, sf_dir)
    return detector.forest().score(vectors).drop("features")


def boosted_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the classifier's spoofing probability for each field epoch."""
    detector, vectors = _load_detector_and_field_vectors(spark, sf_dir)
    return (
        detector.booster()
        .score(detector.forest().score(vectors))
        .select(*EPOCH_KEY, "probability")
    )


def classifier_feature_reliance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature importance as the probability change when a feature is set to its mean."""
    detector, vectors = _load_detector_and_field_vectors(spark, sf_dir)
    scored_df = detector.forest().score(vectors)
    return detector.booster().reliance(
        scored_df, detector.features, detector.scaler.means
    )


def explain_classifier_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each field epoch's log odds to its input features, relative to a baseline epoch."""
    detector, vectors = _load_detector_and_field_vectors(spark, sf_dir)
    baseline = (*detector.scaler.means, BASELINE_ISOLATION_SCORE)
    attributions = explain(
        detector.booster(), detector.forest().score(vectors), baseline
    )
    return attributions.select(*EPOCH_KEY, "base_margin", "margin", "contributions")


def sliding_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the field log's standardized sliding windows and return one summary row per window."""
    log = read_log_table(spark, sf_dir, "field_log")
    detector = StoredDetector.in_tables(spark, sf_dir)
    run = prepare.build_windows(log, detector.scaler, scratch_path(spark))
    return run.read("windows").drop("steps")


def recurrent_window_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sequence model's reconstruction error for each window of the field log."""
    detector, vectors = _load_detector_and_field_vectors(spark, sf_dir)
    return detector.sequence_model().window_errors(materialize(vectors))


def epoch_sequence_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a reconstruction error to every field epoch, including those at the start of a log."""
    detector, vectors = _load_detector_and_field_vectors(spark, sf_dir)
    return detector.sequence_model().score(materialize(vectors))


def anomaly_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three features by reconstruction error for each anomalous window."""
    detector, vectors = _load_detector_and_field_vectors(spark, sf_dir)
    return detector.sequence_model().worst_features(materialize(vectors))
