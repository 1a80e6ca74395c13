"""Ingestion, cleaning and feature engineering queries for uploads and raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalwatch.columns import ROW_KEY
from signalwatch.functions.signals import consistency_checks, correlator_shape
from signalwatch.operators import cross_sections, tracks
from signalwatch.operators.cleaning import clean
from signalwatch.operators.features import pack_feature_statistics
from signalwatch.plans import prepare
from signalwatch.plans.incremental import EpochStore, split_late_rows
from signalwatch.runtime import scratch_path
from signalwatch.sources import uploads
from signalwatch.sources.logs import read_log_table
from signalwatch.sources.tables import read_table


def _measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean(read_table(spark, sf_dir, "train_log"))


def _load_track_features(spark: SparkSession, sf_dir: str, *features: str) -> DataFrame:
    measurements = clean(read_log_table(spark, sf_dir, "train_log"))
    return tracks.with_track_features(measurements).select(*ROW_KEY, *features)


def ingest_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the parseable lines of all uploaded files into a single raw table."""
    files = read_table(spark, sf_dir, "log_files")
    return prepare.ingest_uploads(files, scratch_path(spark)).read("raw_lines")


def log_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the parse status and dropped line count of each uploaded file."""
    return uploads.file_audit(
        uploads.parse_uploads(read_table(spark, sf_dir, "log_files"))
    )


def clean_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the training log to typed columns and drop startup rows and invalid signals."""
    log = read_table(spark, sf_dir, "train_log")
    return prepare.clean_log(log, scratch_path(spark)).read("measurements")


def correlator_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute correlation peak distortion features for each row."""
    features = correlator_shape()
    return (
        _measurements(spark, sf_dir).withColumns(features).select(*ROW_KEY, *features)
    )


def signal_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the consistency of each row's timing and carrier phase with its range."""
    features = consistency_checks()
    return (
        _measurements(spark, sf_dir).withColumns(features).select(*ROW_KEY, *features)
    )


def range_rate_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each satellite's range rate and phase rate residuals against its Doppler shift."""
    rate_cols = ("time_delta", "pseudo_delta", "pseudo_rate")
    return _load_track_features(
        spark, sf_dir, *rate_cols, "residual_pd", "doppler_phase_consistency"
    )


def causal_rolling_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each satellite's rolling signal standard deviations over the five preceding rows."""
    std_cols = ("carrier_doppler_hz_roll_std", "cn0_roll_std", "pseudorange_m_roll_std")
    return _load_track_features(spark, sf_dir, *std_cols)


def signal_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the differences between each satellite's consecutive measurements."""
    signed_cols = ("carrier_doppler_hz_diff", "cn0_diff", "pseudorange_m_diff")
    absolute_cols = ("phase_jump", "tcd_jump", "tow_jump", "pseudo_rate_accel")
    return _load_track_features(spark, sf_dir, *signed_cols, *absolute_cols)


def gap_aware_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute range jumps, setting those caused by a sampling gap to 0."""
    return _load_track_features(
        spark, sf_dir, "typical_interval", "is_gap", "real_pseudo_jump"
    )


def tracking_arcs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the continuous tracking arcs of each satellite."""
    return tracks.tracking_arcs(_measurements(spark, sf_dir))


def cross_satellite_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate signal strength, Doppler and range across satellites at each clock reading."""
    return cross_sections.section_statistics(_measurements(spark, sf_dir))


def cross_satellite_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each row's deviation from the satellites observed at the same clock reading."""
    features_df = cross_sections.with_section_features(_measurements(spark, sf_dir))
    return features_df.select(*ROW_KEY, "cn0_dev", "doppler_dev", "pseudo_dev")


def channel_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned rows with all derived features."""
    log = read_log_table(spark, sf_dir, "train_log")
    return prepare.build_channel_features(log, scratch_path(spark)).read(
        "channel_features"
    )


def epoch_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the 119 epoch features, packing each channel feature's four statistics in an array."""
    log = read_log_table(spark, sf_dir, "train_log")
    run = prepare.build_epoch_features(log, scratch_path(spark))
    return pack_feature_statistics(run.read("epoch_features"))


def split_epoch_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build epoch features separately for the training and validation splits."""
    log = read_log_table(spark, sf_dir, "train_log")
    run = prepare.build_split_features(log, scratch_path(spark))
    return pack_feature_statistics(run.read("epoch_features"))


def standardize_epochs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the features of both splits using statistics from the genuine training epochs."""
    log = read_log_table(spark, sf_dir, "train_log")
    run = prepare.standardize_features(log, scratch_path(spark))
    return pack_feature_statistics(run.read("standardized"))


def incremental_epoch_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the on-time rows, then the late-arriving rows, and return the stored epoch features."""
    store = EpochStore(spark, scratch_path(spark))
    for batch_df in split_late_rows(read_table(spark, sf_dir, "train_log")):
        store.apply(batch_df)
    return pack_feature_statistics(store.read())
