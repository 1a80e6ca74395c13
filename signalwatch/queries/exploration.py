"""Profiling queries for the raw logs and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalwatch.operators import episodes, feature_reports, profiling, series
from signalwatch.operators.cleaning import clean
from signalwatch.operators.features import epoch_vectors
from signalwatch.operators.splits import summarize_raw_epochs
from signalwatch.plans import explore
from signalwatch.runtime import scratch_path
from signalwatch.sources.logs import read_log_table
from signalwatch.sources.tables import read_table


def _read_logs(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, sf_dir, name) for name in ("train_log", "field_log")
    }


def _load_epoch_vectors(
    spark: SparkSession, sf_dir: str, log_name: str = "train_log"
) -> DataFrame:
    return epoch_vectors(clean(read_log_table(spark, sf_dir, log_name)))


def explore_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all exploration datasets and return the satellite summary for each receiver."""
    log = read_table(spark, sf_dir, "train_log")
    return explore.explore_log(log, scratch_path(spark), "train_log").read(
        "satellite_summary"
    )


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random sample of five raw rows."""
    return profiling.sample_rows(read_table(spark, sf_dir, "train_log"))


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows dropped and retained by cleaning for each receiver."""
    return profiling.cleaning_audit(read_table(spark, sf_dir, "train_log"))


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and unparseable values in each column of both logs."""
    return profiling.for_logs(profiling.column_profile, _read_logs(spark, sf_dir))


def time_extent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time range covered by each receiver in both logs."""
    return profiling.for_logs(profiling.time_extent, _read_logs(spark, sf_dir))


def class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label distribution to measure class imbalance."""
    return profiling.class_counts(read_table(spark, sf_dir, "train_log"))


def distinct_satellites_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct satellite and channel IDs."""
    return profiling.distinct_ids(read_table(spark, sf_dir, "train_log"))


def approx_satellite_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct receiver and epoch counts per satellite across both logs combined."""
    return profiling.satellite_coverage(*_read_logs(spark, sf_dir).values())


def satellites_after_startup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw satellite IDs that appear after the first eight lines of each log."""
    return profiling.satellites_after_startup(read_table(spark, sf_dir, "train_log"))


def epoch_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find epochs that do not have exactly eight channels, one label and one clock reading."""
    return profiling.find_invalid_epochs(read_table(spark, sf_dir, "train_log"))


def attack_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contiguous ranges of epochs labelled as spoofed in each log."""
    return episodes.attack_ranges(
        summarize_raw_epochs(read_table(spark, sf_dir, "train_log"))
    )


def early_late_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each log's early-late correlator difference over eight equal intervals."""
    return profiling.early_late_intervals(read_table(spark, sf_dir, "train_log"))


def uniform_signal_epochs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten epochs per receiver that are most consistent with a single transmitter."""
    return profiling.uniform_signal_epochs(read_table(spark, sf_dir, "train_log"))


def satellite_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-satellite time series of signal strength, range, Doppler and timing residual."""
    return series.satellite_series(
        series.series_rows(read_table(spark, sf_dir, "train_log"))
    )


def sigma_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find jumps in a satellite's signal strength that exceed three standard deviations."""
    return series.sigma_jumps(
        series.series_rows(read_table(spark, sf_dir, "train_log"))
    )


def jumps_across_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find jumps that exceed three standard deviations in any of a satellite's 14 signals."""
    log = read_table(spark, sf_dir, "train_log")
    return explore.find_jumps(log, scratch_path(spark)).read("jumps")


def iterated_sigma_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find jumps by iterating the three-sigma test until it detects no new outliers."""
    return series.iterated_sigma_jumps(read_table(spark, sf_dir, "train_log"))


def feature_class_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well each feature separates spoofed from genuine epochs."""
    return feature_reports.class_separation(_load_epoch_vectors(spark, sf_dir))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's drift between the training log and the field log."""
    return feature_reports.compute_drift(
        _load_epoch_vectors(spark, sf_dir),
        _load_epoch_vectors(spark, sf_dir, "field_log"),
    )


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise feature correlations."""
    return feature_reports.correlations(_load_epoch_vectors(spark, sf_dir))


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute five approximate percentiles for each feature and class."""
    return feature_reports.class_quantiles(_load_epoch_vectors(spark, sf_dir))
