"""Queries that backfill each streaming job from a table in batches and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalwatch.columns import ROW_KEY
from signalwatch.models.detector import StoredDetector
from signalwatch.runtime import scratch_path
from signalwatch.sources.tables import read_table
from signalwatch.streaming.alarms import AlarmEpisodes
from signalwatch.streaming.ingest import LatestMeasurements, UploadIngest
from signalwatch.streaming.monitors import CrossSatelliteStats, ReceiverHealth
from signalwatch.streaming.revisions import replay_late_lines
from signalwatch.streaming.scoring import EpochScoring
from signalwatch.streaming.tracks import TrackFeatures


def stream_ingest_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all uploaded files and return the cleaned, typed rows."""
    job = UploadIngest(spark, scratch_path(spark))
    return job.backfill(read_table(spark, sf_dir, "log_files"))


def stream_latest_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each receiver, epoch and channel."""
    job = LatestMeasurements(spark, scratch_path(spark))
    return job.backfill(read_table(spark, sf_dir, "field_log"))


def stream_receiver_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each receiver's restarts, lost signals and idle channels per minute."""
    job = ReceiverHealth(spark, scratch_path(spark))
    return job.backfill(read_table(spark, sf_dir, "field_log"))


def stream_cross_satellite_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate signal strength, Doppler and range across satellites at each clock reading."""
    job = CrossSatelliteStats(spark, scratch_path(spark))
    return job.backfill(read_table(spark, sf_dir, "field_log"))


def stream_track_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rates, rolling standard deviations and the gap-aware jump for each cleaned row."""
    job = TrackFeatures(spark, scratch_path(spark))
    return job.backfill(read_table(spark, sf_dir, "field_log")).select(
        *ROW_KEY,
        "time_delta",
        "pseudo_rate",
        "residual_pd",
        "doppler_phase_consistency",
        "carrier_doppler_hz_roll_std",
        "cn0_roll_std",
        "pseudorange_m_roll_std",
        "is_gap",
        "real_pseudo_jump",
    )


def stream_score_epochs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each epoch's scores and predicted label using the saved detector."""
    job = EpochScoring(
        spark, scratch_path(spark), StoredDetector.in_tables(spark, sf_dir).load()
    )
    return job.backfill(read_table(spark, sf_dir, "field_log"))


def stream_resume_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each epoch's prediction before and after restarting the stream with late data."""
    detector = StoredDetector.in_tables(spark, sf_dir).load()
    run = replay_late_lines(
        read_table(spark, sf_dir, "field_log"), detector, scratch_path(spark)
    )
    return run.read("predictions")


def stream_alarm_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the classifier's alarms into episodes."""
    job = AlarmEpisodes(spark, scratch_path(spark))
    return job.backfill(read_table(spark, sf_dir, "score_archive"))
