"""Train/validation split queries for the training log. None of them requires features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalwatch.columns import EPOCH_KEY, LABEL
from signalwatch.operators import splits
from signalwatch.operators.windows import holdout_windows
from signalwatch.plans.prepare import split_log
from signalwatch.runtime import scratch_path
from signalwatch.sources.tables import read_table


def _load_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return splits.training_labels(
        splits.split_epochs(read_table(spark, sf_dir, "train_log"))
    )


def stratified_temporal_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each split's raw rows separately and return the split assignment of each epoch."""
    run = split_log(read_table(spark, sf_dir, "train_log"), scratch_path(spark))
    return run.read("epochs").select(*EPOCH_KEY, LABEL, "split", "n_rows")


def split_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of each split and whether it contains spoofed epochs."""
    return splits.split_audit(
        splits.split_epochs(read_table(spark, sf_dir, "train_log"))
    )


def naive_split_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which receivers would have no validation attacks under a single time cutoff."""
    return splits.naive_split_check(
        splits.summarize_raw_epochs(read_table(spark, sf_dir, "train_log"))
    )


def class_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training epochs with balanced class weights."""
    return splits.with_class_weight(_load_training_labels(spark, sf_dir))


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the training epochs to five shuffled, stratified folds."""
    return splits.stratified_folds(_load_training_labels(spark, sf_dir))


def sequence_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the genuine training windows, marking those in the holdout set."""
    return holdout_windows(_load_training_labels(spark, sf_dir).filter(f"{LABEL} = 0"))
