"""Jobs that turn uploads and raw logs into typed tables, splits and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_FEATURES, EPOCH_KEY, LABEL
from signalwatch.defaults import TRAIN_FRACTION
from signalwatch.operators import splits
from signalwatch.operators.cleaning import clean, is_startup
from signalwatch.operators.features import (
    align_features,
    expand_feature_columns,
    channel_features,
    epoch_features,
    epoch_vectors,
)
from signalwatch.operators.scaling import Scaler
from signalwatch.operators.splits import TRAIN, VALIDATION
from signalwatch.operators.windows import standardized_windows
from signalwatch.runtime import materialize
from signalwatch.sources.logs import select_log_columns
from signalwatch.sources.runs import Run, publish
from signalwatch.sources.uploads import (
    accepted_lines,
    parse_uploads,
    select_quarantined_lines,
)


def store_uploads(run: Run, uploads: DataFrame) -> DataFrame:
    """Write the ``raw_lines`` and ``quarantine`` tables to a run, and return ``raw_lines``."""
    parsed = parse_uploads(uploads)
    run.write_all(
        {
            "raw_lines": accepted_lines(parsed),
            "quarantine": select_quarantined_lines(parsed),
        }
    )
    return run.read("raw_lines")


def ingest_uploads(uploads: DataFrame, output: str) -> Run:
    """Publish valid lines as ``raw_lines``, and rejected lines with reasons as ``quarantine``."""
    with publish(uploads.sparkSession, output) as run:
        store_uploads(run, uploads)
    return run


def clean_log(log: DataFrame, output: str) -> Run:
    """Publish ``measurements`` and report how many rows each rule dropped, in a single scan."""
    input_metrics = Observation()
    output_metrics = Observation()
    raw = select_log_columns(log).observe(
        input_metrics,
        F.count("*").alias("rows_in"),
        F.count_if(is_startup()).alias("dropped_startup"),
    )
    with publish(log.sparkSession, output) as run:
        run.write(
            "measurements",
            clean(raw).observe(output_metrics, F.count("*").alias("rows_out")),
        )
        dropped_signal = (
            input_metrics.get["rows_in"]
            - input_metrics.get["dropped_startup"]
            - output_metrics.get["rows_out"]
        )
        run.report |= {
            **input_metrics.get,
            "dropped_signal": dropped_signal,
            **output_metrics.get,
        }
    return run


def build_channel_features(log: DataFrame, output: str) -> Run:
    """Publish ``channel_features`` for a log with or without labels."""
    with publish(log.sparkSession, output) as run:
        run.write("channel_features", channel_features(clean(select_log_columns(log))))
    return run


def build_epoch_features(log: DataFrame, output: str) -> Run:
    """Publish ``epoch_features``, one column per feature, for a log with or without labels."""
    with publish(log.sparkSession, output) as run:
        run.write("epoch_features", epoch_features(clean(select_log_columns(log))))
    return run


def split_log(log: DataFrame, output: str, train_share: float = TRAIN_FRACTION) -> Run:
    """Publish each epoch's split as ``epochs``, and the raw ``rows`` partitioned by split."""
    log = select_log_columns(log, labelled=True)
    with publish(log.sparkSession, output) as run:
        epoch_splits = run.write("epochs", splits.split_epochs(log, train_share))
        run.write("rows", splits.with_split(log, epoch_splits), partition_by=["split"])
    return run


def _build_split_vectors(log: DataFrame, train_share: float) -> DataFrame:
    log = select_log_columns(log, labelled=True)
    return splits.split_epoch_vectors(log, splits.split_epochs(log, train_share))


def build_split_features(
    log: DataFrame, output: str, train_share: float = TRAIN_FRACTION
) -> Run:
    """Publish ``epoch_features`` partitioned by split. The report lists the features in order."""
    with publish(log.sparkSession, output) as run:
        features = expand_feature_columns(_build_split_vectors(log, train_share))
        epochs = run.write("epoch_features", features, partition_by=["split"])
        split_sizes = epochs.groupBy("split").agg(F.count("*"), F.sum(LABEL)).collect()
        counts = {TRAIN: (0, 0), VALIDATION: (0, 0)} | {
            row[0]: row[1:] for row in split_sizes
        }
        run.report["splits"] = {
            split: {"epochs": total, "spoofed_epochs": spoofed}
            for split, (total, spoofed) in counts.items()
        }
        run.report["features"] = EPOCH_FEATURES
    return run


def standardize_features(
    log: DataFrame, output: str, train_share: float = TRAIN_FRACTION
) -> Run:
    """Publish a ``scaler`` fitted on genuine training epochs, and all ``standardized`` epochs."""
    vectors = materialize(_build_split_vectors(log, train_share))
    scaler = Scaler.fit(vectors.filter(f"split = '{TRAIN}' AND {LABEL} = 0"))
    scaled = scaler.standardize(vectors.select(*EPOCH_KEY, "split", LABEL, "features"))
    with publish(log.sparkSession, output) as run:
        run.write_all(
            {
                "scaler": scaler.to_table(run.spark),
                "standardized": expand_feature_columns(scaled, "double"),
            }
        )
    return run


def build_windows(log: DataFrame, scaler: Scaler, output: str) -> Run:
    """Publish every standardised window of a log as ``windows``, for external model training."""
    vectors = align_features(
        epoch_vectors(clean(select_log_columns(log))), scaler.names
    )
    with publish(log.sparkSession, output) as run:
        run.write("windows", standardized_windows(vectors, scaler))
    return run
