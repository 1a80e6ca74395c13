"""Derive the 119 per-epoch features used by all models from clean measurements."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import (
    CHANNEL_FEATURES,
    EPOCH_FEATURES,
    EPOCH_KEY,
    LABEL,
    RECEIVER,
    SECTION_FEATURES,
    STATISTICS,
)
from signalwatch.defaults import ROLLING_ROWS
from signalwatch.functions.signals import consistency_checks, correlator_shape
from signalwatch.operators.blocks import BLOCK, BlockPartitioner
from signalwatch.operators.cross_sections import with_section_features_in_blocks
from signalwatch.operators.tracks import TRACK_ORDER, with_track_features_in_blocks

_FEATURE_INDEX = {name: position for position, name in enumerate(EPOCH_FEATURES)}


def with_row_features(measurements_df: DataFrame) -> DataFrame:
    """Add the features that depend only on the current row."""
    return measurements_df.withColumns(correlator_shape() | consistency_checks())


def _with_all_features(
    measurements_df: DataFrame, by: Sequence[str], rolling_rows: int
) -> DataFrame:
    # Tracks and cross-sections are both ordered by receiver time, so they share a single shuffle
    # of the measurements into time blocks, done before any feature columns are added.
    return _derive_features_in_blocks(
        BlockPartitioner(measurements_df, by, TRACK_ORDER), rolling_rows
    )


def _derive_features_in_blocks(
    partitioner: BlockPartitioner, rolling_rows: int
) -> DataFrame:
    return with_row_features(
        with_section_features_in_blocks(
            partitioner, with_track_features_in_blocks(partitioner, rolling_rows)
        )
    ).drop(BLOCK)


def channel_features(
    measurements_df: DataFrame,
    by: Sequence[str] = RECEIVER,
    rolling_rows: int = ROLLING_ROWS,
) -> DataFrame:
    """Add all derived features to clean rows, computing each ``by`` group independently.

    Nulls are filled with 0 only at the end, so no calculation treats a missing value as 0.
    """
    derived_cols = (
        *CHANNEL_FEATURES,
        "time_delta",
        "pseudo_delta",
        "is_gap",
        *SECTION_FEATURES,
    )
    output_cols = dict.fromkeys((*measurements_df.columns, *derived_cols))
    return (
        _with_all_features(measurements_df, by, rolling_rows)
        .selectExpr(*output_cols)
        .fillna(0)
    )


def epoch_vectors(
    measurements_df: DataFrame,
    by: Sequence[str] = RECEIVER,
    rolling_rows: int = ROLLING_ROWS,
) -> DataFrame:
    """Return one row per epoch with a ``features`` array and the label, if present.

    The array holds doubles in the order of ``EPOCH_FEATURES``.
    """
    return aggregate_to_epochs(
        _with_all_features(measurements_df, by, rolling_rows), by
    )


def grouped_epoch_vectors(measurements_df: DataFrame) -> DataFrame:
    """Compute :func:`epoch_vectors` with each receiver in one task, splitting only oversized logs."""
    partitioners = BlockPartitioner(
        measurements_df, RECEIVER, TRACK_ORDER
    ).whole_and_cut()
    return reduce(
        DataFrame.union,
        (
            aggregate_to_epochs(_derive_features_in_blocks(partitioner, ROLLING_ROWS))
            for partitioner in partitioners
        ),
    )


def epoch_features(
    measurements_df: DataFrame,
    by: Sequence[str] = RECEIVER,
    rolling_rows: int = ROLLING_ROWS,
) -> DataFrame:
    """Return :func:`epoch_vectors` expanded to one column per feature."""
    return expand_feature_columns(epoch_vectors(measurements_df, by, rolling_rows))


def aggregate_to_epochs(
    channels_df: DataFrame, by: Sequence[str] = RECEIVER
) -> DataFrame:
    """Aggregate channel rows by epoch. Nulls must not be filled beforehand; they count as 0 here.

    If a stalled clock puts an epoch in several cross-sections, the one with its lowest PRN is used.
    """

    def zero_filled_array_sql(names: Iterable[str]) -> str:
        return (
            f"array({', '.join(f'nanvl(coalesce({name}, 0D), 0D)' for name in names)})"
        )

    key_cols = list(dict.fromkeys((*EPOCH_KEY, *by)))
    label_cols = [LABEL] if LABEL in channels_df.columns else []
    # One vector aggregate replaces 112 scalar aggregates, which every task would have to compile.
    summary = Summarizer.metrics(*STATISTICS).summary(
        array_to_vector(F.col("channel_values"))
    )
    stats_sql = "transform(arrays_zip(mean, std, min, max), s -> array(s.mean, s.std, s.min, s.max))"
    features_sql = (
        f"transform(concat(flatten({stats_sql}), section), x -> nanvl(x, 0D))"
    )
    return (
        channels_df.selectExpr(
            *key_cols,
            *label_cols,
            f"{zero_filled_array_sql(CHANNEL_FEATURES)} AS channel_values",
            f"{zero_filled_array_sql(SECTION_FEATURES)} AS section",
            "struct(isnull(prn), prn, isnull(rx_time), rx_time) AS seniority",
        )
        .groupBy(*key_cols)
        .agg(
            summary.alias("summary"),
            F.expr("min_by(section, seniority) AS section"),
            *(F.max(name).alias(name) for name in label_cols),
        )
        .withColumns(
            {name: vector_to_array(F.col(f"summary.{name}")) for name in STATISTICS}
        )
        .selectExpr(*key_cols, f"{features_sql} AS features", *label_cols)
    )


def align_features(
    vectors_df: DataFrame, names: Sequence[str] = EPOCH_FEATURES
) -> DataFrame:
    """Reorder ``features`` to match a model's ``names`` and cast to the single precision it uses.

    Features that the model expects but that are no longer computed are set to 0.
    """
    element_exprs = (
        f"features[{_FEATURE_INDEX[name]}]" if name in _FEATURE_INDEX else "0D"
        for name in names
    )
    aligned_features = F.expr(
        f"CAST(array({', '.join(element_exprs)}) AS ARRAY<FLOAT>)"
    )
    return vectors_df.withColumn("features", aligned_features)


def to_single_precision(vectors_df: DataFrame) -> DataFrame:
    """Cast ``features`` to single precision, as every model does on input, halving their size."""
    return vectors_df.withColumn("features", F.col("features").cast("array<float>"))


def expand_feature_columns(
    vectors_df: DataFrame, count_type: str = "bigint"
) -> DataFrame:
    """Expand ``features`` into one column per feature. ``prn_count`` is a double once scaled."""
    feature_exprs = {
        name: f"features[{position}]" for name, position in _FEATURE_INDEX.items()
    }
    feature_exprs["prn_count"] = f"{count_type}({feature_exprs['prn_count']})"
    columns = vectors_df.columns
    features_idx = columns.index("features")
    aliased_exprs = (f"{sql} AS {name}" for name, sql in feature_exprs.items())
    return vectors_df.selectExpr(
        *columns[:features_idx], *aliased_exprs, *columns[features_idx + 1 :]
    )


def pack_feature_statistics(epochs_df: DataFrame) -> DataFrame:
    """Pack each channel feature's four statistic columns into one array: mean, std, min, max."""
    array_exprs = {}
    for feature in CHANNEL_FEATURES:
        stat_cols = [f"{feature}_{statistic}" for statistic in STATISTICS]
        array_exprs |= dict.fromkeys(
            stat_cols, f"array({', '.join(stat_cols)}) AS {feature}"
        )
    return epochs_df.selectExpr(
        *dict.fromkeys(array_exprs.get(name, name) for name in epochs_df.columns)
    )
