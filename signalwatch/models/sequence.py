"""Sequence model that trains on genuine windows and scores epochs by reconstruction error."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalwatch.columns import EPOCH_KEY, RECEIVER
from signalwatch.defaults import WINDOW_EPOCHS
from signalwatch.errors import InsufficientData
from signalwatch.models.autoencoders import (
    Autoencoder,
    LinearTrainer,
    TrainingPassLoss,
    RecurrentTrainer,
    WindowShard,
    build_autoencoder,
    feature_errors,
)
from signalwatch.models.recurrent import RecurrentAutoencoder
from signalwatch.models.shards import Shards, as_matrix
from signalwatch.operators.blocks import LEAD_IN, BlockPartitioner
from signalwatch.operators.evaluation import alarm_level
from signalwatch.operators.scaling import Scaler
from signalwatch.operators.windows import WINDOW_COST, is_held_out
from signalwatch.runtime import release_shuffles, scratch_tables, ship_package
from signalwatch.sources.tables import create_small_table

NETWORK_SCHEMA = "tensor_name string, n_rows int, n_cols int, weights array<float>"

_LOOKBACK_EPOCHS = WINDOW_EPOCHS - 1
_FLOAT32_MAX = float(np.finfo(np.float32).max)
_SEGMENT_WINDOWS = 64


def read_network(table: DataFrame, width: int) -> Autoencoder:
    """Load an autoencoder stored as one row per tensor. Raise unless it has ``width`` features."""
    max_tensors = len(RecurrentAutoencoder.shapes(width))
    tensors_df = table.select(*StructType.fromDDL(NETWORK_SCHEMA).names).limit(
        max_tensors + 1
    )
    tensors = {}
    for name, n_rows, n_cols, weights in zip(*tensors_df.toArrow().columns):
        shape = (n_rows.as_py(), n_cols.as_py())
        values = np.array(weights.values, np.float32)
        if values.size != shape[0] * shape[1] or not np.isfinite(values).all():
            raise ValueError(
                f"tensor {name} does not hold {shape[0]} x {shape[1]} finite weights"
            )
        tensors[name.as_py()] = values.reshape(shape)
    return build_autoencoder(tensors, width)


def network_to_table(spark: SparkSession, autoencoder: Autoencoder) -> DataFrame:
    rows = [
        (name, *tensor.shape, tensor.ravel())
        for name, tensor in autoencoder.tensors.items()
    ]
    return create_small_table(spark, rows, NETWORK_SCHEMA).coalesce(1)


@dataclass(frozen=True)
class SequenceModel:
    """A scaler, an autoencoder, and the error threshold that 3% of training windows exceed.

    Methods expect materialized epochs with unscaled ``features``. Epochs are shuffled once into
    blocks of bounded length, and windows are only built inside a task, in small batches.
    """

    scaler: Scaler
    autoencoder: Autoencoder
    alarm_level: float

    def score(self, features_df: DataFrame, by: Sequence[str] = RECEIVER) -> DataFrame:
        """Replace ``features`` with the ``recon_error`` of the window ending at each epoch.

        Epochs before the end of a log's first window are ``padded`` with that window's error, or
        with 0 if the log is shorter than one window.
        """
        return self._score(features_df, by, None)

    def rescore(self, features_df: DataFrame, is_new: str) -> DataFrame:
        """Like :meth:`score`, but only for windows containing an epoch flagged in ``is_new``.

        The input may omit epochs more than one window length away from every flagged epoch.
        """
        return self._score(features_df, RECEIVER, is_new).drop(is_new)

    def window_errors(self, features_df: DataFrame) -> DataFrame:
        """Return one row per full window, with its reconstruction error."""
        windows_df = self.score(features_df.select(*EPOCH_KEY, "features")).filter(
            "NOT padded"
        )
        return windows_df.selectExpr(*RECEIVER, "time AS end_time", "recon_error")

    def worst_features(self, features_df: DataFrame, top: int = 3) -> DataFrame:
        """Return the ``top`` highest-error features of each window above the alarm level."""
        schema = (
            "receiver_id bigint, end_time bigint, place int, feature string, "
            "feature_error double, error_share double"
        )
        epochs_df = features_df.select(*EPOCH_KEY, "features")
        return self._per_block(
            epochs_df, RECEIVER, partial(_top_error_features, top), schema
        )

    def _score(self, df: DataFrame, by: Sequence[str], is_new: str | None) -> DataFrame:
        base_df = df.drop("features")
        schema = base_df.selectExpr(
            "*", "0D AS recon_error", "true AS padded"
        ).schema.toNullable()
        return self._per_block(
            df, by, partial(_epoch_errors, base_df.columns, is_new), schema
        )

    def _per_block(
        self,
        df: DataFrame,
        by: Sequence[str],
        block_fn: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        ship_package(df.sparkSession)
        model_bc = df.sparkSession.sparkContext.broadcast(self)
        partitioner = BlockPartitioner(
            df, by, ["time"], row_cost=WINDOW_COST, least_rows=WINDOW_EPOCHS
        )
        return (
            partitioner.with_lead_in(_LOOKBACK_EPOCHS)
            .repartition(partitioner.tasks, *partitioner.partition)
            .groupBy(*partitioner.partition)
            .applyInArrow(
                lambda block: block_fn(model_bc.value, block.sort_by("time")), schema
            )
        )


def _standardize(scaler: Scaler, table: pa.Table) -> np.ndarray:
    return (as_matrix(table["features"]) - np.array(scaler.means)) / np.array(
        scaler.scales
    )


def _block_errors(
    model: SequenceModel, block: pa.Table, window_ends: np.ndarray
) -> np.ndarray:
    return feature_errors(
        model.autoencoder, _standardize(model.scaler, block), window_ends
    )


def _epoch_errors(
    columns: list[str], is_new: str | None, model: SequenceModel, block: pa.Table
) -> pa.Table:
    # Except in a log's first block, all rows before the end of the first window are lead-in rows.
    row_idx = np.flatnonzero(~block[LEAD_IN].to_numpy())
    errors = np.zeros(len(row_idx))
    if len(block) >= WINDOW_EPOCHS:
        if is_new:
            new_epoch_counts = np.convolve(
                block[is_new].to_numpy(), np.ones(WINDOW_EPOCHS)
            )
            row_idx = row_idx[
                new_epoch_counts[np.maximum(row_idx, _LOOKBACK_EPOCHS)] > 0
            ]
        window_ends, window_idx = np.unique(
            np.maximum(row_idx, _LOOKBACK_EPOCHS), return_inverse=True
        )
        errors = _block_errors(model, block, window_ends).mean(axis=1)[window_idx]
    return (
        block.select(columns)
        .take(row_idx)
        .append_column("recon_error", pa.array(errors))
        .append_column("padded", pa.array(row_idx < _LOOKBACK_EPOCHS))
    )


def _top_error_features(top: int, model: SequenceModel, block: pa.Table) -> pa.Table:
    errors = _block_errors(model, block, np.arange(_LOOKBACK_EPOCHS, len(block)))
    alarm_idx = np.flatnonzero(errors.mean(axis=1) > model.alarm_level)
    ranked = np.argsort(-errors[alarm_idx], axis=1, kind="stable")[:, :top]
    window_idx = alarm_idx.repeat(ranked.shape[1])
    feature_idx = ranked.ravel()
    return pa.table(
        {
            "receiver_id": block["receiver_id"].take(window_idx + _LOOKBACK_EPOCHS),
            "end_time": block["time"].take(window_idx + _LOOKBACK_EPOCHS),
            "place": np.tile(
                np.arange(1, ranked.shape[1] + 1, dtype=np.int32), len(alarm_idx)
            ),
            "feature": pa.array(model.scaler.names).take(feature_idx),
            "feature_error": errors[window_idx, feature_idx],
            "error_share": errors[window_idx, feature_idx]
            / errors.sum(axis=1)[window_idx],
        }
    )


def fit_sequence_model(
    genuine_df: DataFrame,
    feature_names: Sequence[str],
    trainer: LinearTrainer | RecurrentTrainer = LinearTrainer(),
) -> tuple[SequenceModel, list[TrainingPassLoss]]:
    """Fit on materialized genuine epochs, holding out each receiver's latest windows."""
    # Clip overflowed features to the float32 range so the scaler sees the same values as the model.
    clip_expr = f"transform(features, x -> least(greatest(x, -{_FLOAT32_MAX}), {_FLOAT32_MAX})) AS features"
    scaler = Scaler.fit(genuine_df.selectExpr(clip_expr), feature_names)
    features_df = genuine_df.selectExpr(
        *EPOCH_KEY, "CAST(features AS ARRAY<FLOAT>) AS features"
    )
    numbered_df = BlockPartitioner(
        features_df, RECEIVER, ["time"], row_cost=WINDOW_COST
    ).numbered()
    with scratch_tables(genuine_df.sparkSession) as materialize:
        epochs_df = materialize(numbered_df.withColumn("held_out", is_held_out()))
        release_shuffles(genuine_df.sparkSession)
        autoencoder, losses = _fit_autoencoder(epochs_df, scaler, trainer)
        model = SequenceModel(scaler, autoencoder, np.inf)
        threshold = alarm_level(
            materialize(model.window_errors(epochs_df.filter("NOT held_out")))
        )
    release_shuffles(genuine_df.sparkSession)
    return replace(model, alarm_level=threshold), losses


def _fit_autoencoder(
    epochs_df: DataFrame, scaler: Scaler, trainer: LinearTrainer | RecurrentTrainer
) -> tuple[Autoencoder, list[TrainingPassLoss]]:
    num_windows = epochs_df.filter(
        f"position >= {_LOOKBACK_EPOCHS} AND NOT held_out"
    ).count()
    if num_windows == 0:
        raise InsufficientData(
            f"no window is left for fitting: no receiver has over {WINDOW_EPOCHS} genuine epochs"
        )

    # Shard logs in short segments. Each segment's last epochs are copied to the next as lookback.
    segments_df = epochs_df.selectExpr(
        "*",
        f"""explode(sequence(position DIV {_SEGMENT_WINDOWS},
                             (position + {_LOOKBACK_EPOCHS}) DIV {_SEGMENT_WINDOWS})) AS segment""",
    )
    num_shards = trainer.shard_count(num_windows)
    with Shards(
        segments_df,
        (*RECEIVER, "segment"),
        num_shards,
        partial(_build_window_shard, scaler),
    ) as shards:
        return trainer.fit(shards, len(scaler.names))


def _build_window_shard(scaler: Scaler, number: int, table: pa.Table) -> WindowShard:
    table = table.sort_by(
        [(name, "ascending") for name in (*RECEIVER, "segment", "position")]
    )
    position = table["position"].to_numpy()
    held_out = table["held_out"].to_numpy()
    is_overlap = position // _SEGMENT_WINDOWS != table["segment"].to_numpy()
    is_window_end = (position >= _LOOKBACK_EPOCHS) & ~is_overlap
    return WindowShard(
        number,
        _standardize(scaler, table).astype(np.float32),
        np.flatnonzero(is_window_end & ~held_out),
        np.flatnonzero(is_window_end & held_out),
    )
