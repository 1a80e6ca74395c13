"""Sliding windows of consecutive epochs, used as input to the sequence model.

Windows are sized by epoch count rather than elapsed time. They span time gaps, but never receivers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, RECEIVER
from signalwatch.defaults import HOLDOUT_FRACTION, WINDOW_EPOCHS
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.scaling import Scaler
from signalwatch.runtime import materialize

# Approximate cost of a window of feature vectors, relative to a row in a SQL window.
WINDOW_COST = 16


def is_held_out(
    window_size: int = WINDOW_EPOCHS, holdout_fraction: float = HOLDOUT_FRACTION
) -> Column:
    """Check whether the window ending at a numbered epoch is in the receiver's trailing holdout."""
    num_windows = F.col("group_size") - (window_size - 1)
    return F.col("group_size") - F.col("position") <= F.greatest(
        F.floor(num_windows * holdout_fraction), F.lit(1)
    )


def _build_sliding_windows(
    partitioner: BlockPartitioner, window_size: int, **aggregates: Column
) -> DataFrame:
    frame = partitioner.window().rowsBetween(1 - window_size, 0)
    columns = {name: aggregate.over(frame) for name, aggregate in aggregates.items()}
    columns["start_time"] = F.lag("time", window_size - 1).over(partitioner.window())
    rows = partitioner.look_back(window_size - 1, lambda df: df.withColumns(columns))
    rows = partitioner.with_running_sums(rows, {"epochs_so_far": F.lit(1)})
    rows = partitioner.with_group_aggregates(rows, {"group_size": F.count("*")})
    return rows.filter(F.col("epochs_so_far") >= window_size).selectExpr(
        "*",
        "time AS end_time",
        "epochs_so_far - 1 AS position",
        f"epochs_so_far - {window_size} AS window_no",
    )


def holdout_windows(
    epochs: DataFrame,
    window_size: int = WINDOW_EPOCHS,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Return one row per window, flagging each receiver's latest as ``held_out`` from fitting."""
    partitioner = BlockPartitioner(
        materialize(epochs.select(*EPOCH_KEY)), RECEIVER, ["time"]
    )
    held_out = is_held_out(window_size, holdout_fraction).alias("held_out")
    return _build_sliding_windows(partitioner, window_size).select(
        *RECEIVER, "end_time", "start_time", "window_no", held_out
    )


def standardized_windows(
    vectors: DataFrame, scaler: Scaler, window_size: int = WINDOW_EPOCHS
) -> DataFrame:
    """Return one row per window with its standardised vectors, oldest first, as ``steps``.

    Epochs are shuffled once, before the much larger windows are built.
    """
    scaled = scaler.standardize(vectors).selectExpr(
        *EPOCH_KEY,
        "CAST(features AS ARRAY<FLOAT>) AS step",
        "aggregate(features, 0D, (total, x) -> total + x * x) / size(features) AS power",
    )
    partitioner = BlockPartitioner(
        materialize(scaled), RECEIVER, ["time"], row_cost=WINDOW_COST
    )
    windows = _build_sliding_windows(
        partitioner,
        window_size,
        steps=F.collect_list("step"),
        mean_square=F.avg("power"),
    )
    return windows.select(
        *RECEIVER, "end_time", "start_time", "window_no", "mean_square", "steps"
    )
