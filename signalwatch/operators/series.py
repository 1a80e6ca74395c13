"""Per-satellite time series and outlier detection on jumps between consecutive readings.

Unlike a track, a *series* is ordered by ``time`` and keeps the rows where the signal was lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import MEASUREMENTS, ROW_KEY
from signalwatch.functions.signals import early_late_difference, signed_timing
from signalwatch.functions.text import parse_sql_expressions
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.cleaning import parse_readings
from signalwatch.runtime import materialize, ship_package
from signalwatch.sources.tables import create_small_table

SERIES_KEY = ["receiver_id", "prn"]
SIGMAS = 3.0
JUMP_SIGNALS = (*MEASUREMENTS[1:], "timing_residual", "elcd")

_READINGS = ("cn0", "pseudorange_m", "carrier_doppler_hz")
_MIN_EXCESS = 1e-9
_MAX_LONG_SERIES = 1 << 20


def series_rows(log: DataFrame) -> DataFrame:
    """Return the parsed rows of all series with signed timing and early-late difference added."""
    readings_df = parse_readings(log).where("prn IS NOT NULL")
    return readings_df.withColumns({"elcd": early_late_difference(), **signed_timing()})


def _partition_series(series_df: DataFrame) -> BlockPartitioner:
    return BlockPartitioner(series_df, SERIES_KEY, ["time", "row_id"])


def _with_jumps(partitioner: BlockPartitioner) -> DataFrame:
    return partitioner.with_previous("cn0").withColumn(
        "jump", F.expr("abs(cn0 - previous_cn0)")
    )


def satellite_series(series_df: DataFrame) -> DataFrame:
    """Select C/N0, pseudorange, Doppler and signed timing from :func:`series_rows`, numbered from 1."""
    numbered_df = (
        _partition_series(series_df)
        .numbered()
        .withColumn("series_pos", F.col("position") + 1)
    )
    return numbered_df.select(
        *ROW_KEY, "prn", "series_pos", *_READINGS, *signed_timing()
    )


def signal_jumps(
    series_df: DataFrame, signals: Sequence[str] = JUMP_SIGNALS, sigmas: float = SIGMAS
) -> DataFrame:
    """Return jumps more than ``sigmas`` standard deviations above their series' mean jump.

    Expects the output of :func:`series_rows`. All signals share one shuffle and one sort, and only
    rows with a flagged jump are unpivoted.
    """
    partitioner = _partition_series(series_df.select(*ROW_KEY, "prn", *signals))
    window = partitioner.window()
    jump_exprs = {
        f"{name}_jump": F.abs(F.col(name) - F.lag(name).over(window))
        for name in signals
    }
    agg_exprs = parse_sql_expressions(
        **{
            f"{jump}_{func}": f"{func}({jump})"
            for jump in jump_exprs
            for func in ("avg", "stddev", "min")
        }
    )
    # The mean of identical jumps can round to just below them, so clamp the limit to the minimum jump.
    limit_exprs = {
        f"{name}_limit": F.expr(
            f"greatest({jump}_avg + {sigmas}D * {jump}_stddev, {jump}_min)"
        )
        for name, jump in zip(signals, jump_exprs)
    }
    jumps_df = partitioner.look_back(1, lambda df: df.withColumns(jump_exprs))
    with_limits_df = partitioner.with_group_aggregates(jumps_df, agg_exprs).withColumns(
        limit_exprs
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_jump, {name}_limit" for name in signals
    )
    stack_sql = f"stack({len(signals)}, {stack_args}) AS (signal, signal_value, jump, jump_limit)"
    return (
        with_limits_df.where(
            " OR ".join(f"{name}_jump > {name}_limit" for name in signals)
        )
        .selectExpr(*ROW_KEY, "prn", stack_sql)
        .where("jump > jump_limit")
        .select(
            "row_id",
            "signal",
            *ROW_KEY[1:],
            "prn",
            "signal_value",
            "jump",
            "jump_limit",
        )
    )


def sigma_jumps(
    series_df: DataFrame, signal: str = "cn0", sigmas: float = SIGMAS
) -> DataFrame:
    """Run :func:`signal_jumps` for one signal, keeping its original column name."""
    value = F.col("signal_value").alias(signal)
    return signal_jumps(series_df, [signal], sigmas).select(
        *ROW_KEY, "prn", value, "jump", "jump_limit"
    )


def satellite_summary(series_df: DataFrame, jumps_df: DataFrame) -> DataFrame:
    """Return one row per series with its size, time range, means and row count in ``jumps_df``."""
    mean_cols = (*_READINGS, "timing_residual", "elcd")
    return (
        series_df.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            *(F.avg(name).alias(f"{name}_mean") for name in mean_cols),
        )
        .join(
            jumps_df.groupBy(*SERIES_KEY).agg(F.count("*").alias("cn0_jumps")),
            SERIES_KEY,
            "left",
        )
        .fillna(0, ["cn0_jumps"])
    )


def iterated_sigma_jumps(
    log: DataFrame, sigmas: float = SIGMAS, jumps_per_task: int = 200_000
) -> DataFrame:
    """Find outlier jumps by iterative sigma clipping, since large outliers mask smaller ones.

    A series of up to ``jumps_per_task`` jumps runs all its iterations in one task. Longer series
    stay distributed and take one aggregation per iteration.
    """
    partitioner = _partition_series(series_rows(log))
    jumps_df = materialize(
        partitioner.with_group_aggregates(
            _with_jumps(partitioner), {"n_jumps": F.count("jump")}
        )
        .where("jump IS NOT NULL")
        .select(*ROW_KEY, "prn", "jump", "n_jumps")
    )
    is_long = F.col("n_jumps") > max(
        jumps_per_task, jumps_df.count() // _MAX_LONG_SERIES
    )

    @F.pandas_udf("array<double>")
    def compute_limits_udf(jump_arrays: pd.Series) -> pd.Series:
        return jump_arrays.map(
            lambda values: _compute_limits_in_memory(np.sort(values), sigmas)
        )

    ship_package(log.sparkSession)
    short_df = jumps_df.where(~is_long)
    long_df = jumps_df.where(is_long)
    short_limits_df = short_df.groupBy(*SERIES_KEY).agg(
        compute_limits_udf(F.collect_list("jump")).alias("limits")
    )
    long_limits_df = F.broadcast(_compute_limits_distributed(long_df, sigmas))
    return _filter_outlier_jumps(short_df, short_limits_df).unionByName(
        _filter_outlier_jumps(long_df, long_limits_df)
    )


def _filter_outlier_jumps(jumps_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Return jumps that exceed any of their series' ``limits``, with the first limit exceeded."""
    first_exceeded_sql = (
        f"array_position(transform(limits, x -> jump - x > {_MIN_EXCESS}), true)"
    )
    return (
        jumps_df.join(limits_df, SERIES_KEY)
        .where(f"jump - array_min(limits) > {_MIN_EXCESS}")
        .withColumn("round_no", F.expr(f"int({first_exceeded_sql})"))
        .selectExpr(
            *ROW_KEY, "prn", "round_no", "jump", "limits[round_no - 1] AS jump_limit"
        )
    )


def _compute_limits_in_memory(jumps: np.ndarray, sigmas: float) -> list[float]:
    limits = []
    while len(jumps) > 1:
        limit = jumps.mean() + sigmas * jumps.std(ddof=1)
        is_outlier = jumps - limit > _MIN_EXCESS
        if not is_outlier.any():
            break
        limits.append(limit)
        jumps = jumps[~is_outlier]
    return limits


def _compute_limits_distributed(jumps_df: DataFrame, sigmas: float) -> DataFrame:
    """Compute limits for up to ``_MAX_LONG_SERIES`` series together, one iteration per pass."""
    spark = jumps_df.sparkSession
    key_schema = "receiver_id bigint, prn int"
    limits_by_series = defaultdict(list)
    inliers_df = jumps_df
    while limit_rows := (
        inliers_df.groupBy(*SERIES_KEY)
        .agg(
            (F.avg("jump") + sigmas * F.stddev_samp("jump")).alias("jump_limit"),
            F.max("jump").alias("largest"),
        )
        .where(f"largest - jump_limit > {_MIN_EXCESS} AND NOT isnan(jump_limit)")
        .drop("largest")
        .collect()
    ):
        for *key, limit in limit_rows:
            limits_by_series[tuple(key)].append(limit)
        cutoffs_df = F.broadcast(
            create_small_table(spark, limit_rows, f"{key_schema}, cutoff double")
        )
        inliers_df = jumps_df.join(cutoffs_df, SERIES_KEY).where(
            f"jump - cutoff <= {_MIN_EXCESS}"
        )
    rows = [(*key, limits) for key, limits in limits_by_series.items()]
    return create_small_table(spark, rows, f"{key_schema}, limits array<double>")
