"""Per-satellite time series features, computed from the current and preceding rows only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from signalwatch.columns import RECEIVER, SIGNALS
from signalwatch.defaults import ROLLING_ROWS
from signalwatch.functions.signals import L1_WAVELENGTH
from signalwatch.functions.text import parse_sql_expressions
from signalwatch.operators.blocks import BLOCK, BlockPartitioner

TRACK_KEY = ("receiver_id", "prn")
TRACK_ORDER = ("rx_time", "row_id")

_DIFF_COLUMNS = (*SIGNALS, "rx_time", "tow", "carrier_phase", "tcd")
# Set only on rows with a null PRN, so that each gets its own window partition.
_NULL_PRN_KEY = "lone_row"


def reach(rolling_rows: int = ROLLING_ROWS) -> int:
    """Return the feature lookback in rows, including one extra row for the oldest interval."""
    return rolling_rows + 1


def with_track_features(
    measurements: DataFrame,
    log_key: Sequence[str] = RECEIVER,
    rolling_rows: int = ROLLING_ROWS,
) -> DataFrame:
    """Add rates, jumps, gaps and rolling deviations to clean rows. ``log_key`` identifies a log."""
    return with_track_features_in_blocks(
        BlockPartitioner(measurements, log_key, TRACK_ORDER), rolling_rows
    ).drop(BLOCK)


def with_track_features_in_blocks(
    partitioner: BlockPartitioner, rolling_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Like :func:`with_track_features`, for callers that reuse the same block partitioning."""
    track_window = partitioner.window("prn", _NULL_PRN_KEY)
    return partitioner.look_back(
        reach(rolling_rows),
        lambda df: _derive_track_features(df, track_window, rolling_rows),
        within=["prn"],
    )


def revised_track_features(
    measurements: DataFrame, is_new_col: str, rolling_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Return track features for only the rows that depend on a row flagged in ``is_new_col``."""
    partitioner = BlockPartitioner(measurements, RECEIVER, TRACK_ORDER)
    lookback = reach(rolling_rows)
    track_window = partitioner.window("prn", _NULL_PRN_KEY)
    depends_on_new = F.max(is_new_col).over(track_window.rowsBetween(-lookback, 0))
    rows = partitioner.look_back(
        lookback,
        lambda df: _derive_track_features(
            df, track_window, rolling_rows, is_revised=depends_on_new
        ),
        ["prn"],
    )
    return rows.filter("is_revised").drop("is_revised", BLOCK)


def with_flagged_sources(
    measurements: DataFrame, flag_col: str, rolling_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Add ``sources``: the IDs of the flagged rows that each row's track features depend on."""
    partitioner = BlockPartitioner(measurements, RECEIVER, TRACK_ORDER)
    lookback = reach(rolling_rows)
    lookback_window = partitioner.window("prn", _NULL_PRN_KEY).rowsBetween(-lookback, 0)
    source_ids = F.collect_list(F.when(F.col(flag_col), F.col("row_id"))).over(
        lookback_window
    )
    rows = partitioner.look_back(
        lookback,
        lambda df: _with_null_prn_key(df).withColumn("sources", source_ids),
        ["prn"],
    )
    return rows.drop(_NULL_PRN_KEY, BLOCK)


def _with_null_prn_key(df: DataFrame) -> DataFrame:
    return df.withColumn(_NULL_PRN_KEY, F.expr("if(prn IS NULL, row_id, NULL)"))


def _derive_track_features(
    df: DataFrame, track_window: WindowSpec, rolling_rows: int, **extra_cols: Column
) -> DataFrame:
    rolling_window = track_window.rowsBetween(-rolling_rows, -1)
    diffs = {
        f"d_{name}": F.col(name) - F.lag(name).over(track_window)
        for name in _DIFF_COLUMNS
    }
    rolling_stddevs = {
        f"{name}_roll_std": F.coalesce(
            F.stddev_samp(name).over(rolling_window), F.lit(0.0)
        )
        for name in SIGNALS
    }
    rates = parse_sql_expressions(
        time_delta="d_rx_time",
        pseudo_delta="d_pseudorange_m",
        pseudo_rate="if(abs(d_rx_time) > 1e-6, try_divide(d_pseudorange_m, d_rx_time), 0)",
    )
    second_order = {
        "d_pseudo_rate": F.col("pseudo_rate") - F.lag("pseudo_rate").over(track_window),
        "intervals": F.sort_array(F.collect_list("time_delta").over(rolling_window)),
    }
    median_interval = """
        (get(intervals, int((size(intervals) - 1) / 2)) + get(intervals, int(size(intervals) / 2)))
        / 2"""
    features = parse_sql_expressions(
        residual_pd=f"abs(pseudo_rate + {L1_WAVELENGTH}D * carrier_doppler_hz)",
        doppler_phase_consistency="""
            coalesce(abs(try_divide(d_carrier_phase, time_delta) - carrier_doppler_hz), 0)""",
        phase_jump="coalesce(abs(d_carrier_phase), 0)",
        tcd_jump="coalesce(abs(d_tcd), 0)",
        tow_jump="coalesce(abs(d_tow - time_delta), 0)",
        pseudo_rate_accel="coalesce(abs(d_pseudo_rate), 0)",
        real_pseudo_jump="abs(pseudo_delta) * (1 - is_gap)",
        **{f"{name}_diff": f"coalesce(d_{name}, 0)" for name in SIGNALS},
    )
    return (
        _with_null_prn_key(df)
        .withColumns(diffs | rolling_stddevs | extra_cols)
        .withColumns(rates)
        .withColumns(second_order)
        .withColumn("typical_interval", F.expr(median_interval))
        .withColumn("is_gap", F.expr("if(time_delta > 2 * typical_interval, 1, 0)"))
        .withColumns(features)
        .drop(_NULL_PRN_KEY, *diffs, *second_order)
    )


def tracking_arcs(measurements: DataFrame) -> DataFrame:
    """Split each satellite track (``prn > 0``) at its gaps and summarise the continuous arcs."""
    partitioner = BlockPartitioner(
        measurements.filter("prn > 0"), TRACK_KEY, TRACK_ORDER
    )
    rows = partitioner.with_running_sums(
        with_track_features_in_blocks(partitioner), {"gaps": F.col("is_gap")}
    )
    return rows.groupBy(*TRACK_KEY, (F.col("gaps") + 1).alias("arc_no")).agg(
        F.count("*").alias("n_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.avg("cn0").alias("cn0_mean"),
        F.max("real_pseudo_jump").alias("max_range_jump"),
    )
