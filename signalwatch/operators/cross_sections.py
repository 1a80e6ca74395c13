"""Compare satellites at the same ``rx_time``. Signals from one spoofer are unusually similar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from signalwatch.columns import RECEIVER, SECTION_FEATURES, SIGNALS
from signalwatch.functions.text import parse_sql_expressions
from signalwatch.operators.blocks import BLOCK, BlockPartitioner
from signalwatch.operators.tracks import TRACK_ORDER

SECTION_KEY = ("receiver_id", "rx_time")

# Summing many pseudoranges loses precision, so average whole metres and remainders separately.
RANGE_MEAN_PARTS = {
    "whole_metres": "avg(rint(pseudorange_m))",
    "part_metres": "avg(pseudorange_m - rint(pseudorange_m))",
}


def _section_aggregates() -> dict[str, Column]:
    return parse_sql_expressions(
        cn0_mean_time="avg(cn0)",
        carrier_doppler_hz_mean_time="avg(carrier_doppler_hz)",
        prn_count="count(prn)",
        **RANGE_MEAN_PARTS,
        **{f"{name}_std_time": f"stddev_samp({name})" for name in SIGNALS},
    )


def _statistic_expressions() -> dict[str, str]:
    """Return SQL for the seven statistics over the aggregates. A single value has stddev 0."""
    return (
        {name: name for name in SECTION_FEATURES}
        | {f"{name}_std_time": f"coalesce({name}_std_time, 0)" for name in SIGNALS}
        | {"pseudorange_m_mean_time": " + ".join(RANGE_MEAN_PARTS)}
    )


def section_statistics(measurements_df: DataFrame) -> DataFrame:
    """Return one row per cross-section: each signal's mean and stddev, and the satellite count."""
    return (
        measurements_df.filter("rx_time IS NOT NULL")
        .groupBy(*SECTION_KEY)
        .agg(*(expr.alias(name) for name, expr in _section_aggregates().items()))
        .selectExpr(
            *SECTION_KEY,
            *(f"{sql} AS {name}" for name, sql in _statistic_expressions().items()),
        )
    )


def with_section_features(
    measurements_df: DataFrame, by: Sequence[str] = RECEIVER
) -> DataFrame:
    """Add cross-section statistics and each row's deviations from the cross-section means.

    Rows are grouped on ``by`` and ``rx_time``. All added columns are null if ``rx_time`` is null.
    """
    partitioner = BlockPartitioner(measurements_df, by, TRACK_ORDER)
    return with_section_features_in_blocks(partitioner, partitioner.rows).drop(BLOCK)


def with_section_features_in_blocks(
    partitioner: BlockPartitioner, df: DataFrame
) -> DataFrame:
    """Like :func:`with_section_features`, for rows already split into blocks by ``partitioner``."""
    stat_exprs = {
        name: f"if(rx_time IS NULL, NULL, {sql})"
        for name, sql in _statistic_expressions().items()
    }
    deviations = parse_sql_expressions(
        cn0_dev="cn0 - cn0_mean_time",
        doppler_dev="abs(carrier_doppler_hz - carrier_doppler_hz_mean_time)",
        pseudo_dev="abs(pseudorange_m - pseudorange_m_mean_time)",
    )
    return (
        partitioner.with_peer_aggregates(df, _section_aggregates())
        .withColumns(parse_sql_expressions(**stat_exprs))
        .withColumns(deviations)
        .drop(*RANGE_MEAN_PARTS)
    )
