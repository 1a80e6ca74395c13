"""Parse and clean raw receiver logs into typed measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import LABEL, MEASUREMENTS
from signalwatch.functions import parsing


def is_startup() -> Column:
    """Match receiver start-up rows: one per channel, filled with the channel's name."""
    return F.expr("startswith(prn, 'ch') <=> true")


def is_clean() -> Column:
    """Match raw rows that are not start-up rows and have a parseable, non-negative ``cn0``."""
    return ~is_startup() & (parsing.number("cn0") >= 0).eqNullSafe(True)


def _cast_columns(raw_df: DataFrame) -> DataFrame:
    columns = {name: parsing.number(name) for name in MEASUREMENTS}
    columns |= {
        "prn": parsing.whole_number("prn"),
        "channel": parsing.channel_number("channel"),
    }
    if LABEL in raw_df.columns:
        columns[LABEL] = parsing.label(LABEL)
    return raw_df.withColumns(columns).drop("received_at")


def parse_readings(raw_df: DataFrame) -> DataFrame:
    """Drop start-up rows and cast columns. Lost-signal rows are kept for exploratory analysis."""
    return _cast_columns(raw_df.filter(~is_startup()))


def clean(raw_df: DataFrame) -> DataFrame:
    """Return valid, typed rows. Unparseable values become null, and unknown columns pass through.

    A pseudorange of 0 means the channel has no fix. Such rows are kept and marked with
    ``pseudo_zero_flag``.
    """
    valid_df = _cast_columns(raw_df.filter(is_clean()))
    return valid_df.selectExpr(
        *(name for name in valid_df.columns if name != LABEL),
        "int(pseudorange_m <=> 0) AS pseudo_zero_flag",
        *(name for name in valid_df.columns if name == LABEL),
    )


def audit_counts() -> list[Column]:
    """Return aggregate expressions counting the raw rows that :func:`clean` drops and keeps."""
    return [
        F.count("*").alias("rows_in"),
        F.count_if(is_startup()).alias("dropped_startup"),
        F.count_if(~is_startup() & ~is_clean()).alias("dropped_signal"),
        F.count_if(is_clean()).alias("rows_out"),
        F.count_if(is_clean() & (parsing.number("pseudorange_m") == 0)).alias(
            "zero_range_rows"
        ),
    ]
