"""Data profiling for raw logs: size, data quality, label distribution and invalid epochs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, LABEL, MEASUREMENTS, RECEIVER
from signalwatch.defaults import SEED
from signalwatch.functions import parsing
from signalwatch.functions.metrics import safe_divide
from signalwatch.functions.signals import early_late_difference
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.cleaning import audit_counts, clean, parse_readings
from signalwatch.operators.splits import summarize_raw_epochs
from signalwatch.operators.tracks import with_track_features

CHANNELS = 8


def for_logs(
    profile: Callable[[DataFrame], DataFrame], logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``profile`` to each log and union the results, tagged with ``log_name``."""
    profile_dfs = (
        profile(log).select(F.lit(name).alias("log_name"), "*")
        for name, log in logs.items()
    )
    return reduce(DataFrame.union, profile_dfs)


def sample_rows(log: DataFrame, n_rows: int = 5, seed: int = SEED) -> DataFrame:
    """Return a uniform sample that is deterministic for a given seed, regardless of storage layout."""
    return log.orderBy(F.xxhash64(F.lit(seed), "row_id"), "row_id").limit(n_rows)


def cleaning_audit(log: DataFrame) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows retained, per receiver."""
    return log.groupBy(*RECEIVER).agg(*audit_counts())


def column_profile(log: DataFrame) -> DataFrame:
    """Count nulls and unparseable numeric values per column in a single scan."""
    numeric_cols = [name for name in log.columns if name in (*MEASUREMENTS, LABEL)]

    def column_stats_sql(name: str) -> str:
        unparseable_sql = (
            f"count({name}) - count({name}_number)" if name in numeric_cols else "0L"
        )
        return f"""struct('{name}' AS column_name, count(*) AS n_rows,
                          count(*) - count({name}) AS n_null, {unparseable_sql} AS n_unreadable)"""

    return (
        log.withColumns(
            {f"{name}_number": parsing.number(name) for name in numeric_cols}
        )
        .selectExpr(
            f"array({', '.join(map(column_stats_sql, log.columns))}) AS entries"
        )
        .select(F.inline("entries"))
    )


def time_extent(log: DataFrame) -> DataFrame:
    """Return the time range and the number of missing epochs for each receiver."""
    return (
        log.groupBy(*RECEIVER)
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("n_rows"),
            F.count_distinct("time").alias("n_epochs"),
        )
        .withColumn("missing_epochs", F.expr("last_time - first_time + 1 - n_epochs"))
    )


def class_counts(log: DataFrame) -> DataFrame:
    """Count rows and epochs for both labels, including a label that never occurs."""
    counts_sql = f"""array(
        struct(0 AS {LABEL}, coalesce(sum(n_rows - spoofed_rows), 0) AS n_rows,
               count_if({LABEL} = 0) AS n_epochs),
        struct(1 AS {LABEL}, coalesce(sum(spoofed_rows), 0) AS n_rows,
               count_if({LABEL} = 1) AS n_epochs))"""
    return (
        summarize_raw_epochs(log)
        .selectExpr(f"{counts_sql} AS classes", "count(*) AS all_epochs")
        .select(F.inline("classes"), "all_epochs")
        .withColumn("epoch_share", safe_divide(F.col("n_epochs"), F.col("all_epochs")))
        .drop("all_epochs")
    )


def distinct_ids(log: DataFrame) -> DataFrame:
    """Return the distinct satellite and channel IDs with their row and receiver counts."""
    return (
        parse_readings(log)
        .selectExpr(
            *RECEIVER, "stack(2, 'prn', prn, 'channel', channel) AS (kind, id_value)"
        )
        .filter("id_value IS NOT NULL")
        .groupBy("kind", "id_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*RECEIVER).alias("n_receivers"),
        )
    )


def satellite_coverage(*logs: DataFrame) -> DataFrame:
    """Return each satellite's clean row count and approximate distinct receiver and epoch counts.

    The theta sketches keep the 16,384 smallest hashes. They are exact up to that cardinality and
    have a 0.8% standard error above it, regardless of row order or duplicates.
    """
    clean_df = reduce(
        DataFrame.union, (clean(log).select("prn", *EPOCH_KEY) for log in logs)
    )
    estimate_template = "theta_sketch_estimate(theta_sketch_agg({}, 14)) AS {}"
    return (
        clean_df.groupBy("prn")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(estimate_template.format("receiver_id", "approx_receivers")),
            F.expr(
                estimate_template.format("xxhash64(receiver_id, time)", "approx_epochs")
            ),
        )
        .filter("prn IS NOT NULL")
    )


def satellites_after_startup(log: DataFrame, skip_rows: int = CHANNELS) -> DataFrame:
    """Count the raw ``prn`` strings that remain if only each log's first ``skip_rows`` are dropped.

    The leading rows are selected with a top-k and subtracted from the totals to avoid a full shuffle.
    """
    line_no = F.row_number().over(Window.partitionBy(*RECEIVER).orderBy("row_id"))
    startup_df = log.withColumn("line_no", line_no).filter(
        F.col("line_no") <= skip_rows
    )
    return (
        log.selectExpr(*RECEIVER, "prn", "1 AS weight")
        .unionByName(startup_df.selectExpr(*RECEIVER, "prn", "-1 AS weight"))
        .groupBy(*RECEIVER, "prn")
        .agg(F.sum("weight").alias("n_rows"))
        .filter("n_rows > 0")
    )


def early_late_intervals(log: DataFrame, intervals: int = 8) -> DataFrame:
    """Split each log's early-late differences into equal-sized intervals, dropping the remainder."""
    elcd_df = parse_readings(log).select(
        "row_id", *RECEIVER, early_late_difference().alias("elcd")
    )
    return (
        BlockPartitioner(elcd_df, RECEIVER, ["row_id"])
        .numbered()
        .withColumn("length", F.expr(f"group_size DIV {intervals}"))
        .filter(f"position < {intervals} * length")
        .selectExpr(
            "row_id",
            *RECEIVER,
            "int(position DIV length + 1) AS interval_no",
            "position % length AS interval_pos",
            "elcd",
        )
    )


def find_invalid_epochs(log: DataFrame, expected_channels: int = CHANNELS) -> DataFrame:
    """Return epochs without exactly one row per channel, or with multiple labels or clock readings."""
    # Unpivoting the three columns turns three distinct counts into one.
    unpivoted_df = parse_readings(log).selectExpr(
        *EPOCH_KEY,
        f"posexplode(array(channel, {LABEL}, nullif(rx_time, 0))) AS (kind, value)",
    )
    distinct_counts = (
        F.expr(f"count(value) FILTER (WHERE kind = {kind}) AS {name}")
        for kind, name in enumerate(("n_channels", "n_labels", "n_clocks"))
    )
    return (
        unpivoted_df.groupBy(*EPOCH_KEY, "kind", "value")
        .count()
        .groupBy(*EPOCH_KEY)
        .agg(F.expr("sum(count) FILTER (WHERE kind = 0) AS n_rows"), *distinct_counts)
        .filter(
            f"n_rows != {expected_channels} OR n_channels != {expected_channels} OR n_labels > 1 OR n_clocks > 1"
        )
    )


def uniform_signal_epochs(
    log: DataFrame, top_n: int = 10, min_satellites: int = 4
) -> DataFrame:
    """Return each receiver's ``top_n`` epochs with the lowest ``cn0`` spread across satellites."""
    epochs_df = (
        with_track_features(clean(log))
        .groupBy(*EPOCH_KEY)
        .agg(
            F.expr("count(DISTINCT if(prn > 0, prn, NULL)) AS satellites"),
            F.expr("stddev_samp(if(prn > 0, cn0, NULL)) AS cn0_spread"),
            F.expr("max(coalesce(residual_pd, 0)) AS residual_pd_max"),
            F.max(LABEL).alias(LABEL),
        )
    )
    # Round so that floating-point error from the summation order does not break true ties.
    spread_window = Window.partitionBy(*RECEIVER).orderBy(
        F.expr("rint(cn0_spread * 1e10)"), "time"
    )
    return (
        epochs_df.filter(F.col("satellites") >= min_satellites)
        .withColumn("place", F.row_number().over(spread_window))
        .filter(F.col("place") <= top_n)
        .select(
            *EPOCH_KEY, "place", "satellites", "cn0_spread", "residual_pd_max", LABEL
        )
    )
