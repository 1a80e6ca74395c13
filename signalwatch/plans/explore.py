"""Jobs that build the datasets for exploratory analysis before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import LABEL
from signalwatch.operators import profiling, series
from signalwatch.runtime import run_concurrently, scratch_tables
from signalwatch.sources.logs import select_log_columns
from signalwatch.sources.runs import Run, publish

_CORRELATORS = ("ec", "lc", "pc", "pip", "pqp")


def explore_log(log: DataFrame, output: str, log_name: str = "log") -> Run:
    """Publish profiles, time series, jumps and a ``satellite_summary`` for a labelled log."""
    log = select_log_columns(log, labelled=True)
    logs_by_name = {log_name: log}
    dataset_builders = {
        "column_profile": partial(
            profiling.for_logs, profiling.column_profile, logs_by_name
        ),
        "time_extent": partial(profiling.for_logs, profiling.time_extent, logs_by_name),
        "class_counts": partial(profiling.class_counts, log),
        "distinct_satellites_channels": partial(profiling.distinct_ids, log),
        "early_late_intervals": partial(profiling.early_late_intervals, log),
    }
    with scratch_tables(log.sparkSession) as store, publish(
        log.sparkSession, output
    ) as run:

        def write_dataset(name: str) -> None:
            run.write(name, dataset_builders[name]())

        def write_series_datasets() -> None:
            unused_cols = (
                "channel",
                LABEL,
                "rx_time",
                "tow",
                "carrier_phase",
                "tcd",
                *_CORRELATORS,
            )
            _write_series(run, store(series.series_rows(log).drop(*unused_cols)))

        run_concurrently(
            run.spark,
            write_series_datasets,
            *(partial(write_dataset, n) for n in dataset_builders),
        )
    return run


def _write_series(run: Run, series_rows: DataFrame) -> None:
    """Write the three per-satellite datasets, reusing the same parsed rows."""

    def write_jumps_and_summary() -> None:
        jumps = run.write("sigma_jumps", series.sigma_jumps(series_rows))
        run.write("satellite_summary", series.satellite_summary(series_rows, jumps))

    def write_satellite_series() -> None:
        run.write("satellite_series", series.satellite_series(series_rows))

    run_concurrently(run.spark, write_jumps_and_summary, write_satellite_series)


def find_jumps(
    log: DataFrame, output: str, signals: Sequence[str] = series.JUMP_SIGNALS
) -> Run:
    """Publish the three-sigma ``jumps`` in each signal, and their ``counts`` per satellite."""
    with publish(log.sparkSession, output) as run:
        jumps = run.write(
            "jumps",
            series.signal_jumps(series.series_rows(select_log_columns(log)), signals),
        )
        per_signal = jumps.groupBy(*series.SERIES_KEY, "signal")
        run.write("counts", per_signal.agg(F.count("*").alias("n_jumps")))
    return run
