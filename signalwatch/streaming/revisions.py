"""Impact of late lines on streaming scores: which predictions depend on them, and which change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, LABEL, RECEIVER, ROW_KEY
from signalwatch.defaults import ROLLING_ROWS, WINDOW_EPOCHS
from signalwatch.models.detector import Detector
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.cleaning import clean
from signalwatch.operators.tracks import with_flagged_sources
from signalwatch.plans.incremental import split_late_rows
from signalwatch.runtime import materialize
from signalwatch.sources.runs import Run, publish, collect_records
from signalwatch.streaming.scoring import EpochScoring


def replay_late_lines(log: DataFrame, detector: Detector, output: str) -> Run:
    """Stream a log's on-time lines, stop the query, then resume it with the late lines.

    ``predictions`` holds each epoch's values before and after, and the number of ``late_lines`` it
    depends on. The report counts inserted, revised and unchanged epochs.
    """
    spark, (on_time_df, late_df), join_keys = (
        log.sparkSession,
        split_late_rows(log),
        list(EPOCH_KEY),
    )
    with publish(spark, output) as run:
        folder = f"{run.path}/stream"
        old_df = run.write(
            "before_stop", EpochScoring(spark, folder, detector).backfill(on_time_df, 2)
        )
        old_df = old_df.selectExpr(
            *join_keys, "confidence AS old_confidence", f"{LABEL} AS old_spoofed"
        )
        new_df = EpochScoring(spark, folder, detector).backfill(late_df, 1)
        deps_df = count_late_line_dependencies(
            on_time_df, late_df, detector.rolling_rows
        )
        comparison_df = deps_df.join(old_df, join_keys, "left").join(
            new_df.select(*join_keys, "confidence", LABEL), join_keys
        )
        counts_df = run.write("predictions", comparison_df).selectExpr(
            "count_if(old_confidence IS NULL) AS inserted_epochs",
            "count_if(old_confidence != confidence) AS revised_epochs",
            "count_if(old_confidence = confidence) AS untouched_epochs",
        )
        run.report |= collect_records(counts_df)[0]
    return run


def count_late_line_dependencies(
    on_time_df: DataFrame, late_df: DataFrame, rolling_rows: int = ROLLING_ROWS
) -> DataFrame:
    """For each epoch with a clean row, count the ``late_lines`` that its prediction depends on.

    A clean late row affects every epoch whose track features use it, and in turn every epoch whose
    window contains one of those. Epochs before the end of a log's first window use that window.
    """
    df = on_time_df.selectExpr("*", "false AS is_late").union(
        late_df.selectExpr("*", "true")
    )
    df = materialize(clean(df).select(*ROW_KEY, "prn", "rx_time", "is_late"))
    epochs_df = materialize(df.select(*EPOCH_KEY).distinct())
    epochs_df = materialize(BlockPartitioner(epochs_df, RECEIVER, ["time"]).numbered())
    direct_deps_df = with_flagged_sources(df, "is_late", rolling_rows).select(
        *EPOCH_KEY, F.explode("sources").alias("late_id")
    )
    positions_sql = f"sequence(if(touched < {WINDOW_EPOCHS}, 0, touched), touched + {WINDOW_EPOCHS - 1})"
    counts_df = (
        direct_deps_df.join(epochs_df, list(EPOCH_KEY))
        .groupBy(*RECEIVER, "late_id")
        .agg(
            F.expr(
                f"flatten(transform(collect_set(position), touched -> {positions_sql})) AS reached"
            )
        )
        .select(*RECEIVER, F.explode(F.array_distinct("reached")).alias("position"))
        .groupBy(*RECEIVER, "position")
        .count()
    )
    return epochs_df.join(counts_df, [*RECEIVER, "position"], "left").selectExpr(
        *EPOCH_KEY, "coalesce(count, 0) AS late_lines"
    )
