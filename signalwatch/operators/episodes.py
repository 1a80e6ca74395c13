"""Time ranges in a receiver's log: labelled attacks, and alarms sessionized for an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, LABEL, RECEIVER
from signalwatch.operators.blending import is_flagged
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.runtime import materialize

MAX_ALARM_GAP = 20


def _attack_epochs(labelled_df: DataFrame) -> DataFrame:
    """Return spoofed epochs with their ``attack_no``. Only a genuine epoch ends an attack."""
    partitioner = BlockPartitioner(labelled_df, RECEIVER, ["time"])
    spoofed_df = partitioner.with_previous(LABEL).filter(F.col(LABEL) == 1)
    start_flag = F.expr(f"if(previous_{LABEL} = 1, 0, 1)")
    return partitioner.with_running_sums(spoofed_df, {"attack_no": start_flag})


def _aggregate_attacks(labelled_df: DataFrame, *extra_aggs: str) -> DataFrame:
    range_aggs = (
        "min(time) AS start_time",
        "max(time) AS end_time",
        "count(*) AS n_epochs",
    )
    grouped_attacks = _attack_epochs(labelled_df).groupBy(*RECEIVER, "attack_no")
    return grouped_attacks.agg(*map(F.expr, range_aggs + extra_aggs))


def attack_ranges(labelled_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive spoofed epochs, numbered from 1 per receiver."""
    attacks_df = _aggregate_attacks(materialize(labelled_df.select(*EPOCH_KEY, LABEL)))
    return attacks_df.select(
        *RECEIVER, "start_time", "end_time", "n_epochs", "attack_no"
    )


def detection_delays(labelled_df: DataFrame, threshold: float) -> DataFrame:
    """Return the flagged epoch count and the time to first detection for each attack."""
    return _aggregate_attacks(
        labelled_df.select(*EPOCH_KEY, LABEL, is_flagged(threshold).alias("caught")),
        "count_if(caught) AS caught_epochs",
        "min(time) FILTER (WHERE caught) - min(time) AS delay",
    ).drop("attack_no")


def alarm_episodes(
    scores_df: DataFrame, threshold: float, max_gap: int = MAX_ALARM_GAP
) -> DataFrame:
    """Return one row per episode of flagged epochs at most ``max_gap`` apart. Labels may be unknown."""
    partitioner = BlockPartitioner(
        scores_df.filter(is_flagged(threshold)), RECEIVER, ["time"]
    )
    start_flag = F.expr(f"if(try_subtract(time, previous_time) <= {max_gap}, 0, 1)")
    return (
        partitioner.with_running_sums(
            partitioner.with_previous("time"), {"episode_no": start_flag}
        )
        .groupBy(*RECEIVER, "episode_no")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("n_alarms"),
            F.max("confidence").alias("peak_confidence"),
            F.avg("confidence").alias("mean_confidence"),
            F.count_if(F.col(LABEL) == 1).alias("true_alarms"),
        )
        .drop("episode_no")
    )


def with_episode_start(
    intervals_df: DataFrame, max_gap: int = MAX_ALARM_GAP
) -> DataFrame:
    """Group time intervals at most ``max_gap`` apart into episodes and add ``episode_start``.

    ``start_time`` and ``end_time`` must each be unique within a receiver.
    """
    # Sweep line: an interval stays open until max_gap after its end, and an episode starts when an
    # interval opens while no other is open.
    events_df = intervals_df.selectExpr(
        "*",
        f"stack(2, start_time, false, try_add(end_time, {max_gap}), true) AS (moment, closes)",
    )
    partitioner = BlockPartitioner(events_df, RECEIVER, ["moment", "closes"])
    open_counts_df = partitioner.with_running_sums(
        partitioner.rows, {"open": F.expr("if(closes, -1, 1)")}
    )
    sessionized_df = partitioner.with_running_maxima(
        open_counts_df.filter("NOT closes"),
        {"episode_start": F.expr("if(open = 1, start_time, NULL)")},
    )
    return sessionized_df.select(*intervals_df.columns, "episode_start")
