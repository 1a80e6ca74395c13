"""Sessionize a stream of classifier scores into alarm episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, RECEIVER
from signalwatch.defaults import DEFAULT_THRESHOLD
from signalwatch.operators.episodes import MAX_ALARM_GAP, with_episode_start
from signalwatch.runtime import materialize
from signalwatch.sources.changes import (
    BATCH,
    ChangeTable,
    KeyFilter,
    keep_first,
    keep_latest,
)
from signalwatch.sources.tables import archived_scores
from signalwatch.streaming.history import IS_NEW, HistoryTable
from signalwatch.streaming.job import StreamJob
from signalwatch.streaming.tracks import TIME_CELL


class AlarmEpisodes(StreamJob):
    """Maintain episodes, extending either end or merging them as alarms arrive in any order."""

    input_schema = "receiver_id bigint, time bigint, probability double"
    arrival_order = ("time", "receiver_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = DEFAULT_THRESHOLD,
        max_gap: int = MAX_ALARM_GAP,
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._max_gap = max_gap
        dedupe_alarms = keep_first(*EPOCH_KEY)
        dedupe_episodes = keep_latest(*RECEIVER, "start_time")
        self._alarms = HistoryTable(
            spark, f"{folder}/alarms", RECEIVER, TIME_CELL, dedupe_alarms
        )
        self._episodes = ChangeTable(
            spark, f"{folder}/episodes", dedupe_episodes, cluster_by=RECEIVER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_alarm = F.col("probability") >= self._threshold
        alarms_df = batch_df.filter(is_alarm).select(*EPOCH_KEY, "probability")
        self._alarms.add(batch_id, archived_scores(alarms_df, "probability"))
        if batch_id >= self._episodes.next_batch():
            self._episodes.write(batch_id, self._changes(batch_id))

    def read(self) -> DataFrame:
        return self._current()

    def _current(self, receiver_filter: KeyFilter | None = None) -> DataFrame:
        return (
            self._episodes.read(receiver_filter)
            .filter("NOT is_replaced")
            .drop("is_replaced", BATCH)
        )

    def _changes(self, batch_id: int) -> DataFrame:
        """Return upserts for episodes with new alarms, and tombstones for the ones they replace."""
        intervals_df = (
            self._alarms.around(batch_id, depth=0)
            .filter(IS_NEW)
            .selectExpr(
                *RECEIVER,
                "time AS start_time",
                "time AS end_time",
                "1L AS n_alarms",
                "probability AS peak_probability",
                IS_NEW,
            )
        )
        if batch_id:
            existing_df = self._current(
                KeyFilter(intervals_df.select(*RECEIVER).distinct())
            )
            intervals_df = intervals_df.unionByName(
                existing_df.withColumn(IS_NEW, F.lit(False))
            )
        intervals_df = with_episode_start(materialize(intervals_df), self._max_gap)
        upserts_df = (
            intervals_df.groupBy(*RECEIVER, F.col("episode_start").alias("start_time"))
            .agg(
                F.max("end_time").alias("end_time"),
                F.sum("n_alarms").alias("n_alarms"),
                F.max("peak_probability").alias("peak_probability"),
                F.max(IS_NEW).alias(IS_NEW),
            )
            .filter(IS_NEW)
            .drop(IS_NEW)
            .withColumn("is_replaced", F.lit(False))
        )
        tombstones_df = intervals_df.filter(
            f"NOT {IS_NEW} AND start_time != episode_start"
        ).selectExpr(*RECEIVER, "start_time", "true AS is_replaced")
        return upserts_df.unionByName(tombstones_df, allowMissingColumns=True)
