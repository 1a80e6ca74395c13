"""Streaming inference that scores and labels epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalwatch.columns import EPOCH_KEY, LABEL, RECEIVER, ROW_KEY
from signalwatch.defaults import WINDOW_EPOCHS
from signalwatch.models.detector import Detector
from signalwatch.operators.blending import ErrorBounds, blend_branch_scores, is_flagged
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.cross_sections import with_section_features_in_blocks
from signalwatch.operators.features import aggregate_to_epochs, with_row_features
from signalwatch.operators.tracks import TRACK_ORDER
from signalwatch.runtime import materialize
from signalwatch.sources.changes import BATCH, ChangeTable, keep_latest
from signalwatch.streaming.history import IS_NEW, HistoryTable
from signalwatch.streaming.job import StreamJob
from signalwatch.streaming.tracks import TIME_CELL, TrackFeatures


class EpochScoring(StreamJob):
    """Score epochs incrementally, updating predictions as late rows arrive.

    Updates propagate from a batch's rows to later rows in the same tracks, then to their epochs, then
    to the windows containing those epochs. To limit recomputation to these, two things differ from
    batch scoring: satellites are only compared within an epoch, and reconstruction errors are scaled
    using fixed bounds of 0 and the saved alarm level.
    """

    def __init__(self, spark: SparkSession, folder: str, detector: Detector):
        super().__init__(spark, folder)
        self._detector = detector
        self._tracks = TrackFeatures(spark, folder, detector.rolling_rows)
        merge_fn = keep_latest(*EPOCH_KEY)
        self._epochs = HistoryTable(
            spark, f"{folder}/epochs", RECEIVER, TIME_CELL, merge_fn
        )
        self._predictions = ChangeTable(spark, f"{folder}/predictions", merge_fn)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tracks.apply(batch_df, batch_id)
        self._epochs.add(
            batch_id, self._detector.classify(self._revised_epochs(batch_id))
        )
        self._predictions.write(batch_id, self._revised_predictions(batch_id))

    def read(self) -> DataFrame:
        return self._predictions.read().drop(BATCH)

    def _revised_epochs(self, batch_id: int) -> DataFrame:
        features_df = materialize(
            self._tracks.features.with_peers(batch_id, EPOCH_KEY, ROW_KEY)
        )
        # Repartition by epoch once so cross-section features and epoch aggregation share a shuffle.
        partitioner = BlockPartitioner(features_df, EPOCH_KEY, TRACK_ORDER)
        partitioned_df = partitioner.rows.repartition(
            partitioner.tasks, *partitioner.partition
        )
        return aggregate_to_epochs(
            with_row_features(
                with_section_features_in_blocks(partitioner, partitioned_df)
            )
        )

    def _revised_predictions(self, batch_id: int) -> DataFrame:
        sequence_model = self._detector.sequence_model
        nearby_epochs_df = materialize(self._epochs.around(batch_id, WINDOW_EPOCHS))
        scores_df = sequence_model.rescore(nearby_epochs_df, IS_NEW)
        bounds = ErrorBounds(0.0, sequence_model.alarm_level)
        return blend_branch_scores(
            scores_df, bounds, self._detector.classifier_weight
        ).select(
            *EPOCH_KEY,
            "probability",
            "recon_error",
            "confidence",
            is_flagged(self._detector.threshold).cast("int").alias(LABEL),
        )
