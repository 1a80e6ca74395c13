"""The end-to-end detector and the four tables used to persist it.

``config`` is a single row with the name, both thresholds, both feature lists, the scaler, the
rolling window size and the blend weight; the last two use their defaults if omitted. ``forest`` and
``booster`` have one row per tree, and ``network`` has one row per tensor.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from signalwatch.columns import ISOLATION_SCORE
from signalwatch.defaults import CLASSIFIER_WEIGHT, ROLLING_ROWS
from signalwatch.models.booster import Booster
from signalwatch.models.forest import IsolationForest
from signalwatch.models.sequence import SequenceModel, network_to_table, read_network
from signalwatch.operators.blending import blend_branch_scores
from signalwatch.operators.cleaning import clean
from signalwatch.operators.features import align_features, epoch_vectors
from signalwatch.operators.scaling import Scaler
from signalwatch.runtime import (
    run_concurrently,
    materialize,
    release_shuffles,
    scratch_tables,
)
from signalwatch.sources.runs import Run, latest_run, publish
from signalwatch.sources.tables import read_table, create_small_table

CONFIG_SCHEMA = (
    "bundle_name string, threshold double, lstm_thresh double, feat_cols array<string>, "
    "aug_cols array<string>, scaler_mean array<double>, scaler_scale array<double>, "
    "rolling_rows int, classifier_weight double"
)

TableSource = Callable[[str], DataFrame]


class StoredDetector:
    """Reader for a detector's named tables. Each model is loaded and validated on demand."""

    def __init__(self, table_source: TableSource):
        self._table = table_source
        config_table = table_source("config")
        self._spark = config_table.sparkSession
        rows = config_table.head(2)
        if len(rows) != 1:
            raise ValueError("a detector's config must have exactly one row")
        config = self._config = rows[0]
        self.features = tuple(config.feat_cols)
        self.scaler = Scaler(
            self.features, tuple(config.scaler_mean), tuple(config.scaler_scale)
        )
        if config.aug_cols != [*self.features, ISOLATION_SCORE]:
            raise ValueError(
                f"aug_cols must be feat_cols followed by {ISOLATION_SCORE}"
            )
        if not len(self.scaler.means) == len(self.scaler.scales) == len(self.features):
            raise ValueError("the scaler must have one mean and one scale per feature")
        if not all(0 < scale < math.inf for scale in self.scaler.scales):
            raise ValueError("the scaler's scales must be positive and finite")
        self.rolling_rows = config.asDict().get("rolling_rows", ROLLING_ROWS)
        self.classifier_weight = config.asDict().get(
            "classifier_weight", CLASSIFIER_WEIGHT
        )
        if self.rolling_rows < 1 or not 0 <= self.classifier_weight <= 1:
            raise ValueError(
                "the rolling length must be positive, and the blend weight a share"
            )

    @classmethod
    def in_tables(cls, spark: SparkSession, folder: str) -> StoredDetector:
        """Open a detector stored in a folder as standalone ``saved_<component>`` tables."""
        return cls(lambda component: read_table(spark, folder, f"saved_{component}"))

    def forest(self) -> IsolationForest:
        forest = IsolationForest(self._table("forest"), len(self.features))
        forest.check()
        return forest

    def booster(self) -> Booster:
        return Booster.from_table(self._table("booster"), len(self.features) + 1)

    def sequence_model(self) -> SequenceModel:
        network = read_network(self._table("network"), len(self.features))
        return SequenceModel(self.scaler, network, self._config.lstm_thresh)

    def load(self) -> Detector:
        models = run_concurrently(
            self._spark, self.forest, self.booster, self.sequence_model
        )
        settings = self.rolling_rows, self.classifier_weight
        return Detector(
            *models, self._config.threshold, self._config.bundle_name, *settings
        )


@dataclass(frozen=True)
class Detector:
    """An ensemble of a classifier and a sequence model, with a threshold on their blended score.

    The isolation forest's score is an input to the classifier.
    """

    forest: IsolationForest
    booster: Booster
    sequence_model: SequenceModel
    threshold: float
    name: str = "detector"
    rolling_rows: int = ROLLING_ROWS
    classifier_weight: float = CLASSIFIER_WEIGHT

    @property
    def features(self) -> tuple[str, ...]:
        return self.sequence_model.scaler.names

    def classify(self, vectors: DataFrame) -> DataFrame:
        """Align vectors to the saved feature order, then add ``iso_score`` and ``probability``."""
        return self.booster.score(
            self.forest.score(align_features(vectors, self.features))
        )

    def score(self, log_df: DataFrame) -> DataFrame:
        """Return one row per epoch of a raw log, with both branch scores and ``confidence``."""
        vectors = epoch_vectors(clean(log_df), rolling_rows=self.rolling_rows)
        with scratch_tables(log_df.sparkSession) as store:
            classified = store(self.classify(vectors))
            release_shuffles(log_df.sparkSession)
            scores = materialize(self.sequence_model.score(classified))
        return blend_branch_scores(scores, classifier_weight=self.classifier_weight)

    def write(self, run: Run) -> None:
        """Write the detector's four tables to a run."""
        sequence = self.sequence_model
        scaler = self.sequence_model.scaler
        feature_lists = (self.features, (*self.features, ISOLATION_SCORE))
        thresholds = (self.threshold, sequence.alarm_level)
        settings = (self.rolling_rows, self.classifier_weight)
        config = (
            self.name,
            *thresholds,
            *feature_lists,
            scaler.means,
            scaler.scales,
            *settings,
        )
        run.write_all(
            {
                "config": create_small_table(run.spark, [config], CONFIG_SCHEMA),
                "forest": self.forest.table,
                "booster": self.booster.to_table(run.spark),
                "network": network_to_table(run.spark, sequence.autoencoder),
            }
        )

    def save(self, folder: str) -> Run:
        """Publish the detector. It is not visible to :meth:`load` until the save completes."""
        with publish(self.forest.table.sparkSession, folder) as run:
            self.write(run)
        return run

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Detector:
        """Load the latest complete detector in a folder. Raise on incompatible components."""
        return StoredDetector(latest_run(spark, folder).read).load()

    def checksums(self) -> DataFrame:
        """Return each numeric array's length and position-weighted checksum, to compare copies."""
        spark = self.forest.table.sparkSession
        sequence = self.sequence_model
        config = {
            "threshold": [self.threshold],
            "lstm_thresh": [sequence.alarm_level],
            "scaler_mean": sequence.scaler.means,
            "scaler_scale": sequence.scaler.scales,
        }
        tables = {
            "config": create_small_table(
                spark, config.items(), "item string, numbers array<double>"
            ),
            "forest": self.forest.table.select("tree_id", "split_cut"),
            "booster": self.booster.to_table(spark).select("tree_id", "leaf_value"),
            "network": network_to_table(spark, sequence.autoencoder).select(
                "tensor_name", "weights"
            ),
        }
        weighted_expr = "transform(numbers, (x, i) -> abs(double(x)) * (i + 1))"
        checksum_dfs = (
            table.toDF("item", "numbers").selectExpr(
                f"'{component}' AS component",
                "string(item) AS item",
                "bigint(size(numbers)) AS n_values",
                f"aggregate({weighted_expr}, 0D, (total, x) -> total + x) AS checksum",
            )
            for component, table in tables.items()
        )
        return reduce(DataFrame.union, checksum_dfs)
