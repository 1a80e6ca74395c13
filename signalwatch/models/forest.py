"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are isolated in fewer random splits."""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, ISOLATION_SCORE
from signalwatch.models.branches import LANE_EPOCHS, PartitionedTrees
from signalwatch.models.shards import as_matrix
from signalwatch.models.trees import MAX_BROADCAST_NODES, Trees, node_values
from signalwatch.runtime import ship_package, stored

_EULER_GAMMA = 0.5772156649


def _average_path_length(sample_size: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits to isolate one of ``sample_size`` epochs."""
    n = np.maximum(sample_size, 2).astype(np.float64)
    estimate = 2 * (np.log(n - 1) + _EULER_GAMMA - (n - 1) / n)
    return np.select([sample_size < 2, sample_size == 2], [0, 1], estimate)


class IsolationForest:
    """A forest over ``width`` features, stored as a table because its size grows with the data.

    Forests with up to ``broadcast_nodes`` nodes are broadcast. Larger ones are never collected:
    epochs are shuffled to the subtrees they reach, with about ``lane_epochs`` epochs per task.
    """

    def __init__(
        self,
        table: DataFrame,
        width: int,
        broadcast_nodes: int = MAX_BROADCAST_NODES,
        lane_epochs: int = LANE_EPOCHS,
    ):
        self.table, self.width = table, width
        self._broadcast_nodes = broadcast_nodes
        self._lane_epochs = lane_epochs
        self._sizes = table.selectExpr("tree_id", "size(left_child)").collect()
        if not self._sizes:
            raise ValueError("the forest has no tree")
        self._is_small = (
            sum(num_nodes for _, num_nodes in self._sizes) <= broadcast_nodes
        )
        self._load = cache(self._read)

    def check(self) -> None:
        """Raise if any tree is malformed or incompatible with the feature count."""
        self._load()

    def score(self, vectors: DataFrame) -> DataFrame:
        """Add ``iso_score``, ranging from -1 (most anomalous) to just below 0."""
        spark = vectors.sparkSession
        ship_package(spark)
        if self._is_small:
            forest_bc = spark.sparkContext.broadcast(self._load())
            vectors = vectors.withColumn("depths", _relative_path_lengths(forest_bc))
        else:
            vectors = stored(vectors)
            totals = stored(self._load().sum_leaves(vectors, self._lane_epochs))
            vectors = vectors.join(
                totals.withColumnRenamed("total", "depths"), list(EPOCH_KEY)
            )
        score = F.expr(f"-pow(2, -depths / {len(self._sizes)})")
        return vectors.withColumn(ISOLATION_SCORE, score).drop("depths")

    def _read(self) -> tuple[Trees, np.ndarray] | PartitionedTrees:
        parse = partial(_read_trees, width=self.width)
        if self._is_small:
            return parse(self.table.toArrow().sort_by("tree_id"))
        return PartitionedTrees(
            self.table, dict(self._sizes), parse, self._broadcast_nodes
        )


def _read_trees(table: pa.Table, width: int) -> tuple[Trees, np.ndarray]:
    """Return the trees and each leaf's path length divided by its tree's expected path length."""
    trees = Trees.from_table(table, width, ties_go_left=True)
    sample_sizes = table["sample_size"].to_numpy()
    if not (sample_sizes >= 2).all():
        raise ValueError("an isolation tree was fitted on fewer than two epochs")
    depths = np.zeros(len(trees.cut))
    level = trees.roots
    for depth in range(1, trees.depth + 1):
        level = trees.children[level[trees.children[level, 0] != level]].ravel()
        depths[level] = depth
    expected = np.repeat(
        _average_path_length(sample_sizes), np.diff([*trees.roots, len(depths)])
    )
    return (
        trees,
        (depths + _average_path_length(node_values(table, "leaf_size"))) / expected,
    )


def _relative_path_lengths(forest_bc: Broadcast) -> Column:
    @F.arrow_udf("double")
    def path_lengths_udf(features: pa.Array) -> pa.Array:
        trees, values = forest_bc.value
        return pa.array(trees.sum_leaves(as_matrix(features), values))

    return path_lengths_udf("features")
