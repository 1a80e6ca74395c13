"""Boosted tree inference: spoofing probability and feature importance by ablation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import ISOLATION_SCORE
from signalwatch.models.shards import as_matrix
from signalwatch.models.trees import MAX_BROADCAST_NODES, Trees, node_values
from signalwatch.runtime import ship_package
from signalwatch.sources.tables import create_small_table


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def input_columns(vectors: DataFrame) -> list[str]:
    """Return the classifier's input columns: ``features``, then the isolation score if present."""
    return [name for name in ("features", ISOLATION_SCORE) if name in vectors.columns]


def input_matrix(features: pa.Array, *extra_columns: pa.Array) -> np.ndarray:
    return np.column_stack([as_matrix(features), *extra_columns])


class Booster:
    """A tree ensemble over ``width`` inputs whose leaf values sum to the log odds of spoofing."""

    def __init__(self, table: pa.Table, width: int):
        self.table = table.sort_by("tree_id")
        self.trees = Trees.from_table(self.table, width, ties_go_left=False)
        self.values = node_values(self.table, "leaf_value")

    @classmethod
    def from_table(cls, table: DataFrame, width: int) -> Booster:
        """Collect stored trees. Their size depends on rounds and depth, not on data volume."""
        num_nodes = table.selectExpr("coalesce(sum(size(left_child)), 0)").collect()[0][
            0
        ]
        if num_nodes > MAX_BROADCAST_NODES:
            raise ValueError(
                f"the classifier has {num_nodes} nodes, over {MAX_BROADCAST_NODES}"
            )
        return cls(table.toArrow(), width)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.table).coalesce(1)

    def score(self, vectors: DataFrame) -> DataFrame:
        """Add the ``probability`` column."""
        return score_with_boosters(vectors, {0: self}, F.lit(0))

    def reliance(
        self, vectors: DataFrame, names: Sequence[str], baseline: Sequence[float]
    ) -> DataFrame:
        """Measure the change in probability when each named input is replaced by its baseline."""
        spark = vectors.sparkSession
        ship_package(spark)
        model_bc = spark.sparkContext.broadcast(
            (self.trees, self.values, np.array(baseline))
        )
        schema = "feature string, epochs bigint, total double, largest double"

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, values, constants = model_bc.value
            for batch in batches:
                chunks = trees.chunks(input_matrix(*batch.columns))
                deltas = np.concatenate(
                    [_changes(trees, values, c, constants) for c in chunks]
                )
                yield pa.record_batch(
                    {
                        "feature": list(names),
                        "epochs": [len(deltas)] * len(names),
                        "total": deltas.sum(axis=0),
                        "largest": deltas.max(axis=0),
                    }
                )

        return (
            vectors.select(*input_columns(vectors))
            .mapInArrow(summarize, schema)
            .union(
                create_small_table(
                    spark, [(name, 0, 0.0, 0.0) for name in names], schema
                )
            )
            .groupBy("feature")
            .agg(
                F.expr("sum(total) / greatest(sum(epochs), 1) AS mean_change"),
                F.expr("max(largest) AS max_change"),
            )
        )


def score_with_boosters(
    vectors: DataFrame, boosters: dict[int, Booster], key_col: Column
) -> DataFrame:
    """Add ``probability`` from the booster selected by ``key_col``, or null if none matches."""
    spark = vectors.sparkSession
    ship_package(spark)
    models_bc = spark.sparkContext.broadcast(
        {k: (b.trees, b.values) for k, b in boosters.items()}
    )

    @F.arrow_udf("double")
    def probability_udf(rows: pa.Array) -> pa.Array:
        booster_keys, *inputs = rows.flatten()
        matrix = input_matrix(*inputs)
        margins = np.full(len(rows), np.nan)
        for key, (trees, values) in models_bc.value.items():
            if (mask := booster_keys.to_numpy() == key).any():
                margins[mask] = trees.sum_leaves(matrix[mask], values)
        return pa.array(sigmoid(margins), mask=np.isnan(margins))

    input_struct = F.struct(key_col.alias("choice"), *input_columns(vectors))
    return vectors.withColumn("probability", probability_udf(input_struct))


def _changes(
    trees: Trees, values: np.ndarray, matrix: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Return the absolute change in probability for each row and replaced input.

    Replacing an input only matters where it changes a row's decision path. Only those diverging
    paths are traversed, which costs about three scoring passes rather than one per input.
    """
    num_rows, width = matrix.shape
    num_ablated = len(baseline)
    rows = np.repeat(np.arange(num_rows), len(trees.roots))
    nodes = np.tile(trees.roots, num_rows)
    diverged_features, divergences = [], []
    for _ in range(trees.depth):
        feature = trees.feature.take(nodes)
        next_nodes = trees.step(nodes, matrix.take(rows * width + feature))
        baseline_nodes = trees.step(nodes, baseline.take(feature, mode="clip"))
        diverges = (baseline_nodes != next_nodes) & (feature < num_ablated)
        for previous_feature in diverged_features:
            diverges &= previous_feature != feature
        diverged_features.append(np.where(diverges, feature, -1))
        divergences.append(
            (np.flatnonzero(diverges), feature[diverges], baseline_nodes[diverges])
        )
        nodes = next_nodes

    scores = values.take(nodes)
    deltas = np.zeros(num_rows * num_ablated)
    for level, (paths, replaced, nodes) in enumerate(divergences, 1):
        offsets = rows[paths] * width
        constants = baseline[replaced]
        for _ in range(trees.depth - level):
            feature = trees.feature.take(nodes)
            inputs = np.where(
                feature == replaced, constants, matrix.take(offsets + feature)
            )
            nodes = trees.step(nodes, inputs)
        np.add.at(
            deltas,
            rows[paths] * num_ablated + replaced,
            values.take(nodes) - scores[paths],
        )
    margins = scores.reshape(num_rows, -1).sum(axis=1, keepdims=True)
    return np.abs(sigmoid(margins + deltas.reshape(num_rows, -1)) - sigmoid(margins))
