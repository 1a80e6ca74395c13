"""Compute exact Shapley values of the classifier's log odds against a single baseline input.

The log odds are a sum over leaves and Shapley values are additive, so each leaf is attributed
independently. A hybrid of an epoch and the baseline reaches a leaf if it takes from the epoch the
``a`` inputs whose path conditions only the epoch satisfies, and from the baseline the ``b`` inputs
whose conditions only the baseline satisfies. Each of the former contributes (a-1)! b! / (a+b)! of
the leaf value, and each of the latter -a! (b-1)! / (a+b)! of it (Lundberg et al., 2020). This
avoids enumerating feature subsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.models.booster import Booster, input_columns, input_matrix
from signalwatch.models.trees import Trees
from signalwatch.runtime import ship_package

# Isolation score of an epoch whose path length equals the expected path length.
BASELINE_ISOLATION_SCORE = -0.5

_CONDITIONS_PER_CHUNK = 1 << 20


def explain(
    booster: Booster, vectors: DataFrame, baseline: Sequence[float]
) -> DataFrame:
    """Add ``base_margin``, ``margin`` and the ``contributions`` that sum to their difference."""
    ship_package(vectors.sparkSession)
    explainer = _LeafConditions(booster, np.array(baseline))
    explainer_bc = vectors.sparkSession.sparkContext.broadcast(explainer)

    @F.arrow_udf("struct<margin: double, contributions: array<double>>")
    def explain_udf(rows: pa.Array) -> pa.Array:
        margins, shap = explainer_bc.value.play(
            input_matrix(*rows.flatten()).astype(np.float64)
        )
        offsets = np.arange(0, shap.size + 1, shap.shape[1], dtype=np.int32)
        contributions = pa.ListArray.from_arrays(offsets, shap.ravel())
        return pa.StructArray.from_arrays(
            [margins, contributions], ["margin", "contributions"]
        )

    result = explain_udf(F.struct(*input_columns(vectors)))
    base_margin = F.lit(explainer.base_margin)
    return vectors.withColumns(
        {
            "base_margin": base_margin,
            "margin": result.margin,
            "contributions": result.contributions,
        }
    )


class _LeafConditions:
    """Path conditions ``low < input <= high``: a column per leaf, a row per input on its path."""

    def __init__(self, booster: Booster, baseline: np.ndarray):
        self._trees = booster.trees
        self._values = booster.values
        leaves, paths = zip(*_iter_leaf_bounds(booster.trees))
        depth = max(1, *map(len, paths))
        unbounded = (0, -math.inf, math.inf)
        bounds = np.array(
            [path + [unbounded] * (depth - len(path)) for path in paths]
        ).T.copy()
        self._inputs = bounds[0].astype(np.intp)
        self._low = bounds[1]
        self._high = bounds[2]
        self._leaf_values = booster.values[list(leaves)]
        self._baseline_passes = self._passes(baseline[None])[0]
        self.base_margin = float(
            self._leaf_values[self._baseline_passes.all(axis=0)].sum()
        )
        self._weights = np.zeros((depth + 1, depth + 1))
        for a in range(1, depth + 1):
            self._weights[a] = [1 / (a * math.comb(a + b, b)) for b in range(depth + 1)]

    def play(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds per row and the Shapley values with shape (rows, inputs)."""
        step = max(1, _CONDITIONS_PER_CHUNK // self._inputs.size)
        shap_chunks = [
            self._shares(matrix[i : i + step]) for i in range(0, len(matrix), step)
        ]
        return self._trees.sum_leaves(matrix, self._values), np.concatenate(shap_chunks)

    def _passes(self, matrix: np.ndarray) -> np.ndarray:
        values = matrix.take(self._inputs, axis=1)
        return (values > self._low) & (values <= self._high)

    def _shares(self, matrix: np.ndarray) -> np.ndarray:
        satisfied = self._passes(matrix)
        row, leaf = np.nonzero((satisfied | self._baseline_passes).all(axis=1))
        needs_epoch = ~self._baseline_passes.T[leaf]
        needs_baseline = ~satisfied[row, :, leaf]
        a = needs_epoch.sum(axis=1, keepdims=True)
        b = needs_baseline.sum(axis=1, keepdims=True)
        weights = (
            needs_epoch * self._weights[a, b] - needs_baseline * self._weights[b, a]
        )
        indices = row[:, None] * matrix.shape[1] + self._inputs.T[leaf]
        leaf_shap = weights * self._leaf_values[leaf, None]
        return np.bincount(indices.ravel(), leaf_shap.ravel(), matrix.size).reshape(
            matrix.shape
        )


def _iter_leaf_bounds(trees: Trees) -> Iterator[tuple[int, list[tuple]]]:
    """Yield each leaf with an (input, lower bound, upper bound) tuple per input on its path."""
    stack = [(root, {}) for root in trees.roots.tolist()]
    while stack:
        node, path_bounds = stack.pop()
        left, right = trees.children[node].tolist()
        if left == node:
            yield node, [(feature, *bounds) for feature, bounds in path_bounds.items()]
            continue
        feature, threshold = int(trees.feature[node]), float(trees.cut[node])
        low, high = path_bounds.get(feature, (-math.inf, math.inf))
        stack.append((left, path_bounds | {feature: (low, min(high, threshold))}))
        stack.append((right, path_bounds | {feature: (max(low, threshold), high)}))
