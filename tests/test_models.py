"""Test each model on synthetic vectors with known expected results."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from signalwatch.models.autoencoders import LinearTrainer, RecurrentTrainer
from signalwatch.models.recurrent import RecurrentAutoencoder
from signalwatch.models.sequence import (
    fit_sequence_model,
    network_to_table,
    read_network,
)
from signalwatch.models.shards import Shards
from tests.support import override_block_rows


def make_epochs(spark, matrix: np.ndarray, **columns: np.ndarray):
    keys = {"receiver_id": np.zeros(len(matrix), int), "time": np.arange(len(matrix))}
    return spark.createDataFrame(
        pa.table({**keys, **columns, "features": list(matrix)})
    )


def random_matrix(n_rows: int, width: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(n_rows, width)).astype(np.float32)


def test_shards_are_recomputed_after_cache_eviction(spark):
    def build_shard(shard_id: int, table: pa.Table) -> np.ndarray:
        return np.sort(table["id"].to_numpy())

    with Shards(spark.range(1000), ("id",), 1100, build_shard) as shards:
        shards.update(lambda shard, delta: shard + delta, 2)
        before = shards.summarize(lambda shard, _: shard.sum())
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert (
            shards.summarize(lambda shard, _: shard.sum()) == before == 499_500 + 2000
        )


class TestSequenceModel:
    NAMES = ("a", "b", "c")

    @staticmethod
    def two_logs(spark, matrix: np.ndarray):
        """Return logs of 400 and 100 epochs with their standardised training and holdout windows."""
        scaled = (matrix - matrix.mean(axis=0, dtype=float)) / matrix.std(
            axis=0, dtype=float
        )
        ends_by_split = (
            [*range(20, 344), *range(420, 489)],
            [*range(344, 401), *range(489, 501)],
        )
        windows = (
            np.array([scaled[end - 20 : end] for end in ends]) for ends in ends_by_split
        )
        return make_epochs(spark, matrix, receiver_id=np.arange(500) // 400), *windows

    @staticmethod
    def waves() -> np.ndarray:
        return (
            np.sin(np.outer(np.arange(500), [0.2, 0.3, 0.5])).astype("f4")
            + random_matrix(500, 3) / 10
        )

    def test_backpropagation_matches_finite_differences(self):
        initial_weights = RecurrentAutoencoder.random(3, seed=1).tensors
        model = RecurrentAutoencoder(
            {name: 3 * t.astype(float) for name, t in initial_weights.items()}
        )
        windows = random_matrix(80, 3).astype(float).reshape(4, 20, 3)
        gradients = model.gradients(windows, 0, np.random.default_rng(0))
        assert gradients.keys() == model.tensors.keys()
        for name, tensor in model.tensors.items():
            direction = 1e-6 * random_matrix(*tensor.shape).astype(float)
            recon_plus, recon_minus = (
                RecurrentAutoencoder(model.tensors | {name: tensor + step}).rebuild(
                    windows
                )
                for step in (direction, -direction)
            )
            numerical_delta = (
                (recon_plus - windows) ** 2 - (recon_minus - windows) ** 2
            ).mean() / 2
            analytic_delta = (gradients[name] * direction).sum()
            assert analytic_delta == pytest.approx(
                numerical_delta, rel=1e-5, abs=0
            ), name

    def test_linear_trainer_reaches_optimal_reconstruction_error(self, spark):
        epochs, train, holdout = self.two_logs(spark, self.waves())
        with override_block_rows(spark, 90):
            model, (loss,) = fit_sequence_model(epochs, self.NAMES, LinearTrainer())
        flat = train.reshape(len(train), -1)
        tail_singular_values = np.linalg.svd(
            flat - flat.mean(axis=0), compute_uv=False
        )[16:]
        assert (loss.fit_windows, loss.holdout_windows) == (len(train), len(holdout))
        assert loss.fit_loss == pytest.approx(
            (tail_singular_values**2).sum() / flat.size, rel=1e-3
        )
        errors = ((model.autoencoder.rebuild(train) - train) ** 2).mean(axis=(1, 2))
        assert model.alarm_level == pytest.approx(np.percentile(errors, 97))

    def test_recurrent_trainer_reduces_loss_and_saved_weights_reproduce_it(self, spark):
        epochs, train, holdout = self.two_logs(spark, self.waves())
        trainer = RecurrentTrainer(passes=10, batch_size=16, learning_rate=0.004)
        model, losses = fit_sequence_model(epochs, self.NAMES, trainer)
        assert [loss.pass_no for loss in losses] == list(range(1, 11))
        assert losses[-1].fit_loss < 0.8 * losses[0].fit_loss
        restored = read_network(network_to_table(spark, model.autoencoder), 3)
        errors = [
            ((restored.rebuild(windows) - windows) ** 2).mean()
            for windows in (train, holdout)
        ]
        assert errors == pytest.approx(losses[-1][3:], rel=1e-4)

    def test_frequent_parameter_averaging_approaches_single_worker_loss(self, spark):
        epochs, train, _ = self.two_logs(spark, self.waves())
        single = RecurrentTrainer(passes=8, batch_size=24, learning_rate=0.004)
        parallel = replace(single, workers=2, batch_size=12, steps_per_average=6)
        baseline, actual = (
            fit_sequence_model(epochs, self.NAMES, trainer)[1][-1]
            for trainer in (single, parallel)
        )
        assert baseline.fit_windows == actual.fit_windows == len(train)
        assert actual.fit_loss < 1.1 * baseline.fit_loss

    def test_reconstruction_errors_stay_finite_when_features_overflow(self, spark):
        matrix = self.waves().astype(float)
        matrix[7] = np.inf, -1e300, 1e39
        epochs = make_epochs(spark, matrix)
        model, _ = fit_sequence_model(epochs, self.NAMES)
        assert np.isfinite(
            [model.alarm_level, *model.score(epochs).toPandas().recon_error]
        ).all()

    def test_fit_raises_when_too_few_epochs_for_a_training_window(self, spark):
        with pytest.raises(ValueError, match="no window"):
            fit_sequence_model(make_epochs(spark, random_matrix(20, 3)), self.NAMES)
