"""Linear and recurrent autoencoders for the sequence model, trained on shards of windows.

Both encode a window into a 16-dimensional latent vector and minimise squared reconstruction error.
The linear model is solved in a few passes. The recurrent model is trained on all shards in
parallel, with weights averaged every few steps (local SGD; McMahan et al., 2017).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from signalwatch.defaults import SEED, WINDOW_EPOCHS
from signalwatch.models.recurrent import LATENT_SIZE, RecurrentAutoencoder, Tensors
from signalwatch.models.shards import Shards

_log = logging.getLogger(__name__)

_WINDOWS_PER_SHARD = 2048
_WINDOWS_PER_CHUNK = 32
_WINDOWS_PER_RECONSTRUCTION = 64
_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8


@dataclass(frozen=True)
class LinearAutoencoder:
    """Two dense layers that project the flattened window onto its principal components."""

    tensors: Tensors

    @staticmethod
    def shapes(width: int) -> dict[str, tuple[int, int]]:
        input_size = WINDOW_EPOCHS * width
        return {
            "enc_fc.weight": (LATENT_SIZE, input_size),
            "enc_fc.bias": (LATENT_SIZE, 1),
            "out_fc.weight": (input_size, LATENT_SIZE),
            "out_fc.bias": (input_size, 1),
        }

    def rebuild(self, windows: np.ndarray) -> np.ndarray:
        x = windows.reshape(len(windows), -1)
        for layer in ("enc_fc", "out_fc"):
            x = x @ self.tensors[f"{layer}.weight"].T + self.tensors[f"{layer}.bias"].T
        return x.reshape(windows.shape)


Autoencoder = LinearAutoencoder | RecurrentAutoencoder


def build_autoencoder(tensors: Tensors, width: int) -> Autoencoder:
    """Build an autoencoder from tensors. Raise if their shapes don't match ``width`` features."""
    model_cls = LinearAutoencoder if len(tensors) <= 4 else RecurrentAutoencoder
    actual = {name: tensor.shape for name, tensor in tensors.items()}
    if mismatched := sorted(
        {name for name, _ in actual.items() ^ model_cls.shapes(width).items()}
    ):
        raise ValueError(
            f"the network does not fit {width} features in: {', '.join(mismatched)}"
        )
    return model_cls(tensors)


def window_batches(
    epochs: np.ndarray, ends: np.ndarray, batch_size: int = _WINDOWS_PER_CHUNK
) -> Iterator[np.ndarray]:
    """Yield batches of the windows that end at the given row indices."""
    for start in range(0, len(ends), batch_size):
        yield epochs[
            ends[start : start + batch_size, None] + np.arange(1 - WINDOW_EPOCHS, 1)
        ]


def feature_errors(
    autoencoder: Autoencoder, epochs: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the mean squared error over time steps, with shape (windows, features)."""
    errors = [np.empty((0, epochs.shape[1]))]
    for windows in window_batches(epochs, ends, _WINDOWS_PER_RECONSTRUCTION):
        residuals = windows - autoencoder.rebuild(windows)
        errors.append(np.einsum("wsf,wsf->wf", residuals, residuals) / WINDOW_EPOCHS)
    return np.concatenate(errors)


class WindowShard(NamedTuple):
    """Sequences of standardised epochs, with the end indices of training and holdout windows."""

    number: int
    epochs: np.ndarray
    fitting: np.ndarray
    held_out: np.ndarray


class TrainingPassLoss(NamedTuple):
    """Mean training and holdout loss after one pass over the training windows."""

    pass_no: int
    fit_windows: int
    holdout_windows: int
    fit_loss: float
    holdout_loss: float

    @classmethod
    def from_sums(cls, pass_no: int, sums: np.ndarray) -> TrainingPassLoss:
        counts, errors = sums
        return cls(pass_no, *counts.astype(int).tolist(), *(errors / counts).tolist())


def _error_sums(shard: WindowShard, autoencoder: Autoencoder) -> np.ndarray:
    splits = (shard.fitting, shard.held_out)
    errors = [
        feature_errors(autoencoder, shard.epochs, ends).mean(axis=1).sum()
        for ends in splits
    ]
    return np.array([[len(ends) for ends in splits], errors])


@dataclass(frozen=True)
class LinearTrainer:
    """Fit PCA by subspace iteration (Halko et al., 2011) without building the covariance matrix."""

    passes: int = 8
    seed: int = SEED

    def shard_count(self, num_windows: int) -> int:
        return math.ceil(num_windows / _WINDOWS_PER_SHARD)

    def fit(
        self, shards: Shards, width: int
    ) -> tuple[Autoencoder, list[TrainingPassLoss]]:
        dim = WINDOW_EPOCHS * width
        sketch = np.random.default_rng(self.seed).normal(
            size=(dim, min(3 * LATENT_SIZE, dim))
        )
        for _ in range(self.passes):
            basis = np.linalg.qr(sketch)[0]
            count, total, product = shards.summarize(
                _scatter_matrix_product, basis.astype(np.float32)
            )
            mean = total[:, None] / count
            sketch = product / count - mean @ (mean.T @ basis)
        components = (
            basis @ np.linalg.eigh(basis.T @ sketch)[1][:, : -LATENT_SIZE - 1 : -1]
        )
        tensors = (components.T, -components.T @ mean, components, mean)
        names = LinearAutoencoder.shapes(width)
        model = LinearAutoencoder(
            {name: t.astype(np.float32) for name, t in zip(names, tensors)}
        )
        return model, [
            TrainingPassLoss.from_sums(
                self.passes, shards.summarize(_error_sums, model)
            )
        ]


def _scatter_matrix_product(
    shard: WindowShard, basis: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    total = np.zeros(len(basis))
    product = np.zeros(basis.shape)
    for windows in window_batches(shard.epochs, shard.fitting):
        flat = windows.reshape(len(windows), -1)
        total += flat.sum(axis=0)
        product += flat.T @ (flat @ basis)
    return len(shard.fitting), total, product


@dataclass(frozen=True)
class RecurrentTrainer:
    """Train with Adam on shuffled batches in each worker. Each pass uses all training windows.

    Workers run in parallel, so the steps per pass equal the batches per worker. Unless ``workers``
    is set, there is one worker per 2,048 windows, rounded up: a small log trains with a single
    optimiser, and larger logs get at least 16 steps per pass at the default batch size. Weights and
    moments are averaged every ``steps_per_average`` steps and at the end of each pass.
    """

    passes: int = 40
    batch_size: int = 64
    learning_rate: float = 0.001
    dropout: float = 0.1
    seed: int = SEED
    workers: int | None = None
    steps_per_average: int = 48

    def shard_count(self, num_windows: int) -> int:
        return self.workers or math.ceil(num_windows / _WINDOWS_PER_SHARD)

    def fit(
        self, shards: Shards, width: int
    ) -> tuple[Autoencoder, list[TrainingPassLoss]]:
        # Stack each tensor with its two Adam moments so they are sent to the workers together.
        init = RecurrentAutoencoder.random(width, self.seed).tensors
        state = {
            name: np.stack([tensor, 0 * tensor, 0 * tensor])
            for name, tensor in init.items()
        }
        max_windows = shards.summarize_by_task(
            lambda group, _: max(len(s.fitting) for s in group), None, max
        )
        steps, losses = 0.0, []
        for pass_idx in range(self.passes):
            for offset in range(
                0, max_windows, self.steps_per_average * self.batch_size
            ):
                progress = state, steps, pass_idx, offset
                count, state_sums, step_sum = shards.summarize(self._train, progress)
                state = {
                    name: total / np.float32(count)
                    for name, total in state_sums.items()
                }
                steps = step_sum / count
            errors = shards.summarize(_error_sums, _model_from_state(state))
            losses.append(TrainingPassLoss.from_sums(pass_idx + 1, errors))
            _log.info("%s", losses[-1])
        return _model_from_state(state), losses

    def _train(
        self, shard: WindowShard, progress: tuple[Tensors, float, int, int]
    ) -> tuple:
        """Run one local round. Return the window count, and the state and steps weighted by it."""
        global_state, steps, pass_idx, offset = progress
        state = {name: stacked.copy() for name, stacked in global_state.items()}
        model = _model_from_state(state)
        shuffled = np.random.default_rng(
            [self.seed, pass_idx, shard.number]
        ).permutation(shard.fitting)
        ends = shuffled[offset : offset + self.steps_per_average * self.batch_size]
        rng = np.random.default_rng([self.seed, pass_idx, shard.number, offset + 1])
        beta1, beta2 = _ADAM_DECAYS
        for batch in window_batches(shard.epochs, ends, self.batch_size):
            steps += 1
            step_size = self.learning_rate / (1 - beta1**steps)
            for name, gradient in model.gradients(batch, self.dropout, rng).items():
                weights, first_moment, second_moment = state[name]
                first_moment += (1 - beta1) * (gradient - first_moment)
                second_moment += (1 - beta2) * (gradient * gradient - second_moment)
                gradient_rms = np.sqrt(second_moment / (1 - beta2**steps))
                weights -= step_size * first_moment / (gradient_rms + _ADAM_EPSILON)
        return (
            len(ends),
            {name: len(ends) * s for name, s in state.items()},
            len(ends) * steps,
        )


def _model_from_state(state: Tensors) -> RecurrentAutoencoder:
    return RecurrentAutoencoder({name: stacked[0] for name, stacked in state.items()})
