"""Test that a training step of the recurrent autoencoder avoids redundant computation."""

from __future__ import annotations

import numpy as np

from signalwatch.models.recurrent import RecurrentAutoencoder
from tests.test_models import random_matrix


def test_backward_pass_reuses_forward_activations(monkeypatch):
    model = RecurrentAutoencoder.random(3, seed=1)
    windows = random_matrix(80, 3).reshape(4, 20, 3)
    sizes, tanh = [], np.tanh
    monkeypatch.setattr(
        np, "tanh", lambda x, **kwargs: sizes.append(x.size) or tanh(x, **kwargs)
    )
    model.rebuild(windows)
    forward_size = sum(sizes)
    sizes.clear()
    gradients = model.gradients(windows, 0.1, np.random.default_rng(0))
    assert gradients.keys() == model.tensors.keys() and sum(sizes) == forward_size
