"""An LSTM autoencoder that reconstructs a window from a 16-dimensional latent vector.

Internal arrays have shape (step, unit, window), which keeps each gate contiguous in memory.
Computation uses the dtype of the windows: float32 in training for speed, and float64 in scoring,
where a score must not depend on the other windows in its batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

HIDDEN_SIZE = 64
LATENT_SIZE = 16
NUM_LAYERS = 2

Tensors = dict[str, np.ndarray]
# A layer's backward pass: takes the loss gradient w.r.t. its output, stores its parameter gradients
# in the dict, and returns the gradient w.r.t. its input (None for the first layer).
_Backward = Callable[[np.ndarray, Tensors], np.ndarray | None]


@dataclass(frozen=True)
class RecurrentAutoencoder:
    """LSTM autoencoder. Weights have a row per output, in input/forget/cell/output gate order."""

    tensors: Tensors

    @staticmethod
    def shapes(width: int) -> dict[str, tuple[int, int]]:
        """Return the shape of each tensor for epochs with ``width`` features."""
        shapes = {}
        for module in ("encoder", "decoder"):
            for layer in range(NUM_LAYERS):
                input_size = width if (module, layer) == ("encoder", 0) else HIDDEN_SIZE
                columns = {
                    "weight_ih": input_size,
                    "weight_hh": HIDDEN_SIZE,
                    "bias_ih": 1,
                    "bias_hh": 1,
                }
                for kind, count in columns.items():
                    shapes[f"{module}.{kind}_l{layer}"] = (4 * HIDDEN_SIZE, count)
        dense = {
            "enc_fc": (LATENT_SIZE, HIDDEN_SIZE),
            "dec_fc": (HIDDEN_SIZE, LATENT_SIZE),
            "out_fc": (width, HIDDEN_SIZE),
        }
        for name, shape in dense.items():
            shapes |= {f"{name}.weight": shape, f"{name}.bias": (shape[0], 1)}
        return shapes

    @classmethod
    def random(cls, width: int, seed: int) -> RecurrentAutoencoder:
        """Initialise weights uniformly within +/-1/sqrt(fan-in), using hidden size for LSTMs."""
        rng, tensors = np.random.default_rng(seed), {}
        for name, shape in cls.shapes(width).items():
            bound = (LATENT_SIZE if name.startswith("dec_fc") else HIDDEN_SIZE) ** -0.5
            tensors[name] = rng.uniform(-bound, bound, shape).astype(np.float32)
        return cls(tensors)

    def rebuild(self, windows: np.ndarray) -> np.ndarray:
        """Reconstruct an array of shape (window, step, feature)."""
        return self._forward(windows)[0]

    def gradients(
        self, windows: np.ndarray, dropout: float, random: np.random.Generator
    ) -> Tensors:
        """Return the gradient of the windows' mean squared error with respect to each tensor."""
        outputs, backward_fns = self._forward(windows, dropout, random)
        grad = np.ascontiguousarray(
            (2 * (outputs - windows) / windows.size).transpose(1, 2, 0)
        )
        gradients: Tensors = {}
        for backward in reversed(backward_fns):
            grad = backward(grad, gradients)
        return gradients

    def _forward(
        self,
        windows: np.ndarray,
        dropout: float = 0.0,
        random: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, list[_Backward]]:
        steps, backward_fns = windows.shape[1], []
        x = np.ascontiguousarray(windows.transpose(1, 2, 0))
        tensors = {
            name: t.astype(x.dtype, copy=False) for name, t in self.tensors.items()
        }

        def apply_layer(layer: Callable, *args) -> None:
            nonlocal x
            x, backward = layer(x, *args)
            if random is not None:
                backward_fns.append(backward)

        def apply_lstm_stack(module: str) -> None:
            for layer in range(NUM_LAYERS):
                if layer and dropout:
                    apply_layer(_dropout, dropout, random)
                is_first = (module, layer) == ("encoder", 0)
                apply_layer(_lstm, tensors, f"{module}.{{}}_l{layer}", steps, is_first)

        apply_lstm_stack("encoder")
        apply_layer(_last_step)
        apply_layer(_dense, tensors, "enc_fc")
        apply_layer(_dense, tensors, "dec_fc")
        apply_lstm_stack("decoder")
        apply_layer(_dense, tensors, "out_fc")
        return x.transpose(2, 0, 1), backward_fns


def _weight_gradient(grad: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    total = np.zeros((grad.shape[1], inputs.shape[1]), grad.dtype)
    for step_grad, step_inputs in zip(grad, inputs):
        total += step_grad @ step_inputs.T
    return total


def _bias_gradient(grad: np.ndarray) -> np.ndarray:
    return grad.sum(axis=0).sum(axis=1, keepdims=True)


def _dense(
    inputs: np.ndarray, tensors: Tensors, name: str
) -> tuple[np.ndarray, _Backward]:
    weight = tensors[f"{name}.weight"]

    def backward(grad: np.ndarray, gradients: Tensors) -> np.ndarray:
        gradients[f"{name}.weight"] = _weight_gradient(grad, inputs)
        gradients[f"{name}.bias"] = _bias_gradient(grad)
        return weight.T @ grad

    return weight @ inputs + tensors[f"{name}.bias"], backward


def _last_step(inputs: np.ndarray) -> tuple[np.ndarray, _Backward]:
    return inputs[-1:], lambda grad, _: np.concatenate(
        [np.zeros_like(inputs[:-1]), grad]
    )


def _dropout(
    inputs: np.ndarray, share: float, random: np.random.Generator
) -> tuple[np.ndarray, _Backward]:
    mask = (random.random(inputs.shape, np.float32) >= share) / inputs.dtype.type(
        1 - share
    )
    return inputs * mask, lambda grad, _: grad * mask


def _lstm(
    inputs: np.ndarray, tensors: Tensors, pattern: str, steps: int, is_first: bool
) -> tuple[np.ndarray, _Backward]:
    """Run one LSTM layer from a zero state. A single-step input is repeated at every step."""
    weight_ih, weight_hh = (
        tensors[pattern.format(kind)] for kind in ("weight_ih", "weight_hh")
    )
    gates = weight_ih @ inputs
    gates += tensors[pattern.format("bias_ih")] + tensors[pattern.format("bias_hh")]
    if len(gates) < steps:
        gates = gates.repeat(steps, axis=0)
    # Row 0 is the initial state, so row t is the state before step t.
    cells, hidden = np.zeros((2, steps + 1, HIDDEN_SIZE, inputs.shape[2]), gates.dtype)
    tanh_cells = np.empty_like(cells[1:])
    for step, step_gates in enumerate(gates):
        if step:
            step_gates += weight_hh @ hidden[step]
        in_gate, forget_gate, cell_gate, out_gate = step_gates.reshape(
            4, HIDDEN_SIZE, -1
        )
        for gate in (step_gates[: 2 * HIDDEN_SIZE], out_gate):
            _sigmoid_in_place(gate)
        np.tanh(cell_gate, out=cell_gate)
        np.add(forget_gate * cells[step], in_gate * cell_gate, out=cells[step + 1])
        np.multiply(
            out_gate,
            np.tanh(cells[step + 1], out=tanh_cells[step]),
            out=hidden[step + 1],
        )

    def backward(grad: np.ndarray, gradients: Tensors) -> np.ndarray | None:
        grad_gates = np.empty_like(gates)
        grad_hidden = grad_cell = 0
        for step in reversed(range(steps)):
            in_gate, forget_gate, cell_gate, out_gate = gates[step].reshape(
                4, HIDDEN_SIZE, -1
            )
            tanh_cell = tanh_cells[step]
            grad_hidden = grad_hidden + grad[step]
            grad_cell = grad_cell + grad_hidden * out_gate * (1 - tanh_cell * tanh_cell)
            grad_i, grad_f, grad_g, grad_o = grad_gates[step].reshape(
                4, HIDDEN_SIZE, -1
            )
            grad_cell_gate = grad_cell * in_gate
            grad_cell = grad_cell * forget_gate
            np.multiply(grad_cell_gate * cell_gate, 1 - in_gate, out=grad_i)
            np.multiply(grad_cell * cells[step], 1 - forget_gate, out=grad_f)
            np.multiply(grad_cell_gate, 1 - cell_gate * cell_gate, out=grad_g)
            np.multiply(grad_hidden * hidden[step + 1], 1 - out_gate, out=grad_o)
            if step:
                grad_hidden = weight_hh.T @ grad_gates[step]
        gradients[pattern.format("weight_hh")] = _weight_gradient(
            grad_gates[1:], hidden[1:-1]
        )
        if len(inputs) < steps:
            grad_gates = grad_gates.sum(axis=0, keepdims=True)
        gradients[pattern.format("weight_ih")] = _weight_gradient(grad_gates, inputs)
        gradients[pattern.format("bias_ih")] = _bias_gradient(grad_gates)
        gradients[pattern.format("bias_hh")] = gradients[pattern.format("bias_ih")]
        return None if is_first else weight_ih.T @ grad_gates

    return hidden[1:], backward


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
