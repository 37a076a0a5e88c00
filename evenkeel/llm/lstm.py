"""A NumPy bidirectional LSTM layer with backpropagation, and the Adam optimiser.

Sequences are concatenated into one matrix without padding. Each time step advances all active
sequences in both directions at once.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[np.ndarray, Weights]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise both directions. Column order: input, forget and output gates, then candidate."""
    fan_in = {"from_input": input_size, "from_state": hidden_size}
    weights = {
        name: rng.normal(0, n**-0.5, (2, n, 4 * hidden_size))
        for name, n in fan_in.items()
    }
    # Set the forget gate bias to 1 so long-range context is retained from the start of training.
    return weights | {
        "gate_bias": np.tile(np.repeat([0.0, 1, 0, 0], hidden_size), (2, 1, 1))
    }


def bidirectional_forward(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return each item's concatenated forward and backward hidden states.

    Also returns a backpropagation function that maps the gradient of those states to the gradients
    of the inputs and weights.
    """
    order, steps = _reading_order(lengths)
    input_weights = weights["from_input"]
    recurrent_weights = weights["from_state"]
    hidden_size = recurrent_weights.shape[1]
    packed_inputs = inputs[order]
    gates = packed_inputs @ input_weights + weights["gate_bias"]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cells = np.zeros_like(input_gate)
    states = np.zeros_like(input_gate)
    for curr, prev in steps:
        if prev:
            gates[:, curr] += states[:, prev] @ recurrent_weights
        gates[:, curr, :-hidden_size] = sigmoid(gates[:, curr, :-hidden_size])
        candidate[:, curr] = np.tanh(candidate[:, curr])
        retained_cell = forget_gate[:, curr] * cells[:, prev] if prev else 0
        cells[:, curr] = retained_cell + input_gate[:, curr] * candidate[:, curr]
        states[:, curr] = output_gate[:, curr] * np.tanh(cells[:, curr])

    def restore_input_order(packed: np.ndarray) -> list[np.ndarray]:
        return [
            values[np.argsort(indices)]
            for values, indices in zip(packed, order, strict=True)
        ]

    def backward(d_output: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_states = np.stack(
            [d_output[order[0], :hidden_size], d_output[order[1], hidden_size:]]
        )
        d_cells, prev_cells, prev_states = (np.zeros_like(cells) for _ in range(3))
        for curr, prev in steps[1:]:
            prev_cells[:, curr], prev_states[:, curr] = cells[:, prev], states[:, prev]
        tanh_cells = np.tanh(cells)
        derivatives = gates * (1 - gates)
        derivatives[..., -hidden_size:] = 1 - candidate**2
        d_gates = derivatives * np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate], axis=2
        )
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        for curr, prev in reversed(steps):
            d_cell = d_cells[:, curr] + d_states[:, curr] * d_state_d_cell[:, curr]
            d_gates[:, curr] *= np.concatenate(
                [d_cell, d_cell, d_states[:, curr], d_cell], axis=2
            )
            if prev:
                d_cells[:, prev] = d_cell * forget_gate[:, curr]
                d_states[:, prev] += d_gates[:, curr] @ recurrent_weights.mT
        gradients = {
            "from_input": packed_inputs.mT @ d_gates,
            "from_state": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
        }
        return sum(restore_input_order(d_gates @ input_weights.mT)), gradients

    return np.hstack(restore_input_order(states)), backward


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(
        self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        step_size = (
            learning_rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def _reading_order(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return the time-major item order for each direction, and the slices for each time step.

    Each step pairs its own slice with the slice of the same sequences' previous items. Sequences
    are sorted longest first, so those still active are always a prefix of the previous step.
    """
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    timesteps = np.arange(len(seq_ids)) - (lengths.cumsum() - lengths)[seq_ids]
    forward_order = np.lexsort((-lengths[seq_ids], timesteps))
    backward_order = (
        forward_order + (lengths[seq_ids] - 1 - 2 * timesteps)[forward_order]
    )
    slices = [
        slice(*bounds)
        for bounds in pairwise([0, *np.bincount(timesteps).cumsum().tolist()])
    ]
    prev_slices = (
        slice(a.start, a.start + b.stop - b.start) for a, b in pairwise(slices)
    )
    return np.stack([forward_order, backward_order]), list(
        zip(slices, [None, *prev_slices], strict=False)
    )
