"""A unidirectional character-level LSTM, with the batch dimension on the last axis.

``weights`` maps the previous hidden state, the input and a bias term to the input, forget and output gates
and the cell candidate. Gates use ``(1 + tanh z) / 2``, which equals ``sigmoid(2 z)``, so a single
``tanh`` call computes all four activations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ForwardCache:
    """Values saved by the forward pass: each step's ``operands`` and, for training, its ``gates`` and ``cells``."""

    operands: np.ndarray
    gates: np.ndarray
    cells: np.ndarray

    @property
    def states(self) -> np.ndarray:
        """The hidden state after each step."""
        return self.operands[1:, : self.cells.shape[1]]


def forward(
    weights: np.ndarray, inputs: np.ndarray, training: bool = False
) -> ForwardCache:
    """Run the forward pass over ``inputs`` (step, feature, batch). Steps reuse buffers unless ``training`` is set."""
    n_steps, _, batch_size = inputs.shape
    hidden_size = len(weights) // 4
    operands = np.empty((n_steps + 1, weights.shape[1], batch_size), weights.dtype)
    operands[0, :hidden_size], operands[:-1, hidden_size:-1], operands[:, -1] = (
        0,
        inputs,
        1,
    )
    gates = np.empty(
        (n_steps if training else 1, 4, hidden_size, batch_size), weights.dtype
    )
    cells = np.zeros(
        (n_steps + 1 if training else 1, hidden_size, batch_size), weights.dtype
    )

    flat_gates = gates.reshape(len(gates), 4 * hidden_size, batch_size)
    for step in range(n_steps):
        idx, next_idx = (step, step + 1) if training else (0, 0)
        np.tanh(
            np.matmul(weights, operands[step], out=flat_gates[idx]), out=flat_gates[idx]
        )
        sigmoid_gates = gates[idx, :3]
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        input_gate, forget_gate, output_gate, candidate = gates[idx]
        cell = cells[next_idx]
        state = operands[step + 1, :hidden_size]
        np.multiply(forget_gate, cells[idx], out=cell)
        cell += np.multiply(input_gate, candidate, out=state)
        np.multiply(np.tanh(cell, out=state), output_gate, out=state)
    return ForwardCache(operands, gates, cells)


def backward(
    weights: np.ndarray, cache: ForwardCache, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate ``grad_states`` to weight and input gradients. ``cache`` must come from a training-mode pass."""
    n_steps, hidden_size, batch_size = grad_states.shape
    input_gate, forget_gate, output_gate, candidate = cache.gates.swapaxes(0, 1)
    tanh_cells = np.tanh(cache.cells[1:])
    dstate_dcell = output_gate * (1 - tanh_cells**2)
    grad_preacts = np.stack(
        [candidate, cache.cells[:-1], tanh_cells, input_gate * (1 - candidate**2)],
        axis=1,
    )
    grad_preacts[:, :3] *= 2 * cache.gates[:, :3] * (1 - cache.gates[:, :3])

    flat_grads = grad_preacts.reshape(n_steps, 4 * hidden_size, batch_size)
    recurrent_weights = np.ascontiguousarray(weights[:, :hidden_size].T)
    grad_state, grad_cell = np.zeros((2, hidden_size, batch_size), weights.dtype)
    for step in range(n_steps - 1, -1, -1):
        grad_state += grad_states[step]
        grad_cell += grad_state * dstate_dcell[step]
        grad_preacts[step] *= (grad_cell, grad_cell, grad_state, grad_cell)
        grad_cell *= forget_gate[step]
        grad_state = recurrent_weights @ flat_grads[step]
    return (flat_grads @ cache.operands[:-1].swapaxes(1, 2)).sum(axis=0), weights[
        :, hidden_size:-1
    ].T @ flat_grads
