"""A byte-level bidirectional GRU, trained with backpropagation through time.

Inputs are time-major matrices with one row per time step and one column per sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_ADAM_BETAS = (0.9, 0.99)


class Network(NamedTuple):
    """GRU weights, indexed by direction and then by gate (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize small random weights. Padding saturates the update gate, so it keeps the state and gets no gradient."""
        shapes = (
            (2, 3, PADDING + 1, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, n_classes, hidden_size),
            (n_classes, 1),
        )
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.inputs[:, 0] += np.linspace(0, 3, hidden_size)
        network.inputs[:, 0, PADDING] = 50
        return network

    def label_positions(self, tokens: np.ndarray) -> np.ndarray:
        """Return the class probabilities at each time step of each sequence."""
        states = [
            self._sweep(direction, tokens[order])[1:][order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._read_out(states).reshape(-1, *tokens.shape)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy, using each sequence's label as the target at every position."""
        caches = [[], []]
        raw_states = [
            self._sweep(direction, tokens[order], caches[direction])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [raw[1:][order] for raw, order in zip(raw_states, _DIRECTIONS)]
        d_logits = self._read_out(states)
        d_logits[np.tile(labels, len(tokens)), np.arange(tokens.size)] -= 1
        d_logits *= (tokens != PADDING).ravel() / np.count_nonzero(tokens != PADDING)

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=1)
        for direction, order in enumerate(_DIRECTIONS):
            grads.outputs[direction] = d_logits @ states[direction].reshape(
                tokens.size, -1
            )
            d_states = (d_logits.T @ self.outputs[direction]).reshape(
                states[direction].shape
            )[order]
            d_inputs, grads.recurrent[direction] = self._unwind(
                direction, raw_states[direction], caches[direction], d_states
            )
            unique_tokens, inverse = np.unique(tokens[order], return_inverse=True)
            one_hot = (
                np.arange(len(unique_tokens))[:, None] == inverse.ravel()
            ).astype(d_logits.dtype)
            grads.inputs[direction][:, unique_tokens] = one_hot @ d_inputs.reshape(
                3, tokens.size, -1
            )
        return grads

    def _sweep(
        self, direction: int, tokens: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass for one direction and return all hidden states, including the initial one."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(tokens) + 1, tokens.shape[1], inputs.shape[-1]), inputs.dtype
        )
        for prev_state, next_state, step_tokens in zip(states, states[1:], tokens):
            gates = inputs.take(step_tokens, axis=1)
            hidden_proj = prev_state @ recurrent
            update, reset, candidate = gates
            _sigmoid_of_sum(gates[:2], hidden_proj[:2])
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if cache is not None:
                cache.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _unwind(
        self, direction: int, states: np.ndarray, cache: list, d_states: np.ndarray
    ) -> tuple:
        """Backpropagate through time and return the gradients of the per-step gate inputs and the recurrent weights."""
        d_inputs = np.empty((3, *d_states.shape), states.dtype)
        d_weights = np.zeros_like(self.recurrent[direction])
        d_hidden = 0
        for step, (update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(cache))
        ):
            d_hidden = d_hidden + d_states[step]
            d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
            d_update = d_hidden * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_weights += states[step].T @ d_hidden_proj
            d_hidden = d_hidden * update + (
                d_hidden_proj @ self.recurrent[direction].transpose(0, 2, 1)
            ).sum(axis=0)
        return d_inputs, d_weights

    def _read_out(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            hidden.reshape(-1, hidden.shape[-1]).T for hidden in states
        )
        logits = self.outputs[0] @ forward + self.outputs[1] @ backward + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train the network in place with Adam, gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        list(map(np.zeros_like, network)) for _ in _ADAM_BETAS
    )
    for step, batch in zip(range(1, steps + 1), batches):
        gradients = network.gradients(*batch)
        norm = max(np.sqrt(sum((gradient**2).sum() for gradient in gradients)), 1)
        m_rate, v_rate = ((1 - beta) / (1 - beta**step) for beta in _ADAM_BETAS)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += m_rate * (gradient / norm - m)
            v += v_rate * ((gradient / norm) ** 2 - v)
            weights -= (
                learning_rate * (1 - (step - 1) / steps) * m / (np.sqrt(v) + 1e-8)
            )


def _sigmoid_of_sum(values: np.ndarray, addend: np.ndarray) -> None:
    """Compute ``sigmoid(values + addend)`` in place using tanh, which is fast and cannot overflow."""
    values += addend
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
