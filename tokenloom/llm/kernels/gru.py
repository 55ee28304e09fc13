"""A bidirectional GRU (Cho et al., 2014) for byte-level classification.

Texts are split into windows of ``WINDOW`` bytes. The windows are independent, so each time step is
one batched matrix multiplication over many windows and both directions. The candidate state and the
gates use the softsign activation (Glorot and Bengio, 2010), which unlike tanh needs no exponential.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tokenloom.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

WINDOW = 64
# Padding symbol. It forces the update gate to zero, so the hidden state is unchanged.
PAD = 256

_VOCAB_SIZE = PAD + 1
_CLOSED_GATE_LOGIT = -1e12
# Inference batch size, chosen so that the gate activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 512
# Pooling weight of a window with uniform probabilities, which is every window if there is one class.
_MIN_WEIGHT = 1e-6


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded rows of ``WINDOW`` bytes; return the rows and their text indices."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW))
    text_indices = offsets_to_parent_indices(window_offsets)
    remaining = (
        lengths[text_indices]
        - (np.arange(len(text_indices)) - window_offsets[text_indices]) * WINDOW
    )
    windows = np.full((len(text_indices), WINDOW), PAD, np.int16)
    windows[np.arange(WINDOW) < remaining[:, None]] = data
    return windows, text_indices


def _softsign(values: np.ndarray, scratch: np.ndarray) -> None:
    """Apply ``y = x / (1 + |x|)`` in place. Its derivative is ``(1 - |y|)^2``."""
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


class _StepState(NamedTuple):
    """Activations at one time step. The update and reset gates are scaled to the range 0 to 2."""

    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """Model weights. The gate axis is ordered update, reset, candidate."""

    inputs: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        inputs = rng.normal(0, 0.5, (3, 2 * _VOCAB_SIZE, hidden_size))
        inputs[0] -= 1
        inputs[0, PAD::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((num_classes, 1))
        return cls(*(tensor.astype(np.float32) for tensor in weights))

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with zeros for padding."""
        scores = [
            self.outputs @ step.state.mT
            for step in self._run(_bidirectional_indices(windows))
        ]
        return self._softmax(np.stack(scores), windows)

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted mean class probabilities over each text's bytes, or zeros if empty.

        Each window is weighted by the variance of its probabilities across classes, so content
        common to all classes, such as a table of numbers, does not dominate the result.
        """
        windows, text_indices = byte_windows(texts)
        totals = np.zeros((len(texts), len(self.bias)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            sums = self.position_probabilities(windows[batch]).sum(axis=0)
            weights = (sums / sums.sum(axis=0)).var(axis=0) + _MIN_WEIGHT
            np.add.at(totals, text_indices[batch], (sums * weights).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        symbols = _bidirectional_indices(windows)
        steps = [np.stack(step) for step in self._run(symbols)]
        update, reset, hidden_proj, candidate, states = np.stack(steps, axis=1)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        mask = (windows != PAD).T
        grad_logits = self._softmax(self.outputs @ states.mT, windows)
        grad_logits[:, labels, np.arange(len(labels))] -= mask
        grad_logits /= mask.sum()
        grad_scores = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_states = grad_scores.mT @ self.outputs

        # Partial derivatives of the new state with respect to each gate's pre-activation.
        d_candidate = update / 2 * (1 - abs(candidate)) ** 2
        d_update = (candidate - prev_states) / 2 * (1 - abs(update - 1)) ** 2
        d_reset = d_candidate * hidden_proj * (1 - abs(reset - 1)) ** 2
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.mT)
        for t in range(len(symbols) - 1, 0, -1):
            grad_via_gates = (
                (d_recurrent[t] * grad_states[t]) @ recurrent_transposed
            ).sum(axis=0)
            grad_states[t - 1] += grad_via_gates + grad_states[t] * (1 - update[t] / 2)

        hidden_size = states.shape[-1]
        flat_indices = (
            symbols[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_inputs = [
            np.bincount(
                flat_indices, (d_gate * grad_states).ravel(), self.inputs[0].size
            )
            for d_gate in (d_update, d_reset, d_candidate)
        ]
        return ByteGru(
            np.reshape(grad_inputs, self.inputs.shape),
            (prev_states.mT[:, None] @ (d_recurrent * grad_states[:, None])).sum(
                axis=0
            ),
            (grad_scores @ states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(self, symbols: np.ndarray) -> Iterator[_StepState]:
        """Yield the activations of each time step. Each step overwrites the previous step's arrays."""
        state = np.zeros((*symbols.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        gates, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
        update, reset, candidate = gates
        update_and_reset = gates[:2]
        scratch = hidden_proj[0]
        for step_symbols in symbols:
            self.inputs.take(step_symbols, axis=1, mode="clip", out=gates)
            np.matmul(state, self.recurrent, out=hidden_proj)
            update_and_reset += hidden_proj[:2]
            _softsign(update_and_reset, hidden_proj[:2])
            update_and_reset += 1
            candidate += np.multiply(reset, hidden_proj[2], out=scratch)
            _softsign(candidate, scratch)
            delta = np.subtract(candidate, state, out=scratch)
            delta *= update
            delta *= 0.5
            state += delta
            yield _StepState(update, reset, hidden_proj[2], candidate, state)

    def _softmax(self, scores: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = scores[:, 0] + scores[::-1, 1] + self.bias
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs *= (windows != PAD).T[:, None] / probs.sum(axis=1, keepdims=True)
        return probs


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``ByteGru.inputs``, with shape (step, direction, window)."""
    symbols = windows.T
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def fit(
    model: ByteGru,
    windows: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> None:
    """Train the model in place with Adam, using class-balanced sampling."""
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (num_steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    moments = [(np.zeros_like(tensor), np.zeros_like(tensor)) for tensor in model]
    for step, batch in enumerate(batches, 1):
        gradients = model.gradients(windows[batch], labels[batch])
        clip_divisor = max(
            1, sum(np.vdot(gradient, gradient) for gradient in gradients) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for tensor, gradient, (exp_avg, exp_avg_sq) in zip(model, gradients, moments):
            exp_avg += 0.1 * (gradient / clip_divisor - exp_avg)
            exp_avg_sq += 0.01 * ((gradient / clip_divisor) ** 2 - exp_avg_sq)
            tensor -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
