"""Run the forward pass and reduce the logits to a few values per row within each task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tokenloom.model.network import Model, append_bias_column

# Limits the logits held in memory to a few megabytes, regardless of batch size.
_LOGITS_PER_CHUNK = 2**19
# Block dimensions for multiplying factors, sized to fit in the CPU cache.
_FACTOR_BLOCK_CLASSES = 128
_FACTOR_BLOCK_ROWS = 256
# If the terms' magnitudes sum to less than this, their factors cannot overflow or underflow.
_MAX_SAFE_EXPONENT = 600
# Products this close to a row's maximum may be misordered by rounding error.
_NEAR_TIE_RATIO = 1 - 1e-9


class Ranking(NamedTuple):
    """Each row's top classes, their logits, and the log-sum-exp over all classes."""

    classes: np.ndarray
    logits: np.ndarray
    normalizer: np.ndarray

    @property
    def probabilities(self) -> np.ndarray:
        return np.exp(self.logits - self.normalizer[:, None])


class _ContextSlot(NamedTuple):
    """One context position: its distinct vectors, its weights, and each context's vector index."""

    inputs: np.ndarray
    weights: np.ndarray
    places: np.ndarray

    def largest_term(self) -> float:
        """Return an upper bound on the magnitude of this slot's contribution to any logit."""
        return (np.abs(self.inputs).max(axis=0) @ np.abs(self.weights)).max()


class Scorer:
    """Runs inference with a model's weights in double precision, without its optimizer state."""

    def __init__(self, model: Model):
        hidden, output = model.shape.layers(model.weights.astype(np.float64))
        self._hidden, self._output = hidden, output
        # The hidden layer is linear, so it is cheaper to fuse a wide one into the output layer.
        if model.shape.hidden_size >= model.shape.input_size:
            self._hidden = None
            self._output = _fuse_layers(hidden, output)

    def logit_chunks(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive row slices with their logits for all classes."""
        inputs = self._output_inputs(features)
        chunk_rows = max(1, _LOGITS_PER_CHUNK // self._output.shape[1])
        for start in range(0, len(features), chunk_rows):
            rows = slice(start, start + chunk_rows)
            yield rows, inputs[rows] @ self._output

    def class_logits(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return each row's logit for the corresponding class in ``classes``."""
        return np.einsum(
            "ri,ir->r", self._output_inputs(features), self._output[:, classes]
        )

    def rank(
        self, features: np.ndarray, count: int = 1, normalize: bool = True
    ) -> Ranking:
        """Return each row's top ``count`` classes, breaking ties by lowest class index.

        Contexts often repeat, so duplicate rows are scored once. The normalizer costs several
        times as much as the ranking, and is NaN unless ``normalize`` is set.
        """
        unique_indices, inverse = _distinct_rows(features)
        classes = np.empty((len(unique_indices), count), np.int32)
        top_logits = np.empty(classes.shape)
        normalizer = np.full(len(unique_indices), np.nan)
        for rows, logits in self.logit_chunks(features[unique_indices]):
            if normalize:
                normalizer[rows] = log_sum_exp(logits)
            for k in range(count):
                best_indices = np.arange(len(logits)), logits.argmax(axis=1)
                classes[rows, k], top_logits[rows, k] = (
                    best_indices[1],
                    logits[best_indices],
                )
                logits[best_indices] = -np.inf
        return Ranking(classes[inverse], top_logits[inverse], normalizer[inverse])

    def rank_contexts(self, features: np.ndarray, window: int) -> Ranking:
        """Compute ``rank`` efficiently for many rows of ``window`` token vectors each.

        A logit is a sum of one term per slot, so its exponential is a product of one factor per
        slot. Text has far fewer distinct tokens than contexts, so the exponentials are computed
        once per token and slot, and each context only needs to multiply them. Contexts with a
        common prefix reuse the product for that prefix.
        """
        output = (
            self._output
            if self._hidden is None
            else _fuse_layers(self._hidden, self._output)
        )
        unique_indices, inverse = _distinct_rows(features)
        contexts = features[unique_indices]
        slots = []
        for vectors, weights in zip(
            np.hsplit(contexts, window), np.vsplit(output[:-1], window)
        ):
            token_indices, token_inverse = _distinct_rows(vectors)
            bias = np.zeros_like(output[-1]) if slots else output[-1]
            inputs = append_bias_column(vectors[token_indices])
            slots.append(
                _ContextSlot(inputs, np.vstack([weights, bias]), token_inverse)
            )
        has_few_tokens = sum(len(slot.inputs) for slot in slots) < len(contexts) / 2
        if not (
            has_few_tokens
            and sum(slot.largest_term() for slot in slots) < _MAX_SAFE_EXPONENT
        ):
            return Ranking(*(values[inverse] for values in self.rank(contexts)))

        exp_sums, best_block_starts, is_near_tie = _multiply_factors(slots)
        classes = np.empty((len(contexts), 1), np.int32)
        top_logits = np.empty((len(contexts), 1))
        for start in np.unique(best_block_starts).tolist():
            matching_rows = np.flatnonzero(best_block_starts == start)
            for rows in np.array_split(
                matching_rows, len(matching_rows) // _FACTOR_BLOCK_ROWS + 1
            ):
                weights = self._output[:, start : start + _FACTOR_BLOCK_CLASSES]
                logits = self._output_inputs(contexts[rows]) @ weights
                classes[rows, 0], top_logits[rows, 0] = start + logits.argmax(
                    1
                ), logits.max(1)
        classes[is_near_tie], top_logits[is_near_tie], _ = self.rank(
            contexts[is_near_tie], normalize=False
        )
        return Ranking(classes[inverse], top_logits[inverse], np.log(exp_sums)[inverse])

    def _output_inputs(self, features: np.ndarray) -> np.ndarray:
        inputs = append_bias_column(features)
        return (
            inputs
            if self._hidden is None
            else append_bias_column(inputs @ self._hidden)
        )


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Compute ``ln(sum(exp(logits)))`` for each row without overflow."""
    row_max = logits.max(axis=1)
    shifted = logits - row_max[:, None]
    return row_max + np.log(np.exp(shifted, out=shifted).sum(axis=1))


def _fuse_layers(hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Combine two linear layers into one equivalent layer, with its bias row last."""
    fused = hidden @ output[:-1]
    fused[-1] += output[-1]
    return fused


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the inverse indices."""
    as_bytes = np.ascontiguousarray(rows).view(f"V{rows.shape[1] * rows.itemsize}")
    return np.unique(as_bytes.ravel(), return_index=True, return_inverse=True)[1:]


def _build_prefix_tree(
    columns: Sequence[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a trie of sorted contexts, returning each level's parent indices and tokens."""
    is_new_prefix = np.zeros(len(columns[0]), bool)
    node_ids = np.zeros(len(columns[0]), int)
    levels = []
    for tokens in columns:
        is_new_prefix |= np.diff(tokens, prepend=-1) != 0
        levels.append((node_ids[is_new_prefix], tokens[is_new_prefix]))
        node_ids = is_new_prefix.cumsum() - 1
    return levels


def _multiply_factors(
    slots: Sequence[_ContextSlot],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute and reduce ``exp(logits)`` one block of classes at a time.

    For each context, returns the sum, the first class of the block containing the maximum, and
    whether another block's maximum is nearly tied with it.
    """
    context_count = len(slots[0].places)
    class_count = slots[0].weights.shape[1]
    exp_sums, block_max, best, runner_up = np.zeros((4, context_count))
    best_block_starts = np.zeros(context_count, np.int32)
    chunks = [
        slice(start, start + _FACTOR_BLOCK_ROWS)
        for start in range(0, context_count, _FACTOR_BLOCK_ROWS)
    ]
    trees = [
        _build_prefix_tree([slot.places[rows] for slot in slots]) for rows in chunks
    ]
    for start in range(0, class_count, _FACTOR_BLOCK_CLASSES):
        factor_tables = [
            slot.inputs @ slot.weights[:, start : start + _FACTOR_BLOCK_CLASSES]
            for slot in slots
        ]
        for table in factor_tables:
            np.exp(table, out=table)
        ones = np.ones(factor_tables[0].shape[1])
        for rows, [(_, roots), *levels] in zip(chunks, trees):
            products = factor_tables[0].take(roots, axis=0)
            for table, (parents, tokens) in zip(factor_tables[1:], levels):
                if len(parents) > len(products):
                    products = products.take(parents, axis=0)
                products *= table.take(tokens, axis=0)
            exp_sums[rows] += products @ ones
            products.max(axis=1, out=block_max[rows])
        best_block_starts[block_max > best] = start
        np.maximum(runner_up, np.minimum(best, block_max), out=runner_up)
        np.maximum(best, block_max, out=best)
    return exp_sums, best_block_starts, runner_up >= best * _NEAR_TIE_RATIO
