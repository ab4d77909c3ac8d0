"""NumPy implementation of a causal self-attention language model, run inside a task.

The model has one head and a residual connection (Vaswani et al., 2017). With one head, the query
and key projections act only through their product, and so do the value and output projections, so
each pair is learned as one matrix. Positions are encoded as a learned relative position bias. The next
token is predicted by a softmax over frequency classes and another within its class (Goodman, 2001),
which sums to 1 over the whole vocabulary at a fraction of the cost of a full softmax.
All three softmaxes use the piecewise linear exponential from :mod:`tunefold.llm.linear_exp`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tunefold.llm.linear_exp import (
    LOG2_E,
    linear_exp,
    linear_log,
    floor_to_power_of_two,
    exponent_scale,
)
from tunefold.llm.ragged import lengths_to_offsets, lengths_to_row_ids, concat_ranges

# Pseudocount added at initialization so that tokens unseen in training have nonzero probability.
_UNSEEN_PSEUDOCOUNT = 0.01

# Bounds on attention scores and logits that keep their exponentials within float32 range.
_MAX_SCORE, _MAX_LOGIT = 30.0, 70.0

# Positions per batch, small enough for their logits to fit in the CPU cache.
_POSITION_BATCH_SIZE = 2048


@dataclass(frozen=True)
class AttentionShape:
    """Model dimensions. A window scores ``stride`` tokens, with the preceding ``overlap`` tokens as context."""

    width: int = 16
    stride: int = 16
    overlap: int = 8


class ContextWindows(NamedTuple):
    """Context windows. ``tokens`` holds the inputs plus the next token; its last ``stride`` columns are scored."""

    tokens: np.ndarray
    n_scored: np.ndarray
    owners: np.ndarray

    def take(self, rows: np.ndarray | slice) -> ContextWindows:
        """Return the windows selected by ``rows``."""
        return ContextWindows(*(array[rows] for array in self))


class Parameters(NamedTuple):
    """Views into a flat parameter vector. ``embedding`` and ``output`` have one row per token."""

    query_key: np.ndarray
    value_output: np.ndarray
    distance_bias: np.ndarray
    class_output: np.ndarray
    embedding: np.ndarray
    output: np.ndarray


class AttentionNetwork:
    """The model architecture, determined by the training token counts. Weights are passed in.

    Internally, tokens are indexed by descending count, and their weights are stored at the end of the
    flat vector in that order. Training therefore updates only its first ``n_learned`` values.
    """

    def __init__(self, counts: np.ndarray, end_id: int, shape: AttentionShape):
        self.shape = shape
        order = np.argsort(-counts, kind="stable")
        self._token_of = np.argsort(order)
        self._end = self._token_of[end_id]
        self._n_seen = np.count_nonzero(counts)
        self._shares = (counts[order] + _UNSEEN_PSEUDOCOUNT) / (
            counts + _UNSEEN_PSEUDOCOUNT
        ).sum()
        # Classes with equal sums of square-root frequencies minimize the combined cost of the two softmaxes.
        bins = np.floor(np.cumsum(np.sqrt(self._shares))) + (counts[order] == 0)
        _, self._class_of, class_sizes = np.unique(
            bins, return_inverse=True, return_counts=True
        )
        self._class_starts = lengths_to_offsets(class_sizes)
        context_length = shape.overlap + shape.stride
        self._distances = np.arange(shape.overlap, context_length)[:, None] - np.arange(
            context_length
        )
        self._shapes = [(shape.width, shape.width)] * 2 + [
            (context_length,),
            (len(class_sizes), shape.width),
        ]
        self.n_shared = sum(map(math.prod, self._shapes))
        self.n_learned = self.n_shared + 2 * shape.width * self._n_seen

    def parameters(self, flat: np.ndarray) -> Parameters:
        """Split a flat weight or gradient vector into named views."""
        *shared, per_token = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes])
        )
        per_token = per_token.reshape(-1, 2, self.shape.width)
        return Parameters(
            *map(np.reshape, shared, self._shapes), per_token[:, 0], per_token[:, 1]
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution and attend to recent tokens."""
        weights = np.zeros(
            self.n_shared + 2 * self.shape.width * len(self._shares), np.float32
        )
        params = self.parameters(weights)
        rng = np.random.default_rng(seed)
        for matrix, scale in (
            (params.query_key, 0.05),
            (params.value_output, 0.2),
            (params.embedding, 0.3),
        ):
            matrix[:] = rng.normal(0, scale, matrix.shape)
        params.distance_bias[:] = (
            -np.log1p(np.abs(np.arange(len(params.distance_bias)) - 1)) * 2
        )
        class_probs = np.bincount(self._class_of, self._shares)
        params.class_output[:, 0] = linear_log(class_probs)
        params.output[:, 0] = linear_log(self._shares / class_probs[self._class_of])
        return weights

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> ContextWindows:
        """Split texts into windows that score each token once. Texts are left-padded with end tokens."""
        stride = self.shape.stride
        prefix_length = self.shape.overlap + 1
        n_windows = -(-lengths // stride)
        starts = lengths_to_offsets(prefix_length + n_windows * stride)
        padded = np.full(starts[-1], self._end, np.int32)
        padded[concat_ranges(starts[:-1] + prefix_length, lengths)] = (
            self._token_of.take(ids)
        )
        text_ids = lengths_to_row_ids(n_windows)
        offsets = concat_ranges(0, n_windows) * stride
        tokens = sliding_window_view(padded, prefix_length + stride)[
            starts[text_ids] + offsets
        ]
        return ContextWindows(
            tokens, np.minimum(lengths[text_ids] - offsets, stride), text_ids
        )

    def log_probabilities(
        self,
        weights: np.ndarray,
        windows: ContextWindows,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability at each scored position of each window, or 0 for padding.

        If given, ``gradient`` must be ``n_learned`` zeros and receives the negative log-likelihood gradient.
        """
        params = self.parameters(weights)
        overlap = self.shape.overlap
        grads = None if gradient is None else self.parameters(gradient)
        inputs = windows.tokens[:, :-1].astype(np.intp)
        token_weights = weights[self.n_shared :].reshape(-1, self.shape.width)
        keys = token_weights.take(2 * inputs, axis=0)
        query_inputs = token_weights.take(2 * inputs[:, overlap:], axis=0)

        exp_scale = exponent_scale(weights.dtype)
        queries = _flat_matmul(query_inputs, exp_scale * params.query_key)
        attention = linear_exp(
            queries @ keys.mT, _MAX_SCORE, params.distance_bias[self._distances]
        )
        attention *= (self._distances >= 0).astype(attention.dtype)
        inv_sums = 1 / _row_sums(attention)
        context = attention @ keys
        context *= inv_sums
        hidden = _flat_matmul(context, params.value_output)
        hidden += query_inputs
        # A constant feature provides the bias term for every class and token.
        hidden[:, :, 0] = 1

        log_probs, d_hidden = self._predict(params, hidden, windows, grads)
        if grads is None:
            return log_probs

        d_hidden[:, :, 0] = 0
        grads.value_output[:] = _sum_outer_products(context, d_hidden)
        d_context = _flat_matmul(d_hidden, params.value_output.T)
        d_context *= inv_sums
        d_keys = attention.mT @ d_context
        # d_scores omits the LOG2_E factor, which is cheaper to apply to the gradients derived from it.
        d_scores = d_context @ keys.mT
        d_scores -= np.einsum("wpi,wpi->wp", d_context, context)[:, :, None]
        d_scores *= floor_to_power_of_two(attention)
        grads.distance_bias[:] = LOG2_E * np.bincount(
            self._distances.clip(0).ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = d_scores @ keys
        grads.query_key[:] = LOG2_E * _sum_outer_products(query_inputs, d_queries)
        queries *= LOG2_E / exp_scale
        d_keys += d_scores.mT @ queries
        d_hidden += _flat_matmul(d_queries, LOG2_E * params.query_key.T)
        d_keys[:, overlap:] += d_hidden
        _scatter_add_rows(
            grads.embedding, inputs.ravel(), d_keys.reshape(inputs.size, -1)
        )
        return log_probs

    def _predict(
        self,
        params: Parameters,
        hidden: np.ndarray,
        windows: ContextWindows,
        grads: Parameters | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Apply the two-level softmax. Positions are sorted by class so each class is one matrix product."""
        n_classes = len(params.class_output)
        stride = self.shape.stride
        targets = windows.tokens[:, -stride:].ravel()
        is_scored = (np.arange(stride) < windows.n_scored[:, None]).ravel()
        classes = np.where(is_scored, self._class_of.take(targets), n_classes).astype(
            np.uint16
        )
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order)
        targets = targets.take(order)
        bounds = np.searchsorted(classes, np.arange(n_classes + 1, dtype=np.uint16))
        states = hidden.reshape(len(order), -1).take(order, axis=0)
        d_states = grads and np.zeros_like(states)
        in_class_targets = targets - self._class_starts.take(classes)

        scored_range = bounds[[0, -1]]
        class_range = np.array([0, n_classes])
        class_grads = grads and (grads.class_output, d_states)
        token_grads = grads and (grads.output, d_states)
        probs = _grouped_softmax_probs(
            states, scored_range, params.class_output, class_range, classes, class_grads
        )
        probs *= _grouped_softmax_probs(
            states,
            bounds,
            params.output,
            self._class_starts,
            in_class_targets,
            token_grads,
        )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = np.log(probs.take(inverse_order)).reshape(-1, stride)
        return log_probs, grads and d_states.take(inverse_order, axis=0).reshape(
            hidden.shape
        )


def _grouped_softmax_probs(
    states: np.ndarray,
    position_bounds: np.ndarray,
    weights: np.ndarray,
    row_bounds: np.ndarray,
    targets: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return each position's target probability, with a softmax over its group's rows of ``weights``.

    Positions after the last group get 1. Gradients for ``weights`` and ``states`` accumulate in ``grads``.
    """
    numerators, denominators = np.ones((2, len(states)), states.dtype)
    columns = np.arange(_POSITION_BATCH_SIZE)
    exp_scale = exponent_scale(states.dtype)
    for (start, stop), (row_start, row_stop) in zip(
        pairwise(position_bounds.tolist()), pairwise(row_bounds.tolist())
    ):
        for batch_start in range(start, stop, _POSITION_BATCH_SIZE):
            batch = slice(batch_start, min(batch_start + _POSITION_BATCH_SIZE, stop))
            batch_states = states[batch]
            group_weights = weights[row_start:row_stop]
            exp_logits = linear_exp(
                (exp_scale * group_weights) @ batch_states.T, _MAX_LOGIT
            )
            target_indices = targets[batch] * np.intp(len(batch_states))
            target_indices += columns[: len(batch_states)]
            target_exps = numerators[batch] = exp_logits.take(target_indices)
            exp_sums = np.add.reduce(exp_logits, out=denominators[batch])
            if grads:
                (d_weights, d_states), d_logits, scales = (
                    grads,
                    floor_to_power_of_two(exp_logits),
                    LOG2_E / exp_sums,
                )
                d_target_logits = d_logits.take(target_indices) * (
                    scales - LOG2_E / target_exps
                )
                d_logits *= scales
                d_logits.ravel()[target_indices] = d_target_logits
                d_weights[row_start:row_stop] += d_logits @ batch_states
                d_states[batch] += d_logits.T @ group_weights
    return np.divide(numerators, denominators, dtype=np.float64)


def _flat_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the vectors of all windows by ``matrix`` in a single 2-D matrix product."""
    return (vectors.reshape(-1, vectors.shape[-1]) @ matrix).reshape(
        *vectors.shape[:-1], -1
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    return _flat_matmul(values, np.ones((values.shape[-1], 1), values.dtype))


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add rows. ``np.add.at`` is fast only in 1-D, so column pairs are viewed as one complex column."""
    complex_dtype = np.result_type(rows, np.complex64)
    for column, values in zip(table.view(complex_dtype).T, rows.view(complex_dtype).T):
        np.add.at(column, indices, values)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])
