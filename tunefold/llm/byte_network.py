"""NumPy implementation of a byte-level convolutional text classifier.

Each text is split into overlapping chunks. In each chunk, learned filters are convolved with learned
byte embeddings and max-pooled; a hidden layer maps the pooled features to the chunk's logit.
A text's probability is the sigmoid of its mean logit, so every chunk contributes without length bias.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tunefold.llm.ragged import lengths_to_offsets, lengths_to_row_ids, concat_ranges

CHUNK_BYTES = 128
_FILTER_BYTES = 8
_CHUNK_STRIDE = CHUNK_BYTES - 2 * _FILTER_BYTES
_EMBEDDING, _FILTERS, _HIDDEN = 4, 32, 16

# Padding for texts shorter than one chunk: the first symbol after the 256 byte values.
_PAD_SYMBOL = 256

# Chunks per batch, small enough for their feature maps to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 32

_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 64, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05


class ByteNetwork(NamedTuple):
    """The weights of a network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def split_into_chunks(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks of symbols and return them with the chunk count per text.

    The last chunk is aligned to the end of its text. An empty text yields one chunk of padding.
    """
    last_starts = (sizes - CHUNK_BYTES).clip(0)
    n_chunks = 1 - (-last_starts // _CHUNK_STRIDE)
    text_ids = lengths_to_row_ids(n_chunks)
    starts = lengths_to_offsets(sizes)[text_ids] + np.minimum(
        concat_ranges(0, n_chunks) * _CHUNK_STRIDE, last_starts[text_ids]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype("<u2")
    short_ids = np.flatnonzero(sizes[text_ids] < CHUNK_BYTES)
    chunks[short_ids] = np.where(
        np.arange(CHUNK_BYTES) < sizes[text_ids[short_ids], None],
        chunks[short_ids],
        _PAD_SYMBOL,
    )
    return chunks, n_chunks


def predict_proba(
    network: ByteNetwork, chunks: np.ndarray, n_chunks: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    pooled = np.concatenate(
        [_convolve(network, batch).max(axis=2).T for batch in _batch_chunks(chunks)]
    )
    logits = (
        _hidden_activations(network, pooled.astype(np.float64)) @ network.output
        + network.output_bias
    )
    return _sigmoid(np.bincount(lengths_to_row_ids(n_chunks), logits) / n_chunks)


def init_network(positive_rate: float, seed: int) -> ByteNetwork:
    """Initialize a network with random filters and an output layer that always predicts ``positive_rate``."""
    rng = np.random.default_rng(seed)
    weights = ByteNetwork(
        embedding=rng.normal(0, 1, (_PAD_SYMBOL + 1, _EMBEDDING)),
        filters=rng.normal(0, 0.1, (_FILTERS, _FILTER_BYTES * _EMBEDDING)),
        hidden=rng.normal(0, 0.2, (_FILTERS, _HIDDEN)),
        hidden_bias=np.zeros(_HIDDEN),
        output=np.zeros(_HIDDEN),
        output_bias=np.log([positive_rate / (1 - positive_rate)]),
    )
    # Max-pooled features are all positive, so center the weights to keep hidden units from starting saturated.
    weights.hidden[:] -= weights.hidden.mean(axis=0)
    return ByteNetwork(*(param.astype(np.float32) for param in weights))


def train(
    chunks: np.ndarray, n_chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Minimize the log loss with Adam. Each step samples a mini-batch of texts and a few chunks from each.

    Unless both classes are present, training is skipped and the network predicts the smoothed positive rate.
    """
    network = init_network((labels.sum() + 1) / (len(labels) + 2), seed)
    if len(np.unique(labels)) < 2:
        return network
    rng = np.random.default_rng(seed)
    starts = lengths_to_offsets(n_chunks)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_ids = starts[text_ids, None] + rng.integers(
            n_chunks[text_ids, None], size=(len(text_ids), _CHUNKS_PER_TEXT)
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            network,
            compute_gradients(network, chunks[chunk_ids], labels[text_ids]),
            exp_avgs,
            exp_avg_sqs,
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= step_size * (
                exp_avg / (np.sqrt(exp_avg_sq) + 1e-8) + _WEIGHT_DECAY * param
            )
    return network


def compute_gradients(
    network: ByteNetwork, texts: np.ndarray, labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean log loss for a batch of texts with equal chunk counts."""
    n_texts, n_chunks, _ = texts.shape
    chunks = texts.reshape(-1, CHUNK_BYTES)
    max_positions = np.concatenate(
        [_convolve(network, batch).argmax(axis=2).T for batch in _batch_chunks(chunks)]
    )
    # With max pooling, only the bytes at each filter's argmax affect the output.
    symbols = sliding_window_view(chunks, _FILTER_BYTES, axis=1)[
        np.arange(len(chunks))[:, None], max_positions
    ]
    patches = network.embedding.take(symbols, axis=0).reshape(len(chunks), _FILTERS, -1)
    pooled = np.einsum("cfk,fk->cf", patches, network.filters)
    hidden = _hidden_activations(network, pooled)
    logits = (hidden @ network.output).reshape(n_texts, n_chunks).mean(
        axis=1
    ) + network.output_bias

    d_logits = np.repeat((_sigmoid(logits) - labels) / len(chunks), n_chunks).astype(
        hidden.dtype
    )
    d_hidden = d_logits[:, None] * network.output * (1 - hidden**2)
    d_pooled = d_hidden @ network.hidden.T
    n_taps = _FILTERS * _FILTER_BYTES
    flat_indices = symbols.reshape(len(chunks), n_taps) * np.intp(n_taps) + np.arange(
        n_taps
    )
    tap_grads = np.bincount(
        flat_indices.ravel(),
        np.repeat(d_pooled, _FILTER_BYTES),
        (_PAD_SYMBOL + 1) * n_taps,
    )
    return ByteNetwork(
        embedding=tap_grads.reshape(-1, n_taps)
        @ network.filters.reshape(n_taps, _EMBEDDING),
        filters=np.einsum("cf,cfk->fk", d_pooled, patches),
        hidden=pooled.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=d_logits @ hidden,
        output_bias=d_logits.sum(keepdims=True),
    )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return np.split(chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE))


def _convolve(network: ByteNetwork, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution output, indexed by (filter, chunk, position)."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    patches = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    return (network.filters @ patches.reshape(-1, patches.shape[2]).T).reshape(
        _FILTERS, len(chunks), -1
    )


def _hidden_activations(network: ByteNetwork, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ network.hidden + network.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
