"""A small byte-level CNN text classifier, with training and inference in NumPy.

    overlapping chunks -> convolution over 4 bytes -> max pooling per chunk -> hidden layer
        -> mean and max pooling over all chunks -> probability

The input is one-hot, so a convolution is a sum of lookup table rows and needs no multiplication.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedback_lake.llm.words import lengths_to_offsets

CHUNK_BYTES, STRIDE = 128, 120
WIDTH, FILTERS, HIDDEN = 4, 32, 24

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_POSITIONS = CHUNK_BYTES - WIDTH + 1
_CHUNKS_PER_BATCH = 1024

_BATCH_ROWS = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.01

Weights = dict[str, np.ndarray]


def chunk_text(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks so that every `WIDTH`-byte window lies within a chunk."""
    padded = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last = len(padded) - CHUNK_BYTES
    return sliding_window_view(padded, CHUNK_BYTES)[
        np.append(np.arange(0, last, STRIDE), last)
    ]


def initial_weights(rng: np.random.Generator, positive_rate: float) -> Weights:
    """Initialize weights so that the untrained network predicts `positive_rate` for every text."""
    weights = {
        "filters": rng.normal(0, 0.2, (WIDTH, 256, FILTERS)),
        "filter_bias": np.full(FILTERS, -1.0),
        "hidden": rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, HIDDEN)),
        "hidden_bias": np.full(HIDDEN, 0.1),
        "output": np.zeros(2 * HIDDEN),
        "output_bias": np.log([positive_rate / (1 - positive_rate)]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict(weights: Weights, documents: Sequence[np.ndarray]) -> np.ndarray:
    """Return the probability of label 1 for each chunked document."""
    chunks = np.concatenate(documents)
    batches = np.split(chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH))
    conv_max = np.concatenate(
        [_conv_max_pool(weights["filters"], batch) for batch in batches]
    )
    *_, probabilities = _forward_head(
        weights, conv_max, np.array([len(doc) for doc in documents])
    )
    return probabilities


def compute_gradients(
    weights: Weights, documents: Sequence[np.ndarray], labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss. Max pooling routes gradients to the argmax."""
    chunks = np.concatenate(documents)
    chunk_counts = np.array([len(doc) for doc in documents])
    conv_output = sum(
        table.take(chunks[:, offset : offset + _POSITIONS], axis=0)
        for offset, table in enumerate(weights["filters"])
    )
    max_positions = conv_output.argmax(axis=1)
    conv_max = np.take_along_axis(conv_output, max_positions[:, None], axis=1)[:, 0]
    pooled, hidden, doc_features, probabilities = _forward_head(
        weights, conv_max, chunk_counts
    )

    d_logits = (probabilities - labels) / len(labels)
    d_mean, d_max = np.split(np.outer(d_logits, weights["output"]), 2, axis=1)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    is_max = hidden == doc_features[doc_idx, HIDDEN:]
    tie_counts = np.add.reduceat(
        is_max, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int64
    )
    d_hidden = (d_mean / chunk_counts[:, None])[doc_idx] + is_max * (
        d_max / tie_counts
    )[doc_idx]
    d_hidden *= hidden > 0
    d_pooled = d_hidden @ weights["hidden"].T

    def compute_filter_gradient(offset: int) -> np.ndarray:
        input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1).astype(
            np.int64
        )
        flat_idx = input_bytes * FILTERS + np.arange(FILTERS)
        return np.bincount(flat_idx.ravel(), d_pooled.ravel(), 256 * FILTERS).reshape(
            256, FILTERS
        )

    return {
        "filters": np.stack(
            [compute_filter_gradient(offset) for offset in range(WIDTH)]
        ),
        "filter_bias": d_pooled.sum(axis=0),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logits @ doc_features,
        "output_bias": d_logits.sum(keepdims=True),
    }


def fit(
    documents: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train with Adam and learning rate decay. Skip training with fewer than two classes."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return weights
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        gradients = compute_gradients(
            weights, [documents[i] for i in batch_idx], labels[batch_idx]
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
            update = first_moments[name] / (1 - 0.9**step) / denominator
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    return weights


def _conv_max_pool(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Convolve and max-pool each chunk, one position at a time for CPU cache locality."""
    columns = np.ascontiguousarray(chunks.T, np.intp)
    conv_max = np.full((len(chunks), FILTERS), -np.inf, filters.dtype)
    for position in range(_POSITIONS):
        conv_output = filters[0].take(columns[position], axis=0)
        for offset in range(1, WIDTH):
            conv_output += filters[offset].take(columns[position + offset], axis=0)
        np.maximum(conv_max, conv_output, out=conv_max)
    return conv_max


def _forward_head(
    weights: Weights, conv_max: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the layers after the convolution, given the number of chunks in each document."""
    starts = lengths_to_offsets(chunk_counts)[:-1]
    pooled = conv_max + weights["filter_bias"].astype(np.float64)
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    mean = np.add.reduceat(hidden, starts) / chunk_counts[:, None]
    doc_features = np.hstack([mean, np.maximum.reduceat(hidden, starts)])
    logits = doc_features @ weights["output"] + weights["output_bias"]
    return pooled, hidden, doc_features, (1 + np.tanh(logits / 2)) / 2
