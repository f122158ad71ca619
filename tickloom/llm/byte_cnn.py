"""Forward and backward passes of the quality classifier, a small byte-level CNN.

bytes -> overlapping chunks -> embeddings -> convolution -> max pooling within each chunk
      -> mean and max pooling across chunks -> one hidden layer -> probability
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Weights = dict[str, np.ndarray]

CHUNK_BYTES = 256
KERNEL_BYTES = 5

# Chunks overlap by more than the kernel size, so every convolution window fits entirely within a chunk.
_CHUNK_STRIDE = 248
_PADDING = 256
_EMBEDDING_WIDTH = 8
_HIDDEN_UNITS = 32

# Small enough for a block's feature maps to fit in the CPU cache.
_CHUNKS_PER_BLOCK = 12


def initialize_weights(num_filters: int, rng: np.random.Generator) -> Weights:
    def init_matrix(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    weights = {
        "embedding": rng.normal(0, 0.3, (_PADDING + 1, _EMBEDDING_WIDTH)),
        "filters": init_matrix(KERNEL_BYTES * _EMBEDDING_WIDTH, num_filters),
        "filter_bias": np.full(num_filters, -0.3),
        "hidden": init_matrix(2 * num_filters, _HIDDEN_UNITS),
        "hidden_bias": np.zeros(_HIDDEN_UNITS),
        "output": init_matrix(_HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks, returning one row of byte token IDs per chunk.

    The last chunk is aligned to the end of the text. Only texts shorter than one chunk are padded.
    """
    token_ids = np.frombuffer(text, np.uint8).astype(np.int16)
    if len(token_ids) <= CHUNK_BYTES:
        return np.append(
            token_ids, np.full(CHUNK_BYTES - len(token_ids), _PADDING, np.int16)
        )[None]
    windows = sliding_window_view(token_ids, CHUNK_BYTES)
    return np.concatenate([windows[:-1:_CHUNK_STRIDE], windows[-1:]])


def predict_probabilities(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Predict the probability of label 1 for each text in a non-empty batch."""
    chunks, chunk_counts = _chunk_texts(texts)
    chunk_max = np.concatenate(
        [feature_maps.max(axis=0) for feature_maps in _convolve_chunks(weights, chunks)]
    )
    return _forward_head(weights, chunk_max, chunk_counts)[-1]


def compute_gradients(
    weights: Weights, texts: Sequence[bytes], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
    chunks, chunk_counts = _chunk_texts(texts)
    max_indices = np.concatenate(
        [
            feature_maps.argmax(axis=0)
            for feature_maps in _convolve_chunks(weights, chunks)
        ]
    )

    # Max pooling propagates gradients only through the window with each filter's highest activation.
    token_ids = chunks[
        np.arange(len(chunks))[:, None, None],
        max_indices[:, :, None] + np.arange(KERNEL_BYTES),
    ]
    patches = weights["embedding"][token_ids].reshape(*max_indices.shape, -1)
    chunk_max = np.einsum("cfk,kf->cf", patches, weights["filters"])
    activations, pooled, hidden, probabilities = _forward_head(
        weights, chunk_max, chunk_counts
    )

    logit_grad = ((probabilities - labels) / len(texts)).astype(hidden.dtype)
    hidden_grad = np.outer(logit_grad, weights["output"]) * (1 - hidden**2)
    mean_grad, max_grad = np.split(hidden_grad @ weights["hidden"].T, 2, axis=1)
    max_mask = activations == np.repeat(
        np.split(pooled, 2, axis=1)[1], chunk_counts, axis=0
    )
    tie_counts = np.add.reduceat(max_mask, np.cumsum(chunk_counts) - chunk_counts)
    chunk_max_grad = np.repeat(mean_grad / chunk_counts[:, None], chunk_counts, axis=0)
    chunk_max_grad += max_mask * np.repeat(max_grad / tie_counts, chunk_counts, axis=0)
    chunk_max_grad = (chunk_max_grad * (activations > 0)).astype(hidden.dtype)
    token_grad = (chunk_max_grad[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING_WIDTH
    )
    return {
        "embedding": np.stack(
            [
                np.bincount(token_ids.ravel(), column, _PADDING + 1)
                for column in token_grad.T
            ],
            axis=1,
        ),
        "filters": np.einsum("cfk,cf->kf", patches, chunk_max_grad),
        "filter_bias": chunk_max_grad.sum(axis=0),
        "hidden": pooled.T @ hidden_grad,
        "hidden_bias": hidden_grad.sum(axis=0),
        "output": logit_grad @ hidden,
        "output_bias": logit_grad.sum(keepdims=True),
    }


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    chunks_per_text = [split_into_chunks(text) for text in texts]
    return np.concatenate(chunks_per_text), np.array(
        [len(chunks) for chunks in chunks_per_text]
    )


def _convolve_chunks(weights: Weights, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield feature maps of shape (positions, chunks, filters) for each block of chunks."""
    for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
        windows = sliding_window_view(
            chunks[start : start + _CHUNKS_PER_BLOCK].T, KERNEL_BYTES, axis=0
        )
        patches = (
            weights["embedding"]
            .take(windows, axis=0)
            .reshape(-1, len(weights["filters"]))
        )
        yield (patches @ weights["filters"]).reshape(*windows.shape[:2], -1)


def _forward_head(
    weights: Weights, chunk_max: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the classifier head, returning chunk activations, pooled features, hidden activations and probabilities."""
    start_indices = np.cumsum(chunk_counts) - chunk_counts
    activations = np.maximum(chunk_max + weights["filter_bias"], 0)
    means = (
        np.add.reduceat(activations, start_indices, dtype=np.float64)
        / chunk_counts[:, None]
    )
    pooled = np.hstack(
        [
            means.astype(activations.dtype),
            np.maximum.reduceat(activations, start_indices),
        ]
    )
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    logits = (hidden @ weights["output"] + weights["output_bias"]).astype(np.float64)
    return activations, pooled, hidden, (1 + np.tanh(logits / 2)) / 2
