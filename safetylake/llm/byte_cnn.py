"""A small byte-level convolutional text classifier and its training loop.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling and a
hidden layer to produce a logit. The probability for the text is the sigmoid of the mean logit over all chunks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
CHUNK_OVERLAP = 8
FILTER_BYTES = 4
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 16

_PADDING = 256
_CHUNK_BATCH_SIZE = 32
_TRAIN_BATCH_SIZE = 48
_CHUNKS_PER_EXAMPLE = 2
_TRUNCATED_EXAMPLES = 4
_SWAPPED_LETTERS = 8
_LEARNING_RATE = 0.02
# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = (0.9, 0.99)


def chunk_text(text: str) -> np.ndarray:
    """Split the full text into overlapping rows of ``CHUNK_BYTES`` tokens. Only text shorter than that is padded."""
    token_ids = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
    if len(token_ids) < CHUNK_BYTES:
        token_ids = np.pad(
            token_ids, (0, CHUNK_BYTES - len(token_ids)), constant_values=_PADDING
        )
    starts = np.arange(0, len(token_ids) - CHUNK_OVERLAP, CHUNK_BYTES - CHUNK_OVERLAP)
    return sliding_window_view(token_ids, CHUNK_BYTES)[
        np.minimum(starts, len(token_ids) - CHUNK_BYTES)
    ]


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class ByteCnn(NamedTuple):
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteCnn":
        """Initialise a network with random weights and a zero output layer, so that every text scores 0.5."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.3, (_PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probability(self, text: str) -> float:
        chunks = chunk_text(text)
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        logit_sum = sum(float(self.log_odds(batch).sum()) for batch in batches)
        return float(sigmoid(logit_sum / len(chunks)))

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        _, feature_maps = self._convolve(chunks)
        return self._activate(feature_maps.max(axis=0)) @ self.output + self.output_bias

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and feature maps, indexed by (position, chunk) for the fastest pooling."""
        token_ids = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
        windows = self.embedding.take(token_ids, axis=0).reshape(-1, len(self.filters))
        shape = (len(token_ids), len(chunks), -1)
        return windows.reshape(shape), (windows @ self.filters).reshape(shape)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def gradients(self, examples: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute gradients of the mean cross-entropy loss. All ``examples`` must have the same number of chunks."""
        chunks = examples.reshape(-1, CHUNK_BYTES)
        windows, feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        max_indices = (feature_maps == pooled).argmax(axis=0)
        activations = self._activate(pooled)
        logits = (
            (activations @ self.output + self.output_bias)
            .reshape(len(examples), -1)
            .mean(axis=1)
        )

        grad_output = np.repeat(sigmoid(logits) - labels, examples.shape[1]) / len(
            chunks
        )
        grad_hidden = np.outer(grad_output, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        chunk_indices = np.arange(len(chunks))[:, None]
        grad_filters = np.einsum(
            "cf,cfw->wf", grad_pooled, windows[max_indices, chunk_indices]
        )
        token_ids = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_indices, max_indices
        ].ravel()
        grad_tokens = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(token_ids, grad, len(self.embedding))
                for grad in grad_tokens.T
            ],
            axis=1,
        )
        return self._replace(
            embedding=grad_embedding,
            filters=grad_filters,
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_output @ activations,
            output_bias=grad_output.sum(keepdims=True),
        )


def train(
    examples: Sequence[np.ndarray], labels: Sequence[int], steps: int, seed: int
) -> ByteCnn:
    """Train with Adam on mini-batches of randomly sampled chunks, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(rng)
    if not examples:
        return model
    targets = np.asarray(labels, np.float32)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model] for _ in _ADAM_BETAS
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(examples), size=_TRAIN_BATCH_SIZE)
        gradients = model.gradients(
            _sample_augmented_chunks([examples[i] for i in indices], rng),
            targets[indices],
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - _ADAM_BETAS[1] ** step) ** 0.5
            / (1 - _ADAM_BETAS[0] ** step)
        )
        for weight, grad, m, v in zip(
            model, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_BETAS[0]) * (grad - m)
            v += (1 - _ADAM_BETAS[1]) * (grad**2 - v)
            weight -= lr * m / (np.sqrt(v) + 1e-6)
    return model


def _sample_augmented_chunks(
    examples: Sequence[np.ndarray], rng: np.random.Generator
) -> np.ndarray:
    """Sample chunks from each example and augment them to compensate for a small training set.

    A few examples are truncated so the model does not mistake short text for repetition. Every second example has
    a subset of its letters consistently permuted so the model learns structure instead of memorising words.
    """
    draws = rng.random((len(examples), _CHUNKS_PER_EXAMPLE))
    batch = np.stack(
        [
            chunks[(draw * len(chunks)).astype(int)]
            for chunks, draw in zip(examples, draws, strict=True)
        ]
    )
    for example in batch[:_TRUNCATED_EXAMPLES]:
        example[:, rng.integers(CHUNK_BYTES) :] = _PADDING
    for example in batch[::2]:
        token_map = np.arange(_PADDING + 1)
        letters = ord("a") + rng.permutation(26)[:_SWAPPED_LETTERS]
        token_map[letters] = np.roll(letters, 1)
        example[:] = token_map[example]
    return batch
