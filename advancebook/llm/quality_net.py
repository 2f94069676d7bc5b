"""Quality scoring with a small byte-level convolutional network, implemented in NumPy.

Each text is split into overlapping chunks that cover it fully. Every chunk goes through a
convolution, max pooling and a hidden layer, and the activations are averaged across chunks to
produce one probability. There is no tokenizer, so symbols, case and any language are read as is.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from advancebook.llm.classifiers import sample_labelled_documents, prior_logit, sigmoid

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 32
# Short texts are padded to a full chunk with a byte that never occurs in UTF-8.
PADDING = b"\xff"
# Limiting the chunks convolved at once bounds memory use regardless of text length.
CHUNKS_PER_FORWARD_PASS = 16

TRAINING_CHUNKS_PER_TEXT = 8
TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT_AND_STEP = 3
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. ``filters[k, b]`` holds each filter's weight for byte value b at offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, logit: float, rng: np.random.Generator) -> "ByteNetwork":
        """Create a network with random inner weights that outputs ``logit`` for every text."""
        return cls(
            filters=rng.normal(0, 0.05, (FILTER_WIDTH, 256, FILTERS)).astype(
                np.float32
            ),
            hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)).astype(
                np.float32
            ),
            hidden_bias=np.full(HIDDEN_UNITS, 0.1, np.float32),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.full(1, logit, np.float32),
        )

    def probability(self, text: bytes) -> float:
        """Return the probability that the text as a whole is high quality."""
        windows, starts = chunk_windows(text)
        activation_sum = np.zeros(HIDDEN_UNITS)
        for batch_start in range(0, len(starts), CHUNKS_PER_FORWARD_PASS):
            chunks = windows[
                starts[batch_start : batch_start + CHUNKS_PER_FORWARD_PASS]
            ]
            activation_sum += self._judge(self._convolve(chunks).max(axis=0)).sum(
                axis=0
            )
        return float(
            sigmoid(activation_sum @ self.output / len(starts) + self.output_bias[0])
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return gradients of the mean log loss on ``chunks[text, chunk, byte]``, by weight name."""
        batch_size, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        activations = self._judge(pooled)
        mean_activations = activations.reshape(batch_size, chunks_per_text, -1).mean(
            axis=1
        )
        grad_logits = (
            sigmoid(mean_activations @ self.output + self.output_bias) - labels
        ) / batch_size

        grad_hidden = np.outer(
            grad_logits.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (activations > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        # With max pooling, only the bytes at each filter's maximum contribute to the gradient.
        max_positions = (feature_maps == pooled).argmax(axis=0)
        grad_filters = np.empty_like(self.filters)
        for offset in range(FILTER_WIDTH):
            byte_values = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(np.int64)
            flat_indices = (byte_values * FILTERS + np.arange(FILTERS)).ravel()
            grad_filters[offset] = np.bincount(
                flat_indices, grad_pooled, 256 * FILTERS
            ).reshape(256, -1)
        return {
            "filters": grad_filters,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ mean_activations,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed as ``[position, chunk, filter]``."""
        bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(bytes_by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                bytes_by_position[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _judge(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def chunk_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sliding-window view of the text and the start offsets of the chunks covering it."""
    padded = np.frombuffer(text.ljust(CHUNK_BYTES, PADDING), np.uint8)
    last_start = len(padded) - CHUNK_BYTES
    starts = np.minimum(
        np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE), last_start
    )
    return sliding_window_view(padded, CHUNK_BYTES), starts


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 10_000,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train the quality network. Apply it with ``classifiers.with_score``.

    Executors reduce each sampled text to a few chunks, evenly spaced from start to end, so training
    holds 2 KiB per row. Unless both classes are present, the network predicts the smoothed positive
    rate for every text.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and the 0/1 column named by ``label``, interpreted as
            described in ``sample_labelled_documents``.
        max_training_rows: Maximum number of labelled documents to sample.
        steps: Number of Adam updates.
    """
    examples = (
        sample_labelled_documents(documents, labels, label, max_training_rows)
        .mapInArrow(_extract_training_chunks, "label int, chunks binary")
        .distinct()
        .orderBy(xxhash64("chunks"), "label")
        .limit(max_training_rows)
        .toArrow()
    )
    targets = examples["label"].to_numpy().astype(np.float32)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(prior_logit(targets.sum(), len(targets)), rng)
    if 0 < targets.sum() < len(targets):
        chunks = np.frombuffer(b"".join(examples["chunks"].to_pylist()), np.uint8)
        _train(
            network, chunks.reshape(len(targets), -1, CHUNK_BYTES), targets, steps, rng
        )
    return network


def _extract_training_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def sample_chunks(text: bytes) -> bytes:
        windows, starts = chunk_windows(text)
        return windows[
            np.linspace(0, starts[-1], TRAINING_CHUNKS_PER_TEXT, dtype=int)
        ].tobytes()

    for batch in batches:
        chunks = pa.array(
            [sample_chunks(text.as_py()) for text in batch["text"]], pa.binary()
        )
        yield pa.record_batch({"label": batch["label"], "chunks": chunks})


def _train(
    network: ByteNetwork,
    chunks: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Update weights in place using Adam with weight decay, annealing the learning rate to zero."""
    weights = vars(network)
    first_moments = {name: np.zeros_like(weight) for name, weight in weights.items()}
    second_moments = {name: np.zeros_like(weight) for name, weight in weights.items()}
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=TEXTS_PER_STEP)
        chunk_indices = rng.integers(
            chunks.shape[1], size=(TEXTS_PER_STEP, CHUNKS_PER_TEXT_AND_STEP)
        )
        gradients = network.gradients(
            chunks[text_indices[:, None], chunk_indices], labels[text_indices]
        )
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
            update = first_moments[name] / (1 - 0.9**step) / denominator
            weights[name] -= learning_rate * (update + WEIGHT_DECAY * weights[name])
