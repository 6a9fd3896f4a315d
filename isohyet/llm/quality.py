"""A quality classifier: a small byte-level convolutional network over whole documents.

A document is split into overlapping chunks. Each chunk is convolved with learned filters,
max-pooled and passed through a hidden layer to produce an embedding. The chunk embeddings are then
mean- and max-pooled over the document to predict one probability.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.batches import (
    compute_batch_columns,
    offsets,
    concat_ranges,
    to_utf8_bytes,
)
from isohyet.llm.sampling import collect_labelled_sample, should_sample_text

CHUNK_BYTES, STRIDE = 136, 128
FILTER_WIDTH, N_FILTERS, N_HIDDEN = 4, 32, 24

MAX_TRAINING_ROWS = 3000
MAX_TRAINING_BYTES = 2**23

_PADDING = 256
_CHUNKS_IN_CACHE = 16
_BATCH_DOCUMENTS = 16
_EPOCHS = 4
_LEAST_STEPS = 200
_LEARNING_RATE = 0.01


class QualityModel(NamedTuple):
    """The network's weights. A filter has a weight for each byte value at each of its offsets."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit_quality(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels_df`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other or null labels are
    ignored, and duplicates count once. With no training examples, every text scores 0.5.
    """
    valid_labels_df = labels_df.filter(F.col("quality").isin(0, 1)).selectExpr(
        "doc_id", "quality AS label"
    )
    return train(
        *collect_labelled_sample(documents_df, valid_labels_df, max_rows, max_bytes),
        seed,
    )


def score_quality(
    documents_df: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability of good quality, for each row.

    Texts are never truncated, and a null text is scored as an empty one. Other columns are ignored,
    and empty input produces empty output.
    """
    return compute_batch_columns(
        documents_df,
        keep,
        [to_utf8_bytes()],
        partial(_score_batch, model),
        "score double",
    )


def train(texts: Sequence[bytes], labels: Sequence[int], seed: int = 0) -> QualityModel:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.05, (FILTER_WIDTH, _PADDING + 1, N_FILTERS)).astype(np.float32),
        rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        np.zeros(N_HIDDEN),
        np.zeros(2 * N_HIDDEN),
        np.zeros(1),
    )
    if not texts:
        return model
    steps = max(_LEAST_STEPS, _EPOCHS * len(texts) // _BATCH_DOCUMENTS)
    epochs = -(-steps * _BATCH_DOCUMENTS // len(texts))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    moments = [np.zeros((2, *weights.shape)) for weights in model]
    for step in range(1, steps + 1):
        step_indices = np.unique(
            order[(step - 1) * _BATCH_DOCUMENTS : step * _BATCH_DOCUMENTS]
        )
        if not (
            batch := [i for i in step_indices if should_sample_text(texts[i], rng)]
        ):
            continue
        gradients = compute_gradients(
            model, [texts[i] for i in batch], np.take(labels, batch)
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def predict_probabilities(model: QualityModel, texts: Sequence[bytes]) -> np.ndarray:
    """Return the predicted probability of good quality for each text."""
    chunks, chunk_offsets = _chunk_texts(texts)
    pooled = np.concatenate(
        [activations.max(axis=0) for activations in _convolve_chunks(model, chunks)]
    )
    return _forward_head(model, pooled, chunk_offsets)[-1]


def compute_gradients(
    model: QualityModel, texts: Sequence[bytes], labels: np.ndarray
) -> QualityModel:
    """Return the gradient of the mean cross-entropy with respect to every weight."""
    chunks, chunk_offsets = _chunk_texts(texts)
    maxima = [
        (activations.max(axis=0), activations.argmax(axis=0))
        for activations in _convolve_chunks(model, chunks)
    ]
    pooled, max_positions = map(np.concatenate, zip(*maxima))
    chunk_embeddings, doc_embeddings, probabilities = _forward_head(
        model, pooled, chunk_offsets
    )

    chunk_counts = np.diff(chunk_offsets)
    doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    grad_logits = (probabilities - labels) / len(texts)
    grad_mean, grad_max = np.split(np.outer(grad_logits, model.output), 2, axis=1)
    is_max = chunk_embeddings == doc_embeddings[doc_indices, N_HIDDEN:]
    n_ties = np.add.reduceat(is_max, chunk_offsets[:-1])
    grad_embeddings = (grad_mean / chunk_counts[:, None])[doc_indices] + (
        grad_max / n_ties
    )[doc_indices] * is_max
    grad_hidden = grad_embeddings * (1 - chunk_embeddings**2)
    grad_pooled = grad_hidden @ model.hidden.T

    grad_filters = np.zeros(model.filters.shape)
    chunk_indices, filter_indices = np.indices(max_positions.shape)
    for offset in range(FILTER_WIDTH):
        np.add.at(
            grad_filters[offset],
            (chunks[chunk_indices, max_positions + offset], filter_indices),
            grad_pooled,
        )
    return QualityModel(
        filters=grad_filters,
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logits @ doc_embeddings,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of byte tokens per chunk, and each text's chunk offset.

    Every text has at least one chunk.
    """
    lengths = np.array([len(text) for text in texts])
    chunk_counts = np.maximum(1, -(-lengths // STRIDE))
    slots = offsets(chunk_counts + 1)
    padded = np.full(slots[-1] * STRIDE, _PADDING, np.int16)
    for slot, text in zip(slots.tolist(), texts):
        padded[slot * STRIDE : slot * STRIDE + len(text)] = np.frombuffer(
            text, np.uint8
        )
    chunks = sliding_window_view(padded, CHUNK_BYTES)[
        concat_ranges(slots[:-1], chunk_counts) * STRIDE
    ]
    return chunks, offsets(chunk_counts)


def _convolve_chunks(model: QualityModel, chunks: np.ndarray):
    """Yield convolution activations in small batches, indexed by position, chunk and filter."""
    n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
    for start in range(0, len(chunks), _CHUNKS_IN_CACHE):
        tokens = chunks[start : start + _CHUNKS_IN_CACHE].T.astype(np.intp, order="C")
        activations = model.filters[0].take(tokens[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += model.filters[offset].take(
                tokens[offset : offset + n_positions], axis=0
            )
        yield activations


def _forward_head(
    model: QualityModel, pooled: np.ndarray, chunk_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    chunk_embeddings = np.tanh(pooled @ model.hidden + model.hidden_bias)
    mean = (
        np.add.reduceat(chunk_embeddings, chunk_offsets[:-1])
        / np.diff(chunk_offsets)[:, None]
    )
    doc_embeddings = np.hstack(
        [mean, np.maximum.reduceat(chunk_embeddings, chunk_offsets[:-1])]
    )
    return (
        chunk_embeddings,
        doc_embeddings,
        1 / (1 + np.exp(-(doc_embeddings @ model.output + model.output_bias))),
    )


def _score_batch(model: QualityModel, texts: pa.Array) -> tuple:
    return (predict_probabilities(model, texts.to_pylist()),)
