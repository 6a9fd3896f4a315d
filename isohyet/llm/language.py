"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty
leaves most of them at exactly zero. Probabilities are then calibrated with temperature scaling.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.batches import (
    compute_batch_columns,
    slice_batches,
    map_batches,
    offsets,
    run_starts,
    to_utf8_bytes,
)
from isohyet.llm.sampling import collect_labelled_sample, should_sample_text

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 18

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 2**24

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_BLANK_NON_LETTERS = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_BATCH_BYTES = 2**17
_MIN_UPDATES = 4000
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


class FtrlParams(NamedTuple):
    """FTRL's learning rate ``alpha / (beta + sqrt(sum of squared gradients))`` and penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class LanguageModel(NamedTuple):
    """A sparse language classifier. Features with all-zero weights share row 0 of ``weights``."""

    languages: list[str]
    idf: np.ndarray
    weight_row: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language(
    documents_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    ftrl_params: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the documents with non-null ``text`` and ``lang``.

    Document frequencies are counted over all of them. The weights are fitted on a sample,
    balanced by language, of at most ``max_rows`` documents and ``max_bytes`` of text.
    """
    labelled_df = documents_df.filter(F.col("lang").isNotNull())
    counts_df = labelled_df.filter(F.col("text").isNotNull()).select(
        to_utf8_bytes().alias("text")
    )
    counts_df = map_batches(counts_df, _document_frequencies, "feature int, n long")
    totals = counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_frequency = np.zeros(2**FEATURE_BITS)
    doc_frequency[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    idf = (1 + np.log((1 + doc_frequency[0]) / (1 + doc_frequency))).astype(np.float32)

    labels_df = labelled_df.selectExpr("doc_id", "string(lang) AS label")
    sample = collect_labelled_sample(
        labelled_df, labels_df, max_rows, max_bytes, balanced=True
    )
    return train(*sample, idf, ftrl_params, seed)


def identify_language(
    documents_df: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and its probability ``score`` for each input row.

    Texts are never truncated. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model had no training examples. Ties go to the language that sorts
    first. Other columns are ignored, and empty input produces empty output.
    """
    schema = "lang_pred string, score double"
    return compute_batch_columns(
        documents_df,
        keep,
        [to_utf8_bytes()],
        partial(_identify_batch, model),
        schema,
        _BATCH_BYTES,
    )


def train(
    texts: Sequence[bytes],
    labels: Sequence[str],
    idf: np.ndarray,
    ftrl_params: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> LanguageModel:
    """Fit the weights on 80% of each language's texts and calibrate the temperature on the rest."""
    rng = np.random.default_rng(seed)
    texts_by_language: dict[str, list[bytes]] = {}
    for text, label in zip(texts, labels):
        if _has_letter(text):
            texts_by_language.setdefault(label, []).append(text)
    languages = sorted(texts_by_language)

    training_set, calibration_set = [], []
    for index, language in enumerate(languages):
        for count, text in enumerate(texts_by_language[language], start=1):
            examples = training_set if count % _CALIBRATION_EVERY else calibration_set
            examples += [(text, index), (_sample_excerpt(text, rng), index)]

    weights = _fit_ftrl(training_set, len(languages), idf, ftrl_params, rng)
    is_nonzero = weights.any(axis=1)
    compact_weights = np.vstack(
        [np.zeros((1, len(languages))), weights[is_nonzero]]
    ).astype(np.float32)
    model = LanguageModel(
        languages,
        idf,
        (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32),
        compact_weights,
        1.0,
    )
    return (
        model._replace(temperature=_fit_calibration_temperature(model, calibration_set))
        if calibration_set
        else model
    )


def _sample_excerpt(text: bytes, rng: np.random.Generator) -> bytes:
    """Sample a few consecutive words, to augment training and calibration with short texts."""
    words = text.split()
    start = rng.integers(len(words))
    return b" ".join(words[start : start + rng.integers(1, 13)])


def _fit_ftrl(
    examples: Sequence[tuple[bytes, int]],
    n_languages: int,
    idf: np.ndarray,
    ftrl_params: FtrlParams,
    rng: np.random.Generator,
) -> np.ndarray:
    alpha, beta, l1, l2 = ftrl_params
    linear_accum, squared_accum = np.zeros(
        (2, 2**FEATURE_BITS, n_languages), np.float32
    )

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        return (np.clip(linear, -l1, l1) - linear) / (
            (beta + np.sqrt(squared)) / alpha + l2
        )

    for _ in range(-(-_MIN_UPDATES // len(examples)) if examples else 0):
        for index in rng.permutation(len(examples)):
            text, language = examples[index]
            if not should_sample_text(text, rng):
                continue
            features, values, _ = _tf_idf([text], idf)
            linear, squared = linear_accum.take(features, axis=0), squared_accum.take(
                features, axis=0
            )
            weights = compute_weights(linear, squared)
            error = _softmax(values @ weights)
            error[language] -= 1
            gradient = np.outer(values, error)
            new_squared = squared + gradient**2
            linear_accum[features] = (
                linear
                + gradient
                - (np.sqrt(new_squared) - np.sqrt(squared)) / alpha * weights
            )
            squared_accum[features] = new_squared
    return compute_weights(linear_accum, squared_accum)


def _fit_calibration_temperature(
    model: LanguageModel, examples: Sequence[tuple[bytes, int]]
) -> float:
    """Return the temperature minimising log loss. Platt's soft targets limit overconfidence."""
    logits = np.vstack([_logits(model, [text]) for text, _ in examples])
    smoothing = 1 / (len(examples) + len(model.languages))
    targets = np.full(logits.shape, smoothing)
    targets[np.arange(len(examples)), [index for _, index in examples]] += (
        len(examples) * smoothing
    )
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _term_counts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams, their counts, and each text's start offset.

    N-grams that run past the end of a text map to feature 0, so every text has that feature.
    """
    cleaned = (
        b" ".join([b"", text, b""]).translate(_BLANK_NON_LETTERS) for text in texts
    )
    lowercased = [text.decode(errors="replace").lower() for text in cleaned]
    lengths = [len(text) for text in lowercased]
    code_points = np.frombuffer(
        "".join([*lowercased, " " * LONGEST_NGRAM]).encode("utf-32-le"), np.uint32
    )
    text_prefixes = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    key_prefixes = np.repeat(text_prefixes, lengths)
    ends = offsets(lengths)[1:]

    hashes = np.zeros(len(key_prefixes), np.uint32)
    keys = np.empty((LONGEST_NGRAM, len(hashes)), np.uint32)
    for offset, row in enumerate(keys):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + len(hashes)]
        ) * 0x9E3779B1
        np.right_shift(hashes, 32 - FEATURE_BITS, out=row)
        row[ends[:, None] - np.arange(1, offset + 1)] = 0
        row |= key_prefixes
    keys = keys.ravel()
    keys.sort()
    first_indices = run_starts(keys)
    distinct_keys = keys[first_indices]
    features = (distinct_keys & 2**FEATURE_BITS - 1).astype(np.intp)
    return (
        features,
        np.diff(first_indices, append=len(keys)),
        distinct_keys.searchsorted(text_prefixes),
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        np.add.at(counts, _term_counts(batch["text"].to_pylist())[0], 1)
    seen_features = np.flatnonzero(counts)
    yield pa.record_batch(
        {"feature": seen_features.astype(np.int32), "n": counts[seen_features]}
    )


def _tf_idf(
    texts: Sequence[bytes], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, counts, starts = _term_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, starts))
    return (
        features,
        values / np.repeat(norms, np.diff(starts, append=len(values))),
        starts,
    )


def _logits(model: LanguageModel, texts: Sequence[bytes]) -> np.ndarray:
    features, values, starts = _tf_idf(texts, model.idf)
    terms = model.weights.take(model.weight_row[features], axis=0) * values[:, None]
    return np.add.reduceat(terms, starts).astype(np.float64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _identify_batch(model: LanguageModel, batch: pa.Array) -> tuple:
    texts = batch.to_pylist()
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    probabilities = _softmax(_logits(model, texts) / model.temperature)
    has_letter = np.array([_has_letter(text) for text in texts])
    predictions = np.where(
        has_letter, np.take(model.languages, probabilities.argmax(axis=1)), UNDETERMINED
    )
    return predictions.tolist(), probabilities.max(axis=1) * has_letter
