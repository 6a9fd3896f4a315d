"""Holdout splits and size-limited sampling for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.joins import lookup_join
from isohyet.llm.batches import to_utf8_bytes
from isohyet.workspace import ScratchSpace

_FULL_SAMPLING_MAX_BYTES = 2**15


def held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the fold held out from training, or null for a null ID."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> tuple[list[bytes], list]:
    """Collect untruncated texts and their labels, up to ``max_rows`` and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are dropped.
    Sampling is deterministic by ID and independent of partitioning. With ``balanced``, every label
    has the same expected share of the sample, provided it has enough rows.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**53).cast("double")
    if balanced:
        labels = lookup_join(labels, labels.groupBy("label").count(), "label", "inner")
        sample_key = sample_key * F.col("count")
    sorted_labels = labels.select(sample_key.alias("lot"), "doc_id", "label").sort(
        "lot", "doc_id", "label"
    )
    examples = documents.select("doc_id", to_utf8_bytes().alias("text")).join(
        F.broadcast(sorted_labels.limit(max_rows)), "doc_id"
    )
    with ScratchSpace() as scratch:
        examples = scratch.hold(examples.distinct())
        sizes = examples.groupBy("lot").agg(F.count("*"), F.sum(F.octet_length("text")))
        selected_keys = _select_within_budget(
            sorted(sizes.collect()), max_rows, max_bytes
        )
        keys_df = F.broadcast(
            documents.sparkSession.createDataFrame(selected_keys, "double").toDF("lot")
        )
        sample = examples.join(keys_df, "lot", "semi").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("lot", "label", "text")])
    return sample["text"].to_pylist(), sample["label"].to_pylist()


def should_sample_text(text: bytes, rng: np.random.Generator) -> bool:
    """Decide whether to train on a text. Very long texts are downsampled rather than truncated."""
    return (
        len(text) <= _FULL_SAMPLING_MAX_BYTES
        or rng.random() * len(text) < _FULL_SAMPLING_MAX_BYTES
    )


def _select_within_budget(
    sizes: list[tuple[float, int, int]], rows_left: int, bytes_left: int
) -> list[float]:
    selected_keys = []
    for sample_key, n_rows, n_bytes in sizes:
        if n_rows <= rows_left and n_bytes <= bytes_left:
            selected_keys.append(sample_key)
            rows_left = rows_left - n_rows
            bytes_left = bytes_left - n_bytes
    return selected_keys
