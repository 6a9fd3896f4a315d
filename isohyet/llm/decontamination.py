"""Detect benchmark contamination in training documents using one FM-index per shard."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.batches import (
    compute_batch_columns,
    passthrough_columns,
    offsets,
    concat_ranges,
    to_utf8_bytes,
)
from isohyet.llm.fm_index import NO_SYMBOL, FmIndex
from isohyet.llm.spans import merge_spans, remove_spans
from isohyet.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from isohyet.workspace import ScratchSpace, materialize

SHARD_BYTES = 2**21
BENCHMARK_BYTES_PER_PASS = 2**23

_SPANS_SCHEMA = "array<struct<first_word: int, n_words: int, start: int, end: int>>"
_OUTPUT_FIELDS = f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"

# Terminates each document in a shard's index. Word symbols start after this value.
_END_OF_DOCUMENT = 1


class _BenchmarkNgrams(NamedTuple):
    """Distinct benchmark n-grams as rows of word ids, with the items that contain each one."""

    vocabulary: pa.Array
    windows: np.ndarray
    item_ids: pa.ListArray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Flag every word in an n-gram of ``window`` words that also occurs in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``benchmark`` has ``item_id`` and ``text``; items shorter than the window must match in full.
    Each input row, including duplicates, produces the ``keep`` columns and:

    - ``n_words`` and ``n_hit``: the total and flagged word counts;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``spans``: the maximal flagged runs, in words and as byte offsets ``start`` and ``end``;
    - ``clean_text``: the text with those spans removed.

    A null text has no words and stays null. Items with a null id flag words but are not listed,
    and an empty benchmark flags nothing. A text larger than ``shard_bytes`` gets its own shard.
    Other columns are ignored, and empty input returns an empty result.

    Shards are indexed in the task that reads them, so the corpus is not shuffled. The benchmark is
    sent to the tasks; if it exceeds ``benchmark_bytes_per_pass``, it is split into chunks with one
    pass each. Each pass materializes its result for the next, and only the last of these
    intermediate tables remains after the call.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    benchmark_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_passes = benchmark_bytes // benchmark_bytes_per_pass + 1

    keep_cols = passthrough_columns(
        keep, ["n_words", "n_hit", "item_ids", "spans", "clean_text"]
    )
    input_cols = list(dict.fromkeys([*keep_cols, "text"]))
    flagged_df = documents.select(
        *input_cols,
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
    )

    def run_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        chunk_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_passes) == pass_idx
        )
        batch_fn = partial(
            _mark_shard, _build_benchmark_ngrams(chunk_df.toArrow(), window)
        )
        inputs = [to_utf8_bytes(), F.col("item_ids"), F.col("spans")]
        return compute_batch_columns(
            df, input_cols, inputs, batch_fn, _OUTPUT_FIELDS, shard_bytes
        )

    with ScratchSpace() as scratch:
        for pass_idx in range(2, n_passes):
            flagged_df = scratch.replace(flagged_df, run_pass(flagged_df, pass_idx))
        if n_passes > 1:
            flagged_df = materialize(run_pass(flagged_df, 1))
    flagged_df = run_pass(flagged_df, 0)

    n_hit = F.aggregate(
        "spans.n_words", F.lit(0).cast("long"), lambda total, n: total + n
    )
    remainder = remove_spans(to_utf8_bytes(), F.col("spans")).cast("string")
    clean_text = F.when(F.col("text").isNotNull(), remainder)
    return flagged_df.select(
        *keep_cols,
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "spans",
        clean_text.alias("clean_text"),
    )


def _build_benchmark_ngrams(items: pa.Table, window: int) -> _BenchmarkNgrams:
    words = split_words(items["text"], ASCII_NON_ALPHANUMERIC)
    lengths = np.diff(words.bounds)
    ngrams_per_item = np.maximum(lengths - window + 1, lengths > 0)
    item_idx = np.repeat(np.arange(len(lengths)), ngrams_per_item)
    starts = concat_ranges(words.bounds[:-1], ngrams_per_item)
    ngrams = np.full((len(starts), window), NO_SYMBOL, np.int32)
    for column in range(window):
        has_word = column < lengths[item_idx]
        ngrams[has_word, column] = words.ids[starts[has_word] + column]
    ngrams, inverse, counts = np.unique(
        ngrams, axis=0, return_inverse=True, return_counts=True
    )
    item_ids = (
        items["item_id"].combine_chunks().take(item_idx[np.argsort(inverse.ravel())])
    )
    return _BenchmarkNgrams(
        words.vocabulary, ngrams, pa.ListArray.from_arrays(offsets(counts), item_ids)
    )


def _mark_shard(
    phrases: _BenchmarkNgrams,
    texts: pa.Array,
    earlier_items: pa.ListArray,
    earlier_spans: pa.ListArray,
) -> tuple:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    ngram_indices, positions = _find_occurrences(phrases, words)
    doc_offsets = words.bounds + np.arange(len(words.bounds))

    item_ids = [set(ids) for ids in earlier_items.to_pylist()]
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    for doc_idx, ngram_idx in np.unique(
        np.column_stack([doc_indices, ngram_indices]), axis=0
    ):
        item_ids[doc_idx].update(phrases.item_ids[ngram_idx].as_py())

    prev_spans = earlier_spans.flatten()
    prev_doc_offsets = np.repeat(
        doc_offsets[:-1], earlier_spans.value_lengths().to_numpy()
    )
    starts = np.append(
        positions, prev_doc_offsets + prev_spans.field("first_word").to_numpy()
    )
    lengths = (phrases.windows[ngram_indices] != NO_SYMBOL).sum(axis=1)
    ends = starts + np.append(lengths, prev_spans.field("n_words").to_numpy())
    spans = _spans_by_text(words, doc_offsets, *merge_spans(starts, ends))
    return np.diff(words.bounds), [sorted(ids - {None}) for ids in item_ids], spans


def _find_occurrences(
    phrases: _BenchmarkNgrams, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Index and search a shard, returning the n-gram index and symbol position of each match."""
    first_symbol = _END_OF_DOCUMENT + 1
    index = FmIndex(
        np.insert(words.ids + first_symbol, words.bounds[1:], _END_OF_DOCUMENT)
    )
    shard_word_ids = pc.index_in(phrases.vocabulary, words.vocabulary)
    symbols = np.append(
        pc.add(shard_word_ids, first_symbol).fill_null(0).to_numpy(), NO_SYMBOL
    )
    ngrams = symbols.astype(np.int32)[phrases.windows]
    candidates = np.flatnonzero(ngrams.all(axis=1))
    matches, positions = index.find(ngrams[candidates])
    return candidates[matches], positions


def _spans_by_text(
    words: Words, doc_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert shard-level symbol spans to per-document word and byte offsets."""
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    fields = {
        "first_word": starts - doc_offsets[doc_indices],
        "n_words": ends - starts,
        "start": words.starts[starts - doc_indices] - words.text_starts[doc_indices],
        "end": words.ends[ends - doc_indices - 1] - words.text_starts[doc_indices],
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(starts, doc_offsets), spans)
