"""Exact substring deduplication of a corpus using suffix sorting.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer)
is the minimum hash of its substrings of a fixed shorter length. Equal windows have equal anchors,
so the suffix array can be partitioned by anchor. Adjacent windows usually share an anchor and are
shuffled together as one *piece* of text. Hashes are only used for partitioning; the suffix sort
compares the actual bytes to decide whether two windows are equal.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.joins import lookup_join
from isohyet.llm.batches import (
    BATCH_BYTES,
    compute_batch_columns,
    slice_batches,
    passthrough_columns,
    map_batches,
    mix,
    offsets,
    concat_ranges,
    run_starts,
    to_utf8_bytes,
)
from isohyet.llm.spans import merge_spans
from isohyet.llm.suffixes import bucket_pointers
from isohyet.session import get_shuffle_partitions
from isohyet.workspace import ScratchSpace, materialize

MAX_ANCHOR_BYTES = 2**22

_WINDOWS_PER_SCAN = 2**16
# Suffix sorting is fastest when positions fit in 16 bits and the arrays fit in the CPU cache.
_SORT_BYTES = 2**16 - 1
_OUTPUT_FIELDS = "n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    keep: Sequence[str] = ("doc_id",),
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap or are in the same document. Matches
    never cross document boundaries. Returns one row per input row with the ``keep`` columns,
    ``n_bytes``, ``n_removed``, ``spans`` (the merged byte ranges removed) and ``kept`` (the
    remaining text). ``kept`` is binary because a span may split a multi-byte character.

    Null text is treated as empty and a null ID as an ordinary ID. Duplicate rows match each other.
    Other columns are ignored, and empty input produces empty output.

    Each sort is limited to roughly ``max_anchor_bytes``, regardless of text length or frequency.
    """
    keep_cols = passthrough_columns(keep, ["n_bytes", "n_removed", "spans", "kept"])
    # JSON delimits the ID, even a null one, so concatenating it with the text is unambiguous.
    id_json = F.to_json(F.struct("doc_id")).cast("binary")
    keyed_docs = documents.select(
        *keep_cols,
        _digest(F.concat(id_json, to_utf8_bytes())).alias("_owner"),
        to_utf8_bytes().alias("_data"),
    )
    texts = keyed_docs.selectExpr("_owner AS owner", "_data AS data", "1L AS copies")
    with ScratchSpace() as scratch:
        spans = _find_repeated_spans(
            scratch, texts, length, length * 17 // 25, max_anchor_bytes
        )
        by_owner = spans.groupBy(F.col("owner").alias("_owner"))
        owner_spans = materialize(
            by_owner.agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
        )
    docs_with_spans = keyed_docs.join(owner_spans, "_owner", "left")
    return compute_batch_columns(
        docs_with_spans,
        keep_cols,
        [F.col("_data"), F.col("_spans")],
        _remove_spans_batch,
        _OUTPUT_FIELDS,
    )


def _find_repeated_spans(
    scratch: ScratchSpace,
    texts: DataFrame,
    length: int,
    slack: int,
    max_anchor_bytes: int,
) -> DataFrame:
    """Return ``(owner, start, end)`` spans covering all repeated windows in ``texts``.

    Anchors are ``slack`` bytes shorter than windows. The pieces of a skewed anchor are processed
    recursively with longer anchors to split them into smaller groups. At zero slack an anchor
    represents a single window, so its copies are counted rather than collected.
    """
    pieces = scratch.hold(_find_candidate_pieces(scratch, texts, length, slack))
    distinct_pieces = scratch.hold(
        pieces.groupBy("anchor", "data")
        .agg(F.sum("copies").alias("copies"))
        .select("anchor", _digest(F.col("data")).alias("owner"), "data", "copies")
    )
    anchor_sizes = distinct_pieces.groupBy("anchor").agg(
        F.sum(F.octet_length("data")).alias("bytes")
    )
    skewed_anchors = scratch.hold(
        anchor_sizes.filter(F.col("bytes") > max_anchor_bytes).select("anchor")
    )

    if slack and not skewed_anchors.isEmpty():
        skewed_pieces = distinct_pieces.join(skewed_anchors, "anchor", "semi").drop(
            "anchor"
        )
        spans = _find_repeats_by_suffix_sort(
            distinct_pieces.join(skewed_anchors, "anchor", "anti"), length
        ).union(
            _find_repeated_spans(
                scratch, skewed_pieces, length, slack // 17, max_anchor_bytes
            )
        )
    else:
        spans = _find_repeats_by_suffix_sort(distinct_pieces, length)
    spans = scratch.replace(distinct_pieces, spans.withColumnRenamed("owner", "piece"))
    piece_offsets = pieces.select(
        "owner", "offset", _digest(F.col("data")).alias("piece")
    )
    return piece_offsets.join(spans, "piece").selectExpr(
        "owner", "offset + start AS start", "offset + end AS end"
    )


def _find_candidate_pieces(
    scratch: ScratchSpace, texts: DataFrame, length: int, slack: int
) -> DataFrame:
    """Return pieces whose anchor occurs more than once, as only these can contain duplicates."""
    runs = scratch.hold(
        map_batches(
            texts,
            partial(_anchor_batches, length, slack),
            "owner binary, offset int, size int, anchor long, occurrences long",
        )
    )
    anchor_counts = runs.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
    candidate_runs = lookup_join(
        runs, anchor_counts.filter("total > 1").select("anchor"), "anchor", "semi"
    )
    runs_by_owner = candidate_runs.groupBy("owner").agg(
        F.sort_array(F.collect_set(F.struct("offset", "size", "anchor"))).alias("runs")
    )
    return (
        texts.join(scratch.replace(runs, runs_by_owner), "owner")
        .select("owner", "data", "copies", F.inline("runs"))
        .withColumn("data", F.substring("data", F.col("offset") + 1, F.col("size")))
    )


def _find_repeats_by_suffix_sort(pieces: DataFrame, length: int) -> DataFrame:
    partitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "anchor"
    )
    sorted_pieces = partitioned.sortWithinPartitions("anchor")
    return map_batches(
        sorted_pieces,
        partial(_sort_anchor_suffixes, length),
        "owner binary, start int, end int",
    )


def _digest(data: Column) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def _anchor_batches(
    length: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data", BATCH_BYTES):
        row_indices, runs = [], []
        for row_index, text in enumerate(batch["data"].to_pylist()):
            for start in range(0, len(text) - length + 1, _WINDOWS_PER_SCAN):
                chunk = text[start : start + _WINDOWS_PER_SCAN + length - 1]
                runs.append(_anchor_runs(chunk, start, length, slack))
                row_indices.append(row_index)
        if runs:
            owner_indices = np.repeat(row_indices, [len(run[0]) for run in runs])
            starts, sizes, anchors, occurrences = map(np.concatenate, zip(*runs))
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(owner_indices),
                    "offset": starts.astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "anchor": anchors,
                    "occurrences": occurrences
                    * batch["copies"].to_numpy()[owner_indices],
                }
            )


def _anchor_runs(
    text: bytes, offset: int, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's start, size, anchor and the anchor's occurrence count in ``text``."""
    anchor_length = length - slack
    word_size = 8 if anchor_length >= 8 else 1
    words = np.ndarray(
        len(text) - word_size + 1, f"<u{word_size}", text, strides=1
    ).astype(np.uint64)
    hashes = _sliding_reduce(words, word_size, anchor_length, mix).view(np.int64)
    min_hashes = _sliding_reduce(hashes, 1, slack + 1, np.minimum)
    starts = run_starts(min_hashes)
    anchors = min_hashes[starts]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    occurrences = sorted_hashes.searchsorted(
        anchors, "right"
    ) - sorted_hashes.searchsorted(anchors, "left")
    sizes = np.append(starts[1:], len(min_hashes)) - starts + (length - 1)
    return starts + offset, sizes, anchors, occurrences


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _sort_anchor_suffixes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort pieces in small batches, never splitting an anchor group across batches."""
    columns = ("anchor", "owner", "data", "copies")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[c].to_pylist() for c in columns))
    )
    buffer, buffer_bytes = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        pieces = [row[1:] for row in group]
        group_bytes = sum(len(data) for _, data, _ in pieces)
        if buffer and buffer_bytes + group_bytes > _SORT_BYTES:
            yield _find_repeated_windows(length, *zip(*buffer))
            buffer, buffer_bytes = [], 0
        buffer += pieces
        buffer_bytes += group_bytes
    if buffer:
        yield _find_repeated_windows(length, *zip(*buffer))


def _find_repeated_windows(
    length: int, owners: Sequence[bytes], pieces: Sequence[bytes], copies: Sequence[int]
) -> pa.RecordBatch:
    """Bucket suffixes by their first ``length`` bytes and merge duplicate windows into spans."""
    bounds = offsets([len(piece) + 1 for piece in pieces])
    window_counts = np.diff(bounds) - length
    window_starts = concat_ranges(bounds[:-1], window_counts)
    buckets = bucket_pointers(np.frombuffer(b"\0".join(pieces), np.uint8), length)[
        window_starts
    ]
    repeat_starts = window_starts[
        np.bincount(buckets, np.repeat(copies, window_counts))[buckets] > 1
    ]
    starts, ends = merge_spans(repeat_starts, repeat_starts + length)
    piece_indices = np.searchsorted(bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "owner": pa.array(owners, pa.binary()).take(piece_indices),
            "start": (starts - bounds[piece_indices]).astype(np.int32),
            "end": (ends - bounds[piece_indices]).astype(np.int32),
        }
    )


def _remove_spans_batch(texts: pa.Array, found: pa.ListArray) -> tuple:
    flat_spans = found.flatten()
    all_starts = flat_spans.field("start").to_numpy()
    all_ends = flat_spans.field("end").to_numpy()
    bounds = offsets(found.value_lengths().fill_null(0).to_numpy())
    rows = []
    for text, lo, hi in zip(texts.to_pylist(), bounds, bounds[1:]):
        starts, ends = merge_spans(all_starts[lo:hi], all_ends[lo:hi])
        remaining = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        rows.append(
            (len(text), len(text) - len(remaining), list(zip(starts, ends)), remaining)
        )
    return tuple(zip(*rows))
