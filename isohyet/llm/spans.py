"""Utilities for merging and removing half-open text spans."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.llm.batches import let


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``, a sorted array of disjoint ``(start, end)`` ranges."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(data)))

    def extract_segments(content: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start),
        )

    # Casts between binary and string preserve the bytes, even if a multi-byte character is split.
    return F.concat_ws("", let(data, extract_segments).cast("array<string>")).cast(
        "binary"
    )
