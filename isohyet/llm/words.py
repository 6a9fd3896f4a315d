"""Split a batch of texts into lower-case words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from isohyet.llm.batches import offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """A batch's dictionary-encoded words, in order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    # Byte offsets of the words and texts, relative to the start of the batch.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.BinaryArray, separators: bytes) -> Words:
    """Split texts on runs of ``separators``, which include the space, lower-casing ASCII only."""
    raw_texts = texts.to_pylist()
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = b" ".join([b"", *raw_texts, b""]).translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = map(
        pa.py_buffer, (offsets(ends - starts), normalized.translate(None, b" "))
    )
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    encoded = words.dictionary_encode()
    text_starts = offsets([len(text) + 1 for text in raw_texts])
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        ends,
        text_starts,
    )
