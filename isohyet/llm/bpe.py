"""Byte-level BPE encoding and decoding with a tokenization automaton."""

import hashlib
import json
import os
import sys
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from isohyet.llm.batches import compute_batch_columns, offsets, to_utf8_bytes
from isohyet.llm.token_automaton import TokenAutomaton

# Suffixes that byte-level tokenizers split off together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordSplitter:
    """Splits texts into words, matching the ``tokenizers`` library's byte-level pre-tokenizer.

    A word is a contraction, or a run of letters, numbers or other symbols with at most one leading
    space. A whitespace run is a separate word, excluding its last character if a word follows.
    """

    def __init__(self) -> None:
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = codes.tobytes().decode("utf-32-le", "surrogatepass")
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._kinds = np.full(len(characters), _OTHER, np.uint8)
        for kind, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
        ):
            # regex may use a newer Unicode version, so check recent characters against tokenizers.
            matches = regex.findall(pattern, characters)
            self._kinds[
                [ord(c) for c in matches if c.isalnum() or len(split(f"!{c}")) > 1]
            ] = kind

    def __call__(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words in order as bytes, and each text's offset into that array."""
        padded = "".join([*texts, "   "])
        codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        kinds = self._kinds.take(codes)
        text_starts = offsets([len(text) for text in texts])
        is_text_start = np.zeros(len(codes), bool)
        is_space = kinds == _SPACE
        is_text_start[text_starts] = True

        is_word_start = is_text_start.copy()
        is_word_start[1:] |= (kinds[1:] != kinds[:-1]) & (codes[:-1] != ord(" "))
        is_word_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:]
        apostrophes = np.flatnonzero(is_word_start & (codes == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, start=1):
                matches = matches[
                    (codes[matches + i] == ord(letter)) & ~is_text_start[matches + i]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        word_bounds = np.flatnonzero(is_word_start[: text_starts[-1] + 1])
        data = padded.encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [None, pa.py_buffer(byte_offsets[word_bounds]), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_bounds) - 1, buffers)
        return words, word_bounds.searchsorted(text_starts)


class Tokenizer:
    """A byte-level BPE tokenizer, compiled once from ``tokenizer.json`` and sent to executors."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        model = config["model"]
        byte_decoder = _byte_level_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        self.split = WordSplitter()
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            to_bytes(t): n
            for t, n in model["vocab"].items()
            if t not in self.special_ids
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.automaton = TokenAutomaton(
            vocab, [(to_bytes(u), to_bytes(v)) for u, v in merges]
        )
        labels = {n: label for label, n in vocab.items()}
        labels |= {n: content.encode() for content, n in self.special_ids.items()}
        self.labels = pa.array(
            [labels.get(n, b"") for n in range(max(labels) + 1)], pa.binary()
        )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each text, returning the ``keep`` columns and ``token_ids`` for every input row.

    No special tokens are added, but any that appear literally in a text are encoded as such. Null
    or empty texts produce no tokens, and nothing is truncated. Other columns are ignored, and
    empty input returns an empty result.
    """
    batch_fn = partial(_encode_texts, tokenizer)
    return compute_batch_columns(
        documents, keep, [to_utf8_bytes()], batch_fn, "token_ids array<int>"
    )


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from ``token_ids``.

    Special tokens decode to their literal strings. Null ids, unknown ids and null lists decode to
    an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    batch_fn = partial(_decode_ids, tokenizer.labels)
    return compute_batch_columns(
        encoded_df, keep, [F.col("token_ids")], batch_fn, "text string"
    )


def round_trip(
    documents: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    ids: bool = True,
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one step, using one Python worker instead of two.

    Returns the ``keep`` columns, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers), ``decoded_sha256``, ``round_trips`` and, if ``ids`` is true, ``token_ids``.
    """
    fields = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, round_trips boolean"
    )
    fields += ", token_ids array<int>" if ids else ""
    batch_fn = partial(_encode_and_decode, tokenizer, ids)
    return compute_batch_columns(documents, keep, [to_utf8_bytes()], batch_fn, fields)


def _encode_and_decode(tokenizer: Tokenizer, with_ids: bool, texts: pa.Array) -> list:
    (token_ids,) = _encode_texts(tokenizer, texts)
    (decoded,) = _decode_ids(
        tokenizer.labels, pa.array(token_ids, pa.list_(pa.int32()))
    )
    decoded = [text.encode() for text in decoded]
    columns = [
        [len(ids) for ids in token_ids],
        [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in token_ids],
        [hashlib.sha256(text).hexdigest() for text in decoded],
        [
            original == restored
            for original, restored in zip(texts.to_pylist(), decoded)
        ],
    ]
    return [*columns, token_ids] if with_ids else columns


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> tuple:
    """Split texts on special tokens, then into words, and encode each distinct word once."""
    special_tokens = sorted(tokenizer.special_ids, key=len, reverse=True)
    special_re = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )
    split_texts = [
        special_re.split(text.decode(errors="replace")) for text in texts.to_pylist()
    ]

    words, bounds = tokenizer.split(
        [part for parts in split_texts for part in parts[::2]]
    )
    distinct = words.dictionary_encode()
    tokens = tokenizer.automaton.encode(distinct.dictionary.to_pylist()).take(
        distinct.indices
    )
    part_tokens = iter(
        np.split(tokens.values.to_numpy(), tokens.offsets.to_numpy()[bounds[1:-1]])
    )

    def to_ids(index: int, part: str) -> np.ndarray:
        return (
            np.int32([tokenizer.special_ids[part]]) if index % 2 else next(part_tokens)
        )

    return (
        [
            np.concatenate([to_ids(*item) for item in enumerate(parts)])
            for parts in split_texts
        ],
    )


def _decode_ids(labels: pa.Array, token_ids: pa.ListArray) -> tuple:
    ids = token_ids.values.fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(labels)))
    bounds = token_ids.offsets.to_numpy()
    token_bytes = labels.take(valid_ids[bounds[0] : bounds[-1]]).fill_null(b"")
    text_bytes = pc.binary_join(
        pa.ListArray.from_arrays(bounds - bounds[0], token_bytes), b""
    )
    return ([text.decode(errors="replace") for text in text_bytes.to_pylist()],)


def _byte_level_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (256 and up) to non-printable bytes."""
    unprintable = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, start=256))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalization or affixes is supported"
        )
