"""Test the tokenization automaton against naive BPE merging and the tokenizers library."""

import os
import random
from collections import Counter
from itertools import accumulate, product

import pytest
import tokenizers

from isohyet.llm import bpe
from isohyet.llm.token_automaton import TokenAutomaton
from tests.llm.corpora import make_documents_df, generate_text

TEXTS = [
    None,
    "",
    "It's  what they'LL've  said:\n\n  3.14159 <|endoftext|><|endoftext|> <|endof text|> \t\r\n",
    "naïve 東京 🙂👍🏽 \x00\x1c\x1f\x85\xa0᠎ ​﻿  ٣٤ x́ ",
    "a" * 5001,
    "=" * 999 + "-" * 1001 + " " * 300 + "0" * 77,
    "".join(random.Random(0).choices("abcdehilnorst", k=20_000)),
    "".join(random.Random(1).choices("ab .'s\n1é€", k=20_000)),
    generate_text(1, 100_000),
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer(bpe.default_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(bpe.default_tokenizer_path())


def apply_merges_in_order(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        position = 0
        while position < len(tokens) - 1:
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [left + right]
            position += 1
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    known_tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            known_tokens, [1 / len(token) ** 2 for token in known_tokens], k=2
        )
        if left + right not in known_tokens:
            merges.append((left, right))
            known_tokens.append(left + right)
    vocab = [*(bytes([byte]) for byte in range(256)), *known_tokens[2:]]
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    words = [
        bytes(letters)
        for length in range(10)
        for letters in product(b"ab", repeat=length)
    ]
    for word, token_ids in zip(words, automaton.encode(words).to_pylist(), strict=True):
        assert [vocab[token_id] for token_id in token_ids] == apply_merges_in_order(
            word, merges
        )


def test_pre_tokenization_matches_library_for_every_character(tokenizer, library):
    characters = (chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000)
    text = "".join(f"a{character}1{character}!" for character in characters)
    expected = {start for _, (start, _) in library.pre_tokenizer.pre_tokenize_str(text)}
    words = tokenizer.split([text])[0].to_pylist()
    actual = set(accumulate((len(word.decode()) for word in words[:-1]), initial=0))
    assert sorted({ord(text[start // 5 * 5 + 1]) for start in actual ^ expected}) == []


def test_words_do_not_cross_text_boundaries(tokenizer, library):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nlsé1!", repeat=length)
    ]
    words, offsets = tokenizer.split(texts)
    words = [word.decode() for word in words.to_pylist()]
    for text, word_start, word_end in zip(texts, offsets, offsets[1:]):
        spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert words[word_start:word_end] == [text[start:end] for start, end in spans]


def test_token_ids_match_library_and_round_trip(spark, tokenizer, library):
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), (None, "no id")]
    encoded = bpe.encode(
        make_documents_df(spark, rows, clashing=["token_ids"]), tokenizer
    )
    actual = bpe.decode(encoded, tokenizer, keep=encoded.columns).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.text) for row in actual
    ) == Counter(
        (
            doc_id,
            tuple(library.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for doc_id, text in rows
    )


def test_decode_tolerates_malformed_token_ids(spark, tokenizer, library):
    truncated_ids = library.encode("東京").ids[:-1]
    rows = [(1, truncated_ids), (2, None), (3, [64, None, -1, 99_999, 65])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(
        1
    )
    expected = [(1, library.decode(truncated_ids)), (2, ""), (3, "ab")]
    assert sorted(bpe.decode(encoded, tokenizer).collect()) == expected


def test_empty_input_and_empty_text_round_trip(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
    encoded_empty_text = bpe.encode(make_documents_df(spark, [(1, "")]), tokenizer)
    assert bpe.decode(encoded_empty_text, tokenizer).collect() == [(1, "")]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
