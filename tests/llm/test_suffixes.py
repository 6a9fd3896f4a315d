"""Tests for suffix sorting and the FM-index against brute-force ranking and substring search."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.llm.fm_index import NO_SYMBOL, FmIndex
from isohyet.llm.suffixes import bucket_pointers

TEXTS = st.lists(st.integers(1, 3), max_size=200)
deterministic_settings = settings(derandomize=True, deadline=None, database=None)


@deterministic_settings
@given(TEXTS, st.none() | st.integers(1, 60))
def test_bucket_pointer_equals_number_of_smaller_suffixes(text, depth):
    suffixes = [text[start:][:depth] for start in range(len(text))]
    expected = [sum(other < suffix for other in suffixes) for suffix in suffixes]
    assert bucket_pointers(np.array(text, np.uint8), depth).tolist() == expected


def test_sort_order_is_unchanged_for_symbols_too_wide_to_pack():
    text = np.random.default_rng(0).integers(0, 3, 5000)
    assert np.array_equal(bucket_pointers(text << 29), bucket_pointers(text))


@deterministic_settings
@given(TEXTS, st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1))
def test_fm_index_locates_every_occurrence(text, phrases):
    text = [1, 2, 3, *text]
    padded = np.array([phrase + [NO_SYMBOL] * (5 - len(phrase)) for phrase in phrases])
    expected = [
        (row, start)
        for row, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(zip(*FmIndex(np.array(text)).find(padded))) == expected
