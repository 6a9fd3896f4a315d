"""Tests for repeated-passage removal against a brute-force count of sliding byte windows."""

from collections import Counter
from itertools import groupby

import pytest
from xxhash import xxh3_128_intdigest

from isohyet.llm.repeats import remove_repeats
from tests.cluster_like import NO_BROADCAST_CONF
from tests.llm.corpora import make_documents_df, generate_text

CONFLICTING_COLUMNS = ("kept", "spans", "owner", "data", "_data", "n_bytes")


def brute_force_remove_repeats(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_window(data, start):
        return xxh3_128_intdigest(data[start : start + length])

    counts = Counter(
        hash_window(data, n)
        for _, data in encoded
        for n in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        removal_mask, span_end = [], 0
        for start in range(len(data)):
            span_end = (
                start + length if counts[hash_window(data, start)] > 1 else span_end
            )
            removal_mask.append(start < span_end)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def make_edge_case_rows(length):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 15000)
    texts = [
        *(
            f"{generate_text(n, 70)} {passage[n : 700 + 3 * n]} {generate_text(-n, 70)}"
            for n in range(10, 50)
        ),
        *(
            f"{delimiter}{generate_text(3, 300)[:length]}{delimiter}"
            for delimiter in "<>"
        ),
        *(
            f"{delimiter}{generate_text(4, 300)[: length - 1]}{delimiter}"
            for delimiter in "<>"
        ),
        "x" * length,
        "y" * (length + 1),
        "ab " * 500,
        f"é{'ü€' * 90}{generate_text(5, 90)}é",
        f"©{'ü€' * 90}{generate_text(5, 90)}è",
        f"{generate_text(6, 100)} | {generate_text(6, 100)}",
        long_text,
        long_text[65_300:65_900],
        None,
        "",
        "\0" * 3,
    ]
    duplicate_row = (900, generate_text(7, 100))
    null_id_row = (None, generate_text(8, 100))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (900, generate_text(9, 100)),
        null_id_row,
        (None, passage),
    ]


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(400, 2**22), (400, 1500), (7, 2**22)]
)
def test_removal_matches_brute_force(spark, settings, length, max_anchor_bytes):
    rows = make_edge_case_rows(length)
    with settings(NO_BROADCAST_CONF):
        corpus = make_documents_df(spark, rows, CONFLICTING_COLUMNS)
        actual = remove_repeats(
            corpus, length, max_anchor_bytes=max_anchor_bytes
        ).collect()
    actual_counts = Counter(
        (*row[:3], tuple(row.spans), bytes(row.kept)) for row in actual
    )
    assert actual_counts == Counter(brute_force_remove_repeats(rows, length))


def test_spans_from_null_id_rows_are_not_applied_to_other_documents(spark):
    short_text = generate_text(1, 200)[:399]
    rows = [(5, short_text), (None, f"5:{short_text}"), (None, f"5:{short_text}")]
    actual = remove_repeats(make_documents_df(spark, rows), 400).collect()
    actual_counts = Counter(
        (row.doc_id, row.n_removed, len(row.spans), bytes(row.kept)) for row in actual
    )
    assert actual_counts == {(5, 0, 0, short_text.encode()): 1, (None, 401, 1, b""): 2}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
