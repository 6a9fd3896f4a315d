"""Tests for benchmark contamination detection against brute-force word n-gram matching."""

import re
from collections import Counter
from pathlib import Path

import pytest

from isohyet.llm.decontamination import find_contamination
from isohyet.workspace import get_shared_dir
from tests.llm.corpora import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    generate_words,
)

BENCHMARK_ITEMS = [
    (2, generate_text(1, 30)),
    (10, generate_text(1, 14)),
    (10, generate_text(1, 14)),
    (3, "Short, ÉLAN item!"),
    (4, generate_text(2, 40, vocabulary=2)),
    (None, generate_text(3, 12)),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    f"{generate_text(9, 20)} {generate_text(1, 30).upper()} {generate_text(10, 20)}",
    " -- ".join(generate_words(1, 30)[15:25]),
    generate_text(1, 9),
    generate_text(1, 5),
    " ".join(generate_words(1, 30)[5:12]),
    "short Élan item",
    "short élan item",
    generate_text(4, 30_000, vocabulary=2),
    generate_text(3, 12),
    None,
    "",
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(doc_id, text):
    words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        width = min(len(item_words), 10)
        ngrams = {
            item_words[n : n + width]
            for n in range(len(item_words) - width + 1)
            if width
        }
        for start in (n for n in range(len(words)) if words[n : n + width] in ngrams):
            matched_positions.update(range(start, start + width))
            matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_item_ids - {None}))),
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 100, "benchmark_bytes_per_pass": 200}]
)
def test_contamination_matches_brute_force(spark, options):
    corpus = make_documents_df(
        spark, ROWS, clashing=("spans", "item_ids", "n_hit", "item_id")
    )
    actual = find_contamination(
        corpus, make_benchmark_df(spark, BENCHMARK_ITEMS), **options
    ).collect()
    actual_counts = Counter((*row[:3], tuple(row.item_ids)) for row in actual)
    assert actual_counts == Counter(brute_force_contamination(*row) for row in ROWS)
    assert all(len(split(row.clean_text)) == row.n_words - row.n_hit for row in actual)


def test_multiple_passes_retain_only_one_materialized_table(spark):
    def list_success_markers():
        return set(Path(get_shared_dir(spark)).rglob("_SUCCESS"))

    markers_before = list_success_markers()
    benchmark_df = make_benchmark_df(spark, [(n, f"item {n}") for n in range(4)])
    corpus = make_documents_df(spark, [(1, "item 0 item 1 item 2 item 3 and more")])
    result_df = find_contamination(corpus, benchmark_df, benchmark_bytes_per_pass=7)
    assert len(list_success_markers() - markers_before) == 1
    assert result_df.select("n_hit", "item_ids").collect() == [(8, list("0123"))]


def test_adjacent_matches_are_removed_as_one_span(spark):
    corpus = make_documents_df(
        spark, [(1, "Ça va: a b, C d e f! Rest a b."), (2, None)]
    )
    result_df = find_contamination(
        corpus, make_benchmark_df(spark, [(1, "a b c"), (2, "d e f")]), window=3
    )
    contaminated_row, null_text_row = result_df.sort("doc_id").collect()
    assert (contaminated_row.spans, contaminated_row.clean_text) == (
        [(2, 6, 8, 20)],
        "Ça va: ! Rest a b.",
    )
    assert null_text_row.clean_text is None
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, 2, 0, [], [], "a b")]
