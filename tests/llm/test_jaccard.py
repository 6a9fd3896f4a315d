"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from isohyet.llm.components import find_connected_components
from isohyet.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_pairs
from isohyet.llm.overlap import choose_size_boundary, find_overlapping_sets
from isohyet.workspace import ScratchSpace
from tests.cluster_like import NO_BROADCAST_CONF
from tests.llm.corpora import make_documents_df, generate_text, generate_words

CONFLICTING_COLUMNS = ("n_shingles", "component_id", "digest", "row", "set_id")


def compute_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold_percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    sliding_window_words = generate_words(2, 400)
    generated_texts = [
        *(
            apply_random_edits(generate_text(1, 90), seed, seed % 4)
            for seed in range(70)
        ),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 200, 7)
        ),
        *(generate_text(seed, 1 + seed % 7, vocabulary=3) for seed in range(60)),
        *(
            f"{generate_text(3, 12)} {generate_text(seed, 40)}"
            for seed in range(100, 115)
        ),
        # Threshold cases: 17 of 20 shared shingles is exactly 85%; 16 of 19 is just below.
        *(generate_text(4, count) for count in (20, 23)),
        *(generate_text(5, count) for count in (19, 22)),
        *(apply_random_edits(generate_text(6, 6000), seed, 30) for seed in range(2)),
        *(None, "", " \t\n", "One two", "one\vTWO ", "É a", "é a", "a\0b", "a\xa0b"),
    ]
    random.Random(0).shuffle(generated_texts)
    return dict(enumerate(generated_texts, start=-5))


@pytest.mark.parametrize("width, percent, block_sets", [(4, 85, 8), (5, 80, 256)])
def test_components_match_brute_force(
    spark, settings, texts, width, percent, block_sets
):
    sets = {doc_id: compute_shingles(text, width) for doc_id, text in texts.items()}
    roots = find_component_roots(sets, brute_force_similar_pairs(sets, percent))
    with settings(NO_BROADCAST_CONF):
        corpus = make_documents_df(spark, texts.items(), CONFLICTING_COLUMNS)
        actual = jaccard_components(corpus, width, percent, block_sets).collect()
    assert sorted(actual) == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)
    ]


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark, texts):
    sets = {doc_id: compute_shingles(text, 2) for doc_id, text in texts.items()}
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    members, edges = jaccard_pairs(
        make_documents_df(spark, texts.items()), 2, 50, block_sets=16
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 50
    )
    assert sorted(edges.collect()) == [
        (*pair, similarity) for pair, similarity in sorted(expected.items())
    ]
    assert all(
        row.set_id == min_id_by_set.get(sets[row.doc_id], row.doc_id)
        for row in members.collect()
    )


def test_handles_duplicate_and_null_ids(spark):
    duplicate_text = generate_text(1, 30)
    other_text = generate_text(2, 20)
    rows = [
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
        (None, duplicate_text),
        (4, other_text),
        (9, other_text),
        (7, None),
    ]
    actual = jaccard_components(make_documents_df(spark, rows)).collect()
    expected = [
        (3, 26, 3),
        (3, 26, 3),
        (4, 26, 3),
        (None, 26, None),
        (4, 16, 4),
        (9, 16, 4),
    ]
    assert Counter(actual) == Counter([*expected, (7, 0, 7)])


@pytest.mark.parametrize("max_broadcast_ids", [-1, 100])
def test_deduplication_keeps_one_row_per_component(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr("isohyet.llm.jaccard.MAX_BROADCAST_IDS", max_broadcast_ids)
    text = generate_text(1, 60)
    rows = [(3, text), (3, text), (4, f"{text} more"), (None, text), (5, ""), (6, "")]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, CONFLICTING_COLUMNS)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, None, 5, 6]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("boundary", [0, 1, 25, 60])
def test_overlaps_are_independent_of_size_boundary(boundary):
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.choice(25, 2 + n // 8, replace=False)) for n in range(60)]
    actual = {
        (int(match), set_index)
        for set_index, matches in find_overlapping_sets(sets, boundary)
        for match in matches
    }
    pairs = combinations(range(60), 2)
    assert actual == {
        (a, b) for a, b in pairs if len(np.intersect1d(sets[a], sets[b])) >= 2
    }


def test_size_boundary_balances_subset_enumeration_and_scan_costs():
    small_overlapping_sets = [np.array([0, n]) for n in range(1, 101)]
    large_disjoint_sets = [np.arange(n, n + 500) for n in (1000, 2000)]
    assert choose_size_boundary(small_overlapping_sets + large_disjoint_sets) == 100


def test_long_path_graph_with_random_ids_is_one_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = spark.createDataFrame(
        list(zip(nodes, nodes[1:])), "left_id long, right_id long"
    )
    with ScratchSpace() as scratch:
        assert sorted(find_connected_components(scratch, edges).collect()) == [
            (n, 0) for n in range(1, 200)
        ]
