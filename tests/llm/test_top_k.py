"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from isohyet.llm import top_k
from isohyet.llm.top_k import quantize, top_inner_products


def make_vectors_df(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors.withColumns(
        {name: F.lit("x") for name in ("length", "band", "score", "floor")}
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def generate_vectors(kind, count=1500):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(count, 3))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return {
        "skewed lengths": directions * rng.lognormal(3, 1.5, (count, 1)),
        "equal lengths": directions * 256,
        "ties and zeros": rng.integers(-1, 2, (count, 3)),
        "beyond doubles": 2**29 + rng.integers(0, 3, (count, 3)),
    }[kind].astype(np.int64)


@pytest.mark.parametrize(
    "kind", ["skewed lengths", "equal lengths", "ties and zeros", "beyond doubles"]
)
def test_search_matches_brute_force(spark, kind):
    rows = list(enumerate(generate_vectors(kind).tolist()))
    actual = top_inner_products(
        make_vectors_df(spark, rows[::7]),
        make_vectors_df(spark, rows),
        5,
        block_rows=150,
    )
    assert sorted(actual.collect()) == list(brute_force_top_k(rows[::7], rows, 5))


@pytest.mark.parametrize("kind", ["skewed lengths", "equal lengths"])
def test_norm_or_coordinate_pruning_skips_most_inner_products(monkeypatch, kind):
    values = generate_vectors(kind, 20_000)
    vectors = top_k._Vectors(
        np.arange(len(values)), values, np.linalg.norm(values, axis=1)
    )
    product_counts = []
    original_products = top_k._products

    def spy_products(queries, items):
        product_counts.append(len(queries.ids) * len(items.ids))
        return original_products(queries, items)

    monkeypatch.setattr(top_k, "_products", spy_products)
    top_k._search(vectors.take(slice(100)), np.zeros(100, np.int64), vectors, 5)
    assert sum(product_counts) < 0.3 * 100 * len(values)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [-5, -5]),
        (2, [3, 1]),
        (2, [3, 1]),
        (3, [9]),
        (4, []),
        (5, [1, 1, 7]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None])]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    expected = brute_force_top_k(dict(valid_rows).items(), valid_rows, 9)
    assert sorted(top_inner_products(vectors_df, vectors_df, 9).collect()) == list(
        expected
    )
    assert top_inner_products(vectors_df, make_vectors_df(spark, []), 3).collect() == []
    assert top_inner_products(make_vectors_df(spark, []), vectors_df, 3).collect() == []
    single_vector_df = make_vectors_df(spark, valid_rows[:1])
    assert top_inner_products(single_vector_df, single_vector_df, 3).collect() == []


def test_candidates_with_duplicate_ids_are_distributed_across_blocks(
    spark, monkeypatch
):
    original_search_tile = top_k._search_tile

    def search_tile_with_size_check(tile, k):
        if tile.num_rows > 200:
            raise AssertionError(f"a tile has {tile.num_rows} rows")
        return original_search_tile(tile, k)

    monkeypatch.setattr(top_k, "_search_tile", search_tile_with_size_check)
    rows = [(0, [1, 2]), *[(7, [3, 1])] * 1000]
    actual = top_inner_products(
        make_vectors_df(spark, rows[:1]),
        make_vectors_df(spark, rows),
        2,
        block_rows=100,
    )
    assert sorted(actual.collect()) == [(0, 1, 7, 5), (0, 2, 7, 5)]


def test_rejects_inner_products_that_overflow_int64(spark):
    overflow_df = make_vectors_df(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(overflow_df, overflow_df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        [0.999, -0.001, 0.0],
        [1.0, float("nan")],
        [float("-inf")],
        [1.0, None],
        None,
    ]
    vectors = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    actual = vectors.select(quantize(F.col("embedding"))).collect()
    assert [row[0] for row in actual] == [[255, -1, 0], None, None, None, None]
