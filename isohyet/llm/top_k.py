"""Exact top-k inner-product search over buckets of similar norm (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Given a lower bound on a query's k-th
best score, a bucket's maximum norm yields a *local threshold* for the cosine. If it exceeds 1, the
bucket is skipped. Otherwise candidates are pruned by norm or by one coordinate of their direction,
whichever is more selective, and the remaining inner products are computed exactly.

The Spark job applies the same pruning at a coarser level: vectors are grouped into norm bands, and
a query is routed only to the blocks of bands that can beat its scores against the seed vectors,
which are those with the largest norms.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.llm.batches import compute_batch_columns, concat_ranges
from isohyet.session import create_empty_df, get_shuffle_partitions
from isohyet.workspace import ScratchSpace, materialize

BLOCK_ROWS = 8192
BUCKET_ROWS = 512

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_LENGTH_RATIO = 1.25
_SEED_ROWS = 512
_QUERY_BATCH_SIZE = 2048
# Relax bounds by this much so that rounding error never prunes a tie.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(field[rows] for field in self))


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Vectors with the query's own id are
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped.
    Vectors with fewer dimensions are zero-padded. Duplicate candidates can occupy several ranks,
    while queries are deduplicated by id, keeping the minimum vector. Raises ValueError if an inner
    product could overflow 64 bits. Other columns are ignored, and an empty input returns no rows.

    Each task holds about ``block_rows`` queries and as many candidates, even if they share an id.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    with ScratchSpace() as scratch:
        indexed = _filter_valid_vectors(vectors).withColumn(
            "row", F.monotonically_increasing_id()
        )
        items = scratch.hold(_add_norm_and_band(indexed))
        unique_queries = _add_norm_and_band(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        # Norms grow geometrically from band to band, so there are at most a few hundred to collect.
        bands = items.groupBy("band").agg(
            F.max("length"), F.ceil(F.count("*") / block_rows)
        )
        bands = bands.collect()
        n_queries, max_query_norm = unique_queries.agg(
            F.count("*"), F.max("length")
        ).first()
        if not bands or not n_queries:
            return create_empty_df(spark, _RESULT_SCHEMA)
        if max_query_norm * max(max_norm for _, max_norm, _ in bands) >= 2**63 * (
            1 - _TOLERANCE
        ):
            raise ValueError("these vectors' products may not fit 64 bits")

        seeds = _to_vectors(
            items.sort(F.desc("length"), "vec_id").limit(_SEED_ROWS + k).toArrow()
        )
        inputs = [F.col("vector"), F.col("vec_id")]
        unique_queries = compute_batch_columns(
            unique_queries,
            unique_queries.columns,
            inputs,
            partial(_score_lower_bounds, seeds, k),
            "floor long",
        )
        matches = _search_blocks(
            unique_queries, items, bands, -(-n_queries // block_rows), k
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        top_k = matches.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _add_norm_and_band(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    band = F.floor(F.log(_LENGTH_RATIO, F.col("length") + 1))
    return rows.withColumn("length", F.sqrt(squared_norm)).withColumn("band", band)


def _search_blocks(
    queries: DataFrame, items: DataFrame, bands: list, n_query_blocks: int, k: int
) -> DataFrame:
    """Search each query block against the candidate blocks that its score bounds cannot prune."""
    spark = items.sparkSession
    tile_keys = ("band", "block", "query_block")
    bands = F.broadcast(
        spark.createDataFrame(bands, "band long, longest double, n_blocks long")
    )

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    all_bands = bands.agg(F.collect_list(F.struct(*bands.columns))).scalar()
    query_block = F.pmod(F.xxhash64("vec_id"), n_query_blocks)
    routed_queries = (
        queries.select("vec_id", "vector", "length", "floor", all_bands.alias("bands"))
        .select("vec_id", "vector", "length", "floor", F.inline("bands"))
        .filter(F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col("floor"))
        .withColumns(
            {"query_block": query_block, "block": explode_range(F.col("n_blocks"))}
        )
        .select(*tile_keys, "vec_id", "vector", "floor")
    )
    replicated_items = (
        items.join(bands, "band")
        .withColumn("block", F.pmod(F.xxhash64("row"), F.col("n_blocks")))
        .withColumn("query_block", explode_range(F.lit(n_query_blocks)))
        .select(*tile_keys, "vec_id", "vector", F.lit(None).alias("floor"))
    )
    tiles = (
        routed_queries.union(replicated_items)
        .repartition(get_shuffle_partitions(spark), *tile_keys)
        .groupBy(*tile_keys)
    )
    schema = "query_id long, vec_id long, score long"
    return tiles.applyInArrow(lambda rows: _search_tile(rows, k), schema)


def _score_lower_bounds(
    seeds: _Vectors, k: int, vectors: pa.Array, ids: pa.Array
) -> tuple:
    queries = _to_vectors(pa.table({"vec_id": ids, "vector": vectors}))
    return (_search(queries, np.full(len(ids), _NO_SCORE), seeds, k)[0][:, -1],)


def _search_tile(rows: pa.Table, k: int) -> pa.Table:
    query_rows = rows.filter(rows["floor"].is_valid())
    item_rows = rows.filter(rows["floor"].is_null())
    queries = _to_vectors(query_rows)
    lower_bounds = query_rows["floor"].to_numpy()
    scores, ids = _search(queries, lower_bounds, _to_vectors(item_rows), k)
    matches = np.nonzero((scores > _NO_SCORE) & (scores >= lower_bounds[:, None]))
    columns = [queries.ids[matches[0]], ids[matches], scores[matches]]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_vectors(rows: pa.Table) -> _Vectors:
    lists = rows["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    values = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    values.flat[concat_ranges(np.arange(len(sizes)) * values.shape[1], sizes)] = (
        lists.flatten().to_numpy()
    )
    return _Vectors(rows["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1))


def _search(
    queries: _Vectors, lower_bounds: np.ndarray, items: _Vectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k scores and ids, best first; exact at or above its lower bound."""
    n_dims = min(queries.values.shape[1], items.values.shape[1])
    queries, items = (
        side._replace(values=side.values[:, :n_dims]) for side in (queries, items)
    )
    scores, ids = np.full((2, len(queries.ids), k), _NO_SCORE)
    for bucket in _iter_buckets(items):
        thresholds = np.maximum(lower_bounds, scores[:, -1])
        for rows, candidates in _candidates(queries, thresholds, bucket):
            for start in range(0, len(rows), _QUERY_BATCH_SIZE):
                batch = rows[start : start + _QUERY_BATCH_SIZE]
                products = _products(queries.take(batch), bucket.take(candidates))
                for row in np.flatnonzero(products.max(axis=1) >= thresholds[batch]):
                    query = batch[row]
                    meets_threshold = products[row] >= thresholds[batch[row]]
                    all_scores = np.append(
                        scores[query], products[row, meets_threshold]
                    )
                    all_ids = np.append(
                        ids[query], bucket.ids[candidates[meets_threshold]]
                    )
                    top_k = np.lexsort((all_ids, -all_scores))[:k]
                    scores[query], ids[query] = all_scores[top_k], all_ids[top_k]
    return scores, ids


def _iter_buckets(items: _Vectors) -> Iterator[_Vectors]:
    order = np.argsort(-items.lengths, kind="stable")
    for start in range(0, len(order), BUCKET_ROWS):
        yield items.take(order[start : start + BUCKET_ROWS])


def _candidates(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices with the indices of bucket vectors that may meet their thresholds."""
    query_norms = np.maximum(queries.lengths, 0.5)
    item_norms = np.maximum(bucket.lengths, 0.5)
    min_norm = thresholds / query_norms * (1 - _TOLERANCE)
    n_norm_candidates = np.searchsorted(-item_norms, -min_norm, "right")

    # If a vector is within some angle of the query, their angles to any axis differ by at most
    # that much. A non-positive threshold gives no bound, as a small vector meets it at any angle.
    min_cosine = np.where(thresholds > 0, min_norm / item_norms[0], -1)
    max_angle = np.arccos(np.clip(min_cosine, -1, 1)) + _TOLERANCE
    focus_axes = np.abs(queries.values).argmax(axis=1)
    query_cosines = queries.values[np.arange(len(focus_axes)), focus_axes] / query_norms
    query_angles = np.arccos(np.clip(query_cosines, -1, 1))

    pending = n_norm_candidates > 0
    for axis in np.unique(focus_axes[pending]):
        item_angles = np.arccos(np.clip(bucket.values[:, axis] / item_norms, -1, 1))
        order = np.argsort(item_angles)
        rows = np.flatnonzero(pending & (focus_axes == axis))
        starts = item_angles[order].searchsorted(
            query_angles[rows] - max_angle[rows], "left"
        )
        ends = item_angles[order].searchsorted(
            query_angles[rows] + max_angle[rows], "right"
        )
        prune_by_angle = ends - starts < n_norm_candidates[rows]
        pending[rows[prune_by_angle]] = False
        for same_sign in (query_cosines[rows] < 0, query_cosines[rows] >= 0):
            if (mask := same_sign & prune_by_angle & (starts < ends)).any():
                yield rows[mask], order[starts[mask].min() : ends[mask].max()]
    if pending.any():
        yield np.flatnonzero(pending), np.arange(n_norm_candidates[pending].max())


def _products(queries: _Vectors, items: _Vectors) -> np.ndarray:
    # Doubles are much faster than integers here, and exact while every sum stays below 2**53.
    dtype = (
        np.float64 if queries.lengths.max() * items.lengths.max() < 2**52 else np.int64
    )
    products = (queries.values.astype(dtype) @ items.values.astype(dtype).T).astype(
        np.int64
    )
    products[queries.ids[:, None] == items.ids] = _NO_SCORE
    return products
