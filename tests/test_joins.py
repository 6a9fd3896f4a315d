"""Tests for joins on skewed and unevenly sized inputs."""

from pyspark.sql import functions as F

from isohyet import joins
from tests.builders import make_df, collect_sorted_rows
from tests.cluster_like import NO_BROADCAST_CONF, SMALL_PARTITIONS_CONF


def make_skewed_df(spark, value_column, n_rows):
    """Build a DataFrame where half the rows have join key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    return spark.range(n_rows, numPartitions=8).select(
        key.alias("key"), F.col("id").alias(value_column)
    )


def test_lookup_join_splits_hot_key_when_too_large_to_broadcast(spark, settings):
    skewed = make_skewed_df(spark, "a", 400_000)
    lookup = make_skewed_df(spark, "b", 1000).groupBy("key").agg(F.max("b"))

    def count_hot_key_rows_per_partition(joined):
        pdf = joined.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        return pdf[pdf.key == 0].task.value_counts()

    with settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        baseline_counts = count_hot_key_rows_per_partition(
            skewed.join(lookup, "key", "left")
        )
        split_counts = count_hot_key_rows_per_partition(
            joins.lookup_join(skewed, lookup, "key")
        )
    assert baseline_counts.max() == split_counts.sum() == 200_000
    assert split_counts.max() < 50_000


def test_tiled_join_matches_inner_join(spark):
    left = make_skewed_df(spark, "a", 300)
    right = make_skewed_df(spark, "b", 90)
    tiled = joins.tiled_join(left, right, ["key"], tile_rows=4)
    assert collect_sorted_rows(tiled) == collect_sorted_rows(left.join(right, "key"))


def test_tiled_join_handles_too_many_hot_keys_to_broadcast(spark, settings):
    left = make_skewed_df(spark, "a", 300)
    right = make_skewed_df(spark, "b", 90)
    with settings(NO_BROADCAST_CONF):
        tiled = joins.tiled_join(left, right, ["key"], tile_rows=2)
        assert collect_sorted_rows(tiled) == collect_sorted_rows(
            left.join(right, "key")
        )


def test_tiled_half_join_generates_just_over_half_of_all_pairs(spark):
    left = spark.range(400).select(
        (F.col("id") * 0).alias("key"), F.col("id").alias("a")
    )
    pairs = joins.tiled_half_join(left, left.toDF("key", "b"), ["key"], tile_rows=50)
    assert pairs.count() < 0.58 * 400**2
    unordered_pairs = pairs.where("a < b OR NOT mirrored").select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    assert (
        unordered_pairs.count() == unordered_pairs.distinct().count() == 400 * 399 // 2
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    pairs = joins.tiled_join(
        make_skewed_df(spark, "a", 4000), make_skewed_df(spark, "b", 4000), ["key"]
    )
    partition_sizes = [
        n for _, n in collect_sorted_rows(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_null_safe_filter_matches_null_keys(spark):
    left = make_df(spark, [(None, 1), ("a", None), ("a", 2)], "name string, n int")
    right = make_df(spark, [(None, 1), (None, 1), ("a", 3)], "name string, n int")
    assert collect_sorted_rows(
        joins.null_safe_filter_by_key(left, right, left.columns, "semi")
    ) == [(None, 1)]
    assert joins.null_safe_filter_by_key(left, right, left.columns, "anti").count() == 2
