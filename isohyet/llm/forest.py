"""A binary random forest classifier, trained and scored using only Spark expressions.

Features are integers from 0 to ``MAX_FEATURE``. Trees are complete and use binary heap indexing:
the root is node 1, and a row goes from node ``n`` to ``2n + 1`` if its feature exceeds the node's
threshold and to ``2n`` otherwise. A node without a useful split sends every row to ``2n``.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.workspace import ScratchSpace

MAX_FEATURE = 31

# CDF of Poisson(1), which models how many times a row is drawn into a bootstrap sample.
_POISSON_CDF = list(accumulate(exp(-1) / factorial(k) for k in range(6)))
_Histogram = dict[int, list[tuple[int, int, int]]]


@dataclass
class Forest:
    """Each node's split and positive-class fraction, in flat arrays indexed by tree and node."""

    n_trees: int
    depth: int
    feature: list[int]
    threshold: list[int]
    share: list[float]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability, averaged over all trees.

        ``features`` is evaluated repeatedly, so it should be a plain column reference.
        """
        positive_rates = _array_literal(self.share, "double")

        def add_vote(acc: Column, tree: Column) -> Column:
            return (
                acc
                + positive_rates[self.slot(tree, self.node(features, tree, self.depth))]
            )

        trees = F.sequence(F.lit(0), F.lit(self.n_trees - 1))
        return F.aggregate(trees, F.lit(0.0), add_vote) / self.n_trees

    def node(self, features: Column, tree: Column, level: int) -> Column:
        """Return the node that a row reaches after ``level`` splits of one tree."""
        feature = _array_literal(self.feature, "int")
        threshold = _array_literal(self.threshold, "int")

        def descend(node: Column, _: Column) -> Column:
            slot = self.slot(tree, node)
            return 2 * node + (features[feature[slot]] > threshold[slot]).cast("int")

        return F.aggregate(F.array_repeat(F.lit(0), level), F.lit(1), descend)

    def slot(self, tree, node):
        """Return a node's index in the flat arrays. Accepts integers or Columns."""
        return tree * 2 ** (self.depth + 1) + node


def fit_forest(
    training_df: DataFrame,
    n_trees: int = 24,
    depth: int = 7,
    feature_share: float = 0.45,
    seed: int = 0,
) -> Forest:
    """Train all trees level by level on rows of ``key``, ``features`` and a boolean ``label``.

    Each level is one aggregation over all rows. Only its histograms are collected, and their size
    is bounded by the forest's shape. ``key`` determines a row's weight in each tree's bootstrap
    sample, and each node considers a random ``feature_share`` of the features. With empty input,
    every tree predicts 0.5.
    """
    size = n_trees * 2 ** (depth + 1)
    forest = Forest(n_trees, depth, [0] * size, [MAX_FEATURE] * size, [0.5] * size)
    uniform_draw = _hash_to_uniform(F.lit(seed), "key", "tree")
    bootstrap_df = (
        training_df.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))
        )
        .groupBy("tree", "features", "label")
        .agg(
            F.sum(
                sum((uniform_draw >= cutoff).cast("int") for cutoff in _POISSON_CDF)
            ).alias("weight")
        )
        .filter("weight > 0")
    )
    with ScratchSpace() as scratch:
        bootstrap_df = scratch.hold(bootstrap_df)
        for level in range(depth):
            bin_counts_df = (
                bootstrap_df.withColumn(
                    "node", forest.node(F.col("features"), F.col("tree"), level)
                )
                .select("*", F.posexplode("features").alias("feature", "value"))
                .groupBy("tree", "node", "feature", "value")
                .agg(
                    F.sum("weight"), F.sum(F.col("weight") * F.col("label").cast("int"))
                )
                .filter(
                    _hash_to_uniform(F.lit(seed), "tree", "node", "feature")
                    < feature_share
                )
            )
            _grow_level(forest, level, bin_counts_df.collect())
    return forest


def _grow_level(
    forest: Forest, level: int, bin_counts: Iterable[Sequence[int]]
) -> None:
    histograms: dict[tuple[int, int], _Histogram] = defaultdict(
        lambda: defaultdict(list)
    )
    for tree, node, feature, value, n_rows, n_positive in sorted(bin_counts):
        histograms[tree, node][feature].append((value, n_rows, n_positive))
    for tree in range(forest.n_trees):
        for node in range(2**level, 2 ** (level + 1)):
            slot = forest.slot(tree, node)
            left_slot = forest.slot(tree, 2 * node)
            child_rates = [forest.share[slot]] * 2
            if histogram := histograms.get((tree, node)):
                forest.feature[slot], forest.threshold[slot], *child_rates = (
                    _find_best_split(histogram)
                )
            forest.share[left_slot : left_slot + 2] = child_rates


def _find_best_split(histogram: _Histogram) -> tuple[int, int, float, float]:
    """Return the feature and threshold minimising Gini impurity, and each child's positive rate."""
    _, n_total, n_positive = map(sum, zip(*next(iter(histogram.values()))))
    best_split = (0, MAX_FEATURE, n_positive / n_total, n_positive / n_total)
    min_impurity = n_positive * (1 - n_positive / n_total) - 1e-9
    for feature, bins in histogram.items():
        n_left = positive_left = 0
        for value, n_rows, positive in bins[:-1]:
            n_left = n_left + n_rows
            positive_left = positive_left + positive
            left_rate = positive_left / n_left
            right_rate = (n_positive - positive_left) / (n_total - n_left)
            impurity = positive_left * (1 - left_rate) + (
                n_positive - positive_left
            ) * (1 - right_rate)
            if impurity < min_impurity:
                min_impurity = impurity
                best_split = (feature, value, left_rate, right_rate)
    return best_split


def _hash_to_uniform(*keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), 2**30) / 2**30


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array from one literal, keeping the query plan small at any array length."""
    return F.from_json(
        F.lit(json.dumps([round(value, 4) for value in values])),
        f"array<{element_type}>",
    )
