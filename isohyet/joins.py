"""Joins for skewed or unbalanced inputs that adaptive query execution (AQE) cannot handle alone."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from isohyet import sizing
from isohyet.session import get_shuffle_partitions
from isohyet.workspace import materialize

TILE_ROWS = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an aggregated lookup to a DataFrame whose join keys may be skewed.

    A small lookup is broadcast. For a large one, AQE splits a hot key across tasks, but only if
    both sides come directly from a shuffle. A lookup aggregated by the join key would reuse its
    existing partitioning, so a no-op ``coalesce`` hides that partitioning to force a shuffle.
    """
    coalesced_df = lookup_df.coalesce(get_shuffle_partitions(df.sparkSession))
    return df.join(coalesced_df, keys if isinstance(keys, str) else list(keys), how)


def banded_join(
    df: DataFrame, lookup_df: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Inner join a large ``df`` to ``lookup_df``, salting hot keys so tasks can sort in memory.

    ``key_counts`` holds the row ``count`` per key. Rows with a hot key are hashed into salt
    buckets (bands), and the key's lookup rows are replicated to each band.
    """
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    n_partitions = sizing.estimate_shuffle_partitions(df.sparkSession, n_rows)
    # Size each band at a quarter of a task's rows, since several may hash to the same partition.
    n_bands = F.ceil(4 * F.col("count") / sizing.ROWS_PER_TASK).cast("int")
    hot_keys = materialize(
        key_counts.select(key, n_bands.alias("n_bands")).filter("n_bands > 1")
    )
    bands_per_key = F.coalesce("n_bands", F.lit(1))

    def salt_and_repartition(side_df: DataFrame, salt: Column) -> DataFrame:
        banded_df = side_df.join(hot_keys, key, "left").select(
            *side_df.columns, salt.alias("band")
        )
        return banded_df.repartition(n_partitions, key, "band")

    salted_df = salt_and_repartition(df, F.pmod(F.hash(*df.columns), bands_per_key))
    replicated_df = salt_and_repartition(
        lookup_df, F.explode(F.sequence(F.lit(0), bands_per_key - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "band"]).drop("band")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform an inner equi-join on keys that may be skewed on both sides.

    AQE detects skew from join input size in bytes, so it misses a key whose few thousand input
    rows produce millions of output rows. Such keys are salted on both sides into bands of about
    ``tile_rows`` rows, and each pair of bands (a tile) becomes a separate join key.
    Both inputs are read twice, so an expensive one should be materialized first.
    """
    return _join_tiles(left, right, keys, tile_rows, F.lit(True)).drop(
        "left_band", "right_band"
    )


def tiled_half_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Self-join a DataFrame to a renamed copy as in :func:`tiled_join`, skipping symmetric tiles.

    Rows in different bands are paired once, in arbitrary order. Rows in the same band are paired
    in both orders and with themselves; those pairs are marked ``mirrored``.
    """
    left_band = F.col("left_band")
    right_band = F.col("right_band")
    pairs = _join_tiles(left, right, keys, tile_rows, left_band <= right_band)
    return pairs.withColumn("mirrored", left_band == right_band).drop(
        "left_band", "right_band"
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    tile_filter: Column,
) -> DataFrame:
    n_partitions = get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )

    def count_bands(count_col: str) -> Column:
        return F.least(
            F.floor(F.col(count_col) / tile_rows) + 1, F.lit(n_partitions)
        ).cast("int")

    hot_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            F.count_if("is_left").alias("n_left"),
            F.count_if(~F.col("is_left")).alias("n_right"),
        )
        .filter(F.greatest("n_left", "n_right") >= tile_rows)
        .select(
            *keys,
            count_bands("n_left").alias("left_bands"),
            count_bands("n_right").alias("right_bands"),
        )
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        band = F.coalesce(
            F.pmod(F.hash(*atomic_cols), F.col(f"{side}_bands")), F.lit(0)
        )
        other_bands = F.sequence(
            F.lit(0), F.coalesce(F.col(f"{other_side}_bands") - 1, F.lit(0))
        )
        return df.join(hot_keys, list(keys), "left").select(
            *df.columns,
            band.alias(f"{side}_band"),
            F.explode(other_bands).alias(f"{other_side}_band"),
        )

    join_keys = [*keys, "left_band", "right_band"]
    salted_left = (
        add_salt(left, "left", "right")
        .filter(tile_filter)
        .repartition(n_partitions, *join_keys)
    )
    salted_right = (
        add_salt(right, "right", "left")
        .filter(tile_filter)
        .repartition(n_partitions, *join_keys)
        .hint("merge")
    )
    return salted_left.join(salted_right, join_keys)


def null_safe_filter_by_key(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: Literal["semi", "anti"],
) -> DataFrame:
    """Filter ``df`` with a ``semi`` or ``anti`` join to ``other_df``, treating nulls as equal."""
    other_keys = other_df.select(*(F.col(key).alias(f"other_{key}") for key in keys))
    join_conditions = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return df.join(other_keys, join_conditions, how)
