"""Derived columns, filters and set operations shared across tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import country_code, element_in, obs_year
from isohyet.functions.text import blank_to_null
from isohyet.schema import CORE_ELEMENTS


def with_country_code(rows: DataFrame) -> DataFrame:
    """Add ``country_code``, the first two characters of ``station_id``."""
    return rows.withColumn("country_code", country_code())


def with_year(observations: DataFrame) -> DataFrame:
    """Add ``obs_year``, the year of ``obs_date``."""
    return observations.withColumn("obs_year", obs_year())


def with_core_flag(rows: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Add ``core_flag``: 1 for a core element, 0 for a non-core or null element."""
    return rows.withColumn("core_flag", element_in(core).eqNullSafe(True).cast("int"))


def normalize_blanks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given string columns and convert blank values to null."""
    return rows.withColumns({name: blank_to_null(F.col(name)) for name in columns})


def select_elements(rows: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Filter to the given elements and deduplicate, in a single scan."""
    return deduplicate(rows.filter(element_in(elements)))


def exclude_elements(rows: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Drop rows whose element is null or in ``elements``, then deduplicate."""
    return deduplicate(
        rows.filter(F.col("element").isNotNull() & ~element_in(elements))
    )


def deduplicate(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns and treating nulls as equal."""
    return rows.distinct()


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count as ``n_copies``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))


def union_extracts(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sample_rows(
    rows: DataFrame, n: int = 1000, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Preview ``n`` arbitrary rows, or the first ``n`` by ``order_by`` for reproducible results."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)


def label_matches(
    rows: DataFrame, column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Evaluate multiple filters in a single scan, emitting each row once per matching label."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    matched_df = rows.filter(
        reduce(lambda acc, predicate: acc | predicate, conditions.values())
    )
    return matched_df.select(F.explode(labels).alias(column), "*").filter(
        F.col(column).isNotNull()
    )
