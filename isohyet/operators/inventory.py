"""Element coverage and active years per station, derived from the inventory."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.readings import element_in
from isohyet.operators.rows import count_copies, exclude_elements, select_elements
from isohyet.schema import CORE_ELEMENTS

YearMatch = Literal["boundary", "span"]


def is_active_in_year(year: int, match: YearMatch = "boundary") -> Column:
    """Check whether an inventory row is active in the given year.

    ``boundary`` matches rows that start or end in the year; ``span`` matches rows whose range
    contains it. The two are equivalent for the archive's latest year. A null year never matches.
    """
    first_year = F.col("first_year")
    last_year = F.col("last_year")
    if match == "boundary":
        return first_year.eqNullSafe(year) | last_year.eqNullSafe(year)
    if match == "span":
        return F.lit(year).between(first_year, last_year).eqNullSafe(True)
    raise ValueError(f"match must be 'boundary' or 'span', not {match!r}")


def inventory_in_year(
    inventory: DataFrame, year: int, match: YearMatch = "boundary"
) -> DataFrame:
    """Return the inventory rows that are active in the given year."""
    return inventory.filter(is_active_in_year(year, match))


def inventory_activity(inventory: DataFrame, year: int) -> DataFrame:
    """Return rows active in the year by either rule, with ``at_boundary`` and ``in_span`` flags."""
    flags = {
        "at_boundary": is_active_in_year(year, "boundary"),
        "in_span": is_active_in_year(year, "span"),
    }
    return inventory.withColumns(flags).filter(F.col("at_boundary") | F.col("in_span"))


def active_station_count(
    inventory: DataFrame, year: int, match: YearMatch = "boundary"
) -> DataFrame:
    """Return one row with ``n_active``, the number of distinct stations active in the year."""
    active_df = inventory_in_year(inventory, year, match)
    return active_df.agg(F.count_distinct("station_id").alias("n_active"))


def station_year_span(inventory: DataFrame) -> DataFrame:
    """Return each station's earliest ``first_year`` and latest ``last_year``."""
    return inventory.groupBy("station_id").agg(*_year_span_aggs())


def station_element_count(inventory: DataFrame, distinct: bool = False) -> DataFrame:
    """Count non-null elements per station as ``n_elements``, optionally only distinct ones."""
    count_func = F.count_distinct if distinct else F.count
    return inventory.groupBy("station_id").agg(
        count_func("element").alias("n_elements")
    )


def station_core_count(
    inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Count distinct core rows per station as ``n_core``, omitting stations with none."""
    core_df = select_elements(inventory, core)
    return core_df.groupBy("station_id").agg(F.count("*").alias("n_core"))


def station_other_count(
    inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Count distinct non-core rows per station as ``n_other``, omitting stations with none."""
    non_core_df = exclude_elements(inventory, core)
    return non_core_df.groupBy("station_id").agg(F.count("*").alias("n_other"))


def station_element_profile(
    inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Return the ``n_elements``, ``n_core`` and ``n_other`` row counts per station.

    Duplicate rows are counted and zero counts are kept.
    """
    return inventory.groupBy("station_id").agg(*_element_profile_aggs(core))


def station_coverage(
    inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Compute each station's year span and element profile in a single pass over the inventory."""
    return inventory.groupBy("station_id").agg(
        *_year_span_aggs(), *_element_profile_aggs(core)
    )


def station_element_counts(
    inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Compute each station's total, core and non-core element counts in a single pass.

    ``n_elements`` includes duplicate rows. ``n_core`` and ``n_other`` exclude them, and are null
    for a station with no matching rows.
    """
    element_counts_df = (
        count_copies(inventory)
        .groupBy("station_id", "element")
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct"))
    )
    non_null_count = F.when(F.col("element").isNotNull(), F.col("n_rows")).otherwise(0)
    return element_counts_df.groupBy("station_id").agg(
        F.sum(non_null_count).alias("n_elements"),
        F.count("element").alias("n_distinct_elements"),
        F.sum(F.when(element_in(core), F.col("n_distinct"))).alias("n_core"),
        F.sum(F.when(~element_in(core), F.col("n_distinct"))).alias("n_other"),
    )


def stations_with_all_core(
    inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Return the stations whose core row count equals the number of core elements.

    Duplicate rows count towards that total, so ``n_distinct_core`` reports how many distinct core
    elements the station actually measures.
    """
    return (
        inventory.filter(F.col("station_id").isNotNull() & element_in(core))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("element").alias("n_distinct_core"),
        )
        .filter(F.col("n_rows") == len(core))
        .drop("n_rows")
    )


def active_stations_per_year(inventory: DataFrame) -> DataFrame:
    """Count the stations active in each year, and those with a span starting or ending in it.

    Each station's overlapping spans are clipped into disjoint ones. Identical spans are aggregated
    before being exploded into years, so the exploded row count does not scale with station count.
    """
    start = F.col("first_year")
    end = F.col("last_year")
    spans_df = inventory.filter(F.col("station_id").isNotNull() & (start <= end))
    preceding_window = (
        Window.partitionBy("station_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    active_counts_df = (
        spans_df.groupBy("station_id", "first_year")
        .agg(F.max(end).alias("last_year"))
        .select(
            F.greatest(start, F.max(end).over(preceding_window) + 1).alias(
                "first_year"
            ),
            end,
        )
        .filter(start <= end)
        .transform(count_copies)
        .select(F.explode(F.sequence(start, end)).alias("obs_year"), "n_copies")
        .groupBy("obs_year")
        .agg(F.sum("n_copies").alias("n_active"))
    )
    boundary_counts_df = (
        spans_df.select("station_id", F.explode(F.array(start, end)).alias("obs_year"))
        .groupBy("obs_year")
        .agg(F.count_distinct("station_id").alias("n_boundary"))
    )
    return active_counts_df.join(boundary_counts_df, "obs_year", "left").fillna(
        {"n_boundary": 0}
    )


def _year_span_aggs() -> list[Column]:
    return [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]


def _element_profile_aggs(core: Sequence[str]) -> list[Column]:
    return [
        F.count("element").alias("n_elements"),
        F.count_if(element_in(core)).alias("n_core"),
        F.count_if(~element_in(core)).alias("n_other"),
    ]
