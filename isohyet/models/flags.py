"""Detect faulty temperature readings with a model trained on suppliers' past quality flags."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.readings import is_measurement_of, is_unflagged
from isohyet.models.linear import fit_logistic, with_prediction
from isohyet.schema import MISSING_VALUE_SENTINEL, READING_KEY, TEMPERATURE_ELEMENTS

FEATURES = ("jump", "large_jump", "inverted", "lost", "repetition")

# Readings further apart than this are too weakly correlated to compare.
CONTEXT_DAYS = 5

# Jumps are rounded to whole degrees and capped at this value. A large jump is at least half the cap.
MAX_JUMP_DEGREES = 20


def quality_flag_model(observations: DataFrame, first_test_year: int) -> DataFrame:
    """Train on readings before ``first_test_year``; return the rest with ``flagged`` and ``score``."""
    split_date = date(first_test_year, 1, 1)
    train_examples = build_flag_examples(
        observations.filter(F.col("obs_date") < split_date)
    )
    model = fit_logistic(train_examples, FEATURES, "flagged")
    with_lookback = observations.filter(
        F.col("obs_date") >= split_date - timedelta(CONTEXT_DAYS)
    )
    test_examples = build_flag_examples(with_lookback).filter(
        F.col("obs_date") >= split_date
    )
    return with_prediction(test_examples, "score", model and model.probability()).drop(
        *FEATURES
    )


def build_flag_examples(observations: DataFrame) -> DataFrame:
    """Build features for each temperature reading, labelled ``flagged`` if any of its rows is.

    The features use only values and dates, never quality flags.
    """
    window = Window.partitionBy("station_id").orderBy("obs_date")
    midpoints = (
        F.expr(f"({name}.low + {name}.high) / 2 AS {name}")
        for name in TEMPERATURE_ELEMENTS
    )
    station_days = (
        observations.filter(is_measurement_of(TEMPERATURE_ELEMENTS))
        .groupBy("station_id", "obs_date")
        .agg(*map(_summarize_element, TEMPERATURE_ELEMENTS))
        .withColumn(
            "inverted", (F.col("TMIN.low") > F.col("TMAX.high")).eqNullSafe(True)
        )
        .withColumn("day", F.struct("obs_date", *midpoints))
        .withColumns(
            {"before": F.lag("day").over(window), "after": F.lead("day").over(window)}
        )
    )
    id_columns = ["station_id", "obs_date", "inverted", "before", "after"]
    # Use the smaller difference: a spike is far from both adjacent days, but its neighbours are not.
    min_difference = F.least(
        _adjacent_day_difference("before"), _adjacent_day_difference("after")
    )
    jump_size = F.coalesce(min_difference, (F.col("high") - F.col("low")) / 2)
    return (
        station_days.unpivot(
            id_columns, list(TEMPERATURE_ELEMENTS), "element", "reading"
        )
        .select("*", "reading.*")
        .filter(F.col("n_rows") > 0)
        .withColumn("jump", F.rint(F.least(jump_size / 10, F.lit(MAX_JUMP_DEGREES))))
        .withColumn("large_jump", F.col("jump") >= MAX_JUMP_DEGREES / 2)
        .withColumns(
            {
                "lost": F.col("low") == MISSING_VALUE_SENTINEL,
                "repetition": F.floor(F.log2("n_rows")),
            }
        )
        .select(*READING_KEY, "flagged", *FEATURES)
    )


def _summarize_element(element: str) -> Column:
    is_element = F.col("element") == element
    value = F.when(is_element, F.col("value"))
    return F.struct(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count(value).alias("n_rows"),
        F.bool_or(is_element & ~is_unflagged()).alias("flagged"),
    ).alias(element)


def _adjacent_day_difference(day_column: str) -> Column:
    """Return the largest difference between a reading's rows and its element on an adjacent day."""
    adjacent = F.when(
        F.col("element") == "TMAX", F.col(f"{day_column}.TMAX")
    ).otherwise(F.col(f"{day_column}.TMIN"))
    is_in_range = (
        F.abs(F.datediff("obs_date", f"{day_column}.obs_date")) <= CONTEXT_DAYS
    )
    return F.when(
        is_in_range, F.greatest(F.col("high") - adjacent, adjacent - F.col("low"))
    )
