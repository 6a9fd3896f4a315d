"""Check core observations for physical plausibility and quarantine those that fail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.readings import (
    element_in,
    has_station_and_date,
    is_finite,
    is_unflagged,
)
from isohyet.jobs.validation import ValidationResult
from isohyet.operators.rows import select_elements
from isohyet.schema import CORE_ELEMENTS, OBSERVATION_COLUMNS, TEMPERATURE_ELEMENTS
from isohyet.sizing import bounded_tasks
from isohyet.sources.stored_table import StoredTable

# In raw units: the missing-value sentinel, the plausible temperature range, and the maximum
# allowed deviation of a temperature from both the previous and the next day.
MISSING_VALUE = -9999
COLDEST, HOTTEST = -900, 600
MAX_SPIKE = 150

# Partition each station's time series into spans of this many days to mitigate skew.
_SPAN_DAYS = 16
_SPAN_KEYS = ["station_id", "span"]


def run_quality_control(observations: DataFrame, output_dir: str) -> ValidationResult:
    """Write the distinct core observations as accepted rows or quarantined rows with a reason.

    Checks run in this order, each on the rows that passed all previous checks:

    - ``incomplete``: missing station, date or usable value;
    - ``flagged``: quality flag set by the data provider;
    - ``range``: an implausible temperature, or a negative amount;
    - ``spike``: a temperature far outside the range of the previous and next days;
    - ``inverted``: all temperatures on a day whose minimum TMIN exceeds its maximum TMAX.

    Rows are shuffled once, by station and date span, and all checks reuse that partitioning.
    Accepted and quarantined rows are partitions of one table, so they are committed together.
    """
    core_df = select_elements(_assign_overlapping_spans(observations), CORE_ELEMENTS)
    df = core_df.withColumn("reason", _row_rejection_reason())
    df = _mark_rejected(df, _is_spike(), "spike")
    df = _mark_rejected(
        df, _valid_min_max("TMIN", 0)[0] > _valid_min_max("TMAX", 0)[1], "inverted"
    )
    is_rejected = F.col("reason").isNotNull().cast("int").alias("rejected")
    result_df = df.filter(F.col("span") == _span_index(F.col("day")))
    table = StoredTable(observations.sparkSession, output_dir)
    # A task buffers each row three times: in two hash tables and in a sort.
    with bounded_tasks(table.spark, 3 * observations.count()):
        table.replace(
            result_df.select(*OBSERVATION_COLUMNS, "reason", is_rejected), "rejected"
        )
    return ValidationResult(
        accepted=table.read([0]).select(*OBSERVATION_COLUMNS),
        quarantine=table.read([1]).select(*OBSERVATION_COLUMNS, "reason"),
    )


def _row_rejection_reason() -> Column:
    value = F.col("value")
    is_complete = has_station_and_date() & is_finite() & (value != MISSING_VALUE)
    is_in_range = F.when(
        element_in(TEMPERATURE_ELEMENTS), value.between(COLDEST, HOTTEST)
    )
    return (
        F.when(~is_complete.eqNullSafe(True), "incomplete")
        .when(~is_unflagged(), "flagged")
        .when(~is_in_range.otherwise(value >= 0), "range")
    )


def _assign_overlapping_spans(observations: DataFrame) -> DataFrame:
    """Add numeric ``day`` and ``span`` columns and repartition by station and span.

    Temperatures on a span's boundary days are replicated into the adjacent span. Rows without a
    station or date are never compared with other rows, so their hash is used as the day number.
    """
    day = F.col("day")
    day_number = F.when(has_station_and_date(), F.unix_date("obs_date"))
    day_number = day_number.otherwise(F.hash(*OBSERVATION_COLUMNS)).cast("long")
    overlap = F.when(element_in(TEMPERATURE_ELEMENTS), 1).otherwise(0)
    return (
        observations.select(*OBSERVATION_COLUMNS, day_number.alias("day"))
        .withColumn(
            "span",
            F.explode(
                F.sequence(_span_index(day - overlap), _span_index(day + overlap))
            ),
        )
        .repartition(*_SPAN_KEYS)
    )


def _span_index(day: Column) -> Column:
    return F.floor(day / _SPAN_DAYS)


def _mark_rejected(df: DataFrame, is_invalid: Column, reason: str) -> DataFrame:
    new_reason = F.when(element_in(TEMPERATURE_ELEMENTS) & is_invalid, reason)
    return df.withColumn("reason", F.coalesce("reason", new_reason))


def _valid_min_max(element: str, day_offset: int) -> tuple[Column, Column]:
    """Return the station's min and max non-rejected ``element`` value at the given day offset."""
    window = (
        Window.partitionBy(*_SPAN_KEYS)
        .orderBy("day")
        .rangeBetween(day_offset, day_offset)
    )
    valid_value = F.when(
        F.col("reason").isNull() & (F.col("element") == element), F.col("value")
    )
    return F.min(valid_value).over(window), F.max(valid_value).over(window)


def _is_spike() -> Column:
    def is_outlier(element: str) -> Column:
        lows, highs = zip(_valid_min_max(element, -1), _valid_min_max(element, 1))
        above = F.col("value") - F.greatest(*highs)
        below = F.least(*lows) - F.col("value")
        return (
            lows[0].isNotNull()
            & lows[1].isNotNull()
            & (F.greatest(above, below) > MAX_SPIKE)
        )

    return F.when(F.col("element") == "TMAX", is_outlier("TMAX")).otherwise(
        is_outlier("TMIN")
    )
