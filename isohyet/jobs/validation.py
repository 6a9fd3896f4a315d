"""Validate a delivery of yearly files before ingestion."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.text import matches
from isohyet.schema import OBSERVATION_COLUMNS
from isohyet.sources.daily import observation_columns, split_fields
from isohyet.sources.stored_table import StoredTable

STATION_ID_PATTERN = "[A-Z0-9]{11}"
ELEMENT_PATTERN = "[A-Z0-9]{4}"


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows written by a validation run."""

    accepted: DataFrame
    quarantine: DataFrame


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed columns and set ``reason`` to the first failed check.

    The reasons are ``field_count``, ``station_id``, ``date``, ``element`` and ``value``. A line
    with a null reason is valid, even if it is flagged, duplicated or in the wrong year's file.
    """
    reason = (
        F.when(F.size("fields") != len(OBSERVATION_COLUMNS), "field_count")
        .when(
            ~matches(F.col("station_id"), STATION_ID_PATTERN).eqNullSafe(True),
            "station_id",
        )
        .when(F.col("obs_date").isNull(), "date")
        .when(~matches(F.col("element"), ELEMENT_PATTERN).eqNullSafe(True), "element")
        .when(F.col("value").isNull(), "value")
    )
    parsed_df = split_fields(lines).select("*", *observation_columns())
    return parsed_df.withColumn("reason", reason).drop("fields")


def validate_delivery(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid lines as typed observations and quarantine the rest with a rejection reason.

    ``lines`` must have ``file_year`` and ``line`` columns. The outputs are the ``rejected=0`` and
    ``rejected=1`` partitions of one table, so they are written in a single scan without a shuffle
    and committed together.
    """
    is_rejected = F.col("reason").isNotNull()
    table = StoredTable(lines.sparkSession, output_dir)
    table.replace(
        check_lines(lines).withColumns(
            {
                "line": F.when(is_rejected, F.col("line")),
                "rejected": is_rejected.cast("int"),
            }
        ),
        partition_by="rejected",
    )
    return ValidationResult(
        accepted=table.read([0]).select(*OBSERVATION_COLUMNS),
        quarantine=table.read([1]).select("file_year", "line", "reason"),
    )
