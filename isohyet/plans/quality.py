"""Data quality reports for the archive."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs.quality_control import run_quality_control
from isohyet.jobs.validation import validate_delivery
from isohyet.operators import audits, quality
from isohyet.sources.tables import Tables
from isohyet.workspace import make_scratch_path


def daily_lines_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and write the pending delivery, and return the quarantined lines."""
    lines = Tables(spark, tables_dir).daily_lines()
    return validate_delivery(lines, make_scratch_path(spark, "delivery")).quarantine


def archive_quality_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the physically plausible core observations and return the quarantined rows."""
    observations = Tables(spark, tables_dir).daily()
    return run_quality_control(
        observations, make_scratch_path(spark, "controlled")
    ).quarantine


def station_metadata_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit each station's metadata across the station, inventory, country and state tables."""
    tables = Tables(spark, tables_dir)
    return audits.station_metadata_audit(
        tables.stations(), tables.inventory(), tables.countries(), tables.states()
    )


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find station IDs that have observations but are missing from the station table."""
    tables = Tables(spark, tables_dir)
    return audits.orphan_observations(tables.daily(), tables.stations())


def inventory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare inventory years with observed years per station and element."""
    tables = Tables(spark, tables_dir)
    return audits.inventory_reconciliation(tables.daily(), tables.inventory())


def inventory_position_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distance between inventory coordinates and station table coordinates."""
    tables = Tables(spark, tables_dir)
    return audits.inventory_position_offsets(tables.stations(), tables.inventory())


def conflicting_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find readings that have more than one distinct value."""
    return quality.conflicting_observations(Tables(spark, tables_dir).daily())


def observation_flag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile duplicates, missing values and quality flags by source, element and year."""
    return quality.observation_flag_profile(Tables(spark, tables_dir).daily())


def station_year_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute completeness and the longest gap per station, year and core element."""
    return quality.station_year_completeness(Tables(spark, tables_dir).daily())


def temperature_pairing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each station's days with only one of TMAX and TMIN, or with TMIN above TMAX."""
    tables = Tables(spark, tables_dir)
    return quality.temperature_pairing_gaps(tables.daily(), tables.stations())
