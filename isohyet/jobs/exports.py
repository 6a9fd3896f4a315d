"""CSV exports built directly from the yearly files."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.observations import mean_by_country_year, temperature_extract
from isohyet.schema import TEMPERATURE_ELEMENTS
from isohyet.sources.archive_folder import ArchiveFolder
from isohyet.sources.csv_files import read_csv, write_csv


def export_rainfall(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    overwrite: bool = False,
    repartition: bool = False,
) -> DataFrame:
    """Save mean precipitation by country and year as headerless CSV, and return the saved rows."""
    rainfall = ArchiveFolder(spark, archive_dir, repartition).daily(elements=["PRCP"])
    return _export(mean_by_country_year(rainfall, "PRCP"), output_dir, overwrite)


def export_temperatures(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    country: str,
    overwrite: bool = False,
    repartition: bool = False,
) -> DataFrame:
    """Save a country's distinct TMAX and TMIN rows as headerless CSV, and return the saved rows."""
    temperatures = ArchiveFolder(spark, archive_dir, repartition).daily(
        country, TEMPERATURE_ELEMENTS
    )
    return _export(temperature_extract(temperatures, country), output_dir, overwrite)


def _export(df: DataFrame, output_dir: str, overwrite: bool) -> DataFrame:
    write_csv(df, output_dir, "overwrite" if overwrite else "error")
    return read_csv(df.sparkSession, output_dir, df.schema)
