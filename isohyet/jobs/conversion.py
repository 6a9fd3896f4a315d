"""Convert an archive's text files to the Parquet tables used by reports."""

from pyspark.sql import SparkSession

from isohyet.jobs.restart import ResumableOutputs
from isohyet.sources.archive_folder import ArchiveFolder
from isohyet.sources.tables import LINE_TABLES, Tables


def convert_archive(
    spark: SparkSession, archive_dir: str, tables_dir: str, repartition: bool = False
) -> Tables:
    """Convert the yearly files to Parquet so that later scans can be split, filtered and pruned.

    The four fixed-width files are stored as raw lines. A rerun rebuilds only the tables that are
    incomplete or whose source files have changed.
    """
    archive = ArchiveFolder(spark, archive_dir, repartition)
    tables = Tables(spark, tables_dir)
    ResumableOutputs(spark, archive.daily_folder).parquet(
        archive.daily(), tables.path("daily")
    )
    for dataset, table in LINE_TABLES.items():
        source = f"{archive_dir}/{dataset}"
        ResumableOutputs(spark, source).parquet(
            spark.read.text(source).toDF("line"), tables.path(table)
        )
    return tables
