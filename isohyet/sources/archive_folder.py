"""Read an archive in its distribution format: a directory of five text datasets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.sources import daily, fixed_width


@dataclass(frozen=True)
class ArchiveFolder:
    """Typed access to ``daily/``, ``stations``, ``inventory``, ``countries`` and ``states``.

    If ``spread`` is set, observation lines are repartitioned across all tasks before parsing.
    """

    spark: SparkSession
    root: str
    spread: bool = False

    @property
    def daily_folder(self) -> str:
        """Path to the directory of yearly observation files."""
        return f"{self.root}/daily"

    def daily(
        self, country: str | None = None, elements: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all observation files. Country and element filters are applied before parsing."""
        return daily.read_daily(
            self.spark, self.daily_folder, self.spread, country, elements
        )

    def stations(self) -> DataFrame:
        """Read the station file, one row per line."""
        return fixed_width.read_stations(self.spark, f"{self.root}/stations")

    def inventory(self) -> DataFrame:
        """Read the inventory file, one row per line."""
        return fixed_width.read_inventory(self.spark, f"{self.root}/inventory")

    def countries(self) -> DataFrame:
        """Read the country file, one row per line."""
        return fixed_width.read_countries(self.spark, f"{self.root}/countries")

    def states(self) -> DataFrame:
        """Read the state file, one row per line."""
        return fixed_width.read_states(self.spark, f"{self.root}/states")


def archive_sizes(
    spark: SparkSession, root: str, by: Literal["file", "dataset", "scope"] = "file"
) -> DataFrame:
    """Return archive sizes in bytes from the directory listing, without opening any files.

    ``file`` returns one row per file and ``dataset`` one row per top-level entry. ``scope`` returns
    a ``total`` row per dataset plus one row per observation year. Empty files and hidden files,
    such as checksums and markers, are excluded.
    """
    if by not in ("file", "dataset", "scope"):
        raise ValueError(f"by must be 'file', 'dataset' or 'scope', not {by!r}")
    dataset, name = (
        daily.extract_entry_name(spark, root, F.col("path"), depth) for depth in (0, 1)
    )
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files = listing.select(
        dataset.alias("dataset"),
        F.when(dataset == "daily", daily.extract_file_year(name)).alias("file_year"),
        "path",
        F.col("length").alias("n_bytes"),
    )
    if by == "file":
        return files
    total_bytes = F.sum("n_bytes").alias("n_bytes")
    if by == "dataset":
        return files.groupBy("dataset").agg(total_bytes)
    scopes = F.array_compact(F.array(F.lit("total"), F.col("file_year").cast("string")))
    return (
        files.withColumn("scope", F.explode(scopes))
        .groupBy("dataset", "scope")
        .agg(total_bytes)
    )
