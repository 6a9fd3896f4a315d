"""Read an archive stored for analysis as a directory of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isohyet import schema
from isohyet.sources.fixed_width import parse_fixed_width

# Maps each fixed-width dataset to the table that stores its raw lines.
LINE_TABLES = {
    "stations": "station_lines",
    "inventory": "inventory_lines",
    "countries": "country_lines",
    "states": "state_lines",
}


@dataclass(frozen=True)
class Tables:
    """Typed access to the tables ``<folder>/<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    def daily(self) -> DataFrame:
        """Read the unvalidated observations, which may have duplicates and nulls in any column."""
        return self._read("daily", schema.OBSERVATION_SCHEMA)

    def daily_lines(self) -> DataFrame:
        """Read the raw lines of the yearly files as ``file_year`` and ``line``."""
        return self._read("daily_lines", "file_year int, line string")

    def feed(self) -> DataFrame:
        """Read the change feed of messages that insert, update or delete readings."""
        return self._read("daily_feed", schema.FEED_SCHEMA)

    def stations(self) -> DataFrame:
        """Parse the station file into one row per line."""
        return parse_fixed_width(self.lines("stations"), schema.STATION_LAYOUT)

    def inventory(self) -> DataFrame:
        """Parse the inventory file into one row per line."""
        return parse_fixed_width(self.lines("inventory"), schema.INVENTORY_LAYOUT)

    def countries(self) -> DataFrame:
        """Parse the country file into one row per line."""
        return parse_fixed_width(self.lines("countries"), schema.COUNTRY_LAYOUT)

    def states(self) -> DataFrame:
        """Parse the state file into one row per line."""
        return parse_fixed_width(self.lines("states"), schema.STATE_LAYOUT)

    def lines(self, dataset: str) -> DataFrame:
        """Read the raw lines of a fixed-width dataset."""
        return self._read(LINE_TABLES[dataset], "line string")

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, table_schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(table_name))
