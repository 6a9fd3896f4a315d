"""Resumable job outputs: reused on restart if complete and up to date, otherwise rebuilt."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.sources import filesystem
from isohyet.sources.csv_files import read_csv, write_csv


class ResumableOutputs:
    """Writer for outputs derived from the files under ``input_path``.

    Each output records a fingerprint of the input paths, sizes and modification times. If a file
    has since been added, modified or removed, the stale output is moved aside and rebuilt.
    """

    def __init__(self, spark: SparkSession, input_path: str):
        self.spark = spark
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(input_path)
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        self._listing = "{} files, digest {}".format(
            *files.agg(F.count("*"), digest).first()
        )

    def parquet(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` as Parquet unless the output is up to date, then read it back."""
        self._unless_current(path, lambda: df.write.parquet(path))
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` as headerless CSV unless the output is up to date, then read it back."""
        self._unless_current(path, lambda: write_csv(df, path))
        return read_csv(self.spark, path, df.schema)

    def _unless_current(self, path: str, write: Callable[[], None]) -> None:
        spark, marker = self.spark, f"{path}/_INPUT"
        finished = filesystem.exists(spark, f"{path}/_SUCCESS") and filesystem.exists(
            spark, marker
        )
        if finished and filesystem.read_text(spark, marker) == self._listing:
            return
        if filesystem.exists(spark, path):
            label = "outdated" if finished else "unfinished"
            filesystem.rename(
                spark, path, filesystem.make_hidden_sibling_path(path, label)
            )
        write()
        filesystem.publish_text(spark, marker, self._listing)
