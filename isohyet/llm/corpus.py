"""Read a corpus stored as a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, either a single file or a directory of part files."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
