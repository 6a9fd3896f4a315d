"""Read and write results as CSV directories, with options that round-trip values losslessly."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isohyet.sources import filesystem

_CSV_OPTIONS = {
    "dateFormat": "yyyyMMdd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: Literal["error", "overwrite", "append", "ignore"] = "error",
    header: bool = False,
) -> None:
    """Write a DataFrame as CSV, with dates as yyyyMMdd. By default, fail if the path exists.

    ``overwrite`` never deletes data. The output is staged and renamed to ``path`` only once it is
    complete, and the previous directory is kept alongside it as ``_<name>.replaced-<id>``.
    """
    if mode not in ("error", "overwrite", "append", "ignore"):
        raise ValueError(
            f"mode must be 'error', 'overwrite', 'append' or 'ignore', not {mode!r}"
        )
    spark = df.sparkSession
    writer = df.write.options(header=header, **_CSV_OPTIONS)
    if not filesystem.exists(spark, path):
        writer.csv(path)
    elif mode == "error":
        raise FileExistsError(
            f"{path} exists; choose another folder or ask for overwriting"
        )
    elif mode == "overwrite":
        staging_path = filesystem.make_hidden_sibling_path(path, "draft")
        writer.csv(staging_path)
        filesystem.rename(
            spark, path, filesystem.make_hidden_sibling_path(path, "replaced")
        )
        filesystem.rename(spark, staging_path, path)
    else:
        writer.mode(mode).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read a directory written by :func:`write_csv`. Values must not contain line breaks."""
    # An unquoted empty field is always null. Setting nullValue to a string that cannot occur stops
    # Spark from also reading quoted empty strings as null.
    options = {"header": header, "mode": "FAILFAST", "nullValue": "\n", **_CSV_OPTIONS}
    return spark.read.schema(schema).options(**options).csv(path)
