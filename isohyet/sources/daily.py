"""Read observations from a directory of headerless CSV files, normally one ``YYYY.csv.gz`` per year.

All files are read unless their name starts with ``.`` or ``_``. Compression is inferred from the
extension. Gzip is not splittable, so a large file is best stored as a directory of the same name
with several part files; both layouts are supported. An unreadable file raises an error.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from isohyet.functions.readings import element_in
from isohyet.functions.text import compact_date, plain_decimal
from isohyet.schema import OBSERVATION_SCHEMA
from isohyet.session import create_empty_df, get_shuffle_partitions
from isohyet.sources import filesystem

EARLIEST_YEAR = 0
LATEST_YEAR = 9999

_BLOCK_BITS = 12
# A file's year is the only four-digit number in its name.
_YEAR_PATTERN = r"(?<![0-9])[0-9]{4}(?![0-9])"
# Archive formats that Spark cannot decompress and would read as plain text.
_UNSUPPORTED_ARCHIVE_PATTERN = re.compile(
    r"\.(zip|7z|rar|xz|lzma|tgz|tar(\.\w+)?)\Z", re.IGNORECASE
)
_STRICT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}
_PARSERS_BY_TYPE = {DateType(): compact_date, DoubleType(): plain_decimal}


def read_daily(
    spark: SparkSession,
    root: str,
    spread: bool = False,
    country: str | None = None,
    elements: Sequence[str] | None = None,
) -> DataFrame:
    """Read observations from all files, optionally filtered by country and elements.

    Raw lines are prefiltered during the scan, before parsing or shuffling. With ``spread``, the
    remaining lines are repartitioned across all tasks. This adds a shuffle, which is worthwhile
    when a few large gzip files would otherwise leave most of the cluster idle.
    """
    line = F.col("line")
    line_prefilter = F.lit(True)
    row_filter = F.lit(True)
    if country is not None:
        line_prefilter &= line.startswith(country)
        row_filter &= F.col("station_id").startswith(country)
    if elements is not None:
        line_prefilter &= reduce(
            or_, (line.contains(f",{name}") for name in elements), F.lit(False)
        )
        row_filter &= element_in(elements)
    lines = (
        _read_lines(spark, root, _list_visible_names(spark, root))
        .select(line)
        .filter(line_prefilter)
    )
    return parse_observations(_repartition_lines(lines) if spread else lines).filter(
        row_filter
    )


def read_daily_year(
    spark: SparkSession, root: str, year: int, spread: bool = False
) -> DataFrame:
    """Read all observations from one year's files, regardless of observation date."""
    return read_daily_years(spark, root, year, year, spread)


def read_daily_years(
    spark: SparkSession,
    root: str,
    first_year: int,
    last_year: int,
    spread: bool = False,
) -> DataFrame:
    """Read observations from the files for ``first_year`` to ``last_year``, inclusive.

    Files outside the range are not opened, and years without a file are skipped. Raises
    ``ValueError`` if a file's year cannot be parsed from its name, since it might be in range.
    """
    year_by_name = {
        name: _parse_file_year(name) for name in _list_visible_names(spark, root)
    }
    if undated_names := [name for name, year in year_by_name.items() if year is None]:
        raise ValueError(
            f"cannot tell the year of {', '.join(undated_names)}; rename it or hide it"
        )
    names = [
        name for name, year in year_by_name.items() if first_year <= year <= last_year
    ]
    lines = _read_lines(spark, root, names).select("line")
    return parse_observations(_repartition_lines(lines) if spread else lines)


def read_daily_lines(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """Read each raw ``line`` with its ``file_year`` (null if the file name has no year)."""
    names_by_year = defaultdict(list)
    for name in _list_visible_names(spark, root):
        names_by_year[_parse_file_year(name)].append(name)
    yearly_dfs = (
        _read_lines(spark, root, names).select(F.lit(year).cast("int"), "line")
        for year, names in names_by_year.items()
    )
    lines = reduce(
        DataFrame.union,
        yearly_dfs,
        create_empty_df(spark, "file_year int, line string"),
    )
    return _repartition_lines(lines) if spread else lines


def summarize_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the observation, station and value counts and the date range of each file.

    Duplicate and malformed lines count as observations. Files with only blank lines are omitted.
    """
    lines = _read_lines(spark, root, _list_visible_names(spark, root))
    return (
        split_fields(lines)
        .select("uri", *observation_columns())
        .groupBy("uri", "station_id")
        .agg(
            F.count("*").alias("n_observations"),
            F.count("value").alias("n_values"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
        .groupBy(
            extract_entry_name(spark, root, _decode_uri(F.col("uri"))).alias(
                "file_name"
            )
        )
        .agg(
            F.sum("n_observations").alias("n_observations"),
            F.count_distinct("station_id").alias("n_stations"),
            F.sum("n_values").alias("n_values"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def count_by_scope(
    spark: SparkSession, root: str, scopes: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Return ``n_observations`` for the files in each named year range, including zero counts.

    The ranges are split into disjoint intervals, and each interval's count is added to every range
    that contains it. Each file is therefore read at most once, and only if a range covers it.
    """
    boundaries = sorted(
        {year for first, last in scopes.values() for year in (first, last + 1)}
    )
    count_dfs = []
    for start, end in pairwise(boundaries):
        if scope_names := [
            name for name, (first, last) in scopes.items() if first <= start <= last
        ]:
            count_df = read_daily_years(spark, root, start, end - 1).agg(
                F.count("*").alias("n")
            )
            count_dfs.append(
                count_df.withColumn("scope", F.explode(F.lit(scope_names)))
            )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("scope")
        .agg(F.sum("n").alias("n_observations"))
    )


def parse_observations(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into the eight-column schema, nulling only the malformed fields.

    The format has no quoting, so lines are split on every comma. Spark's CSV parser is slower,
    fails on lines with too many fields and skips lines that contain only control characters.
    """
    return split_fields(lines).select(*observation_columns())


def split_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a ``fields`` array: up to eight strings, plus any remainder."""
    # Exploding a single-element array blocks predicate pushdown past the split. Pushed-down
    # filters would re-evaluate the split for each column they reference.
    fields = F.explode(F.array(F.split("line", ",", len(OBSERVATION_SCHEMA) + 1)))
    return lines.filter(F.trim("line") != "").withColumn("fields", fields)


def observation_columns() -> Sequence[Column]:
    """Return the eight typed columns parsed from ``fields``. Empty and missing fields are null."""
    columns = []
    for position, field in enumerate(OBSERVATION_SCHEMA):
        raw_value = F.get("fields", position)
        parser = _PARSERS_BY_TYPE.get(field.dataType)
        columns.append(
            (parser(raw_value) if parser else F.nullif(raw_value, F.lit(""))).alias(
                field.name
            )
        )
    return columns


def extract_entry_name(
    spark: SparkSession, root: str, path: Column, depth_offset: int = 0
) -> Column:
    """Extract the ``path`` segment directly under ``root``, or ``depth_offset`` levels deeper."""
    depth = (
        filesystem.qualify_path(spark, root)
        .replace(":///", ":/")
        .rstrip("/")
        .count("/")
        + 1
    )
    return F.get(
        F.split(F.replace(path, F.lit(":///"), F.lit(":/")), "/"), depth + depth_offset
    )


def extract_file_year(file_name: Column) -> Column:
    """Extract the year from a file name, or null if it is missing or ambiguous."""
    years = F.regexp_extract_all(file_name, F.lit(_YEAR_PATTERN), 0)
    return F.array_join(years, "+").try_cast("int")


def _parse_file_year(file_name: str) -> int | None:
    years = re.findall(_YEAR_PATTERN, file_name)
    return int(years[0]) if len(years) == 1 else None


def _list_visible_names(spark: SparkSession, root: str) -> list[str]:
    return [
        name
        for name in filesystem.list_child_names(spark, root)
        if not name.startswith((".", "_"))
    ]


def _read_lines(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    if unsupported_archives := list(filter(_UNSUPPORTED_ARCHIVE_PATTERN.search, names)):
        raise ValueError(
            f"unpack {', '.join(unsupported_archives)} first, or compress it with gzip or bzip2"
        )
    if not names:
        return create_empty_df(spark, "uri string, line string")
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{root}/{name}") for name in names
    ]
    raw_df = spark.read.options(**_STRICT_READ_OPTIONS).text(escaped_paths)
    return raw_df.select(
        F.col("_metadata.file_path").alias("uri"), F.col("value").alias("line")
    )


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _repartition_lines(lines: DataFrame) -> DataFrame:
    # Blocks of consecutive lines preserve file order and are deterministic without a sort.
    block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    return lines.repartition(get_shuffle_partitions(lines.sparkSession), block_id)
