"""Builders for synthetic test rows and files."""

import bz2
import datetime as dt
import gzip
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isohyet.schema import (
    INVENTORY_LAYOUT,
    OBSERVATION_SCHEMA,
    STATION_LAYOUT,
    FixedWidthField,
)

FEED_START = dt.datetime(2018, 1, 1, tzinfo=dt.UTC)


def make_observation(
    station_id, date, element, value, quality_flag=None, source_flag="S", time=None
):
    """Build an eight-column observation tuple; ``date`` may be an ISO string."""
    date = dt.date.fromisoformat(date) if isinstance(date, str) else date
    value = None if value is None else float(value)
    return (station_id, date, element, value, None, quality_flag, source_flag, time)


def make_daily_series(
    station_id: str, start: str, element: str, values: Iterable
) -> list[tuple]:
    """Build observations for consecutive days, skipping days whose value is None."""
    start_date = dt.date.fromisoformat(start)
    return [
        make_observation(station_id, start_date + dt.timedelta(offset), element, value)
        for offset, value in enumerate(values)
        if value is not None
    ]


def make_feed_message(
    feed_id: int, offset_hours: float, *columns, withdrawn: bool = False, **flags
) -> tuple:
    """Build a feed message sent ``offset_hours`` after ``FEED_START``."""
    sent_at = FEED_START + dt.timedelta(hours=offset_hours)
    return (feed_id, sent_at, withdrawn, *make_observation(*columns, **flags))


def format_fixed_width_line(layout: Sequence[FixedWidthField], values: Sequence) -> str:
    """Format values as a fixed-width line, truncating each to its field's length."""
    line = ""
    for field, value in zip(layout, values):
        line = (
            line.ljust(field.start - 1)
            + ("" if value is None else str(value))[: field.length]
        )
    return line


def format_station_line(*values) -> str:
    """Format a station file line from its leading fields."""
    return format_fixed_width_line(STATION_LAYOUT, values)


def format_inventory_line(*values) -> str:
    """Format an inventory file line from its leading fields."""
    return format_fixed_width_line(INVENTORY_LAYOUT, values)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples and a Spark schema."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = make_arrow_table(rows, schema)
    return spark.createDataFrame(table if table.num_rows else [], schema)


def make_observations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from observation tuples."""
    return make_df(spark, rows, OBSERVATION_SCHEMA)


def make_sites_df(
    spark: SparkSession, positions: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Build a DataFrame of station ids and coordinates."""
    rows = (
        (station_id, float(lat), float(lon))
        for station_id, (lat, lon) in positions.items()
    )
    return make_df(spark, rows, "station_id string, latitude double, longitude double")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write lines to a text file, compressing it if the extension is ``.gz`` or ``.bz2``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(
        {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)(content)
    )


def write_parquet(path: Path, table: pa.Table) -> None:
    """Write a Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
