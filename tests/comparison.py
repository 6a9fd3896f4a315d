"""Helpers for comparing a DataFrame with the result of an equivalent DuckDB query."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "daily",
    "daily_lines",
    "daily_feed",
    "station_lines",
    "inventory_lines",
    "country_lines",
    "state_lines",
)


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for floats."""
    actual, expected = _canonicalize_table(actual), _canonicalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(expected_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-6,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        examples = [
            table.slice(matches.argmin(), 1).to_pylist() for table in (actual, expected)
        ]
        assert matches.all(), f"{name}: {examples[0]} is not {examples[1]}"


def _canonicalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        is_timestamp = pa.types.is_timestamp(column.type)
        columns[name] = column.cast(pa.timestamp("us")) if is_timestamp else column
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
