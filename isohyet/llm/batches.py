"""Helpers for running vectorized code over DataFrame text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20
BATCH_ROWS = 2**13

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def passthrough_columns(keep: Sequence[str], added_cols: Iterable[str]) -> list[str]:
    """Return the ``keep`` columns not replaced by an added column (case-insensitive)."""
    added_names = {name.lower() for name in added_cols}
    return [name for name in keep if name.lower() not in added_names]


def compute_batch_columns(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    fields: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the computed ``fields``, without a shuffle.

    ``batch_fn`` receives one Arrow array per input and returns one column per field. Batches are
    sized by the first input.
    """
    new_schema = StructType.fromDDL(fields)
    keep_cols = passthrough_columns(keep, new_schema.names)
    input_df = df.select(
        *keep_cols, *(col.alias(f"_input{n}") for n, col in enumerate(inputs))
    )
    names = [*keep_cols, *new_schema.names]
    types = to_arrow_schema(new_schema).types

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_input0", batch_bytes):
            results = batch_fn(*batch.columns[len(keep_cols) :])
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch([*batch.columns[: len(keep_cols)], *arrays], names)

    return map_batches(
        input_df,
        process,
        StructType(input_df.schema.fields[: len(keep_cols)] + new_schema.fields),
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call ``mapInArrow``, using 2 MB batches unless the session already sets a batch size.

    Spark's default 64 MB batches are held as several copies, off-heap on the executor and again in
    the Python worker. The config is read at execution time, so it stays set on the session.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, "2000k")
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_size`` bytes or list items in ``column``.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        bounds = offsets(length_fn(values).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            max_rows = (
                np.searchsorted(bounds, bounds[start] + max_size, "right") - 1 - start
            )
            n_rows = int(np.clip(max_rows, 1, BATCH_ROWS))
            yield batch.slice(start, n_rows)
            start += n_rows


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit values into a 64-bit hash."""
    # Both multipliers come from SplitMix64: they are odd and have well-distributed bits.
    hashes = left * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += right
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes
