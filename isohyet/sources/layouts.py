"""Partitioning schemes for stored tables that limit how many rows an update rewrites.

Each scheme is a SQL expression that computes a row's partition. It is fixed at table creation.
"""

MAX_BUCKETS = 100_000


def bucket_partition_expr(key_columns: str, n_buckets: int) -> str:
    """Return a SQL expression that hash-buckets rows by the comma-separated ``key_columns``."""
    if not 1 <= n_buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be between 1 and {MAX_BUCKETS}")
    return f"pmod(xxhash64({key_columns}), {n_buckets})"


def month_bucket_partition_expr(
    date_column: str, key_columns: str, n_buckets: int
) -> str:
    """Return a SQL expression that combines the month of ``date_column`` with a hash bucket.

    For example, 20180200007 is bucket 7 of February 2018. Rows with a null date use month 0.
    """
    month_expr = f"coalesce(year({date_column}) * 100L + month({date_column}), 0)"
    return f"{month_expr} * {MAX_BUCKETS} + {bucket_partition_expr(key_columns, n_buckets)}"


def get_partition_month(partition: int) -> int:
    """Return the year and month of a month-bucket partition value, such as 201802."""
    return partition // MAX_BUCKETS


def bucket_of(partition: int) -> int:
    """Return the bucket number of a partition value."""
    return partition % MAX_BUCKETS
