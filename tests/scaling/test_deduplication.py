"""Scaling tests for counting duplicate observations in the archive."""

from isohyet.plans.observations import archive_deduplicate
from isohyet.schema import OBSERVATION_SCHEMA
from tests.builders import (
    make_arrow_table,
    collect_sorted_rows,
    make_daily_series,
    write_parquet,
)


def test_task_count_scales_with_observation_count(spark, tmp_path, small_tasks):
    rows = [(None,) * 8, *make_daily_series("A", "2015-01-01", "PRCP", range(299))]
    write_parquet(
        tmp_path / "daily.parquet", make_arrow_table(rows * 2, OBSERVATION_SCHEMA)
    )
    deduplicated_df = archive_deduplicate(spark, str(tmp_path))
    assert collect_sorted_rows(deduplicated_df) == [(*row, 2) for row in rows]
    assert len(deduplicated_df.inputFiles()) == 6
