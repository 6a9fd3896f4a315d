"""Summary tables derived from the observations and materialized for reuse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import country_code, element_in, obs_year
from isohyet.jobs.history import MessageHistory
from isohyet.operators.corrections import apply_corrections, get_latest_messages
from isohyet.operators.day_values import pivot_daily_values
from isohyet.operators.estimates import reporting_station_sketches
from isohyet.operators.observations import summary_by_country_year
from isohyet.operators.rows import with_country_code, with_year
from isohyet.sources.stored_table import StoredTable
from isohyet.workspace import ScratchSpace

_GROUP_KEYS = ["country_code", "obs_year"]


def store_station_days(observations: DataFrame, table_dir: str) -> StoredTable:
    """Store one row per station and day with a column per core element, partitioned by year."""
    return _write_table(with_year(pivot_daily_values(observations)), table_dir)


def store_reporting_sketches(observations: DataFrame, table_dir: str) -> StoredTable:
    """Store a sketch of the reporting stations per core element and year."""
    return _write_table(reporting_station_sketches(observations), table_dir)


def store_rainfall_summary(observations: DataFrame, table_dir: str) -> StoredTable:
    """Store mean precipitation by country and year, with ``touched`` initialized to false."""
    summary_df = summary_by_country_year(observations, "PRCP")
    table = _write_table(summary_df.withColumn("touched", F.lit(False)), table_dir)
    MessageHistory(table).forget()
    return table


def refresh_rainfall_summary(
    summary: StoredTable, observations: DataFrame, feed: DataFrame
) -> None:
    """Recompute the groups affected by precipitation messages and mark them ``touched``.

    Groups with no remaining rows are deleted, and unaffected groups are unchanged. Only affected
    years are scanned and only affected groups are shuffled. Messages from earlier refreshes are
    retained and reapplied, so ``feed`` only needs to contain new ones. The result is the same
    whether or not any of the messages have already been applied to ``observations``.
    """
    history = MessageHistory(summary)
    with ScratchSpace() as scratch:
        latest_messages = scratch.hold(
            history.deciding(feed.filter(element_in(["PRCP"])))
        )
        history.record(latest_messages)
        affected_keys = scratch.hold(
            latest_messages.select(country_code(), obs_year()).distinct()
        )
        _recompute_groups(summary, observations, history, affected_keys)


def _recompute_groups(
    summary: StoredTable,
    observations: DataFrame,
    history: MessageHistory,
    affected_keys: DataFrame,
) -> None:
    def filter_affected(df: DataFrame) -> DataFrame:
        return with_year(with_country_code(df)).join(
            affected_keys, _GROUP_KEYS, "left_semi"
        )

    years = summary.partitions_of(affected_keys)
    if not years:
        return
    min_date = F.make_date(F.lit(min(years)), F.lit(1), F.lit(1))
    max_date = F.make_date(F.lit(max(years)), F.lit(12), F.lit(31))
    affected_df = filter_affected(
        observations.filter(F.col("obs_date").between(min_date, max_date))
    )
    latest_messages = get_latest_messages(filter_affected(history.read(years)))
    recomputed_df = summary_by_country_year(
        apply_corrections(affected_df, latest_messages), "PRCP"
    )
    unchanged_df = summary.read(years).join(affected_keys, _GROUP_KEYS, "left_anti")
    refreshed_df = unchanged_df.unionByName(
        recomputed_df.withColumn("touched", F.lit(True))
    )
    summary.replace_partitions(refreshed_df, years)


def _write_table(df: DataFrame, table_dir: str) -> StoredTable:
    table = StoredTable(df.sparkSession, table_dir)
    table.replace(df, partition_by="obs_year")
    return table
