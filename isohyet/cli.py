"""Command-line interface. Cluster config comes from ``spark-submit`` or ``spark-defaults.conf``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs import archive, exports
from isohyet.jobs.conversion import convert_archive
from isohyet.jobs.quality_control import run_quality_control
from isohyet.jobs.study import run_study
from isohyet.jobs.validation import validate_delivery
from isohyet.plans import STUDY_COUNTRY, STUDY_YEAR
from isohyet.plans.catalog import get_all_reports
from isohyet.session import build_session
from isohyet.sources.archive_folder import ArchiveFolder, archive_sizes
from isohyet.sources.csv_files import write_csv
from isohyet.sources.daily import summarize_files, read_daily_lines
from isohyet.sources.stored_table import StoredTable
from isohyet.sources.tables import Tables
from isohyet.streaming import conditions, landing, monitoring
from isohyet.streaming.runner import read_feed

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_FOLDER_ARGUMENTS = {
    "archive": "folder with daily/, stations, inventory, countries and states",
    "folder": "folder of observation files",
    "tables": "folder of Parquet tables",
    "stored": "folder of the stored archive",
    "output": "folder for the results",
}

# Maps each stream to its start function and the lookup tables it needs in addition to the feed.
_STREAMS = {
    "ingest": (landing.start_ingest, [Tables.stations]),
    "record-alerts": (landing.start_record_alerts, [Tables.daily]),
    "rainfall": (conditions.start_rainfall_summary, []),
    "latest-readings": (conditions.start_latest_readings, []),
    "temperature-range": (conditions.start_temperature_range, []),
    "delays": (monitoring.start_delay_monitor, []),
    "sessions": (monitoring.start_reporting_sessions, []),
}
_BUCKETED_REPORTS = ("latest-readings", "temperature-range", "sessions")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result, if it has one."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, report in get_all_reports().items():
            print(f"{name:32}{report.__doc__}")
    elif (result := options.run(build_session(), options)) is not None:
        result.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="isohyet", description="Weather-station analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("reports", help="List the reports.").set_defaults(run=None)

    def add(
        name: str, run: Command, *folders: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_ARGUMENTS[folder])
        if "archive" in folders and run is not _report_dataset_sizes:
            spread_help = (
                "deal the lines out to all tasks; pays for a few very large gzip files"
            )
            subparser.add_argument("--spread", action="store_true", help=spread_help)
        return subparser

    report = add("report", _run_report, "tables", names=list(get_all_reports()))
    report.add_argument(
        "--output", help="save all rows in this new folder instead of printing"
    )
    report.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    study = add("study", _run_study, "archive", "output")
    study.add_argument("--country", default=STUDY_COUNTRY)
    study.add_argument("--year", type=int, default=STUDY_YEAR)
    rainfall = add("export-rainfall", _export_rainfall, "archive", "output")
    rainfall.add_argument("--overwrite", action="store_true")
    temperatures = add("export-temperatures", _export_temperatures, "archive", "output")
    temperatures.add_argument("--country", default=STUDY_COUNTRY)
    temperatures.add_argument("--overwrite", action="store_true")
    add("sizes", _report_dataset_sizes, "archive")
    add("files", _summarize_files, "folder")
    add("convert", _convert, "archive", "tables")
    add("validate", _validate, "archive", "output")
    add("quality-control", _run_quality_control, "tables", "output")
    load = add("load", _load, "archive", "stored")
    load.add_argument(
        "--buckets", type=int, help="partitions per month; by default, by size"
    )
    add("append", _append, "archive", "stored")
    add("apply-feed", _apply_feed, "tables", "stored")
    follow = add("follow", _start_stream, "tables", "output", names=list(_STREAMS))
    follow.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    follow.add_argument("--files-per-batch", type=int)
    follow.add_argument(
        "--buckets", type=int, help=f"for a new table of {', '.join(_BUCKETED_REPORTS)}"
    )
    return parser


def _run_report(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a report over a folder of tables."""
    report_df = get_all_reports()[options.name](spark, options.tables)
    if options.output is None:
        return report_df
    if options.format == "csv":
        write_csv(report_df, options.output, header=True)
    else:
        report_df.write.parquet(options.output)
    return None


def _run_study(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run or resume the end-to-end study of an archive."""
    return run_study(
        spark,
        options.archive,
        options.output,
        options.country,
        options.year,
        options.spread,
    )


def _export_rainfall(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save mean precipitation by country and year as CSV."""
    return exports.export_rainfall(
        spark, options.archive, options.output, options.overwrite, options.spread
    )


def _export_temperatures(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save one country's maximum and minimum temperatures as CSV."""
    return exports.export_temperatures(
        spark,
        options.archive,
        options.output,
        options.country,
        options.overwrite,
        options.spread,
    )


def _report_dataset_sizes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the size in bytes of each dataset and year."""
    return archive_sizes(spark, options.archive, by="scope").orderBy("dataset", "scope")


def _summarize_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read and summarize every observation file in a folder."""
    return summarize_files(spark, options.folder).orderBy("file_name")


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Convert the text files to the Parquet tables used by reports."""
    convert_archive(spark, options.archive, options.tables, options.spread)


def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the valid lines of a delivery and quarantine the rest."""
    folder = ArchiveFolder(spark, options.archive).daily_folder
    lines = read_daily_lines(spark, folder, options.spread)
    return validate_delivery(lines, options.output).quarantine.groupBy("reason").count()


def _run_quality_control(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store physically plausible core observations and quarantine the rest."""
    result = run_quality_control(Tables(spark, options.tables).daily(), options.output)
    return result.quarantine.groupBy("reason").count()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the yearly files into the stored archive, overwriting its contents."""
    observations = ArchiveFolder(spark, options.archive, options.spread).daily()
    archive.load_archive(observations, options.stored, options.buckets)


def _append(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append a delivery's new observations to the stored archive."""
    delivery = ArchiveFolder(spark, options.archive, options.spread).daily()
    return archive.append_delivery(
        StoredTable(spark, options.stored), delivery
    ).orderBy("obs_year")


def _apply_feed(spark: SparkSession, options: Namespace) -> None:
    """Apply the feed's new, corrected and withdrawn readings to the stored archive."""
    archive.apply_feed(
        StoredTable(spark, options.stored), Tables(spark, options.tables).feed()
    )


def _start_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Start or resume a streaming query on the feed."""
    tables = Tables(spark, options.tables)
    start_query, lookup_readers = _STREAMS[options.name]
    feed = read_feed(spark, tables.path("daily_feed"), options.files_per_batch)
    inputs = [feed, *(read(tables) for read in lookup_readers)]
    if options.buckets and options.name not in _BUCKETED_REPORTS:
        raise SystemExit(f"the table of {options.name} has no buckets")
    bucket_kwargs = {"buckets": options.buckets} if options.buckets else {}
    return start_query(
        *inputs, options.output, options.interval, **bucket_kwargs
    ).finish()
