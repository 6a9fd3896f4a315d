"""Run one corpus report and save it: ``python -m isohyet.llm REPORT CORPUS_DIR OUTPUT_DIR``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from isohyet.llm import reports
from isohyet.session import build_session

REPORTS = (
    reports.document_languages,
    reports.quality_scores,
    reports.near_duplicate_groups,
    reports.repeated_passages,
    reports.benchmark_contamination,
    reports.secret_counts,
    reports.token_round_trip,
    reports.embedding_neighbours,
    reports.archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write it as Parquet."""
    parser = ArgumentParser(
        prog="isohyet.llm", description="Reports on a corpus of documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument("corpus_dir", help="folder of Parquet tables")
        subparser.add_argument("output_dir", help="new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
