"""Tests for the corpus reports CLI."""

import pytest

from isohyet.llm.__main__ import REPORTS, main
from isohyet.llm.corpus import read_table


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_writes_report_to_parquet(spark, sample_tables, tmp_path):
    main(["benchmark_contamination", sample_tables, str(tmp_path / "out")])
    n_documents = read_table(spark, sample_tables, "documents").count()
    assert spark.read.parquet(str(tmp_path / "out")).count() == n_documents
