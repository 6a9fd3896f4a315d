"""Tests for the corpus reports on the sample tables, against reference SQL and held-out labels."""

from hashlib import sha256
from struct import pack

import duckdb
import pytest
import tokenizers
from pyspark.sql import functions as F

from isohyet.llm import reports
from isohyet.llm.bpe import default_tokenizer_path
from isohyet.llm.corpus import read_table
from isohyet.llm.sql import corpus_sql
from tests.comparison import assert_same_rows
from tests.llm.test_repeats import brute_force_remove_repeats

TABLES = ("documents", "benchmark", "embeddings", "pages", "conversations")
REPORTS_WITH_REFERENCE_SQL = (
    "near_duplicate_groups",
    "benchmark_contamination",
    "embedding_neighbours",
    "archive_round_trip",
)


def run_reference_sql(report, corpus_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(corpus_sql(report)).to_arrow_table()


def load_sample_texts(spark, corpus_dir):
    return sorted(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )


def compute_holdout_accuracy(df, is_correct_expr):
    return (
        df.filter("held_out").agg(F.avg(F.expr(is_correct_expr).cast("int"))).first()[0]
    )


@pytest.mark.parametrize("report", REPORTS_WITH_REFERENCE_SQL)
def test_report_matches_reference_sql(spark, sample_tables, report):
    actual = getattr(reports, report)(spark, sample_tables)
    assert_same_rows(actual, run_reference_sql(report, sample_tables))


def test_chat_digests_match_reference_sql(spark, sample_tables):
    expected = run_reference_sql("chat_digests", sample_tables)
    actual = reports.chat_digests(read_table(spark, sample_tables, "conversations"))
    assert_same_rows(actual.select(expected.column_names), expected)


def test_token_digests_match_reference_tokenizer(spark, sample_tables):
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in load_sample_texts(spark, sample_tables):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(data).hexdigest() for data in (pack(f"<{len(ids)}I", *ids), decoded)
        )
        expected.append((doc_id, len(ids), *digests, True))
    assert sorted(reports.token_round_trip(spark, sample_tables).collect()) == expected


def test_repeated_passages_match_brute_force(spark, sample_tables):
    reference_rows = brute_force_remove_repeats(
        load_sample_texts(spark, sample_tables), 400
    )
    expected = [
        (*id_and_sizes, len(spans), sha256(retained_bytes).hexdigest())
        for *id_and_sizes, spans, retained_bytes in reference_rows
    ]
    assert sorted(reports.repeated_passages(spark, sample_tables).collect()) == expected


def test_secret_counts_include_only_token_assignments(spark, sample_tables):
    assignment_count = F.regexp_count("text", F.lit('(?i)token = "[0-9a-f]{40}"')).cast(
        "long"
    )
    expected = read_table(spark, sample_tables, "documents").withColumn(
        "n_secrets", assignment_count
    )
    actual = reports.secret_counts(spark, sample_tables)
    assert_same_rows(*(df.select("doc_id", "n_secrets") for df in (actual, expected)))


def test_quality_holdout_accuracy(spark, sample_tables):
    labels = read_table(spark, sample_tables, "labels")
    predictions = reports.quality_scores(spark, sample_tables).join(labels, "doc_id")
    assert compute_holdout_accuracy(predictions, "predicted = quality") >= 0.95


def test_language_holdout_accuracy(spark, sample_tables):
    labels = read_table(spark, sample_tables, "documents").select("doc_id", "lang")
    predictions = reports.document_languages(spark, sample_tables).join(
        labels, "doc_id"
    )
    assert compute_holdout_accuracy(predictions, "lang_pred = lang") >= 0.98
