"""Pipeline tests on a synthetic corpus with a test case for each stage. The secret token is fake."""

import hashlib
from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from isohyet.llm.bpe import default_tokenizer_path
from isohyet.llm.corpus import DOCUMENT_COLUMNS, read_table
from tests.llm.corpora import generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()
CLEAN_TEXTS = {n: generate_text(n, 80) for n in range(20)} | {
    20: generate_text(20, 50_000),
    None: generate_text(21, 80),
}
DIRTY_TEXTS = {
    30: None,
    31: "",
    32: "1234 5678",
    33: CLEAN_TEXTS[1],
    34: f"{CLEAN_TEXTS[2]} one more",
    35: f"{generate_text(35, 60)} {generate_text(99, 12)}",
    36: f'{generate_text(36, 60)} token = "{FAKE_TOKEN}" end',
}
DUPLICATE_ID = 3
DROPPED_IDS_BY_STAGE = {
    "language_id": [30, 31, 32],
    "jaccard_join": [3, 33, 34],
    "decontamination": [35],
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "xx" if n else None, None, None)
        for n, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "component_id", "spans", "findings", "n_tokens"], F.lit("x")
    )
    documents = spark.createDataFrame([*rows, rows[DUPLICATE_ID]], SCHEMA).coalesce(2)
    documents.withColumns(conflicting_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(99, 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_drops_or_redacts_dirty_documents_and_keeps_clean_ones(
    spark, corpus_dir
):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer_path())
    expected = CLEAN_TEXTS | {36: DIRTY_TEXTS[36].replace(FAKE_TOKEN, "[SECRET]")}
    assert len(rows) == len(expected)
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in rows} == expected
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    result = stage(spark, spark.createDataFrame([], SCHEMA).limit(0), corpus_dir)
    assert result.collect() == []
    assert name == "bpe" or tuple(result.columns) == DOCUMENT_COLUMNS


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_in_isolation_drops_only_expected_rows(spark, corpus_dir, name, stage):
    result = stage(spark, read_table(spark, corpus_dir, "documents"), corpus_dir)
    expected = Counter([*CLEAN_TEXTS, *DIRTY_TEXTS, DUPLICATE_ID]) - Counter(
        DROPPED_IDS_BY_STAGE.get(name)
    )
    assert Counter(row.doc_id for row in result.collect()) == expected
