"""Corpus preparation stages, each with the signature ``(spark, documents, corpus_dir)``.

All stages except :func:`tokenize` return only the document columns. Every stage processes full
texts, passes through nulls in other columns, and returns empty output for empty input. Only
:func:`keep_one_per_group` deduplicates rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm import bpe
from isohyet.llm.corpus import DOCUMENT_COLUMNS, read_table
from isohyet.llm.decontamination import find_contamination
from isohyet.llm.jaccard import drop_near_duplicates
from isohyet.llm.language import fit_language, identify_language
from isohyet.llm.sampling import held_out
from isohyet.llm.secret_scan import fit_secret_model, scan_secrets
from isohyet.llm.starter_findings import generate_starter_findings

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own ``lang`` labels. If there are no labels, only
    documents with no letters are dropped. Null and empty texts are always dropped.
    """
    model = fit_language(documents.filter(~held_out()))
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    predictions = identify_language(documents, model, keep=DOCUMENT_COLUMNS)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Groups are linked at 80% Jaccard similarity over five-word shingles. Duplicate rows are kept
    once. Rows with null or blank text, or a null ID, are never grouped and are always kept.
    """
    return drop_near_duplicates(
        documents.select(*DOCUMENT_COLUMNS), width=5, percent=80
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item.

    Null and empty texts never match and are kept.
    """
    benchmark = read_table(spark, corpus_dir, "benchmark")
    contamination = find_contamination(
        documents, benchmark, window=10, keep=DOCUMENT_COLUMNS
    )
    return contamination.filter("n_hit = 0").select(*DOCUMENT_COLUMNS)


def redact_secrets(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars`` for changed texts.

    No rows are dropped. Null and empty texts are unchanged.
    """
    model = fit_secret_model(generate_starter_findings(spark))
    scanned = scan_secrets(documents, model, keep=DOCUMENT_COLUMNS)
    n_chars = F.when(F.col("n_secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    updated_cols = {"text": F.col("redacted"), "n_chars": n_chars}
    return scanned.withColumns(updated_cols).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, documents: DataFrame, corpus_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and whether decoding restores its text.

    Null and empty texts have no tokens.
    """
    tokenizer = bpe.Tokenizer(bpe.default_tokenizer_path())
    encoded = bpe.round_trip(documents, tokenizer, keep=["doc_id", "lang", "source"])
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trips"
    )
