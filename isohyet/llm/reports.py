"""Reports that run each operator over a full corpus with its production parameters.

Reports return sizes and digests instead of large outputs, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm import bpe, chat, warc
from isohyet.llm.corpus import read_table
from isohyet.llm.decontamination import find_contamination
from isohyet.llm.jaccard import jaccard_components
from isohyet.llm.language import fit_language, identify_language
from isohyet.llm.quality import fit_quality, score_quality
from isohyet.llm.repeats import remove_repeats
from isohyet.llm.sampling import held_out
from isohyet.llm.secret_scan import fit_secret_model, scan_secrets
from isohyet.llm.starter_findings import generate_starter_findings
from isohyet.llm.top_k import quantize, top_inner_products
from isohyet.sources.filesystem import temporary_folder
from isohyet.workspace import materialize, get_shared_dir


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard_components(
        read_table(spark, corpus_dir, "documents"), width=4, percent=85
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return sizes and digests of turns and loss text.

    The parts of a long conversation are formatted and parsed separately, then combined only for
    hashing. Single-part conversations are hashed in the partition where they were formatted.
    """
    formatted = F.col("formatted")
    is_single_part = F.col("n_parts") == 1
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join(
        chat.extract_loss_texts(formatted, F.col("loss_spans")), ""
    )

    def aggregate_digest(text: Column) -> Column:
        payload = (
            F.when(is_single_part, F.sha2(text, 256)).otherwise(text).alias("sent")
        )
        joined = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", payload)))["sent"], ""
        )
        return F.when(is_single_part, joined).otherwise(F.sha2(joined, 256))

    return (
        chat.format_conversations(turns)
        .withColumns({"turns": chat.parse_turns(formatted), "trained": loss_text})
        .groupBy("conv_id", "n_parts")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            aggregate_digest(F.array_join(lines, "")).alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"),
            aggregate_digest(F.col("trained")).alias("loss_sha256"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.sum("n_blocks").alias("n_blocks"),
        )
        .drop("n_parts")
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document with the default tokenizer."""
    tokenizer = bpe.Tokenizer(bpe.default_tokenizer_path())
    return bpe.round_trip(
        read_table(spark, corpus_dir, "documents"), tokenizer, ids=False
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    documents = read_table(spark, corpus_dir, "documents")
    model = fit_quality(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    documents = read_table(spark, corpus_dir, "documents")
    contamination = find_contamination(
        documents, read_table(spark, corpus_dir, "benchmark"), window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the candidates and secrets in each document and hash its redacted text."""
    model = fit_secret_model(generate_starter_findings(spark))
    return scan_secrets(read_table(spark, corpus_dir, "documents"), model).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.col("n_secrets").cast("long"),
        (F.col("n_secrets") > 0).alias("has_secret"),
        F.array_max("findings.score").alias("top_score"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    documents = read_table(spark, corpus_dir, "documents")
    predictions = identify_language(
        documents, fit_language(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantized to 1/256."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives and read back each page's record metadata."""
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        warc.write_warc(read_table(spark, corpus_dir, "pages"), f"{temp_dir}/archives")
        records = materialize(
            warc.read_records(spark, f"{temp_dir}/archives", payloads=False)
        )
    stored_response = F.coalesce("original.response", "response")
    return warc.assemble_captures(records).select(
        _page_id(F.col("metadata")).alias("page_id"),
        stored_response["payload_bytes"].alias("payload_bytes"),
        stored_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        _page_id(F.col("original.metadata")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 400 bytes."""
    return remove_repeats(
        read_table(spark, corpus_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _page_id(metadata: Column) -> Column:
    return F.get(metadata, 0)["fields"][warc.PAGE_ID_FIELD].cast("long")
