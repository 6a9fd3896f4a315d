"""Clean and tokenize a corpus: ``python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in
the shared directory, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from isohyet.llm import stages
from isohyet.llm.corpus import read_table
from isohyet.session import build_session
from isohyet.workspace import ScratchSpace, materialize

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("jaccard_join", stages.keep_one_per_group),
    ("decontamination", stages.drop_contaminated),
    ("secret_scan", stages.redact_secrets),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    *cleaning_stages, (_, final_stage) = STAGES
    documents = read_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            documents = scratch.replace(documents, stage(spark, documents, sf_dir))
        return materialize(final_stage(spark, documents, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
