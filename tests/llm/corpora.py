"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def make_documents_df(spark: SparkSession, rows, clashing=()) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, plus dummy ``clashing`` columns to test collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return df.select("*", *(F.lit("unrelated").alias(name) for name in clashing))


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(generate_words(seed, n_words, vocabulary))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
