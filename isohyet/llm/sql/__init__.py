"""DuckDB SQL reference queries for the exact corpus reports."""

from importlib.resources import files


def corpus_sql(report: str) -> str:
    """Load a report's SQL query, which expects views named after the corpus tables."""
    return (files(__name__) / f"{report}.sql").read_text(encoding="utf-8")
