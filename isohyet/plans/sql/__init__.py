"""Reference DuckDB SQL for the exact reports, not tuned for performance.

Each query reads the raw tables through views of the same name and may use the CTEs in
``shared/``, such as the parsed ``stations`` or ``day_values``.
"""

from importlib.resources import files

# In dependency order: each CTE may reference earlier ones.
SHARED_CTES = (
    "stations",
    "inventory",
    "countries",
    "states",
    "delivered",
    "measured",
    "day_values",
    "monthly_means",
    "sites",
    "site_pairs",
    "messages",
    "newest_messages",
)


def report_sql(name: str) -> str:
    """Return the full SQL query for a report, including the shared CTEs."""
    return prepend_shared_ctes((files(__name__) / f"{name}.sql").read_text())


def list_sql_reports() -> list[str]:
    """Return the sorted names of the reports that have a SQL query."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query. DuckDB skips unreferenced CTEs."""
    shared_dir = files(__name__) / "shared"
    ctes = ",\n".join(
        f"{name} AS (\n{(shared_dir / f'{name}.sql').read_text()})"
        for name in SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
