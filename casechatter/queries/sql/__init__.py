"""Reference SQL implementations of the queries, written for clarity rather than scale.

Each ``.sql`` file is named after the query it implements and runs on DuckDB against the dataset's tables.
The tests compare each query's result with that of its reference SQL.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_CTES_NAME = "shared_terms"


def list_sql_queries() -> list[str]:
    names = (
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_CTES_NAME)


def load_query_sql(name: str) -> str:
    """Return the complete SQL statement for a query, including the shared CTEs."""
    return prepend_shared_ctes(_read_sql_file(name))


def prepend_shared_ctes(sql: str) -> str:
    """Wrap ``sql`` in a statement that defines the shared CTEs."""
    return f"WITH\n{_read_sql_file(_SHARED_CTES_NAME)}SELECT * FROM (\n{sql})"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
