"""Reference queries in DuckDB SQL, used to validate the Spark jobs.

Each SQL file is in the ``sql`` directory next to its Spark query. It reads the four raw landing
tables by name through the views in ``sources/sql``, and may select from other reference queries.
The SQL is written to be easy to verify rather than fast.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEWS_PATH = _PACKAGE_DIR / "sources" / "sql" / "ledger_views.sql"
_QUERY_PATHS = {
    path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql") if path != _VIEWS_PATH
}


def list_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_QUERY_PATHS)


def _inline_references(select_sql: str) -> str:
    def expand_reference(match: re.Match) -> str:
        path = _QUERY_PATHS.get(match["name"])
        return (
            match[0]
            if path is None
            else f"{match['keyword']} (\n{_inline_references(path.read_text())})"
        )

    return re.sub(
        r"\b(?P<keyword>FROM|JOIN) (?P<name>\w+)", expand_reference, select_sql
    )


def build_statement(select_sql: str) -> str:
    """Build a complete SQL statement from a ``SELECT``, prepending the shared views as CTEs."""
    return f"WITH\n{_VIEWS_PATH.read_text()}SELECT * FROM (\n{_inline_references(select_sql)})"


def get_query_sql(query_name: str) -> str:
    """Return the complete SQL statement for the named query."""
    return build_statement(_QUERY_PATHS[query_name].read_text())
