"""Assertions that compare Spark results with DuckDB results for the same archive."""

import re
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from ledgerloom.duckdb_sql import build_statement, get_query_sql
from tests.builders import TABLES

_QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs/queries.md"


def _execute_sql(archive_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{archive_dir}/{table}.parquet").create_view(table)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def select(archive_dir: str, sql: str) -> list[tuple]:
    """Run a ``SELECT`` against the shared DuckDB views and return its rows."""
    return _execute_sql(archive_dir, build_statement(sql))[1]


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float columns first, so that rounding cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    normalized = (
        tuple(int(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    )
    return sorted(normalized, key=sort_key)


def _with_float_tolerance(row: tuple) -> tuple:
    return tuple(
        pytest.approx(v, rel=1e-9, abs=1e-11) if isinstance(v, float) else v
        for v in row
    )


def assert_equals_sql(df: DataFrame, archive_dir: str, sql: str) -> int:
    """Assert that column names and rows match ``sql``, in any row order. Return the row count."""
    columns, expected = _execute_sql(archive_dir, sql)
    assert df.columns == columns
    return assert_same_rows(df, expected)


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> int:
    """Assert that the rows match, including duplicates, in any order. Return the row count."""
    actual = _sort_rows(df.collect())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, _sort_rows(expected)):
        assert row == _with_float_tolerance(
            expected_row
        ), f"{row} instead of {expected_row}"
    return len(actual)


def assert_documented_types(df: DataFrame, query_name: str) -> None:
    """Assert that column names and types match the query's schema in ``docs/queries.md``."""
    schema_match = re.search(
        rf"^\| `{query_name}` \|.*\| (.*) \|$",
        _QUERY_DOCS_PATH.read_text(),
        re.MULTILINE,
    )
    assert ", ".join(map(" ".join, df.dtypes)) == schema_match[1]


def assert_equals_definition(df: DataFrame, archive_dir: str, query_name: str) -> int:
    """Assert that ``df`` matches the named query's documented schema and SQL definition."""
    assert_documented_types(df, query_name)
    return assert_equals_sql(df, archive_dir, get_query_sql(query_name))
