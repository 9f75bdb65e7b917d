"""Tests that every query expressible in SQL matches its reference SQL definition."""

import pytest

from ledgerloom.duckdb_sql import list_queries
from ledgerloom.registry import QUERIES
from tests.comparing import assert_equals_definition
from tests.parallel import run_cases_in_parallel


@pytest.fixture(scope="module")
def comparisons(request, spark, archives):
    def compare_with_reference(query: str, archive: str) -> int:
        result_df = QUERIES[query](spark, archives[archive])
        return assert_equals_definition(result_df, archives[archive], query)

    yield from run_cases_in_parallel(request, compare_with_reference)


def test_every_sql_definition_has_a_registered_query():
    assert set(list_queries()) <= set(QUERIES)
