"""Tests that every query with an equivalent SQL statement returns the same result as the SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwright import sql_statements
from stockwright.catalog import get_query_registry
from tests.comparison import assert_tables_equal, run_sql

QUERIES_WITH_SQL = [
    name for name in get_query_registry() if name in sql_statements.names()
]


@pytest.fixture(scope="module")
def outcomes(request, spark, spread, small_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a single small query leaves cores idle."""
    setups = {"sample": (spark, small_dir), "awkward": (spread, awkward_dir)}

    def assert_matches_sql(tables: str, name: str) -> None:
        session, data_dir = setups[tables]
        expected = run_sql(sql_statements.build_statement(name), data_dir)
        assert_tables_equal(get_query_registry()[name](session, data_dir), expected)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(assert_matches_sql, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_sql_statement(request, outcomes, tables, name):
    outcomes[request.node.name].result()
