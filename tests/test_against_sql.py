"""Check that every query with a reference SQL statement matches the DuckDB result for that statement."""

import importlib

import pytest

from scopesift.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_sql, running_ahead

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def result_of(spark, tables):
    with running_ahead(spark, tables, SQL_STATEMENTS) as get_result:
        yield get_result


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(result_of, tables, name):
    actual = result_of(name)
    expected = run_sql(tables, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
