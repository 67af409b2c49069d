"""Tests that every query with a SQL definition returns the same rows as that definition."""

import pytest

from drillbook.plans.registry import named_queries, sql_definitions
from tests.support import assert_tables_equal, run_sql_definition

QUERIES = named_queries()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sql_definitions())
def test_query_matches_sql_definition(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_tables_equal(
        QUERIES[name](spark, data_dir), run_sql_definition(data_dir, name)
    )


@pytest.mark.parametrize("name", sql_definitions())
def test_sql_definition_returns_rows_for_edge_case_data(odd_dir, name):
    assert run_sql_definition(odd_dir, name).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        3 if name == "behaviour_volume" else 0
    )
