"""Compare each query with its independent reference SQL on sample data, edge cases and empty input."""

import pytest

from flowweir.queries.catalog import all_queries, get_query_sql
from tests.comparison import assert_matches_sql

WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_query_sql(query)
]
WITHOUT_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if not get_query_sql(query)
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, get_query_sql(query))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, get_query_sql(query))


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_empty_input(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, get_query_sql(query))


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_returns_no_rows_on_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
