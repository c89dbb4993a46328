"""Test the named corpus queries against their reference SQL."""

import pytest

from tagrip.llm import queries, queries_sql
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(
        query(spark, tables("sf0.01")), SQL_BY_QUERY[query], tables("sf0.01")
    )
