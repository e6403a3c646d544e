"""Compare the exact text queries with their reference SQL on full tables."""

from __future__ import annotations

import pytest

from haulbook.llm import queries, query_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.repeated_spans: query_sql.REPEATED_SPANS_SQL,
    queries.repeated_lines: query_sql.REPEATED_LINES_SQL,
    queries.archived_pages: query_sql.ARCHIVED_PAGES_SQL,
    queries.near_duplicates: query_sql.NEAR_DUPLICATES_SQL,
    queries.contamination: query_sql.CONTAMINATION_SQL,
}


def assert_matches_reference_sql(spark, query, folder):
    columns, expected = run_sql(folder, SQL_BY_QUERY[query])
    result = query(spark, str(folder)).drop("removed_spans")
    assert result.columns == columns
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_realistic_data(spark, data_root, query):
    assert_matches_reference_sql(spark, query, data_root / "sf0.01")


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_data(spark, odd_folder, query):
    assert_matches_reference_sql(spark, query, odd_folder)
