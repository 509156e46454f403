"""Tests that the deduplication queries return the same results as their DuckDB SQL equivalents."""

from __future__ import annotations

import pytest

from flagfall.llm import queries
from flagfall.plain_sql import get_sql_statement
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.near_duplicate_documents]
)
def test_query_matches_reference_sql(spark, medium_tables, query):
    assert_matches_sql(
        query(spark, medium_tables), get_sql_statement(query), medium_tables
    )
