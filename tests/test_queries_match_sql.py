"""Tests that every query with an equivalent SQL statement returns exactly the same result."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from flagfall.plain_sql import get_sql_statement
from flagfall.queries import discover_queries
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_statement(query)
}


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_sql_statement(QUERIES_WITH_SQL[name]),
        data_dir,
    )
