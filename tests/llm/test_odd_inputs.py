"""Edge case tests for all document operators: nulls, duplicates, long texts, empty tables and column name collisions."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from flagfall.llm import pieces, queries
from flagfall.llm.exact_dedup import drop_exact_duplicates
from flagfall.llm.license_scan import scan_licenses
from flagfall.llm.mixing import mix_sources
from flagfall.llm.near_dedup import drop_near_duplicates
from flagfall.llm.pii import find_personal_data, replace_personal_data
from flagfall.llm.quality import apply_quality_rules
from flagfall.llm.secret_scan import scan_secrets
from flagfall.llm.substring_dedup import remove_repeated_passages
from flagfall.queries import get_module_queries
from tests.llm.samples import EDGE_CASE_ROWS, SCHEMA, table
from tests.samples import row_multiset, write_parquet

ALL_IDS = [doc_id for doc_id, *_ in EDGE_CASE_ROWS]
# Each operator, with the doc_ids it is expected to return for EDGE_CASE_ROWS.
OPERATORS = {
    "exact_dedup": (drop_exact_duplicates, [1, 2, None, 4, 5, 6, 7, -8]),
    "near_dedup": (drop_near_duplicates, [1, 1, None, None, 3, 4, 5, 6, 7, -8]),
    "pii": (partial(replace_personal_data, secret="made up"), ALL_IDS),
    "quality": (apply_quality_rules, ALL_IDS),
    "mixing": (lambda docs: mix_sources(docs, F.lit(1), max_rate=1), ALL_IDS),
    "encoding": (pieces.encode, ALL_IDS),
    "passages": (remove_repeated_passages, ALL_IDS),
    "secrets": (scan_secrets, ALL_IDS),
    "licenses": (scan_licenses, ALL_IDS),
}
NATIVE_OPERATORS = [
    find_personal_data,
    *(OPERATORS[name][0] for name in ("pii", "mixing", "secrets")),
]
INTERNAL_COLUMN_NAMES = [
    "key",
    "digest",
    "count",
    "node",
    "host",
    "lines",
    "names",
    "weight",
    "start",
    "_metadata",
    "a.b",
]
INTERNAL_COLUMN_NAMES += ["_key", "__key", "_FOUND", "_fields", "_draw", "_cleaned"]
RESULT_COLUMN_NAMES = [
    "kept",
    "size",
    "rate",
    "copy",
    "n_words",
    "entities",
    "secrets",
    "token_ids",
    "n_removed_words",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_column_collisions_and_empty_input_with_consistent_schema(
    spark, name
):
    operator, expected_ids = OPERATORS[name]
    extra_columns = dict.fromkeys(
        INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES, F.lit("mine")
    )
    empty_result = operator(table(spark, []))
    result = operator(table(spark, EDGE_CASE_ROWS).withColumns(extra_columns))
    assert empty_result.isEmpty()
    assert dict(result.dtypes) == dict.fromkeys(extra_columns, "string") | dict(
        empty_result.dtypes
    )
    values = result.toArrow().to_pydict()
    assert row_multiset(zip(values["doc_id"])) == row_multiset(zip(expected_ids))
    assert all(
        set(values[column]) == {"mine"}
        for column in extra_columns
        if column not in empty_result.columns
    )


@pytest.mark.parametrize("name", get_module_queries(queries))
def test_query_returns_one_row_per_input_row_for_edge_case_and_empty_tables(
    spark, tmp_path, name
):
    for folder, rows in {
        "odd": [row for row in EDGE_CASE_ROWS if row[0] not in (6, 7)],
        "empty": [],
    }.items():
        write_parquet(tmp_path / folder / "documents.parquet", rows, SCHEMA)
        result = get_module_queries(queries)[name](
            spark, str(tmp_path / folder)
        ).toArrow()
        assert row_multiset(zip(result["doc_id"].to_pylist())) == row_multiset(
            row[:1] for row in rows
        )


@pytest.mark.parametrize("name", ["pii", "quality", "passages"])
def test_null_and_blank_texts_are_unchanged(spark, name):
    blank_rows = [(1, None, "web"), (2, "", None), (3, " \n", "web")]
    assert row_multiset(
        OPERATORS[name][0](table(spark, blank_rows)), "doc_id", "text", "source"
    ) == row_multiset(blank_rows)


@pytest.mark.parametrize("operator", NATIVE_OPERATORS)
def test_native_operators_avoid_python_udfs_and_cartesian_joins(
    spark, capsys, operator
):
    operator(table(spark, EDGE_CASE_ROWS[:1]).repartition(1)).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
