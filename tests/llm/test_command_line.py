"""Tests for running a text operator from the command line."""

from __future__ import annotations

import pytest

from flagfall.llm.__main__ import main
from flagfall.llm.corpus import read_documents
from tests.samples import row_multiset


@pytest.mark.parametrize(
    ("name", "findings"),
    [("pii_surrogates", "n_entities"), ("repeated_passages", "n_removed_words")],
)
def test_rewrites_exactly_the_documents_with_findings(
    spark, medium_tables, tmp_path, name, findings
):
    main([name, "--data", medium_tables, "--output", str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result"))
    originals = read_documents(spark, medium_tables)
    unchanged = row_multiset(result, "doc_id", "text") & row_multiset(
        originals, "doc_id", "text"
    )
    assert row_multiset(result, "doc_id") == row_multiset(originals, "doc_id")
    assert (
        unchanged == row_multiset(result.filter(f"{findings} = 0"), "doc_id", "text")
        and len(unchanged) < result.count()
    )
