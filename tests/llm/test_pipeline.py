"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flagfall.llm import pieces
from tests.llm.samples import EDGE_CASE_ROWS, SCHEMA, generate_text, table
from tests.samples import row_multiset, write_parquet

STAGES = dict(corpus_pipeline.STAGES)
# IDs of the edge-case rows that each stage retains. Stages that sample randomly are omitted.
KEPT_IDS = {
    "quality_rules": [1, 1, 1, 2, None, None, 6],
    "exact_dedup": [1, 2, None, 4, 5, 6, 7, -8],
    "near_dedup": [1, 1, None, None, 3, 4, 5, 6, 7, -8],
    "sentencepiece_encoding": [doc_id for doc_id, *_ in EDGE_CASE_ROWS],
}


def test_pipeline_applies_every_stage(spark, tmp_path):
    # After filtering, the 5:2 source size ratio matches the weights, so mixing samples each document once.
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(14)}
    rows = [
        (doc_id, f"{text}\nSubscribe now", "a")
        for doc_id, text in clean_texts.items()
        if doc_id < 10
    ]
    rows += [
        (doc_id, text, "b") for doc_id, text in clean_texts.items() if doc_id >= 10
    ]
    rows += [
        (20, "too short", "a"),
        (-1, clean_texts[10].replace("a", "A"), "b"),
        (22, f"{clean_texts[11]} the end", "b"),
    ]
    write_parquet(
        tmp_path / "documents.parquet",
        [(*row, len(row[1])) for row in rows],
        f"{SCHEMA}, n_chars bigint",
    )

    result_df = pieces.decode(corpus_pipeline.run(spark, str(tmp_path)))
    expected = [(doc_id, text, len(text), True) for doc_id, text in clean_texts.items()]
    assert row_multiset(
        result_df, "doc_id", "text", "n_chars", "round_trip"
    ) == row_multiset(expected)


def test_source_mixing_upsamples_small_source(spark):
    rows = [
        (0, generate_text(0), "a"),
        *[(doc_id, generate_text(doc_id), "b") for doc_id in range(1, 40)],
    ]
    row_counts = row_multiset(STAGES["source_mixing"](spark, table(spark, rows), ""))
    assert (
        row_counts[rows[0]] == 3
        and 30 < row_counts.total() < 42
        and set(row_counts) <= set(rows)
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(spark, name):
    extra_columns = dict.fromkeys(
        ["kept", "key", "size", "copy", "n_words", "digest", "_original", "a.b"],
        F.lit("mine"),
    )
    docs_df = table(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    result_df = STAGES[name](spark, docs_df, "")
    column_values = result_df.toArrow().to_pydict()
    assert all(set(column_values[column]) == {"mine"} for column in extra_columns)
    assert name not in KEPT_IDS or row_multiset(
        zip(column_values["doc_id"])
    ) == row_multiset(zip(KEPT_IDS[name]))
    assert name == "sentencepiece_encoding" or result_df.dtypes == docs_df.dtypes
    assert STAGES[name](spark, docs_df.limit(0), "").isEmpty()
