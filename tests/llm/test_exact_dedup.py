"""Tests for the duplicate index: which document is kept, hash collisions, and state across batches and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flagfall.llm.exact_dedup import DuplicateIndex
from tests.llm.samples import SCHEMA, documents, table
from tests.samples import row_multiset, write_parquet

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_largest_id_and_ignores_only_ascii_case(spark, either_join):
    rows = [
        (1, "Été A"),
        (2, "Été a"),
        (2, "Été a"),
        (None, "Été a"),
        (3, "été a"),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    decisions = DuplicateIndex.of(
        table(spark, [(*row, None) for row in rows])
    ).decisions()
    duplicates = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (None, 2, 4, False),
    ]
    others = [(3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)]
    assert row_multiset(decisions, *DEDUP_RESULT_COLUMNS) == row_multiset(
        duplicates + others
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts = ["aa", "bb", "AA", "cc", "BB", "d"]
    decisions = DuplicateIndex.of(
        documents(spark, texts), lambda text: F.length(text).cast("string")
    ).decisions()
    assert dict(decisions.select("doc_id", "keep_id").collect()) == {
        0: 2,
        1: 4,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_persisted_state_finds_duplicates_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "new files"
    index_dir = tmp_path / "index"
    original_record = DuplicateIndex._record

    def ingest_file(name: str, *rows) -> DuplicateIndex:
        write_parquet(input_dir / name, [(*row, None) for row in rows], SCHEMA)
        return DuplicateIndex(
            spark, str(index_dir), lambda text: F.left(text, F.lit(1))
        ).consume_files(str(input_dir))

    def record_then_fail(*args):
        original_record(*args)
        raise InterruptedError

    ingest_file("a[1].parquet", (5, "one"), (6, "two"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(DuplicateIndex, "_record", record_then_fail)
        ingest_file("b.parquet", (1, "ONE"), (2, "three"))
    index = ingest_file("c.parquet", (9, "Two"), (3, "Three"))

    expected = [
        (1, 5, 2, False),
        (5, 5, 2, True),
        (6, 9, 2, False),
        (9, 9, 2, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
    ]
    assert row_multiset(index.decisions(), *DEDUP_RESULT_COLUMNS) == row_multiset(
        expected
    )
    assert list(index_dir.rglob("*.sst"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_ignores_uncommitted_batch_from_killed_run(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    index_dir = tmp_path / "index"
    write_parquet(input_dir / "a.parquet", [(1, "one", None)], SCHEMA)
    index = DuplicateIndex(spark, str(index_dir)).consume_files(str(input_dir))
    for log in ("arrivals", "ledger"):
        shutil.copytree(index_dir / log / "0", index_dir / log / "_incoming-killed")
    write_parquet(input_dir / "b.parquet", [(2, "ONE", None)], SCHEMA)
    assert row_multiset(
        index.consume_files(str(input_dir)).decisions(), *DEDUP_RESULT_COLUMNS
    ) == row_multiset([(1, 2, 2, False), (2, 2, 2, True)])


def test_empty_input_directory_produces_no_decisions(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert (
        DuplicateIndex(spark, str(tmp_path / "index"))
        .consume_files(str(tmp_path / "inbox"))
        .decisions()
        .isEmpty()
    )
