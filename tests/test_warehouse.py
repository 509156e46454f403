"""Warehouse table tests: upserts, schema change policies, crash recovery, catalog registration, and clones."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flagfall import files
from flagfall.operators.merge import SchemaChangeError
from flagfall.session import create_local_df
from flagfall.warehouse import catalog
from flagfall.warehouse import upsert as upserts
from flagfall.warehouse.environment import BRONZE, GOLD, SILVER, materialize_table
from flagfall.warehouse.table import (
    JOURNAL,
    CorruptTableError,
    Partitioning,
    Table,
    UnfinishedWriteError,
)
from flagfall.warehouse.upsert import (
    append_if_absent,
    upsert,
    upsert_changed_periods,
    upsert_min_by,
)
from tests.samples import at, row_multiset, list_data_files, write_parquet

SCHEMA = "k string, t timestamp_ntz, v int"
JANUARY, FEBRUARY, MARCH = (at(f"2024-0{month}-15") for month in (1, 2, 3))
STORED = [("a", JANUARY, 1), ("b", FEBRUARY, 2), ("c", FEBRUARY, 3), (None, None, 4)]
BATCH = [("b", FEBRUARY, None), ("d", MARCH, 5), (None, None, 6)]
MERGED = [("a", JANUARY, 1), ("c", FEBRUARY, 3), *BATCH]


@pytest.fixture
def rows(spark):
    return lambda values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(warehouse, rows) -> Table:
    return warehouse.table(SILVER, "events", Partitioning("t")).replace(rows(STORED))


@pytest.mark.parametrize(
    "partitioning", [None, Partitioning("t"), Partitioning("t", "day")]
)
def test_upsert_creates_updates_and_inserts_idempotently(warehouse, rows, partitioning):
    table = warehouse.table(SILVER, "events", partitioning)
    for batch in (STORED, BATCH, BATCH, []):
        upsert(table, rows(batch), ["k"])
    assert row_multiset(table.read()) == row_multiset(MERGED)


@pytest.mark.parametrize("broadcast_keys", [0, upserts.BROADCAST_KEYS])
def test_upsert_rewrites_only_affected_partitions(
    table, rows, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(upserts, "BROADCAST_KEYS", broadcast_keys)
    files_before = list_data_files(table.path)
    assert upsert(table, rows(BATCH), ["k"]) == [0, 202402, 202403]
    assert {
        name.partition("/")[0] for name in files_before & list_data_files(table.path)
    } == {"period=202401"}
    assert row_multiset(table.read()) == row_multiset(MERGED)
    assert row_multiset(table.read([202401, 209912])) == row_multiset(STORED[:1])


def test_next_writer_completes_interrupted_upsert(table, rows, monkeypatch):
    def truncate_partition_and_fail(*_):
        for path in Path(table.path, "period=202402").glob("*.parquet"):
            write_parquet(path, [], SCHEMA)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", truncate_partition_and_fail)
        upsert(table, rows(BATCH), ["k"])
    upsert(table, rows([("e", JANUARY, 7)]), ["k"])
    assert row_multiset(table.read()) == row_multiset([*MERGED, ("e", JANUARY, 7)])


def test_failed_rewrite_preserves_table_and_leaves_no_orphan_files(table, warehouse):
    files_before = list_data_files(warehouse.root)
    with pytest.raises(PySparkException):
        table.rewrite(table.read().withColumn("v", F.raise_error("broken").cast("int")))
    assert list_data_files(warehouse.root) == files_before
    assert row_multiset(table.settle().read()) == row_multiset(STORED)


def test_replace_preserves_existing_rows_on_write_failure(table, warehouse, rows):
    files_before = list_data_files(warehouse.root)
    failing_df = (
        rows(BATCH)
        .repartition(1)
        .withColumn("v", F.when(F.col("v") == 5, F.raise_error("broken")).cast("int"))
    )
    with pytest.raises(PySparkException, match="broken"):
        table.replace(failing_df, clustered=True)
    assert list_data_files(warehouse.root) == files_before and row_multiset(
        table.read()
    ) == row_multiset(STORED)
    upsert(table, rows(BATCH), ["k"])
    assert row_multiset(table.read()) == row_multiset(MERGED)


@pytest.mark.parametrize(("write", "renames"), [("replace", 2), ("upsert", 7)])
def test_write_interrupted_at_any_rename_never_exposes_partial_data(
    spark, sql_warehouse, rows, monkeypatch, write, renames
):
    table = sql_warehouse.table(SILVER, "events", Partitioning("t"))
    finish_moves = files.finish_moves
    for max_renames in range(renames):
        table.replace(rows(STORED))
        remaining_renames = iter(range(max_renames))

        def move_until_interrupted(spark, moves, remaining_renames=remaining_renames):
            for move in moves:
                if next(remaining_renames, None) is None:
                    raise InterruptedError
                finish_moves(spark, [move])

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "finish_moves", move_until_interrupted)
            if write == "replace":
                table.replace(rows(MERGED))
            else:
                upsert(table, rows(BATCH), ["k"])
        with pytest.raises(UnfinishedWriteError):
            table.read()
        assert not spark.catalog.tableExists(table.catalog_name)
        assert (
            row_multiset(table.settle().read())
            == row_multiset(spark.table(table.catalog_name), "k", "t", "v")
            == row_multiset(MERGED)
        )


def test_write_does_not_publish_or_delete_uncommitted_files_from_crashed_writer(
    table, rows, monkeypatch
):
    def interrupt_commit(*_, **__):
        raise InterruptedError

    journal_dir = Path(table.path + JOURNAL)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", interrupt_commit)
        table.append(rows([("never", MARCH, 0)]))
    uncommitted_files = list_data_files(journal_dir)
    upsert(table, rows(BATCH), ["k"])
    table.append(rows([])).note(seen=True)
    assert row_multiset(table.read()) == row_multiset(MERGED)
    assert uncommitted_files and list_data_files(journal_dir) == uncommitted_files
    assert sum(entry.is_dir() for entry in journal_dir.iterdir()) == 1


def test_new_partition_needs_one_rename_regardless_of_file_count(
    table, rows, monkeypatch
):
    march_rows = [(f"m{i}", MARCH, i) for i in range(40)]
    target_names = []
    finish_moves = files.finish_moves

    def record_moves(spark, moves):
        target_names.extend(Path(target).name for _, target in moves)
        finish_moves(spark, moves)

    monkeypatch.setattr(files, "finish_moves", record_moves)
    table.append(rows(march_rows).repartition(5), clustered=True)
    assert [name for name in target_names if name != "_table.json"] == ["period=202403"]
    assert len(list_data_files(f"{table.path}/period=202403")) == 5 and row_multiset(
        table.read()
    ) == row_multiset([*STORED, *march_rows])


def test_bulk_move_resumes_after_partial_failure(spark, tmp_path):
    moves = [(f"{tmp_path}/{i}", f"{tmp_path}/into/{i % 7}/{i}") for i in range(300)]
    for source, target in moves[:150] + moves[151:]:
        Path(source).write_text(target)
    with pytest.raises((OSError, Py4JJavaError)):
        files.finish_moves(spark, moves)
    Path(moves[150][0]).write_text(moves[150][1])
    files.finish_moves(spark, moves)
    assert all(
        Path(target).read_text() == target and not Path(source).exists()
        for source, target in moves
    )


@pytest.mark.parametrize(
    "damage", ["garbled description", "lost description", "lost period"]
)
def test_corrupt_table_is_rejected_until_replaced(table, rows, tmp_path, damage):
    if damage == "garbled description":
        # Simulate a truncated metadata file.
        Path(table.path, "_table.json").write_text('{"schema": {"fi')
    else:
        Path(
            table.path, "period=202402" if damage == "lost period" else "_table.json"
        ).rename(tmp_path / "lost")
    with pytest.raises(CorruptTableError):
        upsert(table, rows(BATCH), ["k"])
    assert row_multiset(table.replace(rows(BATCH)).read()) == row_multiset(BATCH)


def test_single_row_update_rewrites_one_file_once_and_archives_original(
    table, warehouse, rows
):
    files_before = list_data_files(table.path)
    (appended_file,) = (
        list_data_files(table.append(rows([("x", FEBRUARY, 8)])).path) - files_before
    )
    upsert(table, rows([("x", FEBRUARY, 9)]), ["k"])
    assert (
        files_before < list_data_files(table.path)
        and len(list_data_files(warehouse.root)) == len(files_before) + 2
    )
    assert [
        name.partition("/")[2] for name in list_data_files(f"{table.path}.superseded")
    ] == [appended_file]
    assert row_multiset(table.read()) == row_multiset([*STORED, ("x", FEBRUARY, 9)])


def test_upsert_can_delete_keys(table, rows):
    upsert(
        table, rows(BATCH[:1]), ["k"], deleting=rows([*STORED[:2], STORED[3]]).drop("v")
    )
    assert row_multiset(table.read()) == row_multiset([BATCH[0], STORED[2]])


def test_upsert_min_by_updates_only_when_new_value_is_smaller(table, rows):
    partition_versions = table.stamps()
    upsert_min_by(
        table, rows([*BATCH, *STORED, ("a", JANUARY, 0), ("d", MARCH, 7)]), ["k"], ["v"]
    )
    assert row_multiset(table.read()) == row_multiset(
        [("a", JANUARY, 0), *STORED[1:], ("d", MARCH, 5)]
    )
    assert table.changed_since(partition_versions) == [202401, 202403]


def test_rewrite_can_empty_partition(table):
    table.rewrite(table.read([202402, 0]).filter("v = 4"), [202402, 0])
    assert row_multiset(table.read()) == row_multiset([STORED[0], STORED[3]])


@pytest.mark.parametrize(
    ("columns", "change"),
    [
        (["*", "1 AS note"], {"note": "added"}),
        (["k", "t"], {"v": "removed"}),
        (["k", "t", "double(v) AS v"], {"v": "retyped"}),
    ],
)
def test_schema_change_fails_before_writing_and_reports_changed_columns(
    table, rows, columns, change
):
    files_before = list_data_files(table.path)
    with pytest.raises(SchemaChangeError, match=next(iter(change))) as exc_info:
        upsert(table, rows(BATCH).selectExpr(*columns), ["k"], "fail")
    assert exc_info.value.changes == change
    assert list_data_files(table.path) == files_before


def test_ignore_policy_preserves_target_schema_but_requires_merge_key(table, rows):
    upsert(
        table,
        rows([("a", JANUARY, 9)]).selectExpr("t", "k", "1 AS note"),
        ["k"],
        "ignore",
    )
    assert row_multiset(table.read()) == row_multiset(
        [("a", JANUARY, None), *STORED[1:]]
    )
    with pytest.raises(SchemaChangeError, match="k is removed"):
        upsert(table, rows(BATCH).drop("k"), ["k"], "ignore")


def test_upsert_rejects_partitioning_mismatch(table, warehouse, rows):
    with pytest.raises(ValueError, match="rebuild it in full"):
        upsert(
            warehouse.table(SILVER, table.name, Partitioning("t", "day")),
            rows(BATCH),
            ["k"],
        )
    assert row_multiset(table.read()) == row_multiset(STORED)


def test_upsert_changed_periods_skips_unchanged_partitions_and_deletes_nothing(
    table, rows
):
    files_before = list_data_files(table.path)
    assert upsert_changed_periods(table, rows(STORED), ["k"]) == []
    assert list_data_files(table.path) == files_before

    swapped_rows = [STORED[0], ("b", FEBRUARY, 3), ("c", FEBRUARY, 2), STORED[3]]
    assert upsert_changed_periods(table, rows(swapped_rows), ["k"]) == [202402]
    assert row_multiset(table.read()) == row_multiset(swapped_rows)

    assert upsert_changed_periods(table, rows(BATCH), ["k"]) == [0, 202402, 202403]
    assert row_multiset(table.read()) == row_multiset(
        [STORED[0], ("c", FEBRUARY, 2), *BATCH]
    )


def test_append_if_absent_skips_existing_rows_and_compaction_merges_files(table, rows):
    new_rows = [("x", JANUARY, i) for i in range(3)]
    files_before = list_data_files(table.path)
    for count in (1, 2, 3):
        append_if_absent(table, rows([*new_rows[:count], STORED[0], STORED[3]]))
    assert files_before < list_data_files(table.path)
    assert table.compact(spare_files=3) == [202401]
    assert len(list_data_files(Path(table.path, "period=202401"))) == 1
    assert row_multiset(table.read()) == row_multiset([*STORED, *new_rows])
    assert table.compact(spare_files=3) == []


def test_tables_use_normalized_or_default_layer_and_writes_are_visible_in_sql(
    spark, sql_warehouse, rows
):
    materialize_table(rows(STORED), sql_warehouse, " Gold ", "report")
    materialize_table(rows(BATCH).drop("t"), sql_warehouse, GOLD, "report")
    materialize_table(rows(STORED), sql_warehouse, None, "report")
    assert row_multiset(
        spark.table(f"{sql_warehouse.database(GOLD)}.report")
    ) == row_multiset(rows(BATCH), "k", "v")
    assert row_multiset(
        spark.table(f"{sql_warehouse.database(BRONZE)}.report")
    ) == row_multiset(STORED)

    events_table = sql_warehouse.table(SILVER, "events", Partitioning("t"))
    for batch, expected in ((STORED, STORED), (BATCH, MERGED)):
        upsert(events_table, rows(batch), ["k"])
        assert row_multiset(
            spark.table(events_table.catalog_name), "k", "t", "v"
        ) == row_multiset(expected)
    assert row_multiset(
        spark.table(events_table.replace(rows(STORED[:1])).catalog_name), "k", "t", "v"
    ) == row_multiset(STORED[:1])


def test_registers_tables_written_by_another_session(spark, table, sql_warehouse, rows):
    Path(
        table.companion("damaged").replace(rows(BATCH)).path, "_table.json"
    ).write_text("")
    assert catalog.list_tables(spark, sql_warehouse.register().database(SILVER)) == [
        table.name
    ]
    assert row_multiset(
        spark.table(f"{sql_warehouse.register().database(SILVER)}.{table.name}"),
        "k",
        "t",
        "v",
    ) == row_multiset(STORED)


@pytest.mark.parametrize("name", ["../outside", "a/b", "", "x; drop"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="must start with a letter"):
        warehouse.table(SILVER, name)
