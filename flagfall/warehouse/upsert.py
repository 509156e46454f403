"""Incremental writes to stored tables. Each is idempotent, so it is safe to retry after an interruption.

A key must determine its row's period, since only the periods present in a batch are scanned.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.text import row_hash
from flagfall.operators.dedup import keep_first, keep_first_by_range
from flagfall.operators.inspection import distinct_values
from flagfall.operators.joins import (
    BROADCAST_KEYS,
    BloomFilter,
    join_null_safe,
    semi_join,
    union_all,
)
from flagfall.operators.merge import SchemaChangeError, SchemaPolicy, align_schema
from flagfall.session import cached
from flagfall.warehouse.table import PERIOD, Table


class KeyLookup:
    """Finds the stored rows that match a batch's keys, without shuffling the unmatched rows.

    The batch is read more than once. Only its keys in existing periods are counted and used in joins.
    """

    def __init__(self, table: Table, batch: DataFrame, key: Sequence[str]):
        period_counts = dict(
            batch.groupBy(table.period().alias(PERIOD)).count().collect()
        )
        self.periods = sorted(period_counts)
        self._table, self._key = table, key
        self._shared = [period for period in table.periods() if period in period_counts]
        self._keys = batch.filter(table.period().isin(self._shared)).select(*key)
        self._count = sum(map(period_counts.get, self._shared))
        self.is_small = self._count <= BROADCAST_KEYS

    def stored_rows(self) -> DataFrame:
        return self._matching(self._table.read(self._shared))

    def without(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Anti-join ``df`` against the batch's keys, or against the subset ``keys`` if given."""
        keys = self._keys if keys is None else keys
        return join_null_safe(
            df, F.broadcast(keys) if self.is_small else keys, self._key, "left_anti"
        )

    @contextmanager
    def merging(self, df: DataFrame) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield the files containing `stored_rows` and their replacement: their unmatched rows plus ``df``, clustered.

        Only the key columns are scanned to find the files. A large batch is joined once, with the stored keys
        that pass its Bloom filter. The few false positives stay cached while the context is open, so they can be
        separated from the rows being replaced without shuffling those rows.
        """
        table, key = self._table, self._key
        if not self._shared:
            yield [], table.cluster(df)
            return
        stored_keys = table.read(self._shared).select(
            *key, table.file_name().alias("_file")
        )
        if self.is_small:
            stale_files = distinct_values(self._matching(stored_keys), "_file")
            yield stale_files, table.cluster(df).unionByName(
                self.without(table.read_files(stale_files))
            )
            return
        bloom = BloomFilter(self._keys, self._count)
        flagged = self._keys.withColumn("_in_batch", F.lit(True))
        with cached(bloom.words), cached(
            join_null_safe(bloom.passed(stored_keys), flagged, key, "left")
        ) as candidates:
            stale_files = distinct_values(candidates.filter("_in_batch"), "_file")
            stored = table.read_files(stale_files)
            false_positives = candidates.filter("_in_batch IS NULL").select(*key)
            retained = semi_join(
                bloom.passed(stored),
                false_positives,
                false_positives.count(),
                BROADCAST_KEYS,
            )
            yield stale_files, table.cluster(df.unionByName(retained)).unionByName(
                bloom.ruled_out(stored)
            )

    def _matching(self, stored: DataFrame) -> DataFrame:
        return semi_join(stored, self._keys, self._count, BROADCAST_KEYS)


def upsert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    on_schema_change: SchemaPolicy = "fail",
    deleting: DataFrame | None = None,
    notes: Mapping | None = None,
    adding: DataFrame | None = None,
) -> list[int]:
    """Update the rows that match the batch by key and insert the rest, creating the table if needed.

    Keys must be unique within the batch. Stored rows that match a key in ``deleting``, which must also include
    the time column, are deleted unless the batch has the same key. Only files containing an affected key are
    rewritten. ``notes`` are recorded in the same write. Returns the affected periods. A batch that violates the
    schema policy raises `SchemaChangeError` before anything is written.

    ``adding`` holds extra, already clustered rows for periods not yet in the table. They are appended in the same
    write without being looked up, cached or shuffled, and their periods are returned only if the table is new.
    """
    extra_dfs = [] if adding is None else [adding]
    if not table.settle().exists():
        return table.replace(
            union_all([table.cluster(batch), *extra_dfs]), clustered=True, notes=notes
        ).periods()
    extra_dfs = [_conform_batch(table, df, key, on_schema_change) for df in extra_dfs]
    with cached(_conform_batch(table, batch, key, on_schema_change)) as df:
        lookup = KeyLookup(
            table, df if deleting is None else df.unionByName(deleting, True), key
        )
        with lookup.merging(df) as (stale_files, merged):
            table.append(
                union_all([merged, *extra_dfs]),
                stale_files,
                clustered=True,
                notes=notes,
            )
    return lookup.periods


def upsert_min_by(
    table: Table, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert the batch, keeping the minimum row by ``order_by`` for each key across all batches.

    An incoming row replaces the stored row for its key only if it sorts first; otherwise it causes no rewrite.
    Rows in periods that are not stored yet are only deduplicated within the batch.
    """

    def deduplicate_and_cluster(df: DataFrame) -> DataFrame:
        if table.partitioning and key[0] == table.partitioning.column:
            return keep_first_by_range(df, key, order_by)
        return table.cluster(keep_first(df, key, order_by))

    if not table.settle().exists():
        table.replace(deduplicate_and_cluster(batch), clustered=True)
        return
    aligned = align_schema(batch, table.schema(), "fail")
    in_stored_period = table.period().isin(table.periods())
    with cached(
        keep_first(aligned.filter(in_stored_period), key, order_by)
    ) as incoming:
        stored = KeyLookup(table, incoming, key).stored_rows()
        combined = stored.withColumn("_is_new", F.lit(False)).union(
            incoming.withColumn("_is_new", F.lit(True))
        )
        updates = (
            keep_first(combined, key, [*order_by, "_is_new"])
            .filter("_is_new")
            .drop("_is_new")
        )
        upsert(
            table,
            updates,
            key,
            adding=deduplicate_and_cluster(aligned.filter(~in_stored_period)),
        )


def upsert_changed_periods(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    on_schema_change: SchemaPolicy = "fail",
    periods: Collection[int] | None = None,
) -> list[int]:
    """Upsert a batch derived row by row from all or some ``periods`` of a table with the same layout.

    One scan of each side, without shuffling rows, detects the periods that already match the batch
    exactly. Their files are not rewritten. Returns the changed periods.
    """
    if not table.settle().exists():
        return table.replace(batch, clustered=True).periods()
    df = _conform_batch(table, batch, key, on_schema_change)
    period = table.period()
    keys_match_by_period = _find_changed_periods(table, df, periods, key)
    if not keys_match_by_period:
        return []
    changed_periods = sorted(keys_match_by_period)
    replacement = df.filter(period.isin(changed_periods))
    key_changed = [
        stored
        for stored in table.periods()
        if not keys_match_by_period.get(stored, True)
    ]
    retained = join_null_safe(
        table.read(key_changed),
        df.filter(period.isin(key_changed)).select(*key),
        key,
        "left_anti",
    )
    # The emptiness check shuffles only the keys, and the batch usually covers every stored key.
    if key_changed and not retained.isEmpty():
        replacement = replacement.unionByName(table.cluster(retained))
    table.rewrite(replacement, changed_periods, clustered=True)
    return changed_periods


def append_new(table: Table, batch: DataFrame, clustered: bool = False) -> Table:
    """Append rows whose keys are known to be new. A schema change is rejected before anything is written."""
    if not table.settle().exists():
        return table.replace(batch, clustered)
    return table.append(
        align_schema(batch, table.schema(), "fail"), clustered=clustered
    )


def append_if_absent(
    table: Table, batch: DataFrame, key: Sequence[str] | None = None
) -> Table:
    """Append the batch's rows that are not already in the table. No stored file is rewritten.

    Rows are matched on ``key``, or on all columns by default. Keys must be unique within the batch.
    """
    if not table.settle().exists():
        return table.replace(batch)
    with cached(align_schema(batch, table.schema(), "fail")) as df:
        lookup = KeyLookup(table, df, key or df.columns)
        return table.append(
            lookup.without(
                df, lookup.stored_rows().select(*key or df.columns).distinct()
            )
        )


def _conform_batch(
    table: Table, batch: DataFrame, key: Sequence[str], policy: SchemaPolicy
) -> DataFrame:
    missing_key_columns = {name: "removed" for name in key if name not in batch.columns}
    if missing_key_columns:
        raise SchemaChangeError(missing_key_columns)
    return align_schema(batch, table.schema(), policy)


def _find_changed_periods(
    table: Table, batch: DataFrame, periods: Collection[int] | None, key: Sequence[str]
) -> dict[int, bool]:
    """Map each period of the batch that differs from the stored data to whether its keys still match."""

    def checksum(df: DataFrame) -> DataFrame:
        # Keys are unique, so no two hashes cancel out in the XOR.
        return df.groupBy(table.period().alias(PERIOD)).agg(
            F.struct(F.count("*"), F.bit_xor(row_hash(*df.columns))).alias("rows"),
            F.struct(F.count("*"), F.bit_xor(row_hash(*key))).alias("keys"),
        )

    compared = (
        checksum(batch)
        .alias("wanted")
        .join(checksum(table.read(periods)).alias("stored"), PERIOD, "left")
    )
    changed = compared.filter("NOT wanted.rows <=> stored.rows")
    return dict(changed.selectExpr(PERIOD, "wanted.keys <=> stored.keys").collect())
