"""Tables stored as directories of Parquet files, with atomic writes."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall import files
from flagfall.session import create_local_df, parquet_writer, partitioned_writer
from flagfall.warehouse import catalog

PERIOD = "period"
UNDATED_PERIOD = 0
METADATA_FILE = "_table.json"
JOURNAL = ".journal"

_SMALL_FILE_BYTES = 8 << 20


class CorruptTableError(RuntimeError):
    """A table's directory does not match its metadata. Only a full overwrite is allowed."""


class UnfinishedWriteError(RuntimeError):
    """A commit is in progress or was interrupted while moving files. `Table.settle` completes it."""


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by a time column into ``period=yyyyMM`` or ``period=yyyyMMdd``; nulls go to period 0."""

    column: str
    grain: Literal["month", "day"] = "month"

    def __post_init__(self):
        if self.grain not in ("month", "day"):
            raise ValueError(f"grain must be 'month' or 'day', not {self.grain!r}")

    def period(self, time_col: Column | None = None) -> Column:
        time_col = F.col(self.column) if time_col is None else time_col
        month = F.year(time_col) * 100 + F.month(time_col)
        return F.coalesce(
            month if self.grain == "month" else month * 100 + F.dayofmonth(time_col),
            F.lit(UNDATED_PERIOD),
        )

    def month_of(self, period: int) -> int:
        return period if self.grain == "month" else period // 100


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table. In an unpartitioned table, all rows belong to period 0.

    Rows are written once, to a staging directory, so they may be derived from the table itself. The renames
    that commit them are first recorded in a write-ahead journal, so an interrupted write is either invisible
    or completed by the next writer. Replaced files are archived under ``{path}.superseded/{time}``, not deleted.

    ``_table.json`` records the schema and partitions, so the table can be loaded from its directory alone.
    If ``catalog_name`` is set, every write also keeps the table registered in the catalog under that name.

    Writes call `cluster` to avoid small files. Pass ``clustered=True`` to skip that shuffle for data that is
    already clustered, such as rows read from a table with the same partitioning.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None
    catalog_name: str | None = None

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def companion(self, suffix: str, partitioning: Partitioning | None = None) -> Table:
        """Return the table ``{name}_{suffix}`` in the same layer."""
        catalog_name = self.catalog_name and f"{self.catalog_name}_{suffix}"
        return Table(self.spark, self._beside(f"_{suffix}"), partitioning, catalog_name)

    def exists(self) -> bool:
        """Return whether the table exists. A corrupt table raises, so it is never mistaken for a new one."""
        return self._description() is not None

    def as_stored(self) -> Table:
        """Return this table with its stored partitioning instead of the declared one."""
        stored_partitioning = self._stored()["partitioning"]
        return replace(
            self,
            partitioning=(
                Partitioning(**stored_partitioning) if stored_partitioning else None
            ),
        )

    def schema(self) -> StructType:
        return StructType.fromJson(self._stored()["schema"])

    def periods(self) -> list[int]:
        """Return the stored partition values in ascending order."""
        return sorted(map(int, self.stamps()))

    def stamps(self) -> dict[str, str]:
        """Return each partition's version: the ID of the write that last modified it."""
        return self._stored()["stamps"]

    def changed_since(self, versions: Mapping[str, str]) -> list[int]:
        """Return the partitions written or removed since `stamps` returned ``versions``."""
        return sorted(
            {int(period) for period, _ in self.stamps().items() ^ versions.items()}
        )

    def notes(self) -> dict:
        """Return the job progress metadata stored with this table. `replace` resets it."""
        return self._stored()["notes"]

    def period(self) -> Column:
        return (
            self.partitioning.period() if self.partitioning else F.lit(UNDATED_PERIOD)
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by period so that a small partition goes to one task and a large one is split across many."""
        if self.partitioning is None:
            return df
        return (
            df.withColumn(PERIOD, self.period()).hint("rebalance", PERIOD).drop(PERIOD)
        )

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        metadata = self._stored()
        stored_periods = sorted(map(int, metadata["stamps"]))
        selected_periods = [
            period for period in stored_periods if periods is None or period in periods
        ]
        df = self._read_parts(
            (
                [""]
                if selected_periods == stored_periods
                else [f"{PERIOD}={period}" for period in selected_periods]
            ),
            metadata,
        )
        if self._stored() != metadata:
            raise UnfinishedWriteError(
                f"{self.path} changed while it was listed; read it again"
            )
        return df

    def file_name(self) -> Column:
        """Return the relative file path of each row from `read`, as expected by `read_files` and `append`."""
        return F.substring_index(
            "_metadata.file_path", "/", -2 if self.partitioning else -1
        )

    def read_files(self, relative_paths: Collection[str]) -> DataFrame:
        return self._read_parts(relative_paths, self._stored())

    def replace(
        self, df: DataFrame, clustered: bool = False, notes: Mapping | None = None
    ) -> Table:
        """Overwrite the whole table with ``df``, regardless of its state. On failure, existing data is preserved."""
        staging_dir, written_periods = self._stage(df, clustered)
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "partitioning": self.partitioning and asdict(self.partitioning),
            "stamps": dict.fromkeys(written_periods, staging_dir.name),
            "notes": notes or {},
        }
        outgoing = [""] if files.exists(self.spark, self.path) else []
        return self._commit(staging_dir, metadata, outgoing, incoming=[""])

    def rewrite(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        clustered: bool = False,
        notes: Mapping | None = None,
    ) -> Table:
        """Overwrite the partitions in ``periods`` (all by default) and any others present in ``df``."""
        versions = self._require_stored_partitioning().stamps()
        if self.partitioning is None or periods is None:
            return self.replace(df, clustered, self.notes() | (notes or {}))
        staging_dir, written_periods = self._stage(df, clustered)
        replaced_periods = versions.keys() & {*map(str, periods), *written_periods}
        versions = {
            period: versions[period] for period in versions.keys() - replaced_periods
        } | dict.fromkeys(written_periods, staging_dir.name)
        outgoing, incoming = (
            [f"{PERIOD}={period}" for period in moved_periods]
            for moved_periods in (replaced_periods, written_periods)
        )
        return self._amend(staging_dir, versions, notes or {}, outgoing, incoming)

    def append(
        self,
        df: DataFrame,
        superseded_files: Collection[str] = (),
        clustered: bool = False,
        notes: Mapping | None = None,
    ) -> Table:
        """Append ``df`` as new files, replacing ``superseded_files``. Other data files are left unchanged."""
        versions = self._require_stored_partitioning().stamps()
        staging_dir, written_periods = self._stage(df, clustered)
        incoming = files.glob_paths(
            self.spark, staging_dir.path, "*/part-*" if self.partitioning else "part-*"
        )
        if not incoming and not superseded_files:
            staging_dir.remove()
            return self
        if self.partitioning:
            # Move each new partition with a single directory rename, regardless of its file count.
            incoming = sorted(
                {
                    path if _parse_period(path) in versions else path.partition("/")[0]
                    for path in incoming
                }
            )
        periods_with_removals = [
            _parse_period(path) for path in superseded_files if self.partitioning
        ]
        versions |= dict.fromkeys(
            [*written_periods, *periods_with_removals], staging_dir.name
        )
        return self._amend(
            staging_dir, versions, notes or {}, superseded_files, incoming
        )

    def note(self, **notes) -> Table:
        """Update the progress metadata returned by `notes`. Values must be JSON-serializable."""
        versions = self.settle().stamps()
        return self._amend(self._new_write(), versions, notes)

    def settle(self) -> Table:
        """Complete the pending commit in the journal, if any. Writers call this before reading."""
        if pending := self._pending():
            self._publish(pending["write"], pending["outgoing"], pending["incoming"])
            files.write_json(self.spark, self._journal, None)
            if self.catalog_name and not self.spark.catalog.tableExists(
                self.catalog_name
            ):
                self.register()
        return self

    def compact(self, spare_files: int = 4) -> list[int]:
        """Compact partitions with over ``spare_files`` more files than their size requires, and return their periods.

        Output files are range-partitioned by time, so later merges covering a few days rewrite only a few files.
        """
        if self.partitioning is None:
            return []
        partition_dirs = {
            period: files.join(self.path, f"{PERIOD}={period}")
            for period in self.settle().periods()
        }
        disk_usage = {
            period: files.get_disk_usage(self.spark, directory)
            for period, directory in partition_dirs.items()
        }
        fragmented_periods = [
            period
            for period, (file_count, size_bytes) in disk_usage.items()
            if file_count > size_bytes // _SMALL_FILE_BYTES + spare_files
        ]
        if fragmented_periods:
            self.rewrite(
                self.read(fragmented_periods).repartitionByRange(
                    self.partitioning.column
                ),
                fragmented_periods,
                clustered=True,
            )
        return fragmented_periods

    def register(self) -> Table:
        """Register or refresh the table in the catalog if it has a catalog name."""
        if self.catalog_name:
            partition_columns = (
                f"{PERIOD} int" if self.as_stored().partitioning else None
            )
            catalog.declare_external_table(
                self.spark,
                self.catalog_name,
                self.path,
                self.schema(),
                partition_columns,
            )
        return self

    def retire(self) -> None:
        """Drop the table and archive its files under ``{path}.superseded``."""
        with self.settle()._new_write() as staging_dir:
            self._publish(
                staging_dir.name,
                [""] if files.exists(self.spark, self.path) else [],
                [],
            )

    def _require_stored_partitioning(self) -> Table:
        """Reject a partial write if the stored partitioning differs from the declared one."""
        stored_partitioning = self.settle().as_stored().partitioning
        if stored_partitioning != self.partitioning:
            raise ValueError(
                f"{self.name} is partitioned by {stored_partitioning}, not {self.partitioning}; rebuild it in full"
            )
        return self

    def _new_write(self) -> files.ManagedDirectory:
        """Return a new staging directory, whose name serves as the write ID."""
        return files.ManagedDirectory(
            self.spark, self._beside(JOURNAL), files.make_timestamp_label()
        )

    def _stage(
        self, df: DataFrame, clustered: bool
    ) -> tuple[files.ManagedDirectory, list[str]]:
        """Write ``df`` to a new staging directory. Return the directory and the periods written."""
        if self.partitioning:
            clustered_df = df if clustered else self.cluster(df)
            writer = partitioned_writer(
                clustered_df.withColumn(PERIOD, self.period()), PERIOD
            )
        else:
            writer = parquet_writer(df)
        staging_dir = self.settle()._new_write()
        try:
            writer.mode("append").parquet(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir, (
            self._periods_under(staging_dir.path)
            if self.partitioning
            else [str(UNDATED_PERIOD)]
        )

    def _amend(
        self,
        staging_dir: files.ManagedDirectory,
        versions: dict,
        notes: Mapping,
        outgoing: Collection[str] = (),
        incoming: Collection[str] = (),
    ) -> Table:
        metadata = self._stored()
        metadata |= {"stamps": versions, "notes": {**metadata["notes"], **notes}}
        return self._commit(
            staging_dir,
            metadata,
            [METADATA_FILE, *outgoing],
            [*incoming, METADATA_FILE],
        )

    def _commit(
        self,
        staging_dir: files.ManagedDirectory,
        metadata: dict,
        outgoing: list[str],
        incoming: list[str],
    ) -> Table:
        """Journal and publish a staged write. If interrupted, the staging directory remains for the next writer to recover."""
        files.write_json(
            self.spark, files.join(staging_dir.path, METADATA_FILE), metadata
        )
        files.write_json(
            self.spark,
            self._journal,
            {"write": staging_dir.name, "outgoing": outgoing, "incoming": incoming},
        )
        self.settle()
        staging_dir.remove()
        return self

    def _publish(self, write_id: str, outgoing: list[str], incoming: list[str]) -> None:
        """Apply the remaining renames. Unregister the table before moving data files so SQL never reads partial data."""
        if self.catalog_name and {*outgoing, *incoming} != {METADATA_FILE}:
            catalog.drop(self.spark, self.catalog_name)
        staging_path, archive_path = (
            files.join(self._beside(suffix), write_id)
            for suffix in (JOURNAL, ".superseded")
        )
        for source, target, relative_paths in (
            (self.path, archive_path, outgoing),
            (staging_path, self.path, incoming),
        ):
            files.finish_moves(
                self.spark,
                [
                    (files.join(source, path), files.join(target, path))
                    for path in relative_paths
                ],
            )
        self.spark.catalog.refreshByPath(self.path)

    def _pending(self) -> dict | None:
        # A truncated journal is safe to ignore: either none or all of its renames have been applied.
        return files.read_json(self.spark, self._journal)

    def _description(self) -> dict | None:
        if self._pending():
            raise UnfinishedWriteError(
                f"a write to {self.path} is unfinished; its next writer will finish it"
            )
        metadata = files.read_json(self.spark, files.join(self.path, METADATA_FILE))
        if metadata is None and not files.glob_paths(self.spark, self.path, "*"):
            return None
        if not isinstance(metadata, dict) or metadata.keys() != {
            "schema",
            "partitioning",
            "stamps",
            "notes",
        }:
            raise CorruptTableError(
                f"{self.path} holds files but no readable {METADATA_FILE}; rebuild it in full"
            )
        if metadata["partitioning"] and metadata["stamps"].keys() != set(
            self._periods_under(self.path)
        ):
            raise CorruptTableError(
                f"{self.path} does not hold the periods that were written; rebuild it in full"
            )
        return metadata

    def _stored(self) -> dict:
        metadata = self._description()
        if metadata is None:
            raise FileNotFoundError(f"no table has been built at {self.path}")
        return metadata

    def _read_parts(self, relative_paths: Collection[str], metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if not relative_paths:
            return create_local_df(self.spark, [], schema)
        paths = [
            files.join(self.path, relative_path) for relative_path in relative_paths
        ]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _periods_under(self, directory: str) -> list[str]:
        return [
            _parse_period(name)
            for name in files.glob_paths(self.spark, directory, f"{PERIOD}=*")
        ]

    def _beside(self, suffix: str) -> str:
        return self.path.rstrip("/") + suffix

    @property
    def _journal(self) -> str:
        return files.join(self._beside(JOURNAL), "pending.json")


def _parse_period(relative_path: str) -> str:
    return relative_path.partition("/")[0].removeprefix(f"{PERIOD}=")
