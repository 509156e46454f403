"""Build the warehouse in dependency order, gating each table on the data tests of its upstream tables."""

from __future__ import annotations

import inspect
import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.operators.inspection import row_count
from flagfall.operators.joins import union_all
from flagfall.operators.pandas_model import PandasModel, apply_pandas_model
from flagfall.plans import layout, marts
from flagfall.plans.enrichment import update_enriched
from flagfall.plans.staging import (
    STAGING_TESTS,
    append_new_trips,
    overwrite_trips,
    staging_violations,
    exclude_withdrawn_files,
)
from flagfall.plans.zones import RELEASED_AT, to_zone_snapshot, merge_zone_snapshots
from flagfall.quality import checks
from flagfall.session import run_in_parallel, create_local_df
from flagfall.sources.fleets import trip_records
from flagfall.sources.seed import ZONE_LOOKUP
from flagfall.warehouse.environment import Warehouse
from flagfall.warehouse.table import CorruptTableError, Table

log = logging.getLogger(__name__)

TABLE_TESTS: Mapping[str, checks.DataTests] = {
    layout.STAGING: STAGING_TESTS,
    layout.BUSINESS_PERFORMANCE: {
        "borough_not_null": lambda df: checks.check_not_null(df, "pickup_borough"),
        "revenue_at_least_one": lambda df: checks.check_at_least_one(
            df, "total_revenue"
        ),
    },
}


@dataclass(frozen=True)
class UserMart:
    """A user-defined gold table, built by applying the row-wise pandas function ``model`` to ``source``.

    The source must be a warehouse table or a mart listed earlier. See `apply_pandas_model`.
    """

    name: str
    source: str
    model: PandasModel
    schema: StructType | str
    tests: checks.DataTests = field(default_factory=dict)


class _Step(NamedTuple):
    table: Table
    write: Callable[[], object]


@dataclass
class BuildReport:
    """The results of a build. ``violations`` holds the number of failing rows per test."""

    built: list[Table] = field(default_factory=list)
    skipped: list[Table] = field(default_factory=list)
    violations: Counter[str] = field(default_factory=Counter)

    @property
    def failures(self) -> dict[str, int]:
        return {test: count for test, count in self.violations.items() if count}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per table or test, with its ``status`` and its row count or violation count."""
        rows = [(table.name, "skipped", None) for table in self.skipped]
        rows += [
            (test, "failed" if count else "passed", count)
            for test, count in self.violations.items()
        ]
        count_dfs = [
            row_count(table.read()).withColumns(
                {"node": F.lit(table.name), "status": F.lit("built")}
            )
            for table in self.built
        ]
        return union_all(
            [
                create_local_df(
                    spark, rows, "node string, status string, row_count bigint"
                ),
                *count_dfs,
            ]
        )


class BuildFailed(checks.DataTestError):
    """Raised when a data test fails. Tables not downstream of the failure are still built; see ``report``."""

    def __init__(self, report: BuildReport):
        super().__init__(report.failures)
        self.report = report


def build_medallion(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    zones: DataFrame,
    as_of: datetime,
    *,
    full_refresh: bool = False,
    leave_out: Collection[str] = (),
    extra_tests: Mapping[str, checks.DataTests] | None = None,
    user_marts: Sequence[UserMart] = (),
) -> BuildReport:
    """Update the zone lookup and history, staging, enriched trips, the six built-in marts and any user marts.

    ``zones`` is the zone list as of ``as_of``, or dated snapshots of it if it has a ``released_at`` column.
    Staging appends only trips after its high-water mark, unless ``full_refresh`` rebuilds the trip tables.
    Tables named in ``leave_out`` are left unchanged. ``extra_tests`` adds tests by table name.

    Tables downstream of a failed test are skipped, and `BuildFailed` is raised at the end.
    The build is idempotent and can be rerun after an interruption.
    """
    phases = [
        *_silver_phases(warehouse, raw_trips, zones, as_of, full_refresh),
        *_gold_phases(warehouse, user_marts),
    ]
    return _run_phases(
        warehouse.spark, phases, user_marts, leave_out, extra_tests or {}
    )


def build_marts(
    warehouse: Warehouse,
    user_marts: Sequence[UserMart] = (),
    only_changed: bool = False,
) -> BuildReport:
    """Rebuild the gold tables from the stored enriched trips, as in the final phases of `build_medallion`.

    With ``only_changed``, trip-level marts rewrite only the partitions whose enriched trips have changed.
    """
    return _run_phases(
        warehouse.spark,
        _gold_phases(warehouse, user_marts, only_changed),
        user_marts,
        (),
        {},
    )


def validate_warehouse(
    warehouse: Warehouse, as_of: datetime, max_age: timedelta
) -> dict[str, int]:
    """Run the built-in data tests and a staging freshness check on the stored tables, returning violation counts."""
    freshness_tests = {
        "pickup_fresh": lambda df: checks.check_freshness(
            df, "pickup_datetime", as_of, max_age
        )
    }
    staging = layout.get_staging_table(warehouse)
    mart = layout.get_business_performance_table(warehouse)
    return {
        **checks.count_violations(
            staging.read(), {**TABLE_TESTS[staging.name], **freshness_tests}
        ),
        **checks.count_violations(mart.read(), TABLE_TESTS[mart.name]),
    }


def _run_phases(
    spark: SparkSession,
    phases: list[list[_Step]],
    user_marts: Sequence[UserMart],
    leave_out: Collection[str],
    extra_tests: Mapping[str, checks.DataTests],
) -> BuildReport:
    """Run the phases in order. Steps within a phase are independent and run in parallel."""
    upstream = {name: model.reads for name, model in layout.MODELS.items()} | {
        m.name: (m.source,) for m in user_marts
    }
    table_tests = {**TABLE_TESTS, **{mart.name: mart.tests for mart in user_marts}}
    if unknown := {*leave_out, *extra_tests}.difference(upstream):
        raise ValueError(
            f"the warehouse has no table named {', '.join(sorted(unknown))}"
        )

    def write_and_test(step: _Step) -> Counter[str]:
        table, violations = step.table, Counter()
        step.write()
        log.info("built %s", table.path)
        for tests in (table_tests.get(table.name), extra_tests.get(table.name)):
            if tests is STAGING_TESTS and table.name == layout.STAGING:
                violations.update(staging_violations(table))
            elif tests:
                violations.update(checks.count_violations(table.read(), tests))
        return violations

    report, failed_or_blocked = BuildReport(), set()
    for phase in phases:
        failed_or_blocked |= {
            s.table.name
            for s in phase
            if not failed_or_blocked.isdisjoint(upstream[s.table.name])
        }
        selected = [s for s in phase if s.table.name not in leave_out]
        runnable = [s for s in selected if s.table.name not in failed_or_blocked]
        report.skipped += [s.table for s in selected if s not in runnable]
        for step, violations in zip(
            runnable, run_in_parallel(spark, write_and_test, runnable), strict=True
        ):
            report.built.append(step.table)
            report.violations.update(violations)
            if any(violations.values()):
                failed_or_blocked.add(step.table.name)
    for table in report.skipped:
        log.warning("skipped %s, which depends on a failed test", table.path)
    if report.failures:
        raise BuildFailed(report)
    return report


def _silver_phases(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    zones: DataFrame,
    as_of: datetime,
    full_refresh: bool,
) -> list[list[_Step]]:
    lookup = layout.get_model_table(warehouse, ZONE_LOOKUP)
    history = layout.get_zone_history_table(warehouse)
    staging = layout.get_staging_table(warehouse)
    enriched = layout.get_enriched_table(warehouse)

    all_snapshots = (
        zones if RELEASED_AT in zones.columns else to_zone_snapshot(zones, as_of)
    )
    snapshots = all_snapshots.where(F.col(RELEASED_AT) <= timestamp_ntz_literal(as_of))
    latest_zones = snapshots.where(
        F.col(RELEASED_AT) == snapshots.agg(F.max(RELEASED_AT)).scalar()
    ).drop(RELEASED_AT)

    def write_staging() -> None:
        records = trip_records(exclude_withdrawn_files(staging, raw_trips))
        if full_refresh:
            overwrite_trips(staging, records)
        else:
            append_new_trips(staging, records)

    return [
        [
            _Step(lookup, lambda: lookup.replace(latest_zones.distinct())),
            _Step(history, lambda: merge_zone_snapshots(history, snapshots)),
            _Step(staging, write_staging),
        ],
        [
            _Step(
                enriched,
                lambda: update_enriched(
                    enriched, staging, history.read(), full_refresh
                ),
            )
        ],
    ]


def _write_trip_level_mart(
    table: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
    only_changed: bool,
) -> None:
    input_versions = {"source": source.stamps()}
    periods = _find_stale_periods(table, source) if only_changed else None
    if periods is None:
        table.replace(transform(source.read()), clustered=True, notes=input_versions)
    elif periods:
        table.rewrite(
            transform(source.read(periods)),
            periods,
            clustered=True,
            notes=input_versions,
        )


def _find_stale_periods(table: Table, source: Table) -> list[int] | None:
    """Return the source partitions changed since the table was built, or None if it needs a full rebuild."""
    try:
        is_valid = (
            table.settle().exists()
            and table.as_stored() == table
            and "source" in table.notes()
        )
    except CorruptTableError:
        return None
    return source.changed_since(table.notes()["source"]) if is_valid else None


def _gold_phases(
    warehouse: Warehouse, user_marts: Sequence[UserMart], only_changed: bool = False
) -> list[list[_Step]]:
    def make_builtin_step(name: str, transform: Callable[..., DataFrame]) -> _Step:
        table, *sources = (
            layout.get_model_table(warehouse, model)
            for model in (name, *layout.MODELS[name].reads)
        )
        if table.partitioning == sources[0].partitioning:
            return _Step(
                table,
                lambda: _write_trip_level_mart(
                    table, sources[0], transform, only_changed
                ),
            )
        return _Step(
            table,
            lambda: table.replace(transform(*[source.read() for source in sources])),
        )

    def make_user_step(mart: UserMart) -> _Step:
        table = layout.get_model_table(warehouse, mart.name)
        source = layout.get_model_table(warehouse, mart.source)
        metadata = {"purpose": inspect.getdoc(mart.model), "reads": [mart.source]}

        def write() -> None:
            table.replace(
                apply_pandas_model(source.read(), mart.model, mart.schema),
                notes=metadata,
            )

        return _Step(table, write)

    known_tables = set(layout.MODELS)
    for mart in user_marts:
        if (
            mart.name in known_tables
            or mart.source not in known_tables
            or mart.name != mart.name.strip().lower()
        ):
            raise ValueError(
                f"the mart {mart.name} needs a new lower-case name and a source that is built before it"
            )
        known_tables.add(mart.name)
    return [
        [
            make_builtin_step(layout.ANOMALIES, marts.fct_anomaly_detection),
            make_builtin_step(
                layout.BUSINESS_PERFORMANCE, marts.fct_business_performance
            ),
            make_builtin_step(layout.DEMAND, marts.fct_demand_analysis),
            make_builtin_step(layout.TRIP_ANALYSIS, marts.fct_trip_analysis),
            make_builtin_step(layout.OUTLIERS, marts.fct_outlier_detection),
        ],
        [
            make_builtin_step(
                layout.MONTHLY_PERFORMANCE, marts.fct_taxi_monthly_performance
            )
        ],
        *([make_user_step(mart)] for mart in user_marts),
    ]
