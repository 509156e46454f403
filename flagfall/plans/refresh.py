"""Incremental refresh of the business performance mart, reading only the months that changed."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame

from flagfall.plans.enrichment import enrich_from_lookup
from flagfall.plans.layout import (
    get_business_performance_table,
    get_enriched_table,
    get_staging_table,
)
from flagfall.plans.marts import fct_business_performance
from flagfall.plans.trips import get_latest_revisions, staging_columns
from flagfall.warehouse.environment import Warehouse
from flagfall.warehouse.table import Partitioning, Table
from flagfall.warehouse.upsert import upsert


def in_months(months: Collection[int]) -> Column:
    """Return a predicate matching rows whose ``report_month`` is in ``months`` (yyyyMM, or 0 for undated)."""
    return Partitioning("report_month").period().isin(list(months))


def refresh_months(
    mart: Table,
    trips: Table,
    periods: Collection[int],
    aggregate: Callable[[DataFrame], DataFrame],
) -> list[int]:
    """Recompute a monthly mart for the months covering the given ``trips`` partitions, and return those months.

    Each month is recomputed in full, so a trip whose borough changed is removed from its old group, and
    the refresh is idempotent. The files of other months are not touched.
    """
    if mart.partitioning != Partitioning("report_month"):
        raise ValueError(f"{mart.name} must be partitioned by report_month")
    month_of = trips.partitioning.month_of
    months = sorted(set(map(month_of, periods)))
    if not mart.settle().exists():
        mart.replace(aggregate(trips.read()))
    elif months:
        recomputed = aggregate(
            trips.read(
                [period for period in trips.periods() if month_of(period) in months]
            )
        )
        mart.rewrite(recomputed, months)
    return months


def apply_revisions_to_business_performance(
    warehouse: Warehouse, revisions: DataFrame, zones: DataFrame
) -> list[int]:
    """Upsert trip revisions into the enriched table, and refresh the mart's affected months.

    Staging is also updated if it exists, since the next build restates enriched trips from it.
    """
    staging = get_staging_table(warehouse)
    enriched = get_enriched_table(warehouse)
    revised_trips = staging_columns(get_latest_revisions(revisions))
    if staging.settle().exists():
        upsert(staging, revised_trips, ["trip_id"])
    periods = upsert(
        enriched,
        enrich_from_lookup(revised_trips, zones),
        ["trip_id"],
        on_schema_change="ignore",
    )
    return refresh_months(
        get_business_performance_table(warehouse),
        enriched,
        periods,
        fct_business_performance,
    )
