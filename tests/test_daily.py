"""Tests for the daily job, end to end and after an interruption at each step."""

from __future__ import annotations

from dataclasses import replace

import pytest
from flagfall.plans.development import diff_staging_tables
from flagfall.plans.trips import stg_taxi_trips
from tests.samples import at, row_multiset, records, make_trip

STEPS = [
    "daily.declare_bronze_table",
    "daily.build_medallion",
    "build.staging_violations",
    "build.update_enriched",
    "marts.fct_taxi_monthly_performance",
    "daily.store_catalog",
    "daily.clone_environment",
]


def test_staging_diff_lists_removed_changed_and_added_trips(spark):
    unchanged, removed, changed, added = (
        make_trip(f"2024-01-0{day}") for day in range(1, 5)
    )
    versions = (
        [unchanged, removed, changed],
        [unchanged, changed._replace(tip=None, origin=3), added],
    )
    diff_df = diff_staging_tables(
        *(stg_taxi_trips(records(spark, trips)) for trips in versions)
    )
    expected = [
        ("removed", None),
        ("changed", "pickup_location_id,tip_amount"),
        ("added", None),
    ]
    assert row_multiset(diff_df, "change", "changed_columns") == row_multiset(expected)
