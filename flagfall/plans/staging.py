"""Load strategies for the silver staging table: full refresh, incremental load, backfill and revision upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import month_index, timestamp_ntz_literal
from flagfall.functions.money import AMOUNT_TYPE
from flagfall.functions.text import KEY_NULL_TEXT, KEY_SEPARATOR
from flagfall.operators.high_water import filter_after_high_water, high_water_mark
from flagfall.operators.inspection import distinct_values
from flagfall.plans.trips import (
    TIE_BREAK_COLUMNS,
    TRIP_KEY,
    distinct_trips,
    staging_columns,
    stg_taxi_trips,
    order_key_columns,
)
from flagfall.quality.checks import (
    check_not_null,
    check_unique_key,
    count_violations,
    raise_on_failures,
)
from flagfall.sources.fleets import trip_records
from flagfall.sources.tables import FILE_COLUMNS
from flagfall.warehouse import catalog
from flagfall.warehouse.environment import SILVER, Warehouse
from flagfall.warehouse.table import PERIOD, Table
from flagfall.warehouse.upsert import KeyLookup, append_new, upsert, upsert_min_by

STAGING_TESTS = {
    "trip_id_unique": lambda trips: check_unique_key(trips, "trip_id"),
    "trip_id_not_null": lambda trips: check_not_null(trips, "trip_id"),
}


def overwrite_trips(
    table: Table, records: DataFrame, key: Sequence[str] = TRIP_KEY
) -> Table:
    """Overwrite the table with deduplicated trips, shuffling once before the wide surrogate key is added."""
    return table.replace(stg_taxi_trips(records, key, clustered=True), clustered=True)


def full_refresh(
    table: Table, records: DataFrame, key: Sequence[str] = TRIP_KEY
) -> DataFrame:
    """Overwrite the table with deduplicated trips, run the staging tests and return its contents."""
    overwrite_trips(table, records, key)
    raise_on_failures(staging_violations(table))
    return table.read()


def staging_violations(table: Table) -> dict[str, int]:
    """Count violations per staging test in the partitions that changed since the tests last passed.

    Rows with the same trip_id share a pickup time, so a write can only cause violations in its own partitions.
    A pass is recorded in the table metadata. Until then, every call retests those partitions, whichever run wrote them.
    """
    untested_periods = table.changed_since(table.notes().get("tested", {}))
    if not untested_periods:
        return dict.fromkeys(STAGING_TESTS, 0)
    violations = count_violations(table.read(untested_periods), STAGING_TESTS)
    if not any(violations.values()):
        table.note(tested=table.stamps())
    return violations


def get_withdrawn_files_table(table: Table) -> Table:
    """Return the companion table listing the ``file_year`` and ``file_month`` of files excluded from staging."""
    return table.companion("withdrawn")


def exclude_withdrawn_files(table: Table, raw: DataFrame) -> DataFrame:
    """Filter out rows known to come from files in `get_withdrawn_files_table`. Those files are pruned from the scan."""
    withdrawn = get_withdrawn_files_table(table)
    month = month_index(*map(F.col, FILE_COLUMNS))
    if not set(FILE_COLUMNS) <= set(raw.columns) or not withdrawn.settle().exists():
        return raw
    return raw.filter(
        ~month.isin(
            distinct_values(withdrawn.read().select(month.alias("month")), "month")
        )
    )


def read_high_water_mark(table: Table) -> datetime | None:
    """Return the table's latest pickup time, reading only its last non-empty partition."""
    if not table.settle().exists():
        return None
    marks = (
        high_water_mark(table.read([period]), "pickup_datetime")
        for period in reversed(table.periods())
    )
    return next(filter(None, marks), None)


def append_new_trips(table: Table, records: DataFrame) -> None:
    """Append the trips picked up after the table's high-water mark.

    The pickup time is part of the key, so these trips cannot already exist and are written as new files.
    Late-arriving and undated records are dropped, and one record dated far in the future blocks all later loads.
    Use `load_new_files`, `backfill_year` and `flagfall.plans.quarantine` to handle those cases.
    """
    high_water = read_high_water_mark(table)
    if high_water is None:
        _upsert_trips(table, records)
    else:
        new_records = filter_after_high_water(records, "pickup_datetime", high_water)
        append_new(table, stg_taxi_trips(new_records, clustered=True), clustered=True)


def load_incrementally(table: Table, records: DataFrame) -> None:
    """Run `append_new_trips`, followed by the staging tests."""
    append_new_trips(table, records)
    raise_on_failures(staging_violations(table))


def load_new_files(
    table: Table, new_records: DataFrame, get_loaded_records: Callable[[], DataFrame]
) -> None:
    """Upsert every trip in ``new_records``, including late arrivals, so that the table matches a full load.

    Staging rounds values needed for tie-breaking, so a companion table stores the deduplicated source records,
    and new records are compared with those in the same partitions. ``get_loaded_records`` returns all previously
    loaded records, and is called only to rebuild that table after another writer has changed staging.

    New partitions contain only new records, so their trips are inserted without a key lookup.
    """
    deduped_table = table.companion("records", table.partitioning)
    if (
        table.settle().exists()
        and table.notes().get("complete") == table.stamps()
        and deduped_table.settle().exists()
    ):
        existing_periods = deduped_table.periods()
        upsert_min_by(
            deduped_table, new_records, order_key_columns(), TIE_BREAK_COLUMNS
        )
    else:
        loaded_records = get_loaded_records()
        existing_periods = distinct_values(
            loaded_records.select(table.period().alias(PERIOD)), PERIOD
        )
        deduped_table.replace(
            distinct_trips(new_records.unionByName(loaded_records), clustered=True),
            clustered=True,
        )
    existing_periods = {*existing_periods, *(table.periods() if table.exists() else ())}
    late_trips = KeyLookup(
        deduped_table,
        new_records.filter(table.period().isin(existing_periods)),
        TRIP_KEY,
    ).stored_rows()
    new_period_trips = deduped_table.read(
        set(deduped_table.periods()) - existing_periods
    )
    upsert(
        table,
        staging_columns(late_trips),
        ["trip_id"],
        adding=staging_columns(new_period_trips),
    )
    raise_on_failures(staging_violations(table.note(complete=table.stamps())))


def backfill_year(table: Table, raw: DataFrame, year: int) -> None:
    """Upsert the trips from one year's files, ignoring the high-water mark. Other years' files are not read."""
    _upsert_trips(
        table,
        trip_records(
            exclude_withdrawn_files(table, raw).filter(F.col("file_year") == year)
        ),
    )
    raise_on_failures(staging_violations(table))


def apply_revisions(table: Table, revisions: DataFrame) -> None:
    """Upsert trip revisions, one batch per ``revised_at``, oldest first."""
    for revised_at in distinct_values(revisions, "revised_at"):
        _upsert_trips(
            table,
            revisions.filter(F.col("revised_at") == timestamp_ntz_literal(revised_at)),
        )


def _upsert_trips(table: Table, records: DataFrame) -> None:
    if table.settle().exists():
        upsert(table, stg_taxi_trips(records), ["trip_id"], on_schema_change="fail")
    else:
        overwrite_trips(table, records)


def publish_staging_view(
    warehouse: Warehouse, bronze_table: str, name: str = "stg_taxi_trips_live"
) -> str:
    """Publish `stg_taxi_trips` as a persistent view over a bronze table, and return its SQL name.

    The view stores no rows and has no high-water mark, so late-arriving records are included as soon as they land.
    """
    query = f"""
        SELECT
            md5(concat_ws(
                '{KEY_SEPARATOR}',
                coalesce(string(vendorid), '{KEY_NULL_TEXT}'),
                coalesce(overlay(rpad(string(tpep_pickup_datetime), 23, '0') PLACING '.' FROM 20), '{KEY_NULL_TEXT}')
            )) AS trip_id,
            try_cast(fare_amount AS {AMOUNT_TYPE}) AS fare_usd,
            tip_amount,
            tpep_pickup_datetime AS pickup_datetime,
            tpep_dropoff_datetime AS dropoff_datetime,
            pulocationid AS pickup_location_id,
            dolocationid AS dropoff_location_id,
            hour(tpep_pickup_datetime) AS pickup_hour,
            dayname(tpep_pickup_datetime) AS day_of_week
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY tpep_pickup_datetime, vendorid
                ORDER BY tpep_dropoff_datetime NULLS LAST, pulocationid NULLS LAST, dolocationid NULLS LAST,
                    fare_amount NULLS LAST, tip_amount NULLS LAST
            ) AS position
            FROM {catalog.quote_identifier(bronze_table)}
        )
        WHERE position = 1
    """
    return warehouse.declare(SILVER, name, warehouse.view(query))
