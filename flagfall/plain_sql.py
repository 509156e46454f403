"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

Each statement is stored in the ``sql`` directory of its query's package. It reads the input tables
by name and may use the ``$fragments`` and the shared CTEs defined here.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

from flagfall.functions.text import KEY_NULL_TEXT

TRIP_ID = f"""md5(coalesce(vendor_id::VARCHAR, '{KEY_NULL_TEXT}') || '-'
    || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), '{KEY_NULL_TEXT}'))"""
# Cast via VARCHAR to round from the shortest decimal representation, as Spark does.
FARE_USD = "TRY_CAST(fare_amount::VARCHAR AS DECIMAL(16, 2))"
MONTH = "date_trunc('month', pickup_datetime)::TIMESTAMP"
TIE_BREAK = (
    "dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, tip_amount"
)
TRIP_FIELDS = """vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id, fare_amount, tip_amount"""
STAGING_COLUMNS = f"""{TRIP_ID} AS trip_id, {FARE_USD} AS fare_usd, tip_amount, pickup_datetime,
    dropoff_datetime, pickup_location_id, dropoff_location_id,
    hour(pickup_datetime)::INTEGER AS pickup_hour, strftime(pickup_datetime, '%a') AS day_of_week"""
ZONE_NAMES = "coalesce(borough, 'Unknown') AS pickup_borough, coalesce(zone, 'Unknown') AS pickup_zone"
DURATION = "date_diff('minute', pickup_datetime, dropoff_datetime) AS duration_minutes"
# Decimal division returns a double in DuckDB, so round the average using integer cents.
BUSINESS_FIGURES = """count(*) AS total_trips, sum(fare_usd)::DECIMAL(26, 2) AS total_revenue,
    sum(tip_amount) AS total_tips,
    ((sign(sum(fare_usd)) * ((2 * abs((sum(fare_usd) * 100)::HUGEINT) + count(*)) // (2 * count(*))))::DECIMAL(27, 0)
        * 0.01)::DECIMAL(27, 2) AS avg_revenue_per_trip"""

FRAGMENTS = {
    "null_text": f"'{KEY_NULL_TEXT}'",
    "trip_id": TRIP_ID,
    "fare_usd": FARE_USD,
    "month": MONTH,
    "tie_break": TIE_BREAK,
    "staging_columns": STAGING_COLUMNS,
    "zone_names": ZONE_NAMES,
    "duration": DURATION,
    "business_figures": BUSINESS_FIGURES,
}

# Later CTEs may reference earlier ones. DuckDB sorts nulls last by default.
RELATIONS = {
    "trip_records": f"""
        SELECT {TRIP_FIELDS}, trip_distance, payment_type, file_year, file_month FROM yellow_taxi_trips""",
    "revision_records": f"SELECT {TRIP_FIELDS}, revised_at FROM trip_revisions",
    "distinct_trips": f"""
        SELECT * FROM trip_records
        QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY {TIE_BREAK}, payment_type) = 1""",
    "staged_trips": f"SELECT {STAGING_COLUMNS} FROM distinct_trips",
    "enriched_trips": f"""
        SELECT t.*, {ZONE_NAMES}, {DURATION}
        FROM staged_trips t LEFT JOIN taxi_zone_lookup ON pickup_location_id = locationid""",
    "marked_records": """
        SELECT *, mark IS NULL OR coalesce(pickup_datetime > mark, false) AS admitted
        FROM trip_records JOIN (
            SELECT file_year, (SELECT max(pickup_datetime) FROM trip_records r WHERE r.file_year < y.file_year) AS mark
            FROM (SELECT DISTINCT file_year FROM trip_records) y
        ) USING (file_year)""",
    "admitted_trips": f"""
        SELECT {STAGING_COLUMNS} FROM marked_records WHERE admitted
        QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY {TIE_BREAK}) = 1""",
    "latest_zones": """
        SELECT * FROM zone_releases
        QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY released_at DESC) = 1""",
    "fleet_rows": """
        SELECT 'yellow' AS taxi_type,
            * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
        FROM yellow_taxi_trips
        UNION ALL BY NAME SELECT 'green' AS taxi_type,
            * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
        FROM green_taxi_trips
        UNION ALL BY NAME SELECT 'fhv' AS taxi_type, * FROM fhv_trips
        UNION ALL BY NAME SELECT 'fhvhv' AS taxi_type, * FROM fhvhv_trips""",
    "judged_records": """
        SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
        FROM bronze_records""",
    "record_fields": """
        SELECT record_id, file_name, f.key AS field_name, f.type AS field_type, f.value ->> '$' AS content
        FROM judged_records r, json_each(CASE WHEN is_object THEN r.value ELSE '{}' END) f""",
    "typed_records": r"""
        SELECT record_id, r.file_name,
            max(id) FILTER (name = 'vendorid') AS vendor_id,
            max(moment) FILTER (name = 'tpep_pickup_datetime') AS pickup_datetime,
            max(moment) FILTER (name = 'tpep_dropoff_datetime') AS dropoff_datetime,
            max(id) FILTER (name = 'pulocationid') AS pickup_location_id,
            max(id) FILTER (name = 'dolocationid') AS dropoff_location_id,
            max(amount) FILTER (name = 'fare_amount') AS fare_amount,
            max(amount) FILTER (name = 'tip_amount') AS tip_amount,
            count(content) FILTER (
                name IN ('vendorid', 'pulocationid', 'dolocationid') AND id IS NULL
                OR name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime') AND moment IS NULL
                OR name IN ('fare_amount', 'tip_amount') AND amount IS NULL
            )::INTEGER AS bad_fields,
            is_object
        FROM judged_records r LEFT JOIN (
            SELECT record_id, lower(field_name) AS name, content,
                CASE WHEN regexp_full_match(content, '-?\d+(\.0+)?')
                    THEN TRY_CAST(split_part(content, '.', 1) AS BIGINT) END AS id,
                CASE WHEN regexp_full_match(content, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                    THEN TRY_CAST(content AS DOUBLE) END AS amount,
                CASE WHEN field_type IN ('BIGINT', 'UBIGINT') THEN make_timestamp(TRY_CAST(content AS BIGINT))
                    WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                    THEN TRY_CAST(content AS TIMESTAMP) END AS moment
            FROM record_fields
        ) USING (record_id)
        GROUP BY record_id, r.file_name, is_object""",
}


def get_sql_statement(query: Callable) -> str | None:
    """Return the self-contained reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    body = Template(path.read_text(encoding="utf-8")).substitute(FRAGMENTS)
    ctes: list[str] = []
    for name, cte_sql in reversed(RELATIONS.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (body, *ctes)):
            ctes.insert(0, f"{name} AS ({cte_sql})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})" if ctes else body
