"""Input tables sampled from small sets of edge-case values, so nulls, ties and boundary values often coincide."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from tests.samples import ZONES, Trip

# Covers midnight, the year boundary, both DST transitions, a clock reset and a pre-epoch timestamp.
_TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 50),
    datetime(2023, 3, 12, 1, 59, 55),
    datetime(2023, 3, 19, 2, 30),
    datetime(2023, 3, 31, 23, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 58),
]
_OFFSETS = [
    0,
    0,
    0.001,
    0.12,
    5,
    10,
    10.001,
    20,
    899.999,
    900,
    1800,
    1800.001,
    6 * 3600,
    12 * 3600 + 0.5,
]
_DURATIONS = [None, -61, 0, 0.5, 59.999, 60, 90, 600, 630, 630.001, 3 * 86400]
_LOCATIONS = [None, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 999, -1]
_FARES = [
    None,
    nan,
    inf,
    -inf,
    1e14,
    0.0,
    0.004,
    1.005,
    -1.005,
    12.5,
    12.5,
    -12.5,
    50.0,
    75.0,
    100.004,
    200.005,
    500.0,
]
_TIPS = [None, 0.0, 0.0, 2.5, 4.0, -1.0]

# Synthetic records that are truncated, have the wrong types or are not JSON objects.
_MALFORMED_RECORDS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[1, 2]",
    "{}",
    '{"vendorid": 1',
    "{} junk",
    '{"a": 1}, 5',
]
_JSON_IDS = [1, 2, 2.0, "2", "2.0", 2.5, "", "two", None, True, [2], 2**63]
_JSON_AMOUNTS = [12, 12.5, "12.5", -3e2, "1e2", "NaN", "12 USD", None, {"usd": 12}]
_JSON_TIMES = [
    "2023-03-12 02:30:00",
    "2023-03-12T02:30:00.120",
    1678588200000000,
    "1678588200000000",
    -1000000,
    "2023-02-30 10:00:00",
    "2023-03-12",
    "2023-03-12 02:30:00Z",
    None,
]
# Synthetic zone CSV with duplicate, inconsistently formatted and malformed lines.
_CSV_LINES = [
    '"LocationID","Borough","Zone","service_zone"\r',
    '1,"Harbour","Old Quay","Inner"\r',
    '1,"Harbour","Old Quay","Inner"\r',
    '"2",Uplands,"Mill ""Lane"", east",\r',
    '3, padded ,"back\\slash",""',
    "4,N/A,None,NULL\r",
    "",
    "5,too,few\r",
    "6,one,too,many,fields\r",
    "x7,bad,id,here\r",
    "1234567890123456789,long,id,here\r",
    '8,stray"quote,b,c\r',
    '9,"open quote,b,c\r',
]


def generate_edge_case_trips(rng: Random, count: int) -> list[Trip]:
    """Generate trips with frequent duplicate keys and some exact duplicate rows."""
    trips = []
    for _ in range(count):
        pickup = rng.choice(_TIMESTAMPS) + timedelta(seconds=rng.choice(_OFFSETS))
        duration_seconds = rng.choice(_DURATIONS)
        use_pickup_month = pickup.year > 2000 and rng.random() < 0.8
        file_period = (
            (pickup.year, pickup.month)
            if use_pickup_month
            else rng.choice([(2023, 1), (2024, 12), (2024, 12)])
        )
        trips.append(
            Trip(
                rng.choice([None, 1, 1, 2, 3]),
                None if rng.random() < 0.05 else pickup,
                (
                    None
                    if duration_seconds is None
                    else pickup + timedelta(seconds=duration_seconds)
                ),
                *((1, 2) if rng.random() < 0.4 else rng.choices(_LOCATIONS, k=2)),
                rng.choice(_FARES),
                nan if rng.random() < 0.01 else rng.choice(_TIPS),
                rng.choice([None, 0, 1]),
                rng.choice([None, nan, 0.0, 1.5, 4.0, 1e6]),
                rng.choice([None, 1, 1, 2]),
                *(file_period if file_period[0] >= pickup.year else (pickup.year, 1)),
            )
        )
    return trips + rng.sample(trips, count // 10)


def odd_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)

    def generate_fhv_trips(count: int, *amount_choices: list) -> list[tuple]:
        bases = [None, "", "  ", "b01", " B01 ", "bé2"]
        return [
            (
                rng.choice(bases),
                *trip[1:5],
                *map(rng.choice, amount_choices),
                *trip[-2:],
            )
            for trip in generate_edge_case_trips(rng, count)
        ]

    cents = [None, 0, 1, 1249, 1250, -1250, 10**16, 2**63 - 1]
    batch_timestamps = [datetime(2025, 1, 5), datetime(2025, 3, 9, 2, 30)]
    return {
        "yellow_taxi_trips": generate_edge_case_trips(rng, 600),
        "green_taxi_trips": generate_edge_case_trips(rng, 60),
        "fhv_trips": generate_fhv_trips(60),
        "fhvhv_trips": generate_fhv_trips(60, [None, 3.5], cents, cents, cents),
        "trip_revisions": [
            (*trip[:7], rng.choice(batch_timestamps))
            for trip in generate_edge_case_trips(rng, 120)
        ],
        "bronze_records": _generate_bronze_records(rng),
        "taxi_zone_lookup": [*ZONES, (7, "uplands", "Mill Lane ", None)],
        "zone_releases": _generate_zone_releases(rng),
        "zone_csv_lines": list(enumerate(_CSV_LINES)),
        "ingest_runs": [
            (1, datetime(2026, 3, 9), None),
            (2, datetime(2026, 3, 9), ""),
            (3, datetime(2026, 2, 22, 23), None),
            (4, datetime(2026, 1, 1), " 2024 "),
            (5, datetime(2026, 3, 8), "20x3"),
            (6, datetime(2026, 3, 8), " "),
        ],
        "origin_responses": [
            ("yellow_tripdata_2023-01.parquet", 200, None),
            ("yellow_tripdata_2023-02.parquet", 200, None),
            ("yellow_tripdata_2023-03.parquet", 200, None),
            ("green_tripdata_2023-03.parquet", 200, "connection reset"),
            ("fhv_tripdata_2023-03.parquet", 403, None),
            ("fhvhv_tripdata_2023-03.parquet", None, ""),
            ("yellow_tripdata_2024-12.parquet", 200, None),
        ],
        "landed_files": [
            (
                "bronze/taxi_data/year=2023/month=01/yellow_tripdata_2023-01.parquet",
                0,
                datetime(2026, 1, 1),
            ),
            (
                "bronze/taxi_data/year=2023/month=3/yellow_tripdata_2023-03.parquet",
                9,
                datetime(2026, 1, 1),
            ),
        ],
    }


def _generate_bronze_records(rng: Random) -> list[tuple]:
    field_choices = {
        "VendorID": _JSON_IDS,
        "tpep_pickup_datetime": _JSON_TIMES,
        "tpep_dropoff_datetime": _JSON_TIMES,
        "PULocationID": _JSON_IDS,
        "DOLocationID": _JSON_IDS,
        "fare_amount": _JSON_AMOUNTS,
        "tip_amount": _JSON_AMOUNTS,
        "extra": [{"vendorid": 9}, 'é "quoted"'],
    }

    def generate_record() -> str:
        apply_case = rng.choice([str, str.lower, str.upper])
        included_fields = [name for name in field_choices if rng.random() < 0.9]
        return json.dumps(
            {
                apply_case(name): rng.choice(field_choices[name])
                for name in included_fields
            }
        )

    file_names = [
        "yellow_tripdata_2023-03.parquet",
        "yellow_tripdata_2023-04.parquet",
        "green_tripdata_2023-03.parquet",
    ]
    payloads = [*_MALFORMED_RECORDS, *(generate_record() for _ in range(150))]
    return [
        (record_id, rng.choice(file_names), payload)
        for record_id, payload in enumerate(payloads)
    ]


def _generate_zone_releases(rng: Random) -> list[tuple]:
    release_timestamps = [
        datetime(2023, 1, 1),
        _TIMESTAMPS[2],
        datetime(2024, 3, 10, 2, 30, 5),
        datetime(2024, 12, 1),
    ]
    attribute_choices = [
        [None, "Harbour", "Uplands", "Uplands"],
        [None, "Quay", "Quay", "quay"],
        ["Inner", "Outer"],
    ]
    rows = [
        (released_at, location_id, *map(rng.choice, attribute_choices))
        for released_at in release_timestamps
        for location_id in range(1, 8)
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 3)
