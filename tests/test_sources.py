"""Tests for reading bronze files with schema drift, schemaless records, and the zone seed file."""

from __future__ import annotations

import gc
from dataclasses import replace
from datetime import timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flagfall.session import create_local_df
from flagfall.sources import records, seed
from flagfall.warehouse.environment import SILVER
from tests.samples import at, row_multiset

DST_GAP_TIME = at("2024-03-10 02:30:00.120")


@pytest.fixture
def drifting_root(tmp_path) -> str:
    pickup_col = "tpep_pickup_datetime"
    source_files = {
        "year=2022/month=12/yellow_a": {
            "VendorID": pa.array([1], pa.int32()),
            pickup_col: [at("2022-12-01")],
        },
        "year=2023/month=01/yellow_b": {
            "vendorid": [2.0, float("nan")],
            "fare_amount": [7, None],
        },
        "year=2023/month=01/green_c": {
            "vendorid": [9],
            "lpep_pickup_datetime": [at("2023-01-01")],
        },
        "year=2024/month=03/yellow_d": {
            "VENDORID": ["3"],
            pickup_col: [DST_GAP_TIME.replace(tzinfo=timezone.utc)],
        },
    }
    for name, columns in source_files.items():
        path = tmp_path / "bronze files" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)
    return str(tmp_path / "bronze files")


def test_scan_as_variant_omits_nulls_and_lowercases_field_names(spark):
    df = create_local_df(
        spark,
        [(1, 7, DST_GAP_TIME), (2, None, DST_GAP_TIME), (3, None, None)],
        "k int, ID int, T timestamp_ntz",
    )
    variant_df = records.scan_as_variant(df, keep=["k"])
    value_col = F.col("value")
    extracted_cols = [
        F.variant_get(value_col, "$.id", "int"),
        F.variant_get(value_col, "$.t", "timestamp_ntz"),
    ]
    assert row_multiset(
        variant_df.select(
            "k", F.array_join(records.field_names(value_col), ","), *extracted_cols
        ).collect()
    ) == row_multiset(
        [
            (1, "id,t", 7, DST_GAP_TIME),
            (2, "t", None, DST_GAP_TIME),
            (3, "", None, None),
        ]
    )


# Synthetic data: JSON field values, many of them invalid, mapped to their expected parsed values.
FIELD_PARSE_CASES = {
    ("VendorID", "vendor_id"): {
        "7": 7,
        "7.0": 7,
        '"7.0"': 7,
        "7e2": 700,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(
            [
                "7.5",
                "1e-30",
                "9223372036854775808",
                '""',
                '" 7"',
                '"0x7"',
                "true",
                "[7]",
            ]
        ),
    },
    ("FARE_AMOUNT", "fare_amount"): {
        "12": 12.0,
        '"-1.25e1"': -12.5,
        "1.005": 1.005,
        **dict.fromkeys(['"NaN"', '"Infinity"', '"12,5"', '"12d"', '"007.5"', "{}"]),
    },
    ("tpep_pickup_datetime", "pickup_datetime"): {
        '"2024-03-10 02:30:00.12"': DST_GAP_TIME,
        '"2024-03-10T02:30:00.120"': DST_GAP_TIME,
        "1710037800120000": DST_GAP_TIME,
        "-1000000": at("1969-12-31 23:59:59"),
        **dict.fromkeys(
            [
                '"1710037800120000"',
                "1.5",
                '"2024-03-10"',
                '"2023-02-29 00:00:00"',
                "9000000000000000000",
            ]
        ),
    },
}


@pytest.mark.parametrize(("field", "column"), FIELD_PARSE_CASES)
def test_extract_typed_parses_strictly_and_counts_bad_fields(spark, field, column):
    expected = FIELD_PARSE_CASES[field, column]
    rows = [
        (content, f'{{"{field}": {content}, "nested": {{"{field}": 1}}}}')
        for content in [*expected, "null"]
    ]
    typed_df = records.extract_typed(
        create_local_df(spark, rows, "content string, value string")
    )
    assert row_multiset(typed_df, "content", column, "bad_fields") == row_multiset(
        [
            ("null", None, 0),
            *[
                (content, value, int(value is None))
                for content, value in expected.items()
            ],
        ]
    )


def test_extract_typed_parses_only_well_formed_json_objects(spark):
    # Synthetic data: values that a corrupt export might contain.
    invalid = [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        '{"vendorid": 1',
        '{"vendorid": 1} 2',
        "{}, {}",
        "{}]",
        "{'a': 1}",
    ]
    valid = [
        "{}",
        ' {"vendorid": 1}\n',
        '{"note": "' + "long " * 20_000 + '", "vendorid": 1}',
    ]
    df = create_local_df(
        spark,
        [(value, value) for value in (*invalid, *valid)],
        "text string, value string",
    )
    assert row_multiset(
        records.extract_typed(df), "text", "is_object", "vendor_id", "bad_fields"
    ) == row_multiset(
        [
            *[(value, False, None, 0) for value in invalid],
            ("{}", True, None, 0),
            *[(v, True, 1, 0) for v in valid[1:]],
        ]
    )


def test_load_seed_preserves_valid_values_and_stores_rejects_with_reason(
    warehouse, tmp_path
):
    # Synthetic data: a zone file with manual editing errors.
    accepted = {
        '1,"Harbour","The ""Old"" Quay, east",Inner': (
            1,
            "Harbour",
            'The "Old" Quay, east',
            "Inner",
        ),
        '"002", Café ,"a\\",""': (2, " Café ", "a\\", None),
        "3,N/A,NULL,": (3, "N/A", "NULL", None),
    }
    rejected = {
        "LocationID,Borough,Zone,service_zone": "header",
        "": "blank",
        "-4,a,b,c": "bad_id",
        "5,a,b": "wrong_field_count",
        '6,"a"x,b,c': "bad_quoting",
    }
    (tmp_path / "zones.csv").write_bytes(
        "\r\n".join([*rejected, *accepted, *accepted]).encode()
    )
    assert row_multiset(
        seed.load_seed(warehouse, str(tmp_path / "zones.csv"))
    ) == row_multiset([*accepted.values()] * 2)
    rejects_df = warehouse.table(SILVER, seed.ZONE_REJECTS).read()
    assert row_multiset(rejects_df) == row_multiset(
        (f"{line}\r", reason) for line, reason in rejected.items()
    )
