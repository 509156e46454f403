"""Data tests for any table. A test returns the rows that violate it, and passes if there are none."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_counts
from flagfall.functions.clock import SECOND, timestamp_ntz_literal, whole_units_between
from flagfall.operators.joins import BROADCAST_KEYS, semi_join, union_all
from flagfall.session import create_local_df

DataTests = Mapping[str, Callable[[DataFrame], DataFrame]]

# In about one bucket of this size in 130, two different values share a 32-bit hash.
_HASHES_PER_BUCKET = 1 << 13


class DataTestError(RuntimeError):
    """Tests found rows. ``failures`` maps each such test to their number."""

    def __init__(self, failures: Mapping[str, int]):
        super().__init__(
            "data tests failed: "
            + ", ".join(f"{name} ({n} rows)" for name, n in failures.items())
        )
        self.failures = dict(failures)


def count_violations(rows: DataFrame, tests: DataTests) -> dict[str, int]:
    """The number of rows that each test finds. All tests run as one query."""
    if not tests:
        return {}
    found = union_all(
        find(rows).select(F.lit(name).alias("test")) for name, find in tests.items()
    )
    return dict.fromkeys(tests, 0) | dict(found.groupBy("test").count().collect())


def raise_on_failures(violations: Mapping[str, int]) -> None:
    if failures := {name: count for name, count in violations.items() if count}:
        raise DataTestError(failures)


def enforce_data_tests(rows: DataFrame, tests: DataTests) -> DataFrame:
    """Return ``rows`` if they pass all tests, and raise `DataTestError` otherwise."""
    raise_on_failures(count_violations(rows, tests))
    return rows


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """The values, other than null, that occur more than once, with their number of rows."""
    counts = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 1)


def check_unique_key(rows: DataFrame, column: str) -> DataFrame:
    """`check_unique` for a wide text key of a stored table, which should seldom repeat. Runs jobs at once.

    Four bytes of hash per row are shuffled, packed in a set per bucket. Only the buckets in which a hash
    repeats are then counted by their values, so the result is exact.
    """
    buckets = rows.count() // _HASHES_PER_BUCKET + 1
    hashed = rows.filter(F.col(column).isNotNull()).select(
        column,
        F.pmod(F.xxhash64(column), F.lit(buckets)).alias("_bucket"),
        F.hash(column).alias("_hash"),
    )
    # Sets stay as small as their buckets, however often one value repeats.
    surplus = hashed.groupBy("_bucket").agg(
        (F.count("*") - F.size(F.collect_set("_hash"))).alias("_surplus")
    )
    doubtful = (
        surplus.filter(F.col("_surplus") > 0).select("_bucket").take(BROADCAST_KEYS + 1)
    )
    if len(doubtful) > BROADCAST_KEYS:
        return check_unique(rows, column)
    suspects = semi_join(
        hashed,
        create_local_df(rows.sparkSession, doubtful, "_bucket bigint"),
        len(doubtful),
    )
    return check_unique(suspects, column)


def check_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Each row once for every tested column that is null in it, which ``column_name`` names."""
    missing = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in columns])
    )
    incomplete = rows.filter(reduce(operator.or_, map(F.isnull, columns)))
    return incomplete.withColumn("column_name", F.explode(missing))


def check_at_least_one(rows: DataFrame, *columns: str) -> DataFrame:
    """The tested columns that hold no value at all, as is true of every column of an empty table."""
    return count_non_nulls(rows, columns).filter(~F.col("passed"))


def count_non_nulls(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """How many rows have a value in each column: per group of ``by``, and with null keys overall."""
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("_rows"), *[F.count(name).alias(name) for name in columns]
    )
    if by:
        overall = counts.agg(
            *[sum_counts(F.col(name)).alias(name) for name in ("_rows", *columns)]
        )
        counts = counts.unionByName(overall, allowMissingColumns=True)
    return counts.unpivot(
        [*by, "_rows"], list(columns), "column_name", "filled_count"
    ).select(
        *by,
        "column_name",
        F.col("_rows").alias("row_count"),
        "filled_count",
        (F.col("filled_count") > 0).alias("passed"),
    )


def check_relationship(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """The rows whose value in ``column`` is not null and does not occur in the parent's column."""
    known = parent.select(F.col(parent_column).alias("_known")).distinct()
    return rows.filter(F.col(column).isNotNull()).join(
        known, F.col(column) == F.col("_known"), "left_anti"
    )


def check_freshness(
    rows: DataFrame, time: str, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """The table's `freshness` if it is stale."""
    return compute_freshness(rows, time, as_of, max_age).filter("is_stale")


def compute_freshness(
    rows: DataFrame, time: str, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """One row with the age of the newest row. Rows dated after ``as_of`` cannot make a table look fresh."""
    now = timestamp_ntz_literal(as_of)
    return (
        rows.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(time) > now).alias("future_rows"),
            F.max(F.when(F.col(time) <= now, F.col(time))).alias("newest"),
        )
        .withColumn("age_seconds", whole_units_between(F.col("newest"), now, SECOND))
        .withColumn(
            "is_stale",
            F.coalesce(F.col("age_seconds") > max_age // SECOND, F.lit(True)),
        )
    )
