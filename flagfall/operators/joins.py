"""Join helpers.

The library adds a broadcast hint only after counting the rows. Elsewhere Spark broadcasts a side if it is
below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.text import row_hash

# Maximum number of join keys to broadcast (about 16 MB of trip ids).
BROADCAST_KEYS = 500_000

# The Bloom filter uses one 64-bit word per four keys, for a false positive rate of about 1 in 200.
# Beyond 16 million keys its size is capped and the false positive rate rises.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    right_key_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias))
        for name, alias in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases),
        reduce(operator.and_, conditions),
        how,
    ).drop(*right_key_aliases.values())


def semi_join(
    df: DataFrame,
    keys: DataFrame,
    key_count: int,
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Perform a null-safe semi join of ``df`` on all columns of ``keys``, which has ``key_count`` rows.

    Small key sets are broadcast. Otherwise a size-capped Bloom filter is broadcast, and only the rows that
    pass it are shuffled for the exact join. The key columns must have the same types on both sides.
    """
    if key_count <= max_broadcast_keys:
        return join_null_safe(df, F.broadcast(keys), keys.columns, "left_semi")
    return join_null_safe(
        BloomFilter(keys, key_count).passed(df), keys, keys.columns, "left_semi"
    )


class BloomFilter:
    """Separates rows that may match one of ``key_count`` keys from definite non-matches, without shuffling them.

    The filter is rebuilt on each use unless ``words`` is cached.
    """

    def __init__(self, keys: DataFrame, key_count: int):
        key_hash = row_hash(*keys.columns)
        word_index = F.pmod(
            key_hash,
            F.lit(min(math.ceil(key_count / _KEYS_PER_WORD) or 1, _MAX_FILTER_WORDS)),
        )
        bit_positions = (
            F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in range(40, 64, 6)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
        self.words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._passes = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def passed(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.words), self._passes, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.words), self._passes, "left_anti")


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)
