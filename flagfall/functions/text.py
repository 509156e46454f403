"""Column expressions for surrogate keys, row hashes and text labels."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.clock import millisecond_text

# Surrogate key format. Changing either value breaks compatibility with stored keys.
KEY_SEPARATOR = "-"
KEY_NULL_TEXT = "_dbt_utils_surrogate_key_null_"

UNKNOWN = "Unknown"


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hex digest of the concatenated parts. Never null; timestamps use millisecond precision."""
    string_parts = [F.coalesce(_key_text(part), F.lit(KEY_NULL_TEXT)) for part in parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *string_parts))


def _key_text(part: Column) -> Column:
    # typeof is constant-folded, so only one of the two branches reaches the physical plan.
    return F.when(
        F.typeof(part).startswith("timestamp"), millisecond_text(part)
    ).otherwise(part.cast("string"))


def row_hash(*columns: str) -> Column:
    """Return a fast, null-aware 64-bit hash. Plain xxhash64 skips nulls, so (null, 1) and (1, null) collide."""
    return F.xxhash64(
        *[part for name in columns for part in (F.isnull(name), F.col(name))]
    )


def or_unknown(name: Column) -> Column:
    """Replace a null name with 'Unknown'."""
    return F.coalesce(name, F.lit(UNKNOWN))


def ascii_upper(text: Column) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)
