"""Synthetic documents for the text operator tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession

from flagfall.session import create_local_df

SCHEMA = "doc_id bigint, text string, source string"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ché ßo".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate random words. Texts from different seeds share no word 5-grams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMA)


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)])


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


LONG_TEXT = "\n".join(generate_text(1000 + line, 500) for line in range(400))
EDGE_CASE_ROWS = [
    (1, generate_text(1), "web"),
    (1, generate_text(1), "web"),
    (1, generate_text(2), "web"),
    (2, generate_text(1), None),
    (None, generate_text(1), "web"),
    (None, generate_text(3), None),
    (None, None, None),
    (3, None, "web"),
    (4, "", "books"),
    (5, " \n\t", "books"),
    (6, LONG_TEXT, "books"),
    (7, "x" * 300_000, "web"),
    (-8, "\ufeff𝔘nïcode\x00 \u00a0 \u2028 語語 \x0b\x1f end\r\n", ""),
]
