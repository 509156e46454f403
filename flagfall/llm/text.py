"""Column expressions for full document texts. All are subquadratic in text length and match count."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal_map(entries: dict) -> Column:
    return F.create_map(*(F.lit(item) for entry in entries.items() for item in entry))


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array in O(log n) passes."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial)))), initial, scan_step
        ),
    )


def find_sorted(
    sorted_array: Column,
    value: Column,
    key: Callable[[Column], Column] = lambda item: item,
) -> Column:
    """Binary search for the last item whose ``key`` is ``value``, or null. Both columns must be cheap to evaluate."""

    def advance(index: Column, level: Column) -> Column:
        next_index = index + F.pow(2, level).cast("int")
        return F.when(
            key(F.get(sorted_array, next_index)) <= value, next_index
        ).otherwise(index)

    def get_if_match(index: Column) -> Column:
        return F.when(
            key(F.get(sorted_array, index)) == value, F.get(sorted_array, index)
        )

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(sorted_array))), F.lit(0)),
        F.lit(0),
        advance,
        get_if_match,
    )


def contains_sorted(sorted_array: Column, value: Column) -> Column:
    """Return whether `find_sorted` finds ``value``; false for null."""
    return find_sorted(sorted_array, value).isNotNull()


def find_matches(
    text: Column,
    pattern: Column | str,
    length_fn: Callable[[Column], Column] = F.length,
) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has a zero-based ``start``, an exclusive ``end`` and a ``value``. Offsets are in code points,
    or in UTF-8 bytes if ``length_fn`` is ``octet_length``.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, F.lit(pattern)), 1, F.size(values))
        end_offsets = prefix_sums(
            F.zip_with(
                gaps, values, lambda gap, value: length_fn(gap) + length_fn(value)
            )
        )
        return F.zip_with(
            values,
            F.when(F.size(values) > 0, end_offsets).otherwise(F.array()),
            build_span,
        )

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - length_fn(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. Spans must be sorted and disjoint, with ``start`` and ``end`` in UTF-8 bytes."""

    def rebuild_text(data: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.concat(
                F.substr(data, previous_end + 1, span["start"] - previous_end).cast(
                    "string"
                ),
                replacement_fn(span),
            )

        tail = F.substr(data, F.element_at(spans, -1)["end"] + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    return F.when(F.size(spans) > 0, let(text.cast("binary"), rebuild_text)).otherwise(
        text
    )
