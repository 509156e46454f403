"""Quality rules: per-host boilerplate removal and per-document text checks."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.corpus import (
    annotate_documents,
    join_lookup,
    apply_text_udf,
    temp_column_name,
    with_struct_fields,
)
from flagfall.llm.text import contains_sorted, let, text_or_empty, word_count
from flagfall.session import materialize

_SYMBOLS = b"#*$%&|<>"
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A line is boilerplate if its per-host document frequency exceeds both ``max_line_*`` limits."""

    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag low-quality documents. No rows are dropped.

    Adds the `with_text_statistics` columns for the original text, ``n_removed_lines``, ``n_removed_words``, and:

    - ``base_failed``: the document has too few words, or too many words in repeated trigrams;
    - ``depleted``: boilerplate made up more than ``max_removed_percent`` of its words;
    - ``kept``: neither flag is set.

    Line comparison ignores case, spacing and numeric values; blank lines are never removed. Documents with
    identical lines, such as duplicate rows, count once, so duplication alone does not make a text boilerplate.
    Rows with a null host are grouped as one host. A null or empty text is unchanged and fails the minimum
    word count. Long texts are evaluated in full.
    """
    host_key = F.xxhash64(host)
    cleaned_col = temp_column_name(docs, "cleaned")
    boilerplate = _boilerplate_by_host(docs, rules, host_key)
    annotated_docs = annotate_documents(
        with_text_statistics(docs),
        boilerplate,
        lambda annotation: {
            cleaned_col: _remove_boilerplate_lines(annotation["lines"])
        },
        host_key,
    )
    cleaned_docs = with_struct_fields(annotated_docs, F.col(cleaned_col)).drop(
        cleaned_col
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    boilerplate_failed = (
        100 * F.col("n_removed_words") > rules.max_removed_percent * n_words
    )
    return cleaned_docs.withColumns(
        {
            "base_failed": base_failed,
            "depleted": boilerplate_failed,
            "kept": ~(base_failed | boilerplate_failed),
        }
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add each text's word count (split on ASCII whitespace) and quality metrics.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the
    words covered by any word trigram that occurs more than once.
    """
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, _compute_statistics, _STATISTICS_SCHEMA)
    )


def _compute_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    starts = (
        [start for start, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(3)}),
    )


def _boilerplate_by_host(
    docs: DataFrame, rules: QualityRules, host_key: Column
) -> DataFrame:
    """Return the ``key`` of each host that has boilerplate, with the hashes of those ``lines``.

    The number of hashes per host is at most its average lines per document divided by ``max_line_share``,
    regardless of its document count. The distinct count runs in two stages, and the first also shuffles by
    document. This avoids skew from large hosts and from lines shared by all of a host's documents.
    """
    hashes = F.transform(F.split(text_or_empty(), "\n"), _line_hash).alias("hashes")
    hashed_docs = materialize(docs.select(host_key.alias("key"), hashes)).withColumn(
        "document", F.xxhash64("hashes")
    )
    lines = hashed_docs.select(
        "key", "document", F.explode("hashes").alias("line")
    ).dropna()
    doc_frequencies = lines.groupBy("key", "line").agg(
        F.count_distinct("document").alias("documents")
    )
    host_sizes = hashed_docs.groupBy("key").agg(
        F.count_distinct("document").alias("host_documents")
    )
    frequent_lines = join_lookup(
        doc_frequencies.filter(F.col("documents") > rules.max_line_documents),
        host_sizes,
        "key",
    )
    boilerplate = frequent_lines.filter(
        F.col("documents") > rules.max_line_share * F.col("host_documents")
    )
    return boilerplate.groupBy("key").agg(F.collect_list("line").alias("lines"))


def _line_hash(line: Column) -> Column:
    """Return the hash of a normalised line, or null if the line is blank."""
    normalised = F.trim(F.regexp_replace(F.lower(line), r"\s{2,}|[\x09-\x0D]", " "))
    return let(
        normalised,
        lambda value: F.when(
            value != "", F.xxhash64(F.regexp_replace(value, "[0-9]+", "0"))
        ),
    )


def _remove_boilerplate_lines(boilerplate_hashes: Column) -> Column:
    """Remove lines with the given hashes. Return a struct of ``text``, ``n_removed_lines`` and ``n_removed_words``."""

    def flag_boilerplate(lines: Column) -> Column:
        def flag_matches(matched_hashes: Column) -> Column:
            return F.transform(
                lines,
                lambda line: line.withField(
                    "goes", contains_sorted(matched_hashes, line["hash"])
                ),
            )

        return let(
            F.sort_array(F.array_intersect(boilerplate_hashes, lines["hash"])),
            flag_matches,
        )

    def build_result(lines: Column) -> Column:
        removed = F.filter(lines, lambda line: line["goes"])["text"]
        remaining = F.filter(lines, lambda line: ~line["goes"])["text"]
        return F.struct(
            F.when(F.isnotnull("text"), F.array_join(remaining, "\n")).alias("text"),
            F.size(removed).cast("long").alias("n_removed_lines"),
            word_count(F.array_join(removed, "\n")).alias("n_removed_words"),
        )

    def with_hash(line: Column) -> Column:
        return F.struct(line.alias("text"), _line_hash(line).alias("hash"))

    return let(
        let(F.transform(F.split(text_or_empty(), "\n"), with_hash), flag_boilerplate),
        build_result,
    )
