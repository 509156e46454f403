"""Tests for boilerplate removal and text statistics, checked against a pure Python reference."""

from __future__ import annotations

from collections import Counter

from flagfall.llm.corpus import read_documents
from flagfall.llm.quality import QualityRules, apply_quality_rules, with_text_statistics
from flagfall.llm.queries import quality_verdicts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    split_words,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        sum(
            any(counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
            for i in range(len(words))
        ),
    )


def test_text_statistics_match_reference_on_edge_cases(spark):
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + [
        "a a a a",
        "a b c x a b c",
        "x\n\n \nx\n \nx \n#<é>|",
        "a\u00a0b\x1cc",
    ]
    rows = collect_sorted_by_id(with_text_statistics(documents(spark, texts)))
    assert [tuple(row[name] for name in STATISTICS) for row in rows] == list(
        map(plain_statistics, texts)
    )


def test_quality_verdicts_match_reference_on_documents_table(spark, medium_tables):
    texts_by_id = dict(
        read_documents(spark, medium_tables).select("doc_id", "text").collect()
    )
    for row in quality_verdicts(spark, medium_tables).collect():
        original_text = texts_by_id.pop(row.doc_id)
        assert tuple(row[name] for name in STATISTICS) == plain_statistics(
            original_text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert len(split_words(row.text)) == row.n_words - row.n_removed_words
        assert row.kept == (
            not row.base_failed and 2 * row.n_removed_words <= row.n_words
        )
    assert not texts_by_id


def test_removes_boilerplate_only_from_hosts_where_it_is_frequent(spark, either_join):
    footers = ["Page 1 of 9", "page  22 of 30 ", "\tPAGE 3 OF 9\r"]
    rows = [
        (
            n,
            f"{generate_text(n)}\n\n{footers[n % 3]}\n{generate_text(-n - 1)}",
            None if n < 6 else "blog",
        )
        for n in range(11)
    ]
    result = collect_sorted_by_id(apply_quality_rules(table(spark, rows)))
    assert [row.text for row in result[:6]] == [
        f"{generate_text(n)}\n\n{generate_text(-n - 1)}" for n in range(6)
    ]
    assert [row.text for row in result[6:]] == [text for _, text, _ in rows[6:]]
    verdicts = [(row.n_removed_lines, row.n_removed_words, row.kept) for row in result]
    assert verdicts == [(1, 4, True)] * 6 + [(0, 0, True)] * 5


def test_flags_mostly_boilerplate_document_as_depleted(spark):
    boilerplate = generate_text(99, 60)
    texts = [
        f"{boilerplate}\n{generate_text(n, length)}"
        for n, length in enumerate([59, 60, 61, 80, 80, 0])
    ]
    result = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert (
        [row.depleted for row in result]
        == [not row.kept for row in result]
        == [True, *[False] * 4, True]
    )


def test_line_frequency_counts_distinct_documents(spark):
    texts = [generate_text(1)] * 20 + ["\n".join([generate_text(2), *["Refrain"] * 20])]
    assert all(
        row.kept and row.n_removed_lines == 0
        for row in apply_quality_rules(documents(spark, texts)).collect()
    )


def test_boilerplate_threshold_scales_with_host_document_count(spark):
    docs_df = documents(
        spark, [generate_text(n) + "\nShared line" * (n < 10) for n in range(40)]
    )
    for max_share, expected_removals in ((0.25, 0), (0.24, 10)):
        cleaned_df = apply_quality_rules(
            docs_df, QualityRules(max_line_share=max_share)
        )
        assert cleaned_df.filter("n_removed_lines = 1").count() == expected_removals


def test_filtering_on_kept_evaluates_statistics_udf_once(spark, capsys):
    apply_quality_rules(documents(spark, [generate_text(1)])).filter("kept").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
