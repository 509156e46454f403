"""Tests for detecting license notices and mentions. The text surrounding the notices is synthetic."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

from flagfall.llm.corpus import read_documents
from flagfall.llm.license_scan import (
    FAMILY_PHRASES,
    LicenseIndex,
    inverse_document_frequencies,
    scan_licenses,
)
from flagfall.llm.license_templates import TEMPLATES, LicenseTemplate
from flagfall.llm.queries import license_labels
from tests.llm.samples import (
    LONG_TEXT,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    generate_text,
)

MIT_GRANT = TEMPLATES[0].text


def reference_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_mentions(text: str) -> list[tuple[int, str]]:
    words = reference_words(text)
    phrases = [(phrase.split(), label) for phrase, label in FAMILY_PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]


def collect_licenses(spark, texts) -> list[list]:
    return [
        row.licenses
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ]


def test_every_template_is_detected_with_correct_label_and_span(spark):
    notices = collect_licenses(
        spark,
        [
            f"{generate_text(1)}\n/* {template.text.upper()} */\n{generate_text(2)}"
            for template in TEMPLATES
        ],
    )
    assert notices == [
        [(80, 80 + len(reference_words(template.text)), template.label, 1.0)]
        for template in TEMPLATES
    ]


def test_small_edits_lower_score_but_missing_key_phrase_or_scattered_words_do_not_match(
    spark,
):
    reworded = MIT_GRANT.replace("any person", "each and every body").replace(
        "merge, ", ""
    )
    negated = MIT_GRANT.replace("is hereby granted", "is hereby not granted")
    scattered = f" {generate_text(1, 9)} ".join(
        ["permission is hereby granted", "without restriction", *MIT_GRANT.split()]
    )
    (notice,), *others = collect_licenses(spark, [reworded, negated, scattered])
    assert notice.label == "mit" and 0.8 < notice.score < 1 and others == [[], []]


def test_finds_multiple_notices_in_a_long_document(spark):
    text = f"Released under the MIT License. All rights reserved.\n{LONG_TEXT}\nShared under CC BY-NC 4.0. {MIT_GRANT}"
    (notices,) = collect_licenses(spark, [text])
    assert [notice.label for notice in notices] == [
        "mit",
        "all-rights-reserved",
        "cc-by-nc-4.0",
        "mit",
    ]


def test_mentions_match_consecutive_whole_words(spark):
    texts = ["CC-BY, cc_by; CC\nBY cc", "mit licensed, émit license, MIT\u00a0license"]
    texts += ["MİT license", "the Apache\x7fLicense", None]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [(row.n_words, row.mentions) for row in rows] == [
        (len(reference_words(t)), reference_mentions(t)) for t in texts
    ]


def test_idf_counts_each_word_once_per_document(spark):
    weights = inverse_document_frequencies(
        documents(spark, ["The the MIT", "the", None]), {b"the", b"mit", b"gnu"}
    )
    assert weights == pytest.approx(
        {b"the": 1 + math.log(4 / 3), b"mit": 1 + math.log(2), b"gnu": 1 + math.log(4)}
    )


def test_index_selects_candidate_templates_by_rare_words():
    templates = [
        LicenseTemplate(f"own-{n}", f"under the own{n} terms", (f"the own{n} terms",))
        for n in range(2000)
    ]
    index = LicenseIndex(
        templates, defaultdict(lambda: 9.0, {b"under": 1.0, b"the": 1.0, b"terms": 2.0})
    )
    assert [
        template.label for template in index.candidates({b"the", b"own7", b"terms"})
    ] == ["own-7"]
    assert (
        index.candidates({b"under", b"the", b"terms"})
        == index.candidates({b"own7"})
        == []
    )


def test_template_without_key_phrases_matches_when_its_rarest_word_is_missing(spark):
    template = LicenseTemplate(
        "own", "copies of this handbook are for the use of our staff only", ()
    )
    (row,) = scan_licenses(
        documents(spark, [template.text.replace("handbook", "manual")]), [template]
    ).collect()
    assert [(notice.start, notice.end, notice.label) for notice in row.licenses] == [
        (0, 12, "own")
    ]


def test_rejects_key_phrase_missing_from_its_template(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, []),
            [LicenseTemplate("own", "for staff only", ("staf only",))],
        )


def test_license_labels_match_reference_on_documents_table(spark, medium_tables):
    pairs = zip(
        collect_sorted_by_id(read_documents(spark, medium_tables)),
        collect_sorted_by_id(license_labels(spark, medium_tables)),
        strict=True,
    )
    for document, row in pairs:
        mentions = reference_mentions(document.text)
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        expected = (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert (row.n_base, row.first_word, row.last_word, row.base_labels) == expected
        assert row.n_words == len(reference_words(document.text))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
