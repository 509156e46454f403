"""Tests for secret scanning. All keys and passwords are synthetic."""

from __future__ import annotations

import math
import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from flagfall.llm.corpus import read_documents
from flagfall.llm.queries import secret_spans
from flagfall.llm.randomness import ENCODINGS, run_randomness_tests, normal_tail
from flagfall.llm.secret_scan import compute_fdr_thresholds, scan_secrets
from tests.llm.samples import LONG_TEXT, collect_sorted_by_id, documents

ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
WORDS = """get user account balance service factory config request handler default value index buffer stream
    query""".split()


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (*match.span(), "assign")
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (*match.span(), kind)
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[0])


def generate_identifiers(count: int) -> list[str]:
    rng = Random(1)
    styles = [
        lambda words: "".join(map(str.title, words)),
        "_".join,
        "/".join,
        lambda words: "-".join(words) + "-2024",
    ]
    return [
        rng.choice(styles)(rng.sample(WORDS, rng.randint(4, 7))) for _ in range(count)
    ]


def keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = Random(alphabet)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_known_secret_formats_match_reference_regexes(spark):
    rng = Random(2)
    fragments = [
        "Token",
        "ſecret",
        "API_KEY",
        "'",
        " ",
        ":",
        "=",
        "é𝔘",
        "\n",
        "AKIA",
        "ABCD1234",
        "abcde",
        "0123456789ab",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        "token: token: abcdefg",
        "a" * 23,
        "a" * 24,
        f"{LONG_TEXT} passwd=hunter22",
    ]
    for text, row in zip(
        texts, collect_sorted_by_id(scan_secrets(documents(spark, texts))), strict=True
    ):
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == reference_spans(text)


def test_detects_random_keys_among_identifiers(spark):
    random_keys = [key for _, alphabet in ENCODINGS for key in keys(alphabet, 40, 50)]
    patterned_tokens = [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "aB3" * 14,
        "0" * 39 + "1f",
    ]
    tokens = random_keys + patterned_tokens + generate_identifiers(2000)
    rows = collect_sorted_by_id(
        scan_secrets(documents(spark, [f"é {token}." for token in tokens]))
    )
    detected = {
        token
        for token, row in zip(tokens, rows, strict=True)
        if (2, 2 + len(token), "random") in row.secrets
    }
    assert len(detected.intersection(random_keys)) >= 0.9 * len(random_keys)
    assert len(detected.difference(random_keys)) <= 0.01 * len(
        detected
    ) and detected.isdisjoint(patterned_tokens)


def test_randomness_tests_infer_encoding_and_are_calibrated_on_random_keys(spark):
    labeled_keys = [
        (encoding, key)
        for encoding, alphabet in ENCODINGS
        for key in keys(alphabet, 400, 100)
    ]
    rows = collect_sorted_by_id(
        documents(spark, [key for _, key in labeled_keys]).withColumn(
            "test", run_randomness_tests(F.col("text"))
        )
    )
    assert [row.test.encoding for row in rows] == [
        encoding for encoding, _ in labeled_keys
    ]
    assert 0.02 < sum(row.test.p_random < 0.05 for row in rows) / len(rows) < 0.08


def test_scans_very_long_token_without_truncation(spark):
    (blob,) = keys(dict(ENCODINGS)["base64"], 500_000, 1)
    rows = collect_sorted_by_id(
        scan_secrets(documents(spark, [blob, blob + "Zz" * 25_000]))
    )
    assert [row.secrets for row in rows] == [[(0, len(blob), "random")], []]


def test_computes_benjamini_hochberg_threshold_per_token_length(spark):
    alphabet = ENCODINGS[0][1]
    short_tokens = keys(alphabet, 24, 40) + [
        name[:24] for name in generate_identifiers(900) if len(name) >= 24
    ]
    thresholds = compute_fdr_thresholds(
        documents(spark, short_tokens + keys(alphabet, 64, 40)), 0.01
    )
    p_values_df = documents(spark, set(short_tokens)).select(
        run_randomness_tests(F.col("text"))["p_written"]
    )
    p_values = sorted(row[0] for row in p_values_df.collect())
    n_discoveries = max(
        rank for rank, p in enumerate(p_values, 1) if p <= 0.01 * rank / len(p_values)
    )
    short_threshold, long_threshold = (
        threshold for threshold in thresholds if threshold
    )
    assert (
        n_discoveries - 2 <= sum(p < short_threshold for p in p_values) <= n_discoveries
    )
    assert [long_threshold] == [
        value
        for value in compute_fdr_thresholds(
            documents(spark, keys(alphabet, 64, 40)), 0.01
        )
        if value
    ]


def test_normal_tail_matches_erfc_reference(spark):
    for z, tail in spark.range(-8, 9).select("id", normal_tail(F.col("id"))).collect():
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=0.003, abs=0)


def test_secret_spans_match_reference_on_documents_table(spark, medium_tables):
    pairs = zip(
        collect_sorted_by_id(read_documents(spark, medium_tables)),
        collect_sorted_by_id(secret_spans(spark, medium_tables)),
        strict=True,
    )
    for document, row in pairs:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_spans(document.text)
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
