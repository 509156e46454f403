"""Statistical tests, as column expressions, that distinguish random tokens from natural text."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.llm.text import let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Encodings and their alphabets, smallest alphabet first.
ENCODINGS = (
    ("hex", _DIGITS + _LOWER[:6]),
    ("hex", _DIGITS + _UPPER[:6]),
    ("base32", "234567" + _UPPER),
    ("base36", _DIGITS + _LOWER),
    ("base36", _DIGITS + _UPPER),
    ("base62", _DIGITS + _UPPER + _LOWER),
    ("base64", "+/" + _DIGITS + _UPPER + _LOWER),
    ("base64url", "_-" + _DIGITS + _UPPER + _LOWER),
)

# Assumed model of natural-text tokens (words, identifiers, paths, padded numbers): the index of coincidence
# and the transition rate between digits, uppercase and lowercase, both relative to random tokens, and the
# serial correlation of adjacent characters.
_NATURAL_TEXT_COINCIDENCE = 2.5
_NATURAL_TEXT_CHANGE_RATE = 0.5
_NATURAL_TEXT_CORRELATION = 0.4

_BLOCK_SIZE = 4096


def run_randomness_tests(token: Column) -> Column:
    """Return a token's inferred ``encoding`` and two p-values; null unless it is 2+ characters from one alphabet.

    Computes three statistics: chi-squared of the character counts, the number of character-class runs,
    and the serial correlation of the character values. ``p_random`` is small if any of them is
    inconsistent with uniform, independent draws. ``p_written`` is small if together they are too close
    to such draws for natural text. Both tests gain power with token length.
    """
    models_by_pattern = {
        f"^[{re.escape(alphabet)}]{{2,}}$": _model(name, alphabet)
        for name, alphabet in ENCODINGS
    }
    matching_models = (
        F.when(token.rlike(pattern), model)
        for pattern, model in models_by_pattern.items()
    )
    return let(
        F.coalesce(*matching_models),
        lambda model: F.when(model.isNotNull(), _compute_p_values(token, model)),
    )


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to within 0.3 percent (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)


def _model(encoding: str, alphabet: str) -> Column:
    """Build a struct of an alphabet and the probabilities that two and three random characters share a class."""
    class_counts = Counter(
        (char.isdigit(), char.isupper(), char.islower()) for char in alphabet
    )
    pair_prob, triple_prob = (
        sum((count / len(alphabet)) ** power for count in class_counts.values())
        for power in (2, 3)
    )
    fields = {
        "encoding": encoding,
        "alphabet": alphabet,
        "pair": pair_prob,
        "triple": triple_prob,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _total(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )


def _compute_statistics(token: Column, alphabet: Column) -> Column:
    """Compute the three test statistics. Tokens are split in blocks, as one may be a multi-megabyte embedded file."""
    n = F.octet_length(token).cast("double")
    k = F.length(alphabet)

    def sum_adjacent_products(block: Column) -> Column:
        centered = F.transform(
            F.split(block, ""), lambda char: F.position(char, alphabet) - (k + 1) / 2
        )
        return _total(
            let(
                centered,
                lambda values: F.transform(
                    values, lambda value, index: value * F.get(values, index + 1)
                ),
            )
        )

    def compute_block_sums(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(data), F.lit(_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: sum_adjacent_products(
                F.substr(data, start, F.lit(_BLOCK_SIZE + 1)).cast("string")
            ),
        )

    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda char: F.pow(n - F.octet_length(F.replace(token, char)), 2),
    )
    run_count = F.length(
        F.regexp_replace(token, "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+", "r")
    )
    return F.struct(
        (_total(squared_counts) * k / n - n).alias("chi_squared"),
        (run_count - 1).alias("changes"),
        (
            _total(let(token.cast("binary"), compute_block_sums))
            / (n - 1)
            / ((k * k - 1) / 12)
        ).alias("correlation"),
    )


def _compute_p_values(token: Column, model: Column) -> Column:
    n = F.octet_length(token).cast("double")
    k = F.length(model["alphabet"])

    def to_p_values(stats: Column) -> Column:
        def uniformity_z(coincidence: float) -> Column:
            # The cube root makes a scaled chi-squared variable nearly normal (Wilson and Hilferty, 1931).
            expected = k - 1 + (n - 1) * (coincidence - 1)
            variance = 2 / (9 * (k - 1))
            return (F.cbrt(stats["chi_squared"] / expected) - 1 + variance) / F.sqrt(
                variance
            )

        def runs_z(prob: Column, covariance: Column | float) -> Column:
            variance = (n - 1) * prob * (1 - prob) + 2 * (n - 2) * covariance
            return (stats["changes"] - (n - 1) * prob) / F.sqrt(variance)

        def correlation_z(expected: float) -> Column:
            return (stats["correlation"] - expected) * F.sqrt(n - 1)

        change_prob = 1 - model["pair"]
        random_z_scores = (
            uniformity_z(1),
            runs_z(change_prob, model["triple"] - F.pow(model["pair"], 2)),
            correlation_z(0),
        )
        written_z_sum = (
            runs_z(change_prob * _NATURAL_TEXT_CHANGE_RATE, 0.0)
            - uniformity_z(_NATURAL_TEXT_COINCIDENCE)
            - correlation_z(_NATURAL_TEXT_CORRELATION)
        )
        # Bonferroni correction over three two-sided tests, and Stouffer's method over three one-sided tests.
        p_random = F.least(
            6 * normal_tail(F.greatest(*map(F.abs, random_z_scores))), F.lit(1.0)
        )
        p_written = normal_tail(written_z_sum / math.sqrt(3))
        return F.struct(
            model["encoding"].alias("encoding"),
            p_random.alias("p_random"),
            p_written.alias("p_written"),
        )

    return let(_compute_statistics(token, model["alphabet"]), to_p_values)
