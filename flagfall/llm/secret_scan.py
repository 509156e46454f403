"""Secret detection using known patterns and randomness tests with false discovery rate (FDR) control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.randomness import run_randomness_tests
from flagfall.llm.text import find_matches, let, text_or_empty

# Regexes for known secret formats. An assignment counts only if its value (capture group 2) is long enough.
KNOWN_SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM_KIND = "random"

_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# Words and decimal numbers are never candidates, regardless of length.
_PLAIN_WORD_PATTERN = r"^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"
# Significance level: the maximum probability of rejecting a truly random token for failing one of the tests.
_MIN_P_RANDOM = 0.001
_LENGTH_BANDS = 64
_STEPS_PER_DECADE = 20


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add a ``secrets`` column with the ``start``, exclusive ``end`` (in code points) and ``kind`` of each secret.

    Spans are sorted by start, then by kind in `KNOWN_SECRET_PATTERNS` order with ``random`` last. Each kind
    is matched independently, so spans of different kinds can overlap. The texts are read twice, once for
    `compute_fdr_thresholds`, and never shuffled. Null and empty texts have no secrets, long texts are scanned
    in full, and every row gets its own result regardless of its id.
    """
    thresholds = F.lit(compute_fdr_thresholds(docs, false_discovery_rate))

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match["value"], KNOWN_SECRET_PATTERNS["assign"], 2)
            )
            >= MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        token = match["value"]
        threshold = thresholds[_length_band(token)]
        passes_tests = let(
            run_randomness_tests(token),
            lambda result: (result["p_random"] >= _MIN_P_RANDOM)
            & (result["p_written"] < threshold),
        )
        return ~token.rlike(_PLAIN_WORD_PATTERN) & passes_tests

    matches = {
        kind: find_matches(text_or_empty(), pattern)
        for kind, pattern in (
            KNOWN_SECRET_PATTERNS | {RANDOM_KIND: _TOKEN_PATTERN}
        ).items()
    }
    matches |= {
        "assign": F.filter(matches["assign"], has_min_value_length),
        RANDOM_KIND: F.filter(matches[RANDOM_KIND], is_random),
    }

    def to_sort_keys(kind_matches: Column, kind_index: Column) -> Column:
        return F.transform(
            kind_matches,
            lambda match: F.array(match["start"], kind_index, match["end"]),
        )

    def to_span_struct(span: Column) -> Column:
        return F.struct(
            span[0].alias("start"),
            span[2].alias("end"),
            F.lit(list(matches))[span[1]].alias("kind"),
        )

    spans = F.sort_array(
        F.flatten(F.transform(F.array(*matches.values()), to_sort_keys))
    )
    return docs.withColumn("secrets", F.transform(spans, to_span_struct))


def compute_fdr_thresholds(docs: DataFrame, false_discovery_rate: float) -> list[float]:
    """Compute the ``p_written`` significance threshold for each token length band.

    Applies the Benjamini-Hochberg procedure to all distinct tokens in the corpus. Each band is a separate
    test family, so the many short identifiers cannot tighten the threshold for long keys, and long keys
    cannot loosen it for short tokens. It runs on a histogram of rounded-up p-values, which is conservative
    and limits each band to a few thousand rows.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false discovery rate must lie between 0 and 1")
    token = F.col("token")
    tokens = docs.select(
        F.explode(
            F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)
        ).alias("token")
    )
    p_written = F.coalesce(run_randomness_tests(token)["p_written"], F.lit(1.0))
    bin_index = (
        F.floor(F.log10(F.greatest(p_written, F.lit(1e-100))) * _STEPS_PER_DECADE) + 1
    )
    binned_df = (
        tokens.filter(~token.rlike(_PLAIN_WORD_PATTERN))
        .distinct()
        .select(
            _length_band(token).alias("band"),
            F.pow(10, bin_index / _STEPS_PER_DECADE).alias("bound"),
        )
    )
    band_window = Window.partitionBy("band")
    cumulative_fraction = F.sum("count").over(band_window.orderBy("bound")) / F.sum(
        "count"
    ).over(band_window)
    histogram = (
        binned_df.groupBy("band", "bound")
        .count()
        .withColumn("allowed", cumulative_fraction * false_discovery_rate)
    )
    thresholds_by_band = dict(
        histogram.filter("bound <= allowed").groupBy("band").max("bound").collect()
    )
    return [thresholds_by_band.get(band, 0.0) for band in range(_LENGTH_BANDS)]


def _length_band(token: Column) -> Column:
    """Return the token's log-scale length band, with two bands per doubling in length."""
    return F.floor(2 * F.log2(F.length(token))).cast("int")
