"""Detect license notices using a positional inverted index of their rare words.

The first pass computes the document frequency of each template word across the corpus. The second matches
each document against the IDF-weighted index. Neither pass shuffles document text, and the size of the index
depends only on the templates, not on the corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.corpus import apply_text_udf, with_struct_fields
from flagfall.llm.license_templates import TEMPLATES, LicenseTemplate

# Maps each phrase that names a license family to that family's label.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
_RESULT_SCHEMA = """n_words long, mentions array<struct<start: long, label: string>>,
    licenses array<struct<start: long, end: long, label: string, score: double>>"""

WordPositions = Mapping[bytes, list[int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = FAMILY_PHRASES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words``, ``mentions`` (occurrences of ``phrases``) and ``licenses`` (template matches).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with ASCII letters lowercased. Positions are
    zero-based word offsets, end exclusive. A match's ``score`` is the IDF-weighted fraction of template words
    found near their expected positions. Overlaps are resolved by highest matched weight, then shortest span,
    then label. Null or empty text has no words, and long texts are scanned in full. Every row counts towards
    the IDF and gets its own result, regardless of its ID.
    """
    vocabulary = {
        word for template in templates for word in _tokenize(template.text.encode())
    }
    index = LicenseIndex(templates, inverse_document_frequencies(docs, vocabulary))
    tokenized_phrases = [
        (_tokenize(phrase.encode()), label) for phrase, label in phrases.items()
    ]
    search_words = vocabulary.union(*(phrase for phrase, _ in tokenized_phrases))

    def scan_document(text: bytes) -> tuple:
        words = _tokenize(text)
        matched_words = search_words.intersection(words)
        candidate_templates = index.candidates(matched_words)
        candidate_phrases = [
            (phrase, label)
            for phrase, label in tokenized_phrases
            if matched_words.issuperset(phrase)
        ]
        word_positions = (
            _places(words, matched_words)
            if candidate_templates or candidate_phrases
            else {}
        )
        mentions = sorted(
            (start, label)
            for phrase, label in candidate_phrases
            for start in _find_phrase_starts(phrase, words, word_positions)
        )
        matches = [
            match
            for template in candidate_templates
            for match in template.find(words, word_positions)
            if match.score >= min_score
        ]
        return len(words), mentions, [match[:4] for match in _resolve_overlaps(matches)]

    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, scan_document, _RESULT_SCHEMA)
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word over all rows, collecting one count per word to the driver."""

    def extract_vocabulary_words(text: bytes) -> list[bytes]:
        # Emit an empty sentinel token for every document, so its count gives the corpus size.
        return [b"", *vocabulary.intersection(_tokenize(text))]

    words = docs.select(
        F.explode(
            apply_text_udf(docs.sparkSession, extract_vocabulary_words, "array<binary>")
        ).alias("word")
    )
    doc_freqs = {
        bytes(word): count for word, count in words.groupBy("word").count().collect()
    }
    return {
        word: 1 + math.log((1 + doc_freqs.get(b"", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


class LicenseIndex:
    """Inverted index of templates by their rarest keyword, used to select candidate templates for a document.

    A match must contain all of the template's keywords, so the lookup has no false negatives. A template
    without key phrases is indexed under all of its words.
    """

    def __init__(
        self, templates: Iterable[LicenseTemplate], weights: Mapping[bytes, float]
    ):
        self._filed = defaultdict(list)
        for template in templates:
            indexed_template = _IndexedTemplate(template, weights)
            words_by_rarity = [word for word, _ in indexed_template.postings]
            rarest_keyword = [
                word for word in words_by_rarity if word in indexed_template.key_words
            ][:1]
            for word in rarest_keyword or words_by_rarity:
                self._filed[word].append(indexed_template)

    def candidates(self, words: set[bytes]) -> list[_IndexedTemplate]:
        """Return the templates that could match a document containing ``words``, in no particular order."""
        retrieved_templates = {
            template for word in words for template in self._filed.get(word, ())
        }
        return [
            template for template in retrieved_templates if template.key_words <= words
        ]


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    label: str
    score: float
    evidence: float


class _IndexedTemplate:
    """A tokenized template with positional postings, sorted by descending IDF."""

    ANCHORS = 4

    def __init__(self, template: LicenseTemplate, weights: Mapping[bytes, float]):
        self.label = template.label
        self.words = _tokenize(template.text.encode())
        self.key_phrases = [
            _tokenize(phrase.encode()) for phrase in template.key_phrases
        ]
        self.key_words = set().union(*self.key_phrases)
        if (
            len(set(self.words)) < 2
            or not all(self.key_phrases)
            or not self.key_words.issubset(self.words)
        ):
            raise ValueError(
                f"the template {self.label} needs two words or more, and key phrases taken from them"
            )
        self.weights = [weights[word] for word in self.words]
        self.postings = sorted(
            _places(self.words, set(self.words)).items(),
            key=lambda entry: -weights[entry[0]],
        )
        # Tolerance for inserted or deleted words, such as a copyright holder's name.
        self.slack = 2 + len(self.words) // 8

    def find(
        self, words: list[bytes], word_positions: WordPositions
    ) -> Iterator[_NoticeMatch]:
        """Yield a match at each offset where at least two rare anchor words align and every key phrase is in range."""
        anchors = [
            (word, positions)
            for word, positions in self.postings
            if word in word_positions
        ][: self.ANCHORS]
        anchor_offsets = [
            sorted(
                doc_pos - template_pos
                for doc_pos in word_positions[word]
                for template_pos in positions
            )
            for word, positions in anchors
        ]
        key_phrase_starts = [
            _find_phrase_starts(phrase, words, word_positions)
            for phrase in self.key_phrases
        ]
        for offset in sorted(set().union(*anchor_offsets)):
            low, high = offset - self.slack, offset + self.slack
            n_aligned_anchors = sum(
                _first_between(offsets, low, high) is not None
                for offsets in anchor_offsets
            )
            phrase_matches = (
                _first_between(starts, low, high + len(self.words))
                for starts in key_phrase_starts
            )
            if n_aligned_anchors >= 2 and None not in phrase_matches:
                yield self._aligned(word_positions, offset)

    def _aligned(self, word_positions: WordPositions, offset: int) -> _NoticeMatch:
        """Greedily align each template word, rarest first, to its nearest unmatched occurrence within ``slack``."""
        matched_positions, matched_weight = set(), 0.0
        for word, template_positions in self.postings:
            doc_positions = word_positions.get(word, [])
            for template_pos in template_positions:
                low, high = (
                    bisect_left(doc_positions, offset + template_pos + delta)
                    for delta in (-self.slack, self.slack + 1)
                )
                candidates = [
                    (abs(doc_pos - offset - template_pos), doc_pos)
                    for doc_pos in doc_positions[low:high]
                    if doc_pos not in matched_positions
                ]
                if candidates:
                    matched_positions.add(min(candidates)[1])
                    matched_weight += self.weights[template_pos]
        return _NoticeMatch(
            min(matched_positions),
            max(matched_positions) + 1,
            self.label,
            round(matched_weight / sum(self.weights), 6),
            matched_weight,
        )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _places(words: list[bytes], vocabulary: set[bytes]) -> WordPositions:
    word_positions = defaultdict(list)
    for position, word in enumerate(words):
        if word in vocabulary:
            word_positions[word].append(position)
    return dict(word_positions)


def _find_phrase_starts(
    phrase: list[bytes], words: list[bytes], word_positions: WordPositions
) -> list[int]:
    return [
        start
        for start in word_positions[phrase[0]]
        if words[start : start + len(phrase)] == phrase
    ]


def _first_between(sorted_values: list[int], low: int, high: int) -> int | None:
    index = bisect_left(sorted_values, low)
    return (
        sorted_values[index]
        if index < len(sorted_values) and sorted_values[index] <= high
        else None
    )


def _resolve_overlaps(matches: Iterable[_NoticeMatch]) -> list[_NoticeMatch]:
    """Return matches in text order, keeping the best where neighbours overlap by more than half the shorter span."""
    resolved: list[_NoticeMatch] = []
    for current in sorted(matches):
        previous = resolved[-1] if resolved else None
        if previous and 2 * (previous.end - current.start) > min(
            previous.end - previous.start, current.end - current.start
        ):
            resolved[-1] = min(
                previous,
                current,
                key=lambda match: (
                    -match.evidence,
                    match.end - match.start,
                    match.label,
                ),
            )
        else:
            resolved.append(current)
    return resolved
