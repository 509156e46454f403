"""PII detection and replacement with surrogates of the same type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm import names
from flagfall.llm.corpus import annotate_documents, document_key, join_lookup
from flagfall.llm.surrogates import NUMBER_KINDS, assign_surrogates
from flagfall.llm.text import (
    find_matches,
    find_sorted,
    literal_map,
    replace_spans,
    text_or_empty,
)
from flagfall.session import materialize

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_PATTERN = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,256}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
_NUMBER_PATTERNS = {
    "ip": rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
}
# A number must not be part of a longer word or of a decimal fraction.
_NUMBER_START_PATTERN = r"(?:(?=\+)|(?=[\d(])(?<![\p{L}\p{N}])(?<!\d\.))"
_NUMBER_END_PATTERN = r"(?![\p{L}\p{N}]|\.\d)"
_IDENTIFIER_PATTERN = f"{_EMAIL_PATTERN}|{_NUMBER_START_PATTERN}(?:{'|'.join(_NUMBER_PATTERNS.values())}){_NUMBER_END_PATTERN}"

_NAME_WORD_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++){0,3}(?!\p{L})"
_TITLE_KINDS = {
    title: kind for kind, titles in names.TITLES.items() for title in titles
}
_GIVEN_KINDS = {
    name: kind
    for pools in names.GIVEN_NAMES.values()
    for kind, pool in pools.items()
    for name in pool
}
_FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:(?:{'|'.join(_TITLE_KINDS)})\.? ){{1,3}}+|(?:{'|'.join(_GIVEN_KINDS)}) )"
    rf"{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?"
)


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates derived from ``secret``; see `find_personal_data`.

    Each entity maps to the same surrogate across the corpus, regardless of punctuation or case, and
    distinct entities map to distinct surrogates. Each mention keeps its original formatting.

    Adds ``n_entities`` and ``entities``, which holds each mention's ``start`` and exclusive ``end`` (UTF-8
    byte offsets into the original text), ``kind`` and ``surrogate``. No rows are dropped. Texts without PII,
    including null and empty ones, are unchanged. Long texts are scanned in full.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    mentions = materialize(find_personal_data(docs))
    surrogate_lookup = assign_surrogates(mentions.select("kind", "entity"), secret)
    replacement = F.struct(
        "start", "end", "kind", _match_mention_format().alias("surrogate")
    )
    entities_by_doc = (
        join_lookup(mentions, surrogate_lookup, ["kind", "entity"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(replacement)).alias("entities"))
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        entities = F.coalesce(annotation["entities"], F.array())
        return {
            "text": replace_spans(
                F.col("text"),
                annotation["entities"],
                lambda entity: entity["surrogate"],
            ),
            "n_entities": F.size(entities).cast("long"),
            "entities": entities,
        }

    return annotate_documents(docs, entities_by_doc, build_columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention: document ``key``, ``start``, ``end``, ``value``, ``kind`` and ``entity``.

    Email and IPv4 addresses and card, social security and phone numbers are detected by regex. A name is
    detected by a leading title or common given name; its words then count as mentions anywhere in the same
    text. ``entity`` is the normalised value: lowercased, with punctuation stripped from numbers.
    """
    text = text_or_empty()
    texts = docs.select(
        document_key().alias("key"),
        text.alias("text"),
        _extract_name_words(text).alias("names"),
    )

    def classify_match(match: Column) -> Column:
        value = match["value"]
        kind = F.coalesce(
            F.when(value.contains("@"), "email"),
            *(
                F.when(value.rlike(f"^(?:{pattern})$"), kind)
                for kind, pattern in _NUMBER_PATTERNS.items()
            ),
            find_sorted(F.col("names"), value, lambda name: name["word"])["kind"],
        )
        return match.withField("kind", kind)

    pattern = F.when(
        F.size("names") > 0, rf"{_IDENTIFIER_PATTERN}|(?<!\p{{L}}){_NAME_WORD_PATTERN}"
    ).otherwise(_IDENTIFIER_PATTERN)
    matches = F.transform(
        find_matches(F.col("text"), pattern, F.octet_length), classify_match
    )
    is_number = F.col("kind").isin(*NUMBER_KINDS)
    entity = F.when(is_number, F.regexp_replace("value", r"[^\d+]", "")).otherwise(
        F.lower("value")
    )
    return (
        texts.select("key", F.inline(matches))
        .filter("kind IS NOT NULL")
        .withColumn("entity", entity)
    )


def _extract_name_words(text: Column) -> Column:
    """Extract the words of all names in a text, sorted so that `find_sorted` returns a word's first occurrence."""

    def with_sort_key(name: Column, index: Column) -> Column:
        return F.struct(
            name["word"].alias("word"),
            (-index).alias("earliness"),
            name["kind"].alias("kind"),
        )

    full_names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_FULL_NAME_PATTERN), 0)
    )
    return F.sort_array(
        F.transform(F.flatten(F.transform(full_names, _parse_full_name)), with_sort_key)
    )


def _parse_full_name(full_name: Column) -> Column:
    """Split a name into (``word``, ``kind``) structs. An unknown given name takes the gender of the title."""
    title_kinds = literal_map(_TITLE_KINDS)
    words = F.split(full_name, r"\.? ")

    def with_kind(word: Column) -> Column:
        is_last = word == F.element_at(words, -1)
        given_kind = literal_map(_GIVEN_KINDS)[word]
        kind = F.coalesce(
            given_kind,
            F.when(is_last, names.SURNAME),
            title_kinds[words[0]],
            F.lit(names.UNGENDERED),
        )
        return F.struct(word.alias("word"), kind.alias("kind"))

    return F.transform(
        F.filter(words, lambda word: title_kinds[word].isNull()), with_kind
    )


def _match_mention_format() -> Column:
    """Format ``surrogate`` to match the original ``value``: its punctuation for numbers, its case for emails."""

    def match_case(original: Column, replacement: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(replacement)).otherwise(
            replacement
        )

    kind = F.col("kind")
    digits = F.regexp_extract_all("surrogate", F.lit(r"\d"), 0)
    punctuated = F.zip_with(
        F.split("value", r"\d"),
        digits,
        lambda separator, digit: F.concat_ws("", separator, digit),
    )
    return (
        F.when(kind.isin(*NUMBER_KINDS), F.array_join(punctuated, ""))
        .when(
            kind == "email",
            F.array_join(
                F.zip_with(F.split("value", ""), F.split("surrogate", ""), match_case),
                "",
            ),
        )
        .otherwise(F.col("surrogate"))
    )
