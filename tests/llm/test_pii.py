"""Tests for PII detection and surrogate replacement. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import ipaddress
from itertools import product

import pytest
import regex

from flagfall.llm import names
from flagfall.llm.pii import find_personal_data, replace_personal_data
from flagfall.llm.surrogates import assign_surrogates
from flagfall.session import create_local_df
from tests.llm.samples import LONG_TEXT, collect_sorted_by_id, documents

IDENTIFIERS = {
    "Jo.Doe7@mail.example.org": "email",
    "иван.7@почта.example": "email",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "202.555.0178": "phone",
    "4111 1111 1111 1111": "card",
    "5555444433332222": "card",
    "900-12-3456": "ssn",
    "192.0.2.17": "ip",
}


def replaced(spark, texts, secret="made up"):
    return collect_sorted_by_id(replace_personal_data(documents(spark, texts), secret))


def format_signature(text: str) -> str:
    char_classes = {r"\p{Cyrillic}": "ж", "[a-z]": "a", "[A-Z]": "A", "[0-9]": "9"}
    for pattern, placeholder in char_classes.items():
        text = regex.sub(pattern, placeholder, text)
    return text


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def test_identifier_surrogates_preserve_kind_format_and_script(spark, either_join):
    rows = replaced(spark, [f"é𝔘 ({value}), then {value}." for value in IDENTIFIERS])
    for (value, kind), row in zip(IDENTIFIERS.items(), rows, strict=True):
        first, second = row.entities
        assert (first.kind, first.start, first.end) == (
            kind,
            8,
            8 + len(value.encode()),
        )
        assert row.text == f"é𝔘 ({first.surrogate}), then {first.surrogate}."
        assert second.surrogate != value and format_signature(
            second.surrogate
        ) == format_signature(value)
    surrogates = {
        value: row.entities[0].surrogate
        for value, row in zip(IDENTIFIERS, rows, strict=True)
    }
    assert surrogates["+44 20 7946 0958"].startswith("+44") and surrogates[
        "Jo.Doe7@mail.example.org"
    ].endswith(".org")
    assert passes_luhn(surrogates["4111 1111 1111 1111"]) and not passes_luhn(
        surrogates["5555444433332222"]
    )
    assert ipaddress.ip_address(surrogates["192.0.2.17"])


def test_name_surrogates_preserve_gender_and_script_and_match_across_mentions(spark):
    english, russian, greek = replaced(
        spark,
        [
            "Mary Quill met Mr. Zebulon Quill. Then Zebulon left, and Mary and Dr. Oakes stayed.",
            "Ольга Смирнова и Борис Смирнов",
            "Ελένη Παππά και Νίκος Παππάς",
        ],
    )
    pattern = (
        r"(\w+) (\w+) met Mr\. (\w+) \2\. Then \3 left, and \1 and Dr\. (\w+) stayed\."
    )
    female_name, shared_surname, male_name, doctor_surname = regex.fullmatch(
        pattern, english.text
    ).groups()
    assert (
        len(
            {
                female_name,
                shared_surname,
                male_name,
                doctor_surname,
                "Mary",
                "Quill",
                "Zebulon",
                "Oakes",
            }
        )
        == 8
    )
    assert (
        female_name in names.GIVEN_NAMES["Latin"][names.FEMALE]
        and male_name in names.GIVEN_NAMES["Latin"][names.MALE]
    )
    for script, row in (("Cyrillic", russian), ("Greek", greek)):
        words = row.text.split()
        for gender, (given_name, surname) in (
            (names.FEMALE, words[:2]),
            (names.MALE, words[3:]),
        ):
            assert given_name in names.GIVEN_NAMES[script][gender]
            assert surname.istitle() and surname.endswith(
                tuple(names.SURNAME_ENDINGS[script][gender])
            )


def test_surrogates_are_consistent_across_documents_and_formats_for_same_secret(spark):
    texts = [
        "4111 1111 1111 1111 jo@example.org",
        f"{LONG_TEXT} 4111111111111111 JO@EXAMPLE.ORG",
    ]
    spaced, unspaced = (
        [entity.surrogate for entity in row.entities] for row in replaced(spark, texts)
    )
    assert unspaced == [spaced[0].replace(" ", ""), spaced[1].upper()]
    assert (
        replaced(spark, texts[:1])[0].text
        == " ".join(spaced)
        != replaced(spark, texts[:1], "other")[0].text
    )


def test_ignores_non_pii_lookalikes(spark):
    texts = [
        "v1.2.3.4.5 and 300.1.1.1",
        "pi is 3.14159265358979323",
        "ab1234567890123456cd",
    ]
    texts += ["2024-01-15, Mary said", "a@b"]
    assert find_personal_data(documents(spark, texts)).isEmpty()


def test_surrogates_do_not_collide_in_small_value_space(spark):
    entities = [
        (names.FEMALE, name.lower())
        for name in names.GIVEN_NAMES["Greek"][names.FEMALE]
    ]
    entities += [("ip", ".".join(f"{number:04}")) for number in range(6000)]
    mappings = assign_surrogates(
        create_local_df(spark, entities * 2, "kind string, entity string"), "made up"
    ).collect()
    assert sorted((row.kind, row.entity) for row in mappings) == sorted(entities)
    assert len(
        {row.surrogate.lower() for row in mappings} | {entity for _, entity in entities}
    ) == 2 * len(entities)


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        replace_personal_data(documents(spark, []), "")


def test_detects_later_mentions_without_title_in_long_name_list(spark):
    # Generate 8,000 synthetic five-letter surnames.
    surnames = [
        "Zo" + "".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)
    ]
    text = (
        "".join(f"Mr. {name}, " for name in surnames) + "Zzyzx, " + ", ".join(surnames)
    )
    mention_counts_df = (
        find_personal_data(documents(spark, [text])).groupBy("kind", "value").count()
    )
    assert sorted(map(tuple, mention_counts_df.collect())) == [
        (names.SURNAME, name, 2) for name in surnames
    ]
