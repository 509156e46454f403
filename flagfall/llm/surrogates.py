"""Keyed, format-preserving surrogate values that are unique per entity."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm import names
from flagfall.llm.text import let
from flagfall.session import materialize

NUMBER_KINDS = ("card", "ssn", "phone")

# Most entities get their first candidate. The rest generate this many candidates per retry.
_DRAWS_PER_RETRY = 8


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``entity`` a unique ``surrogate`` that matches no real entity.

    Candidates are seeded by an HMAC of the entity, and the first unused one is selected. On a collision,
    the entity that sorts first gets the candidate and the others retry. After every two failed attempts
    the candidates get longer, such as a double name, which guarantees that the loop terminates.
    """
    pending = materialize(entities.distinct())
    used_values = pending.select(F.col("entity").alias("claim"))
    assigned_batches = []
    seed = _hmac(secret, F.concat_ws("\n", "kind", "entity", "attempt", "draw"))
    candidate = _generate_candidate(
        F.col("kind"),
        F.col("entity"),
        F.col("seed"),
        (F.col("attempt") / 2).cast("int"),
    )
    for attempt in itertools.count():
        candidates_df = (
            pending.withColumn("attempt", F.lit(attempt))
            .withColumn(
                "draw",
                F.explode(
                    F.sequence(F.lit(1), F.lit(_DRAWS_PER_RETRY if attempt else 1))
                ),
            )
            .withColumn("seed", seed)
            .select("kind", "entity", "draw", candidate.alias("surrogate"))
        )
        available_df = (
            materialize(candidates_df)
            .withColumn("claim", F.lower("surrogate"))
            .join(used_values, "claim", "left_anti")
        )
        proposed_df = available_df.groupBy("kind", "entity").agg(
            F.min_by("surrogate", "draw").alias("surrogate")
        )
        accepted_df = proposed_df.groupBy(F.lower("surrogate")).agg(
            F.min(F.struct(*proposed_df.columns)).alias("winner")
        )
        assigned_batches.append(materialize(accepted_df.select("winner.*")))
        pending = materialize(
            pending.join(assigned_batches[-1], ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_batches)
        used_values = used_values.union(
            assigned_batches[-1].select(F.lower("surrogate"))
        )


def _hmac(secret: str, message: Column) -> Column:
    """Compute HMAC-SHA256 using the secret's digest as the key."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _generate_candidate(
    kind: Column, entity: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a candidate surrogate from ``seed``, extending the entity's format by ``extra_length`` steps."""
    padding = F.repeat(F.lit("0"), extra_length)
    # Preserve a number's country code or first digit, and an email address's top-level domain.
    prefix = F.regexp_extract(entity, r"^(\+(?:[17]|\d\d)|\d)", 1)
    number = F.concat(
        prefix,
        _scramble(F.concat(F.substr(entity, F.length(prefix) + 1), padding), seed),
    )
    email_prefix = _scramble(
        F.concat(padding, F.regexp_replace(entity, r"[^.]+$", "")), seed
    )
    return (
        F.when(
            kind == "email", F.concat(email_prefix, F.substring_index(entity, ".", -1))
        )
        .when(kind == "ip", _generate_ip_address(entity, seed, extra_length))
        .when(
            kind == "card",
            let(number, lambda digits: _match_luhn_validity(digits, entity)),
        )
        .when(kind.isin(*NUMBER_KINDS), number)
        .when(kind == names.SURNAME, _generate_surname(entity, seed, extra_length))
        .otherwise(_generate_given_name(kind, entity, seed, extra_length))
    )


def _seeded_int_below(limit: Column | int, *seed: Column) -> Column:
    return F.pmod(F.xxhash64(*seed), F.lit(limit)).cast("int")


def _seeded_choice(choices: Column, *seed: Column) -> Column:
    return choices[_seeded_int_below(F.size(choices), *seed)]


def _scramble(text: Column, seed: Column) -> Column:
    """Replace digits with pseudorandom digits and letters with letters of the same script; keep other characters."""

    def replace_char(char: Column, index: Column) -> Column:
        def sample_from_range(start: int, length: int) -> Column:
            return F.decode(
                F.unhex(
                    F.lpad(
                        F.hex(start + _seeded_int_below(length, seed, index)), 4, "0"
                    )
                ),
                "UTF-16BE",
            )

        ranges = {
            rf"\p{{Is{script}}}": char_range
            for script, char_range in names.LETTER_RANGES.items()
        }
        ranges = {r"\p{N}": (ord("0"), 10), **ranges, r"\p{L}": (ord("a"), 26)}
        return F.coalesce(
            *(
                F.when(char.rlike(pattern), sample_from_range(*char_range))
                for pattern, char_range in ranges.items()
            ),
            char,
        )

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _generate_ip_address(
    entity: Column, seed: Column, fallback_level: Column
) -> Column:
    """Generate an IP address with the same octet lengths, falling back to any length and finally to adding a port."""

    def generate_octet(original: Column, index: Column) -> Column:
        digit_count = F.when(fallback_level == 0, F.length(original)).otherwise(0)
        return (
            F.lit([0, 0, 10, 100])[digit_count]
            + _seeded_int_below(F.lit([256, 10, 90, 156])[digit_count], seed, index)
        ).cast("string")

    address = F.array_join(F.transform(F.split(entity, r"\."), generate_octet), ".")
    return F.concat_ws(
        ":", address, F.when(fallback_level > 2, _seeded_int_below(65536, seed))
    )


def _match_luhn_validity(digits: Column, original: Column) -> Column:
    """Set the check digit so that ``digits`` passes the Luhn check if and only if ``original`` does."""

    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            product = digit.cast("int") * (index % 2 + 1)
            return F.when(product > 9, product - 9).otherwise(product)

        return F.aggregate(
            F.transform(F.split(F.reverse(number), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    payload = F.left(digits, F.length(digits) - 1)
    return F.concat(
        payload,
        F.pmod(luhn_sum(original) - luhn_sum(F.concat(payload, F.lit("0"))), 10).cast(
            "string"
        ),
    )


def _select_by_script(name: Column, get_choices: Callable[[str], Column]) -> Column:
    script_cases = (
        F.when(name.rlike(rf"^\p{{Is{script}}}"), get_choices(script))
        for script in names.GIVEN_NAMES
    )
    return F.coalesce(*script_cases, get_choices("Latin"))


def _select_by_kind(kind: Column, pools: dict[str, Sequence[str]]) -> Column:
    return F.coalesce(
        *(
            F.when(kind == name, _word_array_literal(pool))
            for name, pool in pools.items()
        )
    )


def _word_array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _generate_given_name(
    kind: Column, entity: Column, seed: Column, extra_parts: Column
) -> Column:
    pool = _select_by_script(
        entity, lambda script: _select_by_kind(kind, names.GIVEN_NAMES[script])
    )
    return F.array_join(
        F.transform(
            F.sequence(F.lit(0), extra_parts),
            lambda index: _seeded_choice(pool, seed, index),
        ),
        "-",
    )


def _generate_surname(entity: Column, seed: Column, extra_syllables: Column) -> Column:
    gender = F.when(
        entity.rlike(names.FEMININE_SURNAME_PATTERN), names.FEMALE
    ).otherwise(names.MALE)
    syllables = _select_by_script(
        entity, lambda script: _word_array_literal(names.SURNAME_SYLLABLES[script])
    )
    endings = _select_by_script(
        entity, lambda script: _select_by_kind(gender, names.SURNAME_ENDINGS[script])
    )
    stem = F.transform(
        F.sequence(F.lit(0), extra_syllables + 1),
        lambda index: _seeded_choice(syllables, seed, index),
    )
    return F.initcap(F.concat(F.array_join(stem, ""), _seeded_choice(endings, seed)))
