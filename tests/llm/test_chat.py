"""Tests for prefix-target examples. All chat turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from flagfall.llm.chat import (
    ChatTemplate,
    audit_examples,
    build_prefix_target_examples,
    trainable_text,
)
from flagfall.session import create_local_df
from tests.llm.samples import LONG_TEXT
from tests.samples import row_multiset

DIALOGUE = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "𝔥ello"),
    ("user", "Bye"),
    ("assistant", "Bye"),
]


def turns(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_numbered_turns(spark, dialogue):
    return turns(
        spark, reversed([(1, index, *turn) for index, turn in enumerate(dialogue)])
    )


def render_dialogue(dialogue) -> str:
    return "".join(f"<turn>{role}<text>{text}</turn>" for role, text in dialogue)


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    examples = (
        build_prefix_target_examples(make_numbered_turns(spark, DIALOGUE))
        .orderBy("example")
        .collect()
    )
    assert [row.text for row in examples] == [
        render_dialogue(DIALOGUE[:3]),
        render_dialogue(DIALOGUE),
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "𝔥ello",
        "Bye",
    ]
    assert all(row.text[row.loss_end :] == "</turn>" for row in examples)


def test_trailing_turns_are_dropped_unless_keep_unanswered_is_set(spark):
    df = make_numbered_turns(spark, DIALOGUE[:4])
    assert row_multiset(build_prefix_target_examples(df), "text") == row_multiset(
        [(render_dialogue(DIALOGUE[:3]),)]
    )
    unanswered = build_prefix_target_examples(df, keep_unanswered=True).filter(
        "example = 1"
    )
    assert row_multiset(unanswered, "text", "loss_start", "loss_end") == row_multiset(
        [(render_dialogue(DIALOGUE[:4]), None, None)]
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_escaping_prevents_marker_injection_and_round_trips(spark, template):
    fragments = [
        "",
        "<",
        "&",
        "lt;",
        "amp;",
        "\\",
        template.start,
        template.separator,
        template.end,
        template.end[1:],
    ]
    contents = turns(
        spark, [(1, 0, *["".join(parts)] * 2) for parts in product(fragments, repeat=3)]
    )["role", "text"]
    rendered = contents.withColumn(
        "rendered", template.render(F.struct("role", "text"))
    )
    for role, text, formatted, parsed in rendered.withColumn(
        "parsed", template.parse(F.col("rendered"))
    ).collect():
        assert parsed == [(role, text)]
        assert [
            formatted.count(marker)
            for marker in (template.start, template.separator, template.end)
        ] == [1, 1, 1]


def test_template_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="three different tags"):
        ChatTemplate(end="\n")


def test_split_conversation_reassembles_into_the_same_examples(spark):
    dialogue = [
        ("assistant" if index % 7 in (2, 3) else "user", f"turn {index}")
        for index in range(30)
    ]
    df = make_numbered_turns(spark, dialogue)
    unsplit, split = (
        build_prefix_target_examples(df, keep_unanswered=True, turns_per_part=size)
        for size in (99, 3)
    )
    full_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "text")))["text"], ""
    )
    reassembled = (
        split.groupBy("example")
        .agg(full_text, F.collect_list(trainable_text()))
        .orderBy("example")
        .collect()
    )
    assert reassembled == sorted(
        unsplit.select(
            "example", "text", F.array_compact(F.array(trainable_text()))
        ).collect()
    )
    assert split.agg(F.max(F.length("text"))).first()[0] < len(
        render_dialogue(dialogue[:4])
    )
    assert audit_examples(split).collect() == audit_examples(unsplit).collect()


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 2, "assistant", None),
        (None, -5, None, LONG_TEXT),
        (None, 1, "user", "a"),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "b"),
        (8, 0, "user", ""),
    ]
    df = turns(spark, rows).withColumns(
        dict.fromkeys(["slot", "place", "example", "part"], F.lit(0))
    )

    def compute_audit(dialogue) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in dialogue)
        target = "".join(text for role, text in dialogue if role == "assistant")
        return (
            len(dialogue),
            sha256(transcript.encode()).hexdigest(),
            len(target),
            sha256(target.encode()).hexdigest(),
        )

    sorted_turns = [
        ("", LONG_TEXT),
        *[("assistant", "b")] * 2,
        ("user", "a"),
        ("assistant", ""),
        ("user", "last"),
    ]
    audit = audit_examples(build_prefix_target_examples(df, keep_unanswered=True))
    assert row_multiset(audit, *audit.columns[:5]) == row_multiset(
        [(None, *compute_audit(sorted_turns)), (8, *compute_audit([("user", "")]))]
    )


def test_empty_input_produces_no_examples(spark):
    assert audit_examples(
        build_prefix_target_examples(turns(spark, []), keep_unanswered=True)
    ).isEmpty()
