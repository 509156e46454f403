"""Chat formatting: one training example per assistant reply, with the preceding turns as context."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.text import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``separator``, text, ``end``.

    If a role or text contains one of these markers, the marker's ``<`` is escaped as ``&lt;`` to prevent turn
    injection. ``&`` is escaped as ``&amp;`` only where it starts ``&lt;`` or ``&amp;``. Other text is unchanged.
    """

    start: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if len(set(markers)) < 3 or not all(
            re.fullmatch(r"<[^<>&]+>", marker) for marker in markers
        ):
            raise ValueError(
                f"the markers must be three different tags such as <turn>, not {markers}"
            )

    def escape(self, text: Column) -> Column:
        escaped = F.regexp_replace(text, "&(?=amp;|lt;)", "&amp;")
        for marker in astuple(self):
            escaped = F.replace(escaped, F.lit(marker), F.lit("&lt;" + marker[1:]))
        return escaped

    def unescape(self, text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
        )

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.separator))

    def render(self, turn: Column) -> Column:
        return F.concat(
            self.header(turn["role"]), self.escape(turn["text"]), F.lit(self.end)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (``role``, ``text``) turns."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substr(
                F.substring_index(rendered, self.separator, 1),
                F.lit(len(self.start) + 1),
            )
            text = F.substring_index(rendered, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )


def build_prefix_target_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Expand turns (``conv_id``, ``turn``, ``role``, ``text``) into one example per ``target_role`` reply.

    Returns ``conv_id``, ``example`` (zero-based), ``n_examples``, ``part``, ``text``, and the loss mask as
    ``loss_start`` and ``loss_end``: the code point offsets of the last reply in ``text``, end exclusive.
    Turns after the last reply are dropped, unless ``keep_unanswered`` adds a final example with a null mask.

    Each example is split into parts, one row per ``turns_per_part`` turn numbers. Concatenating the parts in
    order gives the full example, and the last part carries the mask. A typical example fits in one row, while
    a very long conversation is distributed across many tasks.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Long texts
    are not truncated, other columns are ignored, and empty input produces no examples.
    """
    turns = conversations.select(
        F.struct(
            "conv_id", F.floor(F.col("turn") / turns_per_part).alias("block")
        ).alias("slot"),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            text_or_empty("role").alias("role"),
        ).alias("place"),
        text_or_empty().alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "place.role", "text")))
    reply_indexes = F.transform(
        "turns", lambda turn, index: F.when(turn["role"] == target_role, index)
    )
    parts = (
        turns.groupBy("slot")
        .agg(sorted_turns.alias("turns"))
        .select(
            "slot",
            F.transform("turns", template.render).alias("rendered"),
            F.array_compact(reply_indexes).alias("replies"),
        )
    )
    # Replicate each part for every example that ends in this part or a later one.
    example_parts = (
        parts.join(_compute_part_offsets(turns, target_role, keep_unanswered), "slot")
        .filter("earlier_replies < n_examples")
        .withColumn(
            "example", F.explode(F.sequence("earlier_replies", F.col("n_examples") - 1))
        )
        .withColumn(
            "reply",
            F.get("replies", (F.col("example") - F.col("earlier_replies")).cast("int")),
        )
    )
    included_turns = F.slice(
        "rendered", 1, F.coalesce(F.col("reply") + 1, F.size("rendered"))
    )
    reply_start = F.length("text") - F.length(F.get("rendered", F.col("reply")))
    return example_parts.withColumn("text", F.array_join(included_turns, "")).select(
        "slot.conv_id",
        "example",
        "n_examples",
        "part",
        "text",
        (reply_start + F.length(template.header(F.lit(target_role)))).alias(
            "loss_start"
        ),
        F.when(F.isnotnull("reply"), F.length("text") - len(template.end)).alias(
            "loss_end"
        ),
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss mask, or null if the row has no mask."""
    return template.unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples and compute checksums to compare with the source.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from parsing the
    last example. ``loss_chars`` and ``loss_sha256`` cover all trainable text, in order. Hashing needs its input
    as a single value, so one copy of each conversation is collected into a row, but never all of its examples.
    """
    turns = F.when(
        F.col("example") == F.col("n_examples") - 1, template.parse(F.col("text"))
    )
    parsed_examples = examples.withColumns(
        {"chars": F.length("text"), "turns": turns, "loss": trainable_text(template)}
    )

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.isnotnull(value_col), F.struct(order_col, value_col))
            )
        )[value_col]

    conversations = parsed_examples.groupBy("conv_id").agg(
        F.flatten(collect_sorted("part", "turns")).alias("turns"),
        F.array_join(collect_sorted("example", "loss"), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        (F.max("example") + 1).alias("n_examples"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _compute_part_offsets(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Compute each part's index, reply offset and example total. Windows process one row per part, without text."""
    part_stats = turns.groupBy("slot").agg(
        F.count_if(F.col("place.role") == target_role).alias("n_replies"),
        F.max("place").alias("last"),
    )
    conversation_window = Window.partitionBy("slot.conv_id")
    running_window = conversation_window.orderBy(F.asc_nulls_last("slot.block"))
    ends_unanswered = F.lit(keep_unanswered) & (
        F.max("last").over(conversation_window)["role"] != target_role
    )
    return part_stats.select(
        "slot",
        (F.row_number().over(running_window) - 1).alias("part"),
        (F.sum("n_replies").over(running_window) - F.col("n_replies")).alias(
            "earlier_replies"
        ),
        (
            F.sum("n_replies").over(conversation_window) + ends_unanswered.cast("long")
        ).alias("n_examples"),
    )
