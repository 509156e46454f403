"""Tests for SentencePiece encoding and decoding: parity with the sentencepiece package and round trips."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flagfall.llm import pieces
from flagfall.llm.corpus import read_documents
from flagfall.llm.queries import sentencepiece_tokens
from flagfall.session import create_local_df
from tests.llm.samples import EDGE_CASE_ROWS, collect_sorted_by_id, documents

MODEL = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
# A later protobuf field overrides an earlier one, so this keeps the vocabulary and sets the model type to unigram.
UNIGRAM_MODEL = MODEL + b"\x12\x02\x18\x01"
CODEC = pieces.PieceCodec(MODEL, remembered=20)
UNIGRAM_CODEC = pieces.PieceCodec(UNIGRAM_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "    ",
        "\n",
        "=",
        "==",
        "a",
        "aa",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "▁",
        "é",
        "語",
        "🙂",
    ]
)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.lists(FRAGMENTS, max_size=30).map("".join))
def test_bpe_token_ids_match_reference_tokenizer(text):
    token_ids = CODEC.encode(text).tolist()
    assert token_ids == REFERENCE_TOKENIZER.encode(text)
    assert CODEC.decode(token_ids) == text.replace("▁", " ")


@settings(deadline=None)
@given(st.text("aeinrst", min_size=1, max_size=10))
def test_unigram_model_selects_highest_scoring_segmentation(word):
    def best_score(suffix: str) -> float:
        candidates = [
            (length, REFERENCE_TOKENIZER.piece_to_id(suffix[:length]))
            for length in range(1, len(suffix) + 1)
        ]
        return max(
            (
                REFERENCE_TOKENIZER.get_score(piece_id) + best_score(suffix[length:])
                for length, piece_id in candidates
                if piece_id
            ),
            default=0,
        )

    token_ids = UNIGRAM_CODEC.encode(word).tolist()
    assert sum(map(REFERENCE_TOKENIZER.get_score, token_ids)) == best_score("▁" + word)
    assert UNIGRAM_CODEC.decode(token_ids) == word


def test_edge_case_texts_round_trip(spark):
    texts = [text for _, text, _ in EDGE_CASE_ROWS]
    decoded = collect_sorted_by_id(
        pieces.decode(pieces.encode(documents(spark, texts), verify=True).drop("text"))
    )
    assert [row.text for row in decoded] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in decoded)


def test_verify_flags_lossy_encoding(spark):
    assert (
        pieces.encode(documents(spark, ["a▁b"]), verify=True).first().round_trip
        is False
    )


def test_decode_handles_control_out_of_range_and_invalid_ids(spark):
    the_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    token_ids = [
        None,
        [],
        [1, the_id, 2],
        [the_id, None],
        [the_id, -1, 99_999],
        [lead_byte_id, the_id],
    ]
    decoded = collect_sorted_by_id(
        pieces.decode(
            create_local_df(
                spark, enumerate(token_ids), "doc_id int, token_ids array<int>"
            )
        )
    )
    assert [row.text for row in decoded] == [
        "",
        "",
        "the",
        "the ⁇ ",
        "the ⁇  ⁇ ",
        "� the",
    ]


def test_missing_model_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.model"):
        pieces.encode(documents(spark, []), str(tmp_path / "absent.model"))


def test_documents_table_encoding_matches_reference_tokenizer(spark, small_tables):
    texts = [
        row.text for row in collect_sorted_by_id(read_documents(spark, small_tables))
    ]
    encoded = collect_sorted_by_id(sentencepiece_tokens(spark, small_tables))
    assert [row.token_ids for row in encoded] == REFERENCE_TOKENIZER.encode(texts)
    assert all(row.round_trip for row in encoded)
