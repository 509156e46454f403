"""SentencePiece encoding and decoding, using single-pass Viterbi over an Aho-Corasick automaton of the pieces.

The ``sentencepiece`` package is only used to load the model file and apply its normalisation rules.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flagfall import files
from flagfall.llm.corpus import apply_text_udf, apply_value_udf, with_struct_fields

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_PAIR_BUCKETS = 1 << 20
_CACHE_MAX_ENTRIES = 340_000
_CACHE_MAX_KEY_LENGTH = 48


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    verify: bool = False,
    remembered: int = _CACHE_MAX_ENTRIES,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``. Rows are encoded independently, with no shuffle.

    With ``verify``, the ids are also decoded, and ``round_trip`` indicates whether the result equals the text.
    It does unless the model's normaliser changed the text, or the text contains U+2581, which SentencePiece
    treats as a space. Null or empty texts produce no ids, and long texts are not truncated. Literal control
    symbols are encoded as ordinary text. The model defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    Each worker caches the ids of up to ``remembered`` segments, at about 160 bytes each. This only affects speed.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path, remembered)

    def encode_text(data: bytes) -> tuple:
        text = data.decode(errors="replace")
        ids = get_codec().encode(text)
        return (
            (ids, len(ids), get_codec().decode(ids) == text)
            if verify
            else (ids, len(ids))
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, encode_text, schema)
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``text``. A null or empty array decodes to an empty string.

    Control ids are skipped, null or out-of-range ids decode as the unknown token, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = _broadcast_codec(df.sparkSession, model_path)
    ids = F.transform(
        F.coalesce("token_ids", F.array()),
        lambda token_id: F.coalesce(token_id, F.lit(-1)),
    )
    return df.withColumn(
        "text",
        apply_value_udf(
            df.sparkSession,
            lambda token_ids: get_codec().decode(token_ids),
            "string",
            ids,
        ),
    )


class PieceCodec:
    """Tokenizer that finds the highest-scoring segmentation, with byte fallback for out-of-vocabulary characters.

    In a unigram model, a transition's score is the piece's log probability. A BPE model has merge ranks
    instead, which cannot meaningfully be summed. For BPE, a transition has zero cost if merging the characters
    of the previous and current pieces yields exactly those two pieces, and is disallowed otherwise. The only
    remaining path is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    User-defined symbols get no precedence.
    """

    def __init__(self, model: bytes, remembered: int = _CACHE_MAX_ENTRIES):
        self._model = model = SentencePieceProcessor(model_proto=model)
        vocab = [
            model.id_to_piece(token_id) for token_id in range(model.get_piece_size())
        ]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._ids = {
            piece: token_id
            for token_id, piece in enumerate(vocab)
            if not any(check(token_id) for check in special_checks)
        }
        self._scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self._byte_ids = {
            int(piece[1:-1], 16): token_id
            for token_id, piece in enumerate(vocab)
            if model.is_byte(token_id)
        }

        is_bpe = _is_bpe(model)
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if is_bpe else score)
            )
        self._automaton.make_automaton()
        self._is_pair_in_a_piece = np.zeros(_PAIR_BUCKETS, bool)
        self._is_pair_in_a_piece[
            np.concatenate([_pair_buckets(piece) for piece in self._ids])
        ] = True
        self._may_follow = _BoundedCache(
            self._survives_merging if is_bpe else lambda pair: True
        )
        self._piece_ids = _BoundedCache(self._ids_of_piece)
        self._segment_ids = _BoundedCache(self._best_path, remembered)

        self._has_dummy_prefix = model.normalize("a").startswith(SPACE)
        surfaces = {
            token_id: piece.replace(SPACE, " ").encode()
            for piece, token_id in self._ids.items()
        }
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in self._byte_ids.items()
        }
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(vocab))],
            pa.large_binary(),
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids.

        Adjacent characters that never occur together in a piece always mark a token boundary. The text is
        split there, and the ids of each segment are cached because segments recur.
        """
        text = self._model.normalize(text)
        boundaries = [
            0,
            *(
                np.flatnonzero(~self._is_pair_in_a_piece[_pair_buckets(text)]) + 1
            ).tolist(),
            len(text),
        ]
        cache = self._segment_ids
        ids = np.frombuffer(
            b"".join([cache[text[start:end]] for start, end in pairwise(boundaries)]),
            np.intc,
        )
        is_unknown = ids == self._model.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def decode(self, ids: Sequence[int]) -> str:
        ids = np.asarray(ids, np.int64)
        surfaces = self._surfaces.take(
            np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
            )
        )
        text = str(
            surfaces.buffers()[2][: surfaces.total_values_length], "utf-8", "replace"
        )
        return text.removeprefix(" ") if self._has_dummy_prefix else text

    def _best_path(self, segment: str) -> bytes:
        """Return the packed token ids of a segment's Viterbi path.

        At each position, the automaton's output links list the pieces ending there.
        """
        # Both lists are indexed by a piece's last character; index -1 represents the empty prefix.
        best_score = [
            -math.inf if character in self._ids else 0.0 for character in segment
        ] + [0.0]
        last_piece = [*segment, ""]
        may_follow = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(segment):
            total = best_score[end - length] + score
            if total > best_score[end] and may_follow[last_piece[end - length], piece]:
                best_score[end], last_piece[end] = total, piece
        path, end = [], len(segment) - 1
        while end >= 0:
            path.append(self._piece_ids[last_piece[end]])
            end -= len(last_piece[end])
        return b"".join(reversed(path))

    def _ids_of_piece(self, piece: str) -> bytes:
        if piece in self._ids or not self._byte_ids:
            return array("i", [self._ids.get(piece, self._model.unk_id())]).tobytes()
        return array("i", [self._byte_ids[byte] for byte in piece.encode()]).tobytes()

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        while len(symbols) > 1:
            ranks = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            merge_index = ranks.index(max(ranks))
            if ranks[merge_index] == -math.inf:
                break
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == [piece for piece in pair if piece]


class _BoundedCache(dict):
    """Memoizes a function for short keys. The cache is cleared when it is full."""

    def __init__(self, function: Callable, max_entries: int = _CACHE_MAX_ENTRIES):
        super().__init__()
        self._function = function
        self._entries = max_entries

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= self._entries:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = result
        return result


def _pair_buckets(text: str) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only causes a segment split to be skipped."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points[:-1] * 1021 + code_points[1:]) % _PAIR_BUCKETS


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The package does not expose the type, but only unigram models support n-best encoding."""
    try:
        model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
    return False


def _broadcast_codec(
    spark: SparkSession, model_path: str | None, remembered: int = _CACHE_MAX_ENTRIES
) -> Callable[[], PieceCodec]:
    """Broadcast the model file. Each worker lazily builds one codec and reuses it across the job's tasks."""
    path = model_path or "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model = files.read_bytes(spark, path)
    if model is None:
        raise FileNotFoundError(f"there is no SentencePiece model at {path}")
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_codec() -> PieceCodec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = PieceCodec(broadcast.value["model"], remembered)
        return broadcast.value["codec"]

    return get_codec
