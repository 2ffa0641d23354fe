"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models, using a last-token table.

Dropping the last token of an encoding leaves the encoding of the shorter text. Each prefix of a text
therefore has a unique last token: the only piece that ends there and is *compatible* with the preceding
last token, meaning that running BPE on their concatenation yields the same two pieces. An Aho-Corasick
automaton finds the pieces that end at each position, and the ids are recovered by backtracking through
the table. Encoding is linear in the length of the text, regardless of word length.
"""

from __future__ import annotations

import codecs
import math
import re
import string
import struct
from collections.abc import Callable, Iterable, Mapping
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.llm.batches import to_binary_array, from_binary_array, map_texts
from gatecast.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from gatecast.shipping import ship_package

# Per-worker cache limits, about 100 MB in total.
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_PAIR_CACHE_SIZE = 1 << 18

# SentencePiece replaces each byte of invalid UTF-8, whereas Python replaces each invalid sequence.
_DECODE_ERROR_HANDLER = "gatecast.replace_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("\ufffd", error.start + 1))


def encode_texts(
    docs: DataFrame, model: PieceModel, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Add token ``ids``, including BOS and EOS, and their count ``n_tokens``, without a shuffle.

    ``ids`` is an array of integers or, if ``packed``, binary: little-endian unsigned 32-bit integers.
    ``round_trip`` also adds ``decoded``, the text that those ids decode to. A null or empty text encodes
    to just BOS and EOS. Control strings such as ``</s>`` are treated as ordinary text, out-of-vocabulary
    characters use byte fallback, and each row is encoded independently.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = broadcast_codec.value
        packed_ids = pa.array(
            [codec.encode(text) for text in texts.cast(pa.binary()).to_pylist()],
            pa.binary(),
        )
        data, byte_offsets = from_binary_array(packed_ids)
        ids = pa.ListArray.from_arrays(byte_offsets // 4, data.view("<i4"))
        decoded = [codec.decode(ids)] if round_trip else []
        return [
            packed_ids if packed else ids,
            pa.array(np.diff(byte_offsets) // 4),
            *decoded,
        ]

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return map_texts(docs, encode_batch, schema + ", decoded string" * round_trip)


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string. Null and out-of-range ids decode as the unknown token.
    """
    ship_package(SparkSession.active())
    codec = PieceCodec(model)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return decode(ids)


class PieceCodec:
    """Encodes and decodes text within a task. Lookup tables are built lazily on first use."""

    def __init__(self, model: PieceModel):
        unsupported_types = {PieceType.USER_DEFINED, PieceType.UNUSED} & set(
            model.kinds
        )
        if (
            not model.merges_pairs
            or model.normalises
            or unsupported_types
            or model.kinds.count(PieceType.BYTE) != 256
        ):
            raise ValueError(
                "Need a BPE model with byte fallback, no normalisation and no user pieces"
            )
        self._model = model

    def encode(self, utf8: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        model, word_cache = self._model, self._table
        text = utf8.decode(errors=_DECODE_ERROR_HANDLER).replace(SPACE_MARKER, " ")
        words = word_cache.words(" " + text if text and model.adds_space else text)
        return b"".join(
            [
                _pack([model.begin_id]),
                *map(word_cache.__getitem__, words),
                _pack([model.end_id]),
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        model = self._model
        piece_types = np.array(self._model.kinds, np.uint8)
        list_offsets = np.concatenate(
            [[0], np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(piece_types)),
            ids,
            model.kinds.index(PieceType.UNKNOWN),
        )
        data, byte_offsets = from_binary_array(self._surfaces.take(ids))

        # Control tokens emit no text, but the bytes on either side must not combine into one character.
        split_points = np.union1d(
            list_offsets, np.flatnonzero(piece_types[ids] == PieceType.CONTROL) + 1
        )
        parts = [
            part.decode(errors=_DECODE_ERROR_HANDLER)
            for part in to_binary_array(data, byte_offsets[split_points]).to_pylist()
        ]
        texts = []
        for start, end in pairwise(
            np.searchsorted(split_points, list_offsets).tolist()
        ):
            first_id = next(
                (ids[split_points[i]] for i in range(start, end) if parts[i]), None
            )
            has_dummy_prefix = (
                model.adds_space
                and first_id is not None
                and model.pieces[first_id].startswith(SPACE_MARKER)
            )
            texts.append("".join(parts[start:end])[has_dummy_prefix:])
        return pa.array(texts, pa.string())

    @cached_property
    def _table(self) -> _WordEncodingCache:
        return _WordEncodingCache(self._model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        def to_surface_bytes(piece: str, piece_type: PieceType) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes([int(piece.strip("<>"), 16)])
            overrides = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: self._model.unknown_text,
            }
            return overrides.get(piece_type, piece.replace(SPACE_MARKER, " ")).encode()

        return pa.array(
            list(map(to_surface_bytes, self._model.pieces, self._model.kinds)),
            pa.binary(),
        )


class _WordEncodingCache(dict):
    """Maps a word to its packed token ids, encoding the word on a cache miss."""

    def __init__(self, model: PieceModel):
        self._ids = {
            piece.replace(SPACE_MARKER, " "): piece_id
            for piece, piece_id in model.ids_of(PieceType.NORMAL).items()
        }
        self._byte_ids = [
            piece_id for _, piece_id in sorted(model.ids_of(PieceType.BYTE).items())
        ]
        if not set("".join(self._ids)) <= self._ids.keys():
            raise ValueError("Every character of a piece must be a piece itself")
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = _build_compatibility_check(
            {piece: model.scores[piece_id] for piece, piece_id in self._ids.items()}
        )
        self.words = re.compile(_build_pretokenizer_pattern(self._ids)).findall

    def __missing__(self, word: str) -> bytes:
        is_compatible = self._compatible
        # The last token of each prefix; None at the start and after an out-of-vocabulary character.
        last_tokens: list[str | None] = [None] * (len(word) + 1)
        for i, piece in self._automaton.iter(word):
            if last_tokens[i + 1] is None and is_compatible(
                last_tokens[i + 1 - len(piece)], piece
            ):
                last_tokens[i + 1] = piece

        reversed_ids, end = [], len(word)
        while end:
            if piece := last_tokens[end]:
                reversed_ids.append(self._ids[piece])
                end -= len(piece)
            else:
                end -= 1
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                ]
        packed = _pack(reversed_ids[::-1])
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _WORD_CACHE_SIZE:
                self.clear()
            self[word] = packed
        return packed


def _build_compatibility_check(
    merge_scores: Mapping[str, float],
) -> Callable[[str | None, str], bool]:
    """Build a predicate for whether a piece can follow another, or start a text, under these merge scores."""

    @cache
    def trace_merges(piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece and return each merge's score with the first and last symbol before that merge.

        The last entry has a score of ``-inf`` and represents the final state, in which no merge applies.
        """
        symbols, steps = list(piece), []
        while True:
            scores = [
                merge_scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_compatible(left: str | None, right: str) -> bool:
        """Return whether BPE produces both adjacent pieces without ever merging across their boundary.

        The highest-scoring pair merges first, and ties go to the leftmost pair.
        """
        right_steps = trace_merges(right)
        if left is None or right_steps[-1][1] != right:
            return right_steps[-1][1] == right
        left_steps, i, j = trace_merges(left), 0, 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = merge_scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    return is_compatible


def _build_pretokenizer_pattern(pieces: Iterable[str]) -> str:
    """Build a regex that splits text only at boundaries no piece can span, so each part encodes independently.

    These are usually before spaces, around line breaks, and between a letter and punctuation.
    """
    bigrams = {pair for piece in pieces for pair in pairwise(piece)}
    if any("\n" in (left, right) or (right == " " != left) for left, right in bigrams):
        return "(?s).+"
    punct = re.escape(string.punctuation)
    chars_before_punct = re.escape(
        "".join({left for left, right in bigrams if right in string.punctuation})
    )
    return f" *+[^ \n{punct}{chars_before_punct}]++(?![^ \n{punct}])| *+[^ \n]+| +|\n"


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
