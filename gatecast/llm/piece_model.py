"""Read the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
# The character that represents a space within pieces.
SPACE_MARKER = "\u2581"

_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by id, and the settings that affect tokenization."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[PieceType, ...]
    begin_id: int = 1
    end_id: int = 2
    unknown_text: str = " \u2047 "
    adds_space: bool = True
    merges_pairs: bool = True
    normalises: bool = False

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, by default ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory.

        The numeric keys below are field numbers in the SentencePiece protobuf schema.
        """
        fields = list(
            _iter_protobuf_fields(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
                ).read_bytes()
            )
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        charsmap = normaliser_spec.get(2)
        trims_whitespace = normaliser_spec.get(4, 1)
        escapes_whitespace = normaliser_spec.get(5, 1)
        return cls(
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(PieceType(entry.get(3, PieceType.NORMAL)) for entry in entries),
            begin_id=trainer_spec.get(41, cls.begin_id),
            end_id=trainer_spec.get(42, cls.end_id),
            unknown_text=trainer_spec.get(44, cls.unknown_text.encode()).decode(),
            adds_space=bool(normaliser_spec.get(3, 1)),
            merges_pairs=trainer_spec.get(3) == _BPE_MODEL_TYPE,
            normalises=bool(
                charsmap
                or trims_whitespace
                or not escapes_whitespace
                or trainer_spec.get(24)
            ),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
