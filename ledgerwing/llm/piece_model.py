"""Parse SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types, numbered as in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
SPACE_MARK = "▁"

# Protobuf field numbers, followed by the two supported model types.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, with ``SPACE_MARK`` decoded to a space, plus normalizer settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool
    rewrites_text: bool
    serialized: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting unsupported features that affect encoding."""
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer_spec = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALIZER, b""))
        )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Expected a unigram or BPE model whose pieces begin with their space"
            )
        if USER_DEFINED in kinds or UNUSED in kinds:
            raise ValueError("User-defined and unused pieces are not supported")
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            rewrites_text=bool(
                normalizer_spec.get(_CHARACTER_MAP)
                or normalizer_spec.get(_TRIM_SPACES, True)
            ),
            serialized=serialized,
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given kind."""
        return {
            self.pieces[id_]: id_
            for id_, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }

    def byte_ids(self) -> dict[int, int]:
        """Return a byte-to-id mapping, which is empty if the model has no byte fallback."""
        return {int(piece[1:-1], 16): id_ for piece, id_ in self.ids_of(BYTE).items()}


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, raw value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(tag & 7)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
