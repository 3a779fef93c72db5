"""Parse a SentencePiece model file into the arrays used for encoding and decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

SPACE_MARKER = "▁"

# Constants from the SentencePiece protobuf schema: field numbers of ModelProto, SentencePiece,
# TrainerSpec and NormalizerSpec, followed by the piece type and model type enum values.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIMS_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary. Piece text uses plain spaces instead of ``SPACE_MARKER``."""

    is_bpe: bool
    piece_ids: dict[str, int]
    scores: np.ndarray
    surfaces: pa.Array
    unknown_id: int
    byte_ids: np.ndarray | None
    adds_dummy_prefix: bool
    rewrites_text: bool
    normalizer: sentencepiece.SentencePieceProcessor

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's character and whitespace normalization. Nulls become empty strings."""
        raw_texts = texts.fill_null("").to_pylist()
        if self.rewrites_text:
            normalized = map(self.normalizer.normalize, raw_texts)
        else:
            prefix = " " if self.adds_dummy_prefix else ""
            normalized = (text and prefix + text for text in raw_texts)
        return pa.array(
            [text.replace(SPACE_MARKER, " ") for text in normalized], pa.large_string()
        )


def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file. The result is shipped to tasks, so executors do not need the file.

    Raises:
        ValueError: If the model is a word or character model, has user-defined or unused pieces,
            or treats whitespace as a suffix.
    """
    model_proto = Path(path).read_bytes()
    model_fields = list(_iter_protobuf_fields(model_proto))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in model_fields
        if field_number == _PIECE
    ]
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(model_fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    model_type = trainer_spec.get(_MODEL_KIND, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
        raise ValueError(
            f"{path} is no unigram or byte-pair model with spaces before words"
        )

    piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
    surfaces = [
        _piece_to_bytes(piece[_TEXT].decode(), piece_type)
        for piece, piece_type in zip(pieces, piece_types)
    ]
    byte_pieces = sorted(
        (surfaces[piece_id], piece_id)
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _BYTE
    )
    return PieceModel(
        is_bpe=model_type == _BPE,
        piece_ids={
            surfaces[piece_id].decode(): piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        },
        scores=np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        ),
        surfaces=pa.array(surfaces, pa.large_binary()),
        unknown_id=piece_types.index(_UNKNOWN),
        byte_ids=(
            np.array([piece_id for _, piece_id in byte_pieces], np.int32)
            if byte_pieces
            else None
        ),
        adds_dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
        rewrites_text=bool(
            normalizer_spec.get(_CHARACTER_MAP)
            or normalizer_spec.get(_TRIMS_SPACES, True)
        ),
        normalizer=sentencepiece.SentencePieceProcessor(model_proto=model_proto),
    )


def _piece_to_bytes(text: str, piece_type: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece_type == _NORMAL:
        return text.replace(SPACE_MARKER, " ").encode()
    if piece_type == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    if piece_type in (_UNKNOWN, _CONTROL):
        return _UNKNOWN_SURFACE.encode() if piece_type == _UNKNOWN else b""
    raise ValueError(
        f"User-defined and unused pieces, such as {text!r}, are not supported"
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
