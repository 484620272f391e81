"""Load the vocabulary from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# The character that represents a space inside pieces.
SPACE_MARK = "▁"

# Constants from the model's protobuf schema: piece types, the BPE model type, and the field numbers that are parsed.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE = 2
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer", 5: "denormalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "type",
    24: "space_as_suffix",
    35: "byte_fallback",
    41: "begin_id",
    42: "end_id",
    44: "unknown_text",
}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "dummy_prefix",
    4: "squeezes_spaces",
    5: "escapes_spaces",
}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: pieces with their scores and types, indexed by id.

    Merges with higher scores are applied first.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    unknown_text: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a local file. Raises `ValueError` if the tokenizer doesn't support its settings."""
        fields = list(_fields(Path(path).read_bytes(), _MODEL_FIELDS))
        pieces = [
            dict(_fields(value, _PIECE_FIELDS))
            for name, value in fields
            if name == "piece"
        ]
        sections = dict(fields)
        trainer = dict(_fields(sections.get("trainer", b""), _TRAINER_FIELDS))
        normalizer = dict(_fields(sections.get("normalizer", b""), _NORMALIZER_FIELDS))
        kinds = [piece.get("kind", NORMAL) for piece in pieces]
        requirements = {
            "the BPE algorithm": trainer.get("type") == _BPE,
            "byte fallback": trainer.get("byte_fallback"),
            "no character maps": not normalizer.get("character_map")
            and not sections.get("denormalizer"),
            "spaces kept and escaped": not normalizer.get("squeezes_spaces", 1)
            and normalizer.get("escapes_spaces", 1),
            "a dummy space in front": normalizer.get("dummy_prefix", 1)
            and not trainer.get("space_as_suffix"),
            "no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "begin and end ids": max(
                trainer.get("begin_id", 1), trainer.get("end_id", 2)
            )
            < len(pieces),
        }
        if missing := [
            requirement for requirement, met in requirements.items() if not met
        ]:
            raise ValueError(
                f"{path} must be a SentencePiece model with {', '.join(missing)}"
            )
        return cls(
            pieces=[piece["text"].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            begin_id=trainer.get("begin_id", 1),
            end_id=trainer.get("end_id", 2),
            unknown_text=trainer.get("unknown_text", " ⁇ ".encode()).decode(),
        )


def _fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield `(name, value)` for the protobuf fields in `field_names`: varints as integers, others as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model file")
