"""Parser for SentencePiece model files."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tallyworks.errors import InputError

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id, and the normalisation settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    is_bpe: bool
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    character_map: bytes


def read_piece_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model from a local file, by default the one in ``TOKENIZER_DIR``.

    Models with user-defined or unused pieces are rejected, as are those that leave whitespace
    unescaped or treat it as a suffix.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == 1
    ]
    trainer_spec, normalizer_spec = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (2, 3)
    )
    model_type = trainer_spec.get(3, UNIGRAM)
    space_is_suffix = trainer_spec.get(24, False)
    character_map = normalizer_spec.get(2, b"")
    escapes_spaces = normalizer_spec.get(5, True)
    types = tuple(entry.get(3, NORMAL) for entry in entries)
    if model_type not in (UNIGRAM, BPE) or not {NORMAL, UNKNOWN, CONTROL, BYTE} >= set(
        types
    ):
        raise InputError(
            f"{path} has a model type or piece types that are not supported."
        )
    if types.count(BYTE) not in (0, 256) or UNKNOWN not in types:
        raise InputError(f"{path} lacks the unknown piece or some of the byte pieces.")
    if space_is_suffix or not escapes_spaces:
        raise InputError(f"{path} normalises text in a way that is not supported.")
    return PieceModel(
        pieces=tuple(entry[1].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        ),
        types=types,
        is_bpe=model_type == BPE,
        add_dummy_prefix=bool(normalizer_spec.get(3, True)),
        remove_extra_whitespaces=bool(normalizer_spec.get(4, True)),
        character_map=character_map,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
