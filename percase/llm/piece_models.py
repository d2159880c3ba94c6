"""Parse the settings in a SentencePiece model file that the library's API does not expose."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_UNIGRAM, _BPE = 1, 2
# Maps each setting name to (message, field number, default).
_SETTINGS = {
    "model_type": (_TRAINER, 3, _UNIGRAM),
    "treat_whitespace_as_suffix": (_TRAINER, 24, False),
    "precompiled_charsmap": (_NORMALIZER, 2, b""),
    "add_dummy_prefix": (_NORMALIZER, 3, True),
    "remove_extra_whitespaces": (_NORMALIZER, 4, True),
    "escape_whitespaces": (_NORMALIZER, 5, True),
}
_NUMBER, _SIZED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


class ModelTraits(NamedTuple):
    """Whether a model uses BPE and normalizes text, and the ids of its user-defined symbols."""

    merges: bool
    normalizes: bool
    user_symbol_ids: list[int]


def parse_model_traits(model: bytes) -> ModelTraits:
    """Parse the traits needed for encoding. Raises ``ValueError`` if the model is unsupported."""
    messages = {_PIECE: [], _TRAINER: [], _NORMALIZER: []}
    for field, value in _fields(model):
        messages.get(field, []).append(value)
    piece_types = [
        dict(_fields(piece)).get(_PIECE_TYPE, _NORMAL) for piece in messages[_PIECE]
    ]
    settings = {
        name: dict(_fields(b"".join(messages[message]))).get(field, default)
        for name, (message, field, default) in _SETTINGS.items()
    }
    requirements = {
        "model_type=bpe or unigram": settings["model_type"] in (_UNIGRAM, _BPE),
        "treat_whitespace_as_suffix=false": not settings["treat_whitespace_as_suffix"],
        "add_dummy_prefix=true": settings["add_dummy_prefix"],
        "escape_whitespaces=true": settings["escape_whitespaces"],
        "no unused pieces": _UNUSED not in piece_types,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"expected a model with {', '.join(unmet)}")
    return ModelTraits(
        merges=settings["model_type"] == _BPE,
        normalizes=bool(
            settings["precompiled_charsmap"] or settings["remove_extra_whitespaces"]
        ),
        user_symbol_ids=[
            i for i, kind in enumerate(piece_types) if kind == _USER_DEFINED
        ],
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field, wire_type = divmod(tag, 8)
        has_varint = wire_type in (_NUMBER, _SIZED)
        value, pos = (
            _read_varint(message, pos) if has_varint else (_FIXED_SIZES[wire_type], pos)
        )
        if wire_type != _NUMBER:
            value, pos = message[pos : pos + value], pos + value
        yield field, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value, pos = 0, start
    while True:
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
        pos += 1
        if message[pos - 1] < 0x80:
            return value, pos
