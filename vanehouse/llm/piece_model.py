"""Parse the parts of a SentencePiece model file that the encoder needs."""

import io
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from vanehouse.llm.normalizer import SPACE_MARK, Normalizer

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARMAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_USER_DEFINED, _BYTE = 4, 6
_UNIGRAM, _BPE = 1, 2

# A serialised normaliser spec with no character map, dummy prefix or whitespace collapsing.
# Appending it to a model overrides the model's own settings.
_NO_NORMALIZATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model, small enough to serialise with each task.

    ``piece_bytes`` is the length of each piece in bytes of normalised text. ``splits_at_words`` is
    true if no piece can cross a word boundary, so words can be segmented independently.
    """

    proto: bytes
    normalizer: Normalizer
    piece_bytes: np.ndarray
    splits_at_words: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a ``.model`` file. The path only needs to be accessible from the driver."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialised model. Raise ``ValueError`` if exact encoding is not supported."""
        model = _fields(proto)
        trainer, spec = (
            _parse_settings(b"".join(model[part])) for part in (_TRAINER, _NORMALIZER)
        )
        pieces = [_parse_settings(piece) for piece in model[_PIECES]]
        texts = [
            piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        types = np.array([piece.get(_PIECE_TYPE, 1) for piece in pieces])
        normalizer = Normalizer(
            charmap=spec.get(_CHARMAP, b""),
            add_dummy_prefix=bool(spec.get(_DUMMY_PREFIX, True)),
            remove_extra_whitespaces=bool(spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        if trainer.get(_SPACE_AS_SUFFIX) or not spec.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if normalizer.charmap and _USER_DEFINED in types:
            raise ValueError(
                "user-defined symbols are supported only without a character map"
            )
        is_bpe = trainer.get(_MODEL_TYPE, _UNIGRAM) == _BPE
        return cls(
            proto,
            normalizer,
            piece_bytes=np.where(types == _BYTE, 1, [len(text) for text in texts]),
            splits_at_words=is_bpe
            and not any(b" " in text.lstrip(b" ") for text in texts),
        )

    def segmenter_proto(self) -> bytes:
        """Return the serialised model with normalisation disabled, for pre-normalised text."""
        return self.proto + _NO_NORMALIZATION


def _fields(message: bytes) -> dict[int, list[bytes | int]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            )
    return fields


def _parse_settings(message: bytes) -> dict[int, bytes | int]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }
