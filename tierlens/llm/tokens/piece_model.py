"""Parsing of SentencePiece model files, and conversion to a `tokenizers.Tokenizer`."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

METASPACE = "▁"

# The model types and piece types of the SentencePiece file format.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Protobuf field numbers of ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARSMAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5

# Protobuf wire types, and the sizes in bytes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("the model file ends inside a number")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_FIXED_WIRE_TYPE_SIZES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("this is not a whole SentencePiece model file")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def disable_dummy_prefix(content: bytes) -> bytes:
    """Return the model with `add_dummy_prefix` off. In protobuf, an appended field overrides earlier values."""
    override = bytes([_DUMMY_PREFIX << 3 | _VARINT, False])
    return content + bytes([_NORMALISER << 3 | _DELIMITED, len(override)]) + override


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields.get(_TEXT, b"").decode(), score, fields.get(_KIND, NORMAL))


@dataclass(frozen=True)
class PieceModel:
    """The model file fields that affect encoding. A piece's index in `pieces` is its token id."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a serialised model. Raises `ValueError` if it is corrupt or unsupported by the backend."""
        submessages = [
            (number, value)
            for number, value in _fields(content)
            if isinstance(value, bytes)
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _fields(
                    b"".join(
                        value for number, value in submessages if number == spec_number
                    )
                )
            )
            for spec_number in (_TRAINER, _NORMALISER)
        )
        model = cls(
            pieces=[
                _parse_piece(value) for number, value in submessages if number == _PIECE
            ],
            model_type=trainer_spec.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK, False)),
            charsmap=normaliser_spec.get(_CHARSMAP, b""),
            add_dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            remove_extra_whitespace=bool(
                normaliser_spec.get(_REMOVE_EXTRA_WHITESPACE, True)
            ),
        )
        uses_metaspace_prefix = normaliser_spec.get(
            _ESCAPE_WHITESPACE, True
        ) and not trainer_spec.get(_MARKER_AS_SUFFIX, False)
        if (
            model.model_type not in (UNIGRAM, BPE)
            or not uses_metaspace_prefix
            or not model.texts(UNKNOWN)
        ):
            raise ValueError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        return model

    def texts(self, *kinds: int) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind in kinds]

    def _normaliser(self) -> normalizers.Normalizer:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_whitespace:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {METASPACE}]+\z|(?<= ) +"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(METASPACE))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", METASPACE)])

    def _merges(self) -> list[tuple[str, str]]:
        """Return all pairs of pieces that merge into another piece, by descending score of the merged piece."""
        normal_pieces = set(self.texts(NORMAL))
        return [
            (text[:i], text[i:])
            for text, _, kind in sorted(
                self.pieces, key=lambda piece: (-piece.score, -len(piece.text))
            )
            for i in range(1, len(text))
            if kind in (NORMAL, USER_DEFINED)
            and text[:i] in normal_pieces
            and text[i:] in normal_pieces
        ]

    def _segmenter(self) -> models.Model:
        # Normalised text has no spaces, so a leading space prevents control pieces from matching it.
        tokens = [
            text if kind in (NORMAL, USER_DEFINED, BYTE) else f" {text}"
            for text, _, kind in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        if self.model_type == UNIGRAM:
            vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
            return models.Unigram(vocab, unk_id, self.byte_fallback)
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            self._merges(),
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def tokenizer(self) -> Tokenizer:
        """Build a `Tokenizer` with this model's normaliser, metaspace marker, scores or merges, and byte fallback."""
        tokenizer = Tokenizer(self._segmenter())
        tokenizer.normalizer = self._normaliser()
        if symbols := sorted(self.texts(USER_DEFINED), key=len, reverse=True):
            escaped = (
                "".join(f"\\x{{{ord(character):x}}}" for character in symbol)
                for symbol in symbols
            )
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("|".join(escaped)), "isolated"
            )
        steps = [
            decoders.Replace(METASPACE, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Strip(" ", int(self.add_dummy_prefix), 0)]
        )
        return tokenizer
