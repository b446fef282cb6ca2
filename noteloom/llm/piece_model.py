"""Rebuilds a SentencePiece model (Kudo and Richardson, 2018) with the `tokenizers` library."""

import re
import struct
from array import array
from collections.abc import Iterator
from enum import IntEnum
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, models, normalizers

from noteloom.llm.batches import decode_in_chunks

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# `tokenizers` needs about 100 times the input size in memory.
_BATCH_BYTES = 256 << 10
_FRAGMENTS_PER_LINE = 64

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Protobuf wire types; the two fixed-width types map to their size in bytes.
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel:
    """The normaliser, segmenter and decoder of a unigram or BPE model."""

    def __init__(self, model_file: bytes) -> None:
        fields = list(_fields(model_file))
        trainer = dict(_fields(dict(fields).get(_TRAINER_SPEC, b"")))
        normalizer = dict(_fields(dict(fields).get(_NORMALIZER_SPEC, b"")))
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("only models that mark the start of words are supported")
        pieces = [
            _parse_piece(message)
            for field_num, message in fields
            if field_num == _PIECES
        ]
        self._character_map = normalizer.get(_CHARACTER_MAP)
        self._squeezes = bool(normalizer.get(_SQUEEZE_SPACES, True))
        self._prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self._segmenter = _segmenter(
            pieces,
            trainer.get(_MODEL_TYPE, _UNIGRAM),
            bool(trainer.get(_BYTE_FALLBACK)),
        )
        self._seams = _seams(pieces, bool(trainer.get(_BYTE_FALLBACK)))
        unk_text = trainer.get(_UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode())
        self._surfaces = pa.array(
            [_decode_piece(piece, unk_text) for piece in pieces], pa.binary()
        )

    @cached_property
    def _compiled_map(self) -> normalizers.Precompiled:
        """The character map, compiled lazily because the result can't be serialised for tasks."""
        return normalizers.Precompiled(self._character_map)

    def normalize(self, text: str) -> str:
        """Apply the model's normalisation rules and replace spaces with `SPACE_MARKER`."""
        if self._character_map:
            text = self._compiled_map.normalize_str(text)
        if self._squeezes:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(f" {SPACE_MARKER}")
        return (self._prefix + text).replace(" ", SPACE_MARKER) if text else ""

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids.

        Texts are split at boundaries that no piece can span, giving roughly word-sized fragments
        without changing the ids. Each distinct fragment is encoded once, on the `tokenizers`
        thread pool.
        """
        normalized = [self.normalize(text).encode() for text in texts]
        data = b"".join(normalized)
        text_ends = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._seams[_byte_pairs(data)]
        is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        fragments = fragments.dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets.searchsorted(text_ends)), ids.values
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments as space-delimited lines to amortise the library's per-input cost."""
        starts = [*range(0, len(fragments), _FRAGMENTS_PER_LINE), len(fragments)]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(starts, fragments.cast(pa.binary())), b" "
        )
        sep_id = len(self._surfaces)
        delimited_ids = array("i", [sep_id])
        for batch in decode_in_chunks(lines, _BATCH_BYTES):
            for encoding in self._segmenter.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                delimited_ids.fromlist([*encoding.ids, sep_id])
        ids = np.asarray(delimited_ids)
        sep_pos = np.flatnonzero(ids == sep_id)
        return pa.ListArray.from_arrays(
            sep_pos - np.arange(len(sep_pos)), ids[ids != sep_id]
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, or to None if it is null or contains an invalid id."""
        flat_ids = ids.values
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(pc.if_else(in_vocab, flat_ids, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, surfaces), b"")
        joined = pc.if_else(ids.is_valid(), joined, None)
        return [
            None if data is None else self._restore(data) for data in joined.to_pylist()
        ]

    def _restore(self, data: bytes) -> str:
        text = data.decode(errors="replace")
        if self._prefix or self._squeezes:
            text = text.removeprefix(SPACE_MARKER)
        return text.replace(SPACE_MARKER, " ")


def _byte_pairs(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    return values[:-1].astype(np.uint16) << 8 | values[1:]


def _seams(pieces: list[Piece], byte_fallback: bool) -> np.ndarray:
    """Build a mask of the byte pairs where UTF-8 text can be split without changing its ids."""
    texts = [
        piece.text.encode()
        for piece in pieces
        if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
    ]
    can_split = np.ones((256, 256), bool)
    # 0xFF never occurs in UTF-8, and 0x80 to 0xBF are continuation bytes.
    can_split.ravel()[_byte_pairs(b"\xff".join(texts))] = False
    can_split[:, 0x80:0xC0] = False
    if not byte_fallback:
        # Adjacent unknown characters share one id, so one side of a split must be in-vocabulary.
        maybe_unknown = ~np.isin(
            np.arange(256), [text[0] for text in texts if len(text) == 1]
        )
        can_split[np.ix_(maybe_unknown, maybe_unknown)] = False
    return can_split.ravel()


def _segmenter(pieces: list[Piece], model_type: int, byte_fallback: bool) -> Tokenizer:
    kinds = [piece.kind for piece in pieces]
    if model_type not in (_UNIGRAM, _BPE) or PieceType.UNKNOWN not in kinds:
        raise ValueError("this is not a unigram or BPE SentencePiece model")
    unk_id = kinds.index(PieceType.UNKNOWN)
    # Normalised text has no spaces, so an extra space piece can delimit fragments. Prefixing
    # reserved pieces with two spaces stops a literal "<s>" from being encoded as a control id.
    reserved = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
    pieces = [*pieces, Piece(" ", 0.0, PieceType.NORMAL)]
    tokens = [
        f"  {piece.text}" if piece.kind in reserved else piece.text for piece in pieces
    ]
    if model_type == _UNIGRAM:
        vocab = [(token, piece.score) for token, piece in zip(tokens, pieces)]
        model = models.Unigram(vocab, unk_id, byte_fallback)
    else:
        model = models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            _derive_merges(pieces),
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=byte_fallback,
        )
    tokenizer = Tokenizer(model)
    user_defined = [
        piece.text for piece in pieces if piece.kind == PieceType.USER_DEFINED
    ]
    tokenizer.add_tokens([AddedToken(text, normalized=False) for text in user_defined])
    return tokenizer


def _derive_merges(pieces: list[Piece]) -> list[tuple[str, str]]:
    """Derive the BPE merges, which the model file doesn't store.

    Any two pieces that concatenate to a third form a merge, ranked by that piece's score.
    """
    scores = {
        piece.text: piece.score for piece in pieces if piece.kind == PieceType.NORMAL
    }
    return [
        (text[:split], text[split:])
        for text in sorted(scores, key=scores.get, reverse=True)
        for split in range(1, len(text))
        if text[:split] in scores and text[split:] in scores
    ]


def _decode_piece(piece: Piece, unk_text: bytes) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return {PieceType.UNKNOWN: unk_text, PieceType.CONTROL: b""}.get(
        piece.kind, piece.text.encode()
    )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, PieceType.NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_num, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size = _FIXED_BYTES.get(wire_type)
            if wire_type == _DELIMITED:
                size, position = _read_varint(message, position)
            if size is None or position + size > len(message):
                raise ValueError("the model file is damaged")
            value = message[position : position + size]
            position = position + size
        yield field_num, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("the model file is damaged")
