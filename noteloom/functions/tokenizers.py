"""Tokenizers for counting tokens and splitting text into chunks.

All tokenizers split text into consecutive windows of the target size. If the last window would
hold less than 40% of the target, its tokens are distributed across the other windows, which then
exceed the target. Any remainder from that division still forms a small final window.
"""

import base64
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import batched
from pathlib import Path
from typing import Protocol

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noteloom.functions.arrays import bind
from noteloom.functions.text import NON_SPACE, SPACE, ends_with_whitespace, word_count

CHUNK_TOKENS = 1000
SHORT_TAIL_RATIO = 0.4

DEFAULT_VOCABULARY = "byte_bpe_50k"
# Pre-tokenization pattern for the default vocabulary, applied before BPE merges.
DEFAULT_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCABULARY_BYTES = 64 << 20
_WINDOWS_TYPE = pa.list_(
    pa.struct([("window_tokens", pa.int32()), ("raw_content", pa.string())])
)


class Tokenizer(Protocol):
    def count(self, text: Column) -> Column:
        """Return the number of tokens, or 0 for null text."""

    def chunks(self, text: Column, chunk_size: int) -> Column:
        """Split text into an array of chunks. Null or empty text yields an empty array."""


def _validate_chunk_size(chunk_size: int) -> None:
    if chunk_size < 1:
        raise ValueError(f"a chunk must hold at least one token, not {chunk_size}")


class WordTokenizer:
    """Tokenizes text into words with their leading whitespace. Trailing whitespace is one token."""

    _TOKEN = f"{SPACE}*{NON_SPACE}+|{SPACE}+"

    def count(self, text: Column) -> Column:
        return word_count(text) + ends_with_whitespace(text).cast("int")

    def chunks(self, text: Column, chunk_size: int) -> Column:
        _validate_chunk_size(chunk_size)

        def split_text(total: Column) -> Column:
            widened = F.floor(total / F.floor(total / chunk_size))
            width = F.when(
                total % chunk_size < SHORT_TAIL_RATIO * chunk_size, widened
            ).otherwise(chunk_size)
            window_pattern = F.format_string(f"(?U)(?:{self._TOKEN}){{1,%d}}+", width)
            windows = F.regexp_extract_all(text, window_pattern, 0)
            return F.when(total > chunk_size, windows).otherwise(F.array(text))

        return (
            F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
            # Skip counting tokens when the text is too short to exceed the chunk size.
            .when(F.octet_length(text) < 2 * chunk_size, F.array(text)).otherwise(
                bind(self.count(text), split_text)
            )
        )


class SubwordTokenizer(ABC):
    """Base class for vocabulary-based tokenizers that count and chunk text on the executors."""

    @abstractmethod
    def _encode(self, text: str) -> Sequence: ...

    @abstractmethod
    def _decode(self, tokens: Sequence) -> str: ...

    def count(self, text: Column) -> Column:
        def count_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(self._encode(value or "")) for value in texts.to_pylist()],
                pa.int32(),
            )

        return F.arrow_udf(count_batch, "int")(text)

    def chunks(self, text: Column, chunk_size: int) -> Column:
        return self.windows(text, chunk_size).raw_content

    def windows(self, text: Column, chunk_size: int) -> Column:
        """Return each chunk's text (`raw_content`) and token count (`window_tokens`).

        Splitting inside a multi-byte character leaves U+FFFD on both sides of the boundary.
        """
        _validate_chunk_size(chunk_size)

        def chunk_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._cut(value or "", chunk_size) for value in texts.to_pylist()],
                _WINDOWS_TYPE,
            )

        # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on the result.
        return F.arrow_udf(
            chunk_batch, from_arrow_type(_WINDOWS_TYPE)
        ).asNondeterministic()(text)

    def _cut(self, text: str, chunk_size: int) -> list[tuple[int, str]]:
        tokens = self._encode(text)
        if len(tokens) <= chunk_size:
            return [(len(tokens), text)] if text else []
        full_chunks, remainder = divmod(len(tokens), chunk_size)
        width = (
            len(tokens) // full_chunks
            if remainder < SHORT_TAIL_RATIO * chunk_size
            else chunk_size
        )
        return [
            (len(window), self._decode(window)) for window in batched(tokens, width)
        ]


class BytePairTokenizer(SubwordTokenizer):
    """BPE tokenizer loaded from a tiktoken rank file. Special tokens are encoded as plain text.

    `vocabulary` is either a file path or a vocabulary name in the directory set by the
    TOKENIZER_DIR environment variable. The file is read once and broadcast, so executors don't
    need access to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: str = DEFAULT_VOCABULARY,
        split_pattern: str = DEFAULT_SPLIT_PATTERN,
    ) -> None:
        path = _resolve_vocabulary_path(vocabulary)
        fields = path.read_bytes().split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self._split_pattern = split_pattern
        self._shared = spark.sparkContext.broadcast(
            (_build_encoding(ranks, split_pattern), ranks)
        )

    def _decode(self, tokens: Sequence[int]) -> str:
        encoding, _ = self._shared.value
        return encoding.decode(tokens)

    def _encode(self, text: str) -> list[int]:
        encoding, ranks = self._shared.value
        try:
            return encoding.encode(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer overflows on a run of a million spaces, so split the text
            # here and use tiktoken only for the BPE merges.
            encode_piece = _build_encoding(ranks, "(?s).+").encode_ordinary
            pieces = regex.finditer(self._split_pattern, text)
            return [token for piece in pieces for token in encode_piece(piece[0])]


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    # `encode` needs a special token to search for. This placeholder is never emitted.
    placeholder = {"<|unused|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=placeholder
    )


def _resolve_vocabulary_path(vocabulary: str) -> Path:
    path = Path(vocabulary)
    if not path.is_file():
        path = Path(os.environ.get("TOKENIZER_DIR", ""), f"{vocabulary}.tiktoken")
    if not path.is_file():
        raise FileNotFoundError(
            f"{vocabulary} is neither a rank file nor a name in TOKENIZER_DIR"
        )
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be broadcast as a vocabulary")
    return path
