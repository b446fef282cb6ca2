"""An embedding model backed by a token-to-vector lookup table, which also acts as its tokenizer."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.matrices import to_matrix, unit_rows
from noteloom.functions.tokenizers import SubwordTokenizer
from noteloom.functions.vectors import is_valid_vector

_MAX_MODEL_BYTES = 512 << 20


class TokenTableModel(SubwordTokenizer):
    """Tokenizes text by greedy longest match and embeds it as the L2-normalized token vector sum.

    Out-of-vocabulary characters are tokens with no vector, as are pieces whose embedding is not
    `dimension` finite values. Duplicate pieces use the valid embedding with the lowest token ID.
    """

    def __init__(self, tokens: DataFrame, dimension: int) -> None:
        valid_id = F.when(
            is_valid_vector(F.col("embedding"), dimension), F.col("token_id")
        )
        pieces = tokens.filter("piece != ''").groupBy("piece")
        pieces = pieces.agg(F.min_by("embedding", valid_id).alias("vector"))
        count, checksum = pieces.agg(
            F.count("*"), F.bit_xor(F.xxhash64("piece", "vector"))
        ).first()
        if 4 * dimension * count > _MAX_MODEL_BYTES:
            raise ValueError(f"a model of {count} tokens is too large to be broadcast")
        table = pieces.toArrow().sort_by("piece")
        embedded = table.drop_null()
        piece_to_row = {
            piece: row for row, piece in enumerate(embedded["piece"].to_pylist())
        }
        vectors = (
            to_matrix(embedded["vector"])
            .reshape(len(embedded), dimension)
            .astype(np.float32)
        )
        pattern = re.compile(
            "|".join([*_build_prefix_patterns(table["piece"].to_pylist()), "."]),
            re.DOTALL,
        )
        self.name = f"token-table-{(checksum or 0) % 2**32:08x}"
        self.dimension = dimension
        self._shared = tokens.sparkSession.sparkContext.broadcast(
            (pattern, piece_to_row, vectors)
        )

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        _, piece_to_row, vectors = self._shared.value
        sums = np.zeros((len(texts), self.dimension))
        for total, text in zip(sums, texts.to_pylist()):
            counts = Counter(
                piece_to_row[piece]
                for piece in self._encode(text)
                if piece in piece_to_row
            )
            total += np.array(list(counts.values()), np.float32) @ vectors[list(counts)]
        return unit_rows(sums)

    def _encode(self, text: str) -> list[str]:
        return self._shared.value[0].findall(text)

    def _decode(self, tokens: Sequence[str]) -> str:
        return "".join(tokens)


def _build_prefix_patterns(pieces: list[str]) -> list[str]:
    """Build one longest-match trie regex per leading character. `pieces` must be sorted."""
    patterns = []
    for first_char, group in groupby(pieces, key=lambda piece: piece[0]):
        suffixes = [piece[1:] for piece in group]
        suffix_pattern = "|".join(
            _build_prefix_patterns([suffix for suffix in suffixes if suffix])
        )
        patterns.append(
            f"{re.escape(first_char)}(?:{suffix_pattern}){'?' if '' in suffixes else ''}"
        )
    return patterns
