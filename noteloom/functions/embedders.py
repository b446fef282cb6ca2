"""Embedding models and the UDF that applies them to a text column."""

import hashlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from noteloom.functions.matrices import to_vectors, unit_rows
from noteloom.functions.text import has_words
from noteloom.functions.words import split_batch, split_words
from noteloom.schemas import DIMENSION


class Embedder(Protocol):
    """An embedding model that is serialized to the executors and called on batches of text."""

    name: str
    dimension: int

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        """Return one row per text, filled with NaN on failure. Inputs have at least one word."""


def embed(text: Column, embedder: Embedder, known_only: bool = False) -> Column:
    """Embed text as a float vector, or return null if the text is blank or embedding fails.

    Models return a zero vector for fully out-of-vocabulary text. `known_only` maps that to null.
    """

    def embed_batch(texts: pa.Array) -> pa.Array:
        vectors = np.full((len(texts), embedder.dimension), np.nan, dtype=np.float32)
        is_valid = np.asarray(texts.is_valid())
        if is_valid.any():
            vectors[is_valid] = np.concatenate(
                [*map(embedder.embed, split_batch(texts.drop_null()))]
            )
        oov_mask = known_only & ~vectors.any(axis=1)
        return to_vectors(vectors, missing=oov_mask | ~np.isfinite(vectors).all(axis=1))

    # Mark as nondeterministic so Spark doesn't call the model again for a filter on the result.
    udf = F.arrow_udf(embed_batch, "array<float>").asNondeterministic()
    return udf(F.when(has_words(text), text))


@dataclass(frozen=True)
class HashingEmbedder:
    """Embeds text as L2-normalized counts of lowercased words, bucketed by MD5 hash.

    This is feature hashing (Weinberger et al., 2009). It needs no model file, and it captures
    lexical overlap rather than semantic similarity.
    """

    dimension: int = DIMENSION
    name: str = "word-hashing"

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        words = split_words(texts)
        encoded = np.asarray(words.distinct.cast(pa.binary()))
        digests = b"".join([hashlib.md5(word).digest() for word in encoded])
        buckets = np.frombuffer(digests, dtype=">u4")[::4] % self.dimension
        flat_indices = words.rows * self.dimension + buckets[words.ids]
        counts = np.bincount(flat_indices, minlength=len(texts) * self.dimension)
        return unit_rows(counts.reshape(len(texts), self.dimension).astype(np.float64))
