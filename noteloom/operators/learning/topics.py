"""A text embedder trained on the vault using latent semantic analysis (LSA).

The top singular subspace of the notes' TF-IDF matrix is approximated by subspace iteration (Halko
et al., 2011). The matrix is never materialized: in each pass, tasks multiply the current basis by
their partition's rows and then by the transpose, and only the per-term sums are shuffled.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.functions.matrices import batch_slices, to_matrix, to_vectors, unit_rows
from noteloom.functions.words import split_batch, split_terms
from noteloom.operators.vector_sums import collect_sums, partial_sums, sums_schema
from noteloom.scaling.sizes import spread
from noteloom.schemas import TableSpec

TOPIC_MODEL = TableSpec(
    "topic_model",
    {
        "slot": "bigint",
        "signature": "array<bigint>",
        "rarity": "double",
        "vector": "array<float>",
    },
)

# Terms are hashed into as many slots as fit this size, which bounds the model for any vocabulary.
_MODEL_BYTES = 64 << 20
# Size of each slot's Bloom filter in 64-bit words. A term sets one bit per word.
_SIGNATURE_WORDS = 16
# Counting terms takes about 20x the batch size in memory.
_TEXT_BATCH_BYTES = 1 << 20


class _Sparse(NamedTuple):
    """A sparse matrix in COO format: entry (`rows[i]`, `columns[i]`) is `values[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values)

    def narrowed(self) -> tuple[np.ndarray, "_Sparse"]:
        """Return the indices of the non-empty columns and the matrix restricted to them."""
        active_columns, columns = np.unique(self.columns, return_inverse=True)
        return active_columns, self._replace(columns=columns)

    def times(self, dense: np.ndarray, num_rows: int) -> np.ndarray:
        sums = [
            np.bincount(self.rows, self.values * column[self.columns], num_rows)
            for column in np.ascontiguousarray(dense.T)
        ]
        return np.column_stack(sums).astype(np.float64)


def note_text() -> Column:
    return F.concat_ws("\n", "title", "content")


def _hash_terms(terms: pa.StringArray, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's hash slot and its bit mask for each word of the slot's Bloom filter."""
    hash_dtype = np.dtype([("slot", "<u4"), ("bits", "u1", _SIGNATURE_WORDS)])
    encoded = np.asarray(terms.cast(pa.binary()))
    digests = [
        hashlib.blake2b(term, digest_size=hash_dtype.itemsize).digest()
        for term in encoded
    ]
    hashes = np.frombuffer(b"".join(digests), hash_dtype)
    slots = hashes["slot"].astype(np.int64) % (_MODEL_BYTES // (8 * dimension))
    return slots, 1 << (hashes["bits"] % 64).astype(np.int64)


def _signature_matrix(table: pa.Table) -> np.ndarray:
    return np.asarray(table["signature"].combine_chunks().flatten()).reshape(
        -1, _SIGNATURE_WORDS
    )


@dataclass(frozen=True, eq=False)
class TopicEmbedder:
    """Embeds a text as the TF-IDF-weighted sum of its term vectors.

    Terms are hashed, and `slots` holds the sorted slots seen in training. An out-of-vocabulary term
    that collides with one of them is rejected by that slot's Bloom filter in `signatures`. The
    false positive rate is about 1 in 10^11 with 15 terms per slot, and 1 in 300 with 75.
    """

    slots: np.ndarray
    signatures: np.ndarray
    rarities: np.ndarray
    vectors: np.ndarray
    name: str = "vault-topics"

    @property
    def dimension(self) -> int:
        return self.vectors.shape[1]

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        sums = [np.empty((0, self.dimension))]
        for batch in split_batch(texts, _TEXT_BATCH_BYTES):
            active_indices, tfidf = self.weigh(batch).narrowed()
            sums.append(tfidf.times(self.vectors[active_indices], len(batch)))
        return unit_rows(np.concatenate(sums))

    def weigh(self, texts: pa.StringArray) -> _Sparse:
        """Return the TF-IDF matrix of the texts, with L2-normalized rows."""
        terms = split_terms(texts)
        slots, bits = _hash_terms(terms.distinct, self.dimension)
        in_vocab = np.isin(slots, self.slots)
        slot_indices = np.searchsorted(self.slots, slots)
        in_vocab[in_vocab] = (
            self.signatures[slot_indices[in_vocab]] & bits[in_vocab]
        ).all(axis=1)
        mask = in_vocab[terms.ids]
        known_terms = terms._replace(
            rows=terms.rows[mask], ids=slot_indices[terms.ids[mask]]
        )
        columns, rows, counts = known_terms.count()
        values = (1 + np.log(counts)) * self.rarities[columns]
        return _Sparse(
            rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        vectors = to_vectors(self.vectors.astype(np.float32))
        columns = [self.slots, to_vectors(self.signatures), self.rarities, vectors]
        return spark.createDataFrame(pa.table(columns, list(TOPIC_MODEL.columns)))

    @classmethod
    def from_frame(cls, model_df: DataFrame, dimension: int) -> "TopicEmbedder":
        table = model_df.toArrow().sort_by("slot")
        vectors = to_matrix(table["vector"]).reshape(len(table), dimension)
        return cls(
            table["slot"].to_numpy(),
            _signature_matrix(table),
            table["rarity"].to_numpy(),
            vectors,
        )


def train_topic_embedder(
    notes: DataFrame, dimension: int, passes: int = 1
) -> TopicEmbedder:
    """Train an embedder on every term in the `title` and `content` of all notes."""
    texts = spread(notes.select(note_text().alias("text")))
    stats = _count_texts_per_slot(texts, dimension)
    slots = stats["slot"].to_numpy()
    idf = np.log1p(notes.count() / stats["texts"].to_numpy())
    initial_vectors = np.random.default_rng(0).standard_normal((len(slots), dimension))
    model = TopicEmbedder(slots, _signature_matrix(stats), idf, initial_vectors)
    for _ in range(passes if len(slots) else 0):
        basis = np.linalg.qr(_multiply_by_gram_matrix(texts, model)).Q
        padded = np.pad(basis, [(0, 0), (0, dimension - basis.shape[1])])
        model = replace(model, vectors=padded.astype(np.float32))
    return model


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StringArray]:
    for batch in batches:
        yield from split_batch(batch["text"], _TEXT_BATCH_BYTES)


def _count_texts_per_slot(texts: DataFrame, dimension: int) -> pa.Table:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_text_batches(batches):
            terms = split_terms(batch)
            term_slots, bits = _hash_terms(terms.distinct, dimension)
            slots, slot_indices = np.unique(term_slots, return_inverse=True)
            signatures = np.zeros((len(slots), _SIGNATURE_WORDS), np.int64)
            np.bitwise_or.at(signatures, slot_indices, bits)
            counts = np.bincount(terms._replace(ids=slot_indices[terms.ids]).count()[0])
            yield pa.record_batch(
                {"slot": slots, "texts": counts, "bits": to_vectors(signatures)}
            )

    partials = texts.mapInArrow(
        count_partition, "slot long, texts long, bits array<long>"
    )
    signature = F.array(
        *[F.bit_or(F.col("bits")[word]) for word in range(_SIGNATURE_WORDS)]
    )
    aggregations = F.sum("texts").alias("texts"), signature.alias("signature")
    return partials.groupBy("slot").agg(*aggregations).toArrow().sort_by("slot")


def _multiply_by_gram_matrix(texts: DataFrame, model: TopicEmbedder) -> np.ndarray:
    """Compute `A.T @ A @ model.vectors`, where `A` is the TF-IDF matrix of the texts."""
    arrays = model.slots, model.signatures, model.rarities, model.vectors
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast(arrays)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = TopicEmbedder(*broadcast_arrays.value)
        total = np.zeros(local_model.vectors.shape, local_model.vectors.dtype)
        for batch in _iter_text_batches(batches):
            active_indices, tfidf = local_model.weigh(batch).narrowed()
            projected = tfidf.times(local_model.vectors[active_indices], len(batch))
            total[active_indices] += tfidf.transposed().times(
                projected, len(active_indices)
            )
        active_indices = np.flatnonzero(total.any(axis=1))
        for chunk in batch_slices(len(active_indices), local_model.dimension):
            yield partial_sums(
                pa.array(active_indices[chunk]), total[active_indices[chunk]]
            )

    return collect_sums(
        texts.mapInArrow(multiply_partition, sums_schema("long")), *model.vectors.shape
    )[1]
