"""Clusters vectors into cells by cosine similarity: spherical k-means (Dhillon and Modha, 2001).

Each iteration is one Spark job whose tasks assign vectors with a matrix product and emit only
per-cell sums. Initial centroids are chosen by hash and the sums are exact, so the result doesn't
depend on how the rows are partitioned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.functions.matrices import batch_slices, to_matrix, to_vectors, unit_rows
from noteloom.operators.vector_sums import collect_sums, partial_sums, sums_schema
from noteloom.schemas import TableSpec

CENTROIDS = TableSpec(
    "cell_centres",
    {"cell": "int", "anchor": "array<double>", "centre": "array<double>"},
)

# Values quantized to this step add without rounding error, so their sums are order-independent.
_QUANTIZATION_STEP = 2.0**-26


class Cells(NamedTuple):
    """Fitted cells. Vectors are assigned to the nearest of `anchors`; `centres` are cell means."""

    anchors: np.ndarray
    centres: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = [
            np.arange(len(self.anchors)),
            to_vectors(self.anchors),
            to_vectors(self.centres),
        ]
        return spark.createDataFrame(
            pa.table(columns, list(CENTROIDS.columns))
        ).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Cells":
        table = df.toArrow().sort_by("cell")
        return cls(to_matrix(table["anchor"]), to_matrix(table["centre"]))

    def place(self, vector: Column) -> Column:
        """Return a struct of a non-zero vector's `cell` and its `cosine` to that cell's mean."""
        anchors = self.anchors
        unit_means = unit_rows(self.centres)

        def assign_batch(vectors: pa.Array) -> pa.Array:
            normalized = unit_rows(to_matrix(vectors))
            cells = _find_nearest_centroids(normalized, anchors)
            cosines = np.einsum("ij,ij->i", normalized, unit_means[cells])
            return pa.StructArray.from_arrays([cells, cosines], ["cell", "cosine"])

        return F.arrow_udf(assign_batch, "cell int, cosine double")(vector)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = [
        vectors[row_slice] for row_slice in batch_slices(len(vectors), len(centroids))
    ]
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in batches]
    ).astype(np.int32)


def _init_centroids(vectors: DataFrame, count: int, dimension: int) -> np.ndarray:
    """Return up to `count` distinct unit vectors, sampled by smallest hash."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["draw"], return_index=True)[1][:count])

    hashed = vectors.select(
        F.xxhash64(F.lit("seed"), "embedding").alias("draw"), "embedding"
    )
    candidates = hashed.mapInArrow(sample_batches, hashed.schema).distinct()
    sample = candidates.orderBy("draw").limit(count).toArrow()
    normalized = unit_rows(
        to_matrix(sample["embedding"]).reshape(len(sample), dimension)
    )
    return normalized[
        np.sort(np.unique(normalized.round(9), axis=0, return_index=True)[1])
    ]


def _run_kmeans_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return cell sizes, cell means and the number of vectors reassigned since `previous`."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized = unit_rows(to_matrix(batch["embedding"]))
            cells = _find_nearest_centroids(normalized, centroids)
            reassigned = (
                False
                if previous is None
                else cells != _find_nearest_centroids(normalized, previous)
            )
            quantized = np.rint(normalized / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
            reassigned_mask = np.broadcast_to(reassigned, len(cells))
            yield partial_sums(
                pa.array(cells), np.column_stack([quantized, reassigned_mask])
            )

    partials = vectors.select("embedding").mapInArrow(sum_batches, sums_schema("int"))
    sizes, totals = collect_sums(partials, len(centroids), centroids.shape[1] + 1)
    return (
        sizes,
        totals[:, :-1] / np.maximum(sizes, 1)[:, None],
        round(totals[:, -1].sum()),
    )


def _update_centroids(centroids: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.where(means.any(axis=1, keepdims=True), unit_rows(means), centroids)


def fit_cells(
    vectors: DataFrame,
    num_cells: int,
    dimension: int,
    tolerance: float = 0.03,
    max_iter: int = 100,
) -> Cells:
    """Run k-means until an iteration reassigns at most a `tolerance` fraction of the vectors.

    Raises `RuntimeError` if it doesn't converge within `max_iter` iterations.
    """
    seeds = _init_centroids(vectors, 4 * num_cells, dimension)
    centroids = seeds[:num_cells]
    spare_seeds = list(seeds[num_cells:])
    candidate = None
    if not len(centroids):
        return Cells(centroids, centroids)
    for _ in range(max_iter):
        sizes, means, num_reassigned = _run_kmeans_iteration(
            vectors, centroids, candidate and candidate.anchors
        )
        if candidate and num_reassigned <= tolerance * sizes.sum():
            return candidate
        candidate = Cells(centroids, means)
        centroids = _update_centroids(centroids, means)
        for empty_cell in np.flatnonzero(sizes == 0)[: len(spare_seeds)]:
            centroids[empty_cell], candidate = spare_seeds.pop(), None
    raise RuntimeError(f"the cells have not settled after {max_iter} passes")
