"""Reduces vector dimensionality with PCA, using moments aggregated in a single pass."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.functions.matrices import to_matrix, to_vectors
from noteloom.operators.vector_sums import collect_sums, partial_sums, sums_schema
from noteloom.schemas import TableSpec

PROJECTION = TableSpec(
    "vector_projection", {"mean": "array<double>", "directions": "array<array<double>>"}
)


class Projection(NamedTuple):
    """PCA model: the `mean` vector and orthonormal `directions` as rows, by decreasing variance."""

    mean: np.ndarray
    directions: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = {"mean": [self.mean.tolist()], "directions": [self.directions.tolist()]}
        return spark.createDataFrame(pa.table(row))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Projection":
        row = df.first()
        return cls(np.array(row["mean"]), np.array(row["directions"]))

    def apply(self, vector: Column) -> Column:
        """Project a valid vector onto the principal components."""
        mean, components = self

        def project(vectors: pa.Array) -> pa.Array:
            return to_vectors((to_matrix(vectors) - mean) @ components.T)

        return F.arrow_udf(project, "array<double>")(vector)


def fit_projection(
    vectors: DataFrame, dimension: int, num_components: int
) -> Projection:
    """Fit the top `num_components` principal components of valid `embedding` values."""
    if not 1 <= num_components <= dimension:
        raise ValueError(f"cannot reduce {dimension} dimensions to {num_components}")
    size = dimension + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a 1 to each vector so the Gram matrix also holds the sums and the count.
        gram = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [to_matrix(batch["embedding"]), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        yield partial_sums(pa.array(range(size), pa.int32()), gram)

    partials = vectors.select("embedding").mapInArrow(sum_moments, sums_schema("int"))
    gram = collect_sums(partials, size, size)[1]
    moments = gram / max(gram[-1, -1], 1)
    mean = moments[-1, :-1]
    eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors
    components = eigenvectors.T[::-1][:num_components]
    # Eigenvector signs are arbitrary, so normalize them for reproducible results.
    largest = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    return Projection(mean, components * np.sign(largest))
