"""Per-task memory usage when clustering synthetic vectors."""

import numpy as np
import pyarrow as pa

from noteloom.functions.matrices import to_vectors, unit_rows
from noteloom.operators.search import balls, tree
from tests.costs import measure_peak_memory


def test_branch_clustering_avoids_float64_copy():
    vectors = np.random.default_rng(0).standard_normal((170_000, 64), np.float32)
    table = pa.table(
        {"embedding": to_vectors(vectors), "draw": -np.arange(len(vectors))}
    )
    centroids, peak_bytes = measure_peak_memory(
        lambda: balls.fit_centroids(tree._to_shuffled_points(table, balls.COSINE), 8)
    )
    assert peak_bytes < 2 * vectors.nbytes
    assert np.array_equal(
        centroids, balls.fit_centroids(unit_rows(vectors[::-1].astype(float)), 8)
    )
