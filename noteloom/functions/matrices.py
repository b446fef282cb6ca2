"""Convert batches of vectors between Arrow and NumPy within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from noteloom.functions.vectors import SCORE_DECIMALS

SCORE_STEP = 10.0**-SCORE_DECIMALS

_SCORES_PER_BATCH = 1_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length vectors to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def to_vectors(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Convert the rows of `matrix` to Arrow lists, with nulls where `missing` is true."""
    if missing is None:
        missing = np.zeros(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(~missing) * matrix.shape[1]])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix[~missing].ravel(), mask=pa.array(missing)
    )


def batch_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Return row slices for computing a score matrix in batches of bounded size."""
    batch_size = max(1, _SCORES_PER_BATCH // num_cols)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores with SQL semantics: half away from zero, and no negative zero."""
    scale = 10.0**SCORE_DECIMALS
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0


def find_run_starts(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the start index of each run of equal `keys`."""
    key_changed = np.asarray(pc.not_equal(keys[1:], keys[:-1]), dtype=bool)
    return np.flatnonzero(np.concatenate([[True], key_changed]))
