"""Per-task output of a folder-filtered search over many cells of synthetic vectors."""

import numpy as np
import pyarrow as pa

from noteloom.functions.matrices import to_vectors
from noteloom.operators.search.descent import BY_COSINE
from noteloom.operators.search.kernels import best_rows
from tests.test_tree import make_clustered_vectors


def test_top_k_is_selected_per_block_not_per_cell():
    vectors = make_clustered_vectors(400, 1.0)
    cells = [f"0.{i // 10}" for i in range(400)]
    items = {"item_id": range(400), "embedding": to_vectors(vectors), "cell": cells}
    items = pa.table({**items, "note_path": ["Work/a.md", "Home.md"] * 200})
    query = {"vector": to_vectors(vectors[:1]), "limit": [3], "folder_path": ["Work/"]}
    result_batches = best_rows(
        pa.table({**query, "cells": [cells[::10]]}), items, BY_COSINE
    )
    expected_rows = 2 * np.argsort(-vectors[::2] @ vectors[0])[:3]
    assert [row for batch in result_batches for row in batch.rows] == list(
        expected_rows
    )
