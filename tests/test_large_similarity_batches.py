"""Nearest neighbors for batches too large to broadcast, using unclustered synthetic vectors."""

import numpy as np
import pytest

from noteloom.operators.search.descent import (
    EXACT_REACH,
    DEFAULT_REACH,
    find_similar_notes,
)
from noteloom.scaling.sizes import QUERY_BATCH_BYTES
from tests.costs import NO_BROADCAST, count_rows_shuffled_by_steps, step_sizes
from tests.support import recorded_writes, settings, collect_sorted_tuples
from tests.test_tree import (
    VECTOR_DIMENSION,
    make_clustered_vectors,
    branch_size_conf,
    make_vectors_df,
)


@pytest.mark.parametrize(
    "reach, batch_bytes, recall",
    [(DEFAULT_REACH, 60_000, 0.95), (EXACT_REACH, 25_000, 1)],
)
def test_each_branch_emits_only_top_k_per_note(
    spark, tmp_path, reach, batch_bytes, recall
):
    vectors = make_clustered_vectors(600, 100.0)
    notes_df = make_vectors_df(spark, "note_id", "embedding", vectors)
    conf = {**branch_size_conf(400), QUERY_BATCH_BYTES.name: batch_bytes}
    with settings(spark, conf), step_sizes(tmp_path) as step_row_counts:
        pairs = collect_sorted_tuples(
            find_similar_notes(notes_df, notes_df, 5, VECTOR_DIMENSION, reach),
            "note_id",
            "related_id",
        )
    exact_neighbors = np.argsort(-vectors @ vectors.T)[:, 1:6]
    assert len(set(pairs)) == len(pairs) == 5 * 600
    assert (
        np.mean(
            [related_id in exact_neighbors[note_id] for note_id, related_id in pairs]
        )
        >= recall
    )
    assert max(step_row_counts) <= 600 * 6 * 5


def test_query_vectors_are_not_replicated_per_probed_branch(spark):
    vectors = make_clustered_vectors(600, 100.0)
    vectors[::30] = vectors[0]
    notes_df = make_vectors_df(spark, "note_id", "embedding", vectors)
    conf = {**branch_size_conf(150), **NO_BROADCAST, QUERY_BATCH_BYTES.name: 60_000}
    with settings(spark, conf):
        with recorded_writes() as steps:
            result_df = find_similar_notes(
                notes_df, notes_df, 5, VECTOR_DIMENSION, EXACT_REACH
            )
        # Up to four shuffles per note: three joins (for its home branch, block and score
        # threshold), plus one to route it to its home branch.
        assert 0 < count_rows_shuffled_by_steps(steps, "vector") <= 4 * 600
    cosines = (vectors @ vectors.T / np.linalg.norm(vectors, axis=1)).round(9)
    np.fill_diagonal(cosines, -np.inf)
    exact_neighbors = np.sort(np.argsort(-cosines, kind="stable")[:, :5])
    expected = [
        (note_id, related_id)
        for note_id in range(600)
        for related_id in exact_neighbors[note_id]
    ]
    assert collect_sorted_tuples(result_df, "note_id", "related_id") == expected
