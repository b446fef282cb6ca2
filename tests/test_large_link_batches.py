"""Link suggestions for batches too large to broadcast, using unclustered synthetic vectors."""

import numpy as np

from noteloom.functions.matrices import round_scores
from noteloom.operators.learning import missing_links
from noteloom.scaling.sizes import QUERY_BATCH_BYTES
from tests.costs import step_sizes
from tests.support import settings, collect_sorted_tuples
from tests.test_tree import (
    VECTOR_DIMENSION,
    make_clustered_vectors,
    branch_size_conf,
    make_vectors_df,
)


def test_ranks_all_notes_without_materializing_a_row_per_probed_cell(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(600, 100.0)
    note_ids = np.arange(600)
    folders = rng.choice(["a/"] * 8 + ["b/", ""], 600)
    backlinks = rng.integers(0, 4, 600)
    targets_df = make_vectors_df(
        spark, "dst", "embedding", vectors, folder=folders, backlinks=backlinks
    )
    sources_df = targets_df.selectExpr("dst AS src", "folder", "embedding AS vector")
    existing_links_df = sources_df.selectExpr("src", "(src + 1) % 600 AS dst")
    weights = {"cosine": 1.0, "same_folder": 0.3, "popularity": 0.02}
    conf = {
        **branch_size_conf(400, VECTOR_DIMENSION + 1),
        QUERY_BATCH_BYTES.name: 60_000,
    }
    with settings(spark, conf), step_sizes(tmp_path) as step_row_counts:
        result_df = missing_links._top_by_baseline_score(
            sources_df, targets_df, existing_links_df, weights, 5, VECTOR_DIMENSION
        )
        pairs = set(collect_sorted_tuples(result_df, "src", "dst", "score"))
    scores = (
        vectors @ vectors.T
        + 0.3 * (folders[:, None] == folders)
        + 0.02 * np.log1p(backlinks)
    )
    scores[note_ids, note_ids] = scores[note_ids, (note_ids + 1) % 600] = -np.inf
    scores = round_scores(scores)
    top_targets = np.argsort(-scores, kind="stable")[:, :5]
    assert {
        (src, dst, scores[src, dst]) for src in note_ids for dst in top_targets[src]
    } <= pairs
    assert max(step_row_counts) <= 600 * 5 * 5
