"""Tag suggestions for batches too large to broadcast, using unclustered synthetic vectors."""

from noteloom.operators.learning.tags import NUM_NEIGHBORS, suggest_tags
from noteloom.operators.search.batch import estimate_row_bytes
from noteloom.scaling.sizes import QUERY_BATCH_BYTES
from tests.costs import count_rows_shuffled_by_steps, step_sizes
from tests.support import recorded_writes, settings, collect_sorted_tuples
from tests.test_tree import VECTOR_DIMENSION, make_clustered_vectors, make_vectors_df


def test_large_batch_returns_same_tags_and_materializes_only_nearest_neighbors(
    spark, tmp_path
):
    tags = [[f"tag{i % 7}"] for i in range(600)]
    notes_df = make_vectors_df(
        spark, "note_id", "embedding", make_clustered_vectors(600, 100.0), tags=tags
    )
    splits = notes_df.filter("note_id < 200"), notes_df.filter("note_id >= 200")
    with settings(spark, {QUERY_BATCH_BYTES.name: 60_000}), step_sizes(
        tmp_path
    ) as step_row_counts:
        suggestions = collect_sorted_tuples(suggest_tags(*splits, 3, VECTOR_DIMENSION))
    assert max(step_row_counts) <= 200 * (NUM_NEIGHBORS + 1)
    assert len(suggestions) == 200 * 3 and suggestions == collect_sorted_tuples(
        suggest_tags(*splits, 3, VECTOR_DIMENSION)
    )


def test_large_tagged_set_is_not_replicated_per_core(spark):
    tags = [[f"tag{i % 7}"] for i in range(50_000)]
    notes_df = make_vectors_df(
        spark, "note_id", "embedding", make_clustered_vectors(50_000, 0.05), tags=tags
    )
    splits = notes_df.filter("note_id < 10000"), notes_df.filter("note_id >= 10000")
    with settings(
        spark, {QUERY_BATCH_BYTES.name: 10_000 * estimate_row_bytes(VECTOR_DIMENSION)}
    ):
        with recorded_writes() as steps:
            assert suggest_tags(*splits, 3, VECTOR_DIMENSION).count() == 10_000 * 3
        # One shuffle for clustering, and one to join with the single block of untagged notes.
        assert 0 < count_rows_shuffled_by_steps(steps, "embedding") <= 2.1 * 40_000
