import numpy as np
import pytest
from pyspark.sql import DataFrame

from noteloom.functions.matrices import to_matrix, unit_rows
from noteloom.llm.crowds import BLOCK_ROWS, find_dense_bridges
from noteloom.llm.embedding_dedup import estimate_recall, cluster_embeddings
from noteloom.llm.neighbour_graph import NNDescentConfig, NeighbourGraph
from noteloom.llm.sketches import is_within_error_margin, with_sketches
from tests.llm.support import (
    sort_rows,
    find_component_ids,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import settings

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def exact_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(normalized), dtype=bool)


def make_clusters(rng: np.random.Generator, *specs: tuple[int, float]) -> np.ndarray:
    """Generate a Gaussian cluster around a random centre for each (size, noise) spec."""
    clusters = [
        rng.normal(size=32) + noise * rng.normal(size=(size, 32))
        for size, noise in specs
    ]
    return np.concatenate(clusters).astype(np.float32)


def make_borderline_pairs(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate vector pairs with a cosine similarity 1e-5 above or below 0.93."""
    planes = np.linalg.qr(rng.normal(size=(count, 32, 2))).Q
    cosines = 0.93 + rng.choice([-1e-5, 1e-5], size=(count, 1))
    rotated = cosines * planes[:, :, 0] + np.sqrt(1 - cosines**2) * planes[:, :, 1]
    return np.concatenate([planes[:, :, 0], rotated]).astype(np.float32)


def make_nodes_df(spark, vectors: np.ndarray) -> DataFrame:
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    rows = [
        (node, vector, norms[node], 0) for node, vector in enumerate(vectors.tolist())
    ]
    schema = "node long, vector array<float>, norm double, space long"
    return with_sketches(table(spark, schema, rows))


def test_clusters_of_all_sizes_match_brute_force(spark):
    rng = np.random.default_rng(11)
    specs = [
        (500, 0.05),
        (300, 0.24),
        (40, 0.0),
        (25, 0.1),
        *[(2, 0.2)] * 100,
        *[(1, 0)] * 400,
    ]
    vectors = np.concatenate(
        [make_clusters(rng, *specs), make_borderline_pairs(rng, 60)]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = exact_adjacency_matrix(vectors, labels)
    component_ids = find_component_ids(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), root, n == root)
        for n, root in component_ids.items()
    ]
    vectors_df = table(
        spark, VECTOR_SCHEMA, zip(component_ids, vectors.tolist(), labels.tolist())
    )
    with settings(spark, {BLOCK_ROWS.name: "100"}):
        result_df = cluster_embeddings(vectors_df, 0.93, label_col="label")
        assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(expected)


def test_finds_edges_leaving_dense_cluster(spark):
    rng = np.random.default_rng(15)
    axes = np.eye(32)
    radius = 0.05
    edge_angle = np.arccos(0.9301)

    def rotate(start: np.ndarray, direction: np.ndarray, angle: float) -> np.ndarray:
        return np.cos(angle) * start + np.sin(angle) * direction

    directions = unit_rows(rng.normal(size=(3000, 30))) @ axes[2:]
    # Each outlier is adjacent to one member of the first dense cluster; one edge bridges the two clusters.
    parts = [
        rotate(axes[0], directions[:2000], radius),
        rotate(
            rotate(axes[0], axes[1], edge_angle + 2 * radius), directions[2000:], radius
        ),
        rotate(axes[0], directions[:20], radius + edge_angle),
        *[rotate(axes[0], axes[1:2], angle) for angle in (radius, radius + edge_angle)],
        rotate(axes[0], directions[20:25], radius + np.arccos(0.9299)),
        axes[:1],
    ]
    vectors = np.concatenate(parts).astype(np.float32)
    labels = (np.arange(len(vectors)) == len(vectors) - 1).astype(int)
    adjacency = exact_adjacency_matrix(vectors, labels)
    component_ids = [0] * 3022 + list(range(3022, len(vectors)))
    expected = [
        (n, int(adjacency[n].sum()), root, n == root)
        for n, root in enumerate(component_ids)
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    with settings(spark, {BLOCK_ROWS.name: "400"}):
        actual = collect_sorted_tuples(
            cluster_embeddings(vectors_df, 0.93, label_col="label"), *RESULT_COLUMNS
        )
    assert len(set(expected) - set(actual)) == 0 and len(actual) == len(expected)


def test_dense_cluster_with_zero_centroid_searches_entire_space(spark):
    schema = (
        "node long, space long, vector array<float>, component long, crowded boolean"
    )
    rows = [
        (1, 0, [1, 0], 1, True),
        (2, 0, [-1, 0], 1, True),
        (3, 0, [-0.96, 0.28], 3, False),
    ]
    rows += [
        (4, 0, [0, 1], 4, True),
        (5, 1, [1, 0], 5, False),
        (6, 0, [0.28, 0.96], 6, True),
    ]
    members_df = table(spark, schema, rows).selectExpr("*", "1D AS norm")
    with settings(spark, {BLOCK_ROWS.name: "1"}):
        assert collect_sorted_tuples(
            find_dense_bridges(members_df, 0.93), "src", "dst"
        ) == [(1, 3), (4, 6), (6, 4)]


def test_nn_descent_recovers_missed_edges_and_grows_full_neighbour_lists(spark):
    vectors = np.random.default_rng(12).normal(size=(1000, 4)).astype(np.float32)
    adjacency = exact_adjacency_matrix(vectors, np.zeros(len(vectors)))
    graph = NeighbourGraph(
        make_nodes_df(spark, vectors), 0.93, NNDescentConfig(4, trees=2, leaf_rows=6)
    )
    graph.plant_forest(seed=0)
    assert graph.links().count() < 0.6 * adjacency.sum() / 2
    graph.descend()
    edges = graph.links().collect()
    assert len(edges) > 0.98 * adjacency.sum() / 2
    assert all(adjacency[edge.src, edge.dst] for edge in edges)
    assert {8, 16, 32} <= {len(row.neighbours) for row in graph.lists.collect()}


@pytest.mark.parametrize("threshold", [0.1, 0.93, 0.9999])
def test_sketches_only_misclassify_pairs_within_error_margin(spark, threshold):
    vectors = (np.random.default_rng(14).normal(size=(1000, 3)) * [1, 2, 9]).astype(
        np.float32
    )
    nodes = make_nodes_df(spark, vectors).orderBy("node").toArrow()
    exact, sketches = (
        unit_rows(to_matrix(nodes[name])) for name in ("vector", "sketch")
    )
    cosines = sketches @ sketches.T
    misclassified = (cosines >= threshold) != (exact @ exact.T >= threshold)
    (within_margin,) = is_within_error_margin(
        cosines[None], np.asarray(nodes["slack"])[None], threshold
    )
    assert misclassified.any() and within_margin[misclassified].all()
    assert within_margin.mean() < 0.02


def test_recall_audit_reports_missed_edges(spark):
    vectors = make_clusters(np.random.default_rng(13), *[(2, 0.2)] * 300)
    adjacency = exact_adjacency_matrix(vectors, np.zeros(len(vectors)))
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )
    low_recall_config = NNDescentConfig(
        neighbours=1, trees=1, leaf_rows=2, max_forests=1
    )
    with pytest.warns(UserWarning, match="audited links"):
        rows = cluster_embeddings(vectors_df, 0.93, low_recall_config).collect()
    assert rows[0].recall == pytest.approx(
        sum(row.n_links for row in rows) / adjacency.sum()
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    expected = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (2, [1, 0], 1),
        (2, [1, 0], 1),
        (1, [3e38, 1e30], 1),
        (None, [1e-40, -0.0], 1),
    ]
    expected += [
        (2, 3, 1, False),
        (2, 3, 1, False),
        (1, 3, 1, True),
        (None, 3, 1, False),
    ]
    rows += [(3, [1, 0], 2), (4, [1, 0], None), (5, [1, 0], None), (6, [1, 0, 0], 1)]
    rows += [(7, [1], 1), (8, [1, None, 0], 1)]
    expected += [(n, 0, n, True) for n in (3, 4, 5, 6, 7, 8)]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    assert collect_sorted_tuples(
        cluster_embeddings(vectors_df, 0.93, label_col="label"), *RESULT_COLUMNS
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert cluster_embeddings(table(spark, VECTOR_SCHEMA, []), 0.93).collect() == []


@pytest.mark.parametrize("threshold, expected", [(0.9, 0.0), (0.999, None)])
def test_recall_is_zero_or_undefined_for_graph_without_edges(
    spark, threshold, expected
):
    vectors = np.eye(30)
    vectors[1, 0] = 5
    rows = [(node, 0, vector.tolist(), 1, 0) for node, vector in enumerate(vectors)]
    schema = "node long, space long, vector array<double>, copies long, n_links long"
    nodes_df = table(spark, schema, rows)
    assert (
        estimate_recall(nodes_df, nodes_df, threshold, sample_rows=8, seed=0)
        == expected
    )
