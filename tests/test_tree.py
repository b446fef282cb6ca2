"""Tests for ball tree construction and search on synthetic vectors around random centroids."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from noteloom.functions.matrices import round_scores, to_vectors, unit_rows
from noteloom.operators.learning import missing_links
from noteloom.operators.search import balls
from noteloom.operators.search.descent import (
    EXACT_REACH,
    SCAN_QUERIES,
    TreeSearch,
    PrunedBatch,
    find_similar_notes,
)
from noteloom.operators.search.index import ENTRIES, NODES, SectionIndex
from noteloom.operators.search.kernels import Ranking
from noteloom.operators.search.tree import BRANCH_BYTES, Tree
from noteloom.scaling import sizes
from noteloom.schemas import NOTES, SEARCH_REQUESTS, SECTIONS
from noteloom.sources.workspace import Workspace
from tests.support import (
    count_files_read,
    recorded_writes,
    collect_dicts,
    scanned_columns,
    settings,
    collect_sorted_tuples,
)
from tests.test_index import recall

VECTOR_DIMENSION = 16


def branch_size_conf(num_rows: int, dimension: int = VECTOR_DIMENSION) -> dict:
    return {BRANCH_BYTES.name: num_rows * (4 * dimension + 128), SCAN_QUERIES.name: 0}


def make_clustered_vectors(count: int, noise: float, seed: int = 0) -> np.ndarray:
    centroids = np.random.default_rng(3).normal(size=(40, VECTOR_DIMENSION))
    rng = np.random.default_rng(seed)
    vectors = unit_rows(
        rng.choice(centroids, count)
        + noise * rng.normal(size=(count, VECTOR_DIMENSION))
    )
    return vectors.astype(np.float32).astype(np.float64)


def make_vectors_df(
    spark, id_column: str, vector_column: str, vectors: np.ndarray, **extra_columns
):
    vector_array = to_vectors(vectors.astype(np.float32))
    return spark.createDataFrame(
        pa.table(
            {
                id_column: range(len(vectors)),
                vector_column: vector_array,
                **extra_columns,
            }
        )
    )


@given(
    arrays(np.float32, (9, 3), elements=st.floats(-(2.0**40), 2.0**40, width=32)),
    st.sampled_from(["SIMILARITY", "COSINE"]),
)
def test_member_scores_never_exceed_exact_bound(values, metric_name):
    metric = getattr(balls, metric_name)
    points = metric.points(values.astype(np.float64))
    members, query_vectors = points[:5], points[4:]
    ball = dict(
        zip(
            balls.BALL.names,
            balls.describe(members, balls.fit_centroids(members, 1)[0]),
        )
    )
    node = pa.Table.from_pylist(
        [{**ball, "embedding": ball["centre"], "is_cell": True}]
    )
    bounds = metric.bounds(
        EXACT_REACH, pa.table({"vector": to_vectors(query_vectors)}), node
    )(np.arange(5))
    distances = np.linalg.norm(query_vectors[:, None] - members, axis=2)
    assert (
        1 - (distances if metric_name == "SIMILARITY" else distances**2 / 2)
        <= bounds + 1e-9
    ).all()


def test_duplicate_vectors_are_split_and_rows_stay_within_ancestor_bounds(spark):
    vectors = make_clustered_vectors(900, 0.3)
    vectors[::3] = vectors[0]
    with settings(spark, branch_size_conf(60)):
        tree, assignments = Tree.grow(
            make_vectors_df(spark, "id", "embedding", vectors),
            balls.SIMILARITY,
            VECTOR_DIMENSION,
        )
    nodes = {node["node"]: node for node in collect_dicts(tree.nodes)}
    cells = dict(collect_sorted_tuples(assignments, "id", "cell"))
    assert (
        len(cells) == 900
        and tree.depth == max(cell.count(".") for cell in cells.values()) > 1
    )
    assert max(Counter(nodes[cell]["parent"] for cell in cells.values()).values()) <= 60
    for row_id, node_id in cells.items():
        while node := nodes.get(node_id):
            distance = np.linalg.norm(vectors[row_id] - node["centre"])
            node_id = node["parent"]
            assert node["inner"] - 1e-12 <= distance <= node["radius"] + 1e-12


def test_exact_search_matches_brute_force_and_prunes_most_branches(spark):
    vectors = make_clustered_vectors(3000, 0.05)
    query_vectors = make_clustered_vectors(200, 0.05, seed=1)
    queries = make_vectors_df(
        spark,
        "query_id",
        "vector",
        query_vectors,
        limit=[5] * 200,
        threshold=[0.93] * 200,
    )
    scores = round_scores(1 - np.linalg.norm(query_vectors[:, None] - vectors, axis=2))
    with settings(
        spark, {**branch_size_conf(200), sizes.QUERY_BATCH_BYTES.name: 20_000}
    ):
        sections = make_vectors_df(spark, "section_id", "embedding", vectors)
        tree_search = PrunedBatch(queries, VECTOR_DIMENSION).descent(sections)
        nearest = collect_sorted_tuples(
            tree_search.nearest(5, Ranking()), "query_id", "rank", "section_id"
        )
        above_threshold = collect_sorted_tuples(
            tree_search.above(None), "query_id", "section_id"
        )
        probed_cells = collect_sorted_tuples(
            tree_search.cells_above(queries.withColumn("root", F.lit("0")))
        )
    top_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert nearest == [
        (q, rank + 1, top_ids[q, rank]) for q in range(200) for rank in range(5)
    ]
    assert above_threshold and above_threshold == list(zip(*np.nonzero(scores > 0.93)))
    query_branch_pairs = {
        (query_id, cell.rpartition(".")[0]) for query_id, cell in probed_cells
    }
    assert len(query_branch_pairs) < 0.15 * 200 * len(
        {branch for _, branch in query_branch_pairs}
    )


def test_link_suggestions_prune_most_pairs_and_match_full_ranking(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(1500, 0.05)
    folders = rng.choice(["a/", "a/", "b/", ""], 1500)
    backlinks = rng.integers(0, 4, 1500)
    targets = make_vectors_df(
        spark, "dst", "embedding", vectors, folder=folders, backlinks=backlinks
    )
    sources = targets.selectExpr("dst AS src", "folder", "embedding AS vector")
    weights = {"cosine": 1.0, "same_folder": 0.3, "popularity": 0.02}
    probed_pair_counts = []

    def rank_candidates() -> list[tuple]:
        links = sources.selectExpr("src", "(src + 1) % 1500 AS dst")
        candidates = missing_links._top_by_baseline_score(
            sources, targets, links, weights, 5, VECTOR_DIMENSION
        )
        window_spec = "PARTITION BY src ORDER BY score DESC, popularity DESC, dst"
        rank = F.expr(f"row_number() OVER ({window_spec})")
        return collect_sorted_tuples(
            candidates.distinct().withColumn("rank", rank).filter("rank <= 5")
        )

    def spy_cells_for_nearest(tree_search: TreeSearch, *args):
        cells = cells_for_nearest(tree_search, *args)
        probed_pair_counts.append(
            cells.join(tree_search._tree.nodes, "node").agg(F.sum("size")).first()[0]
        )
        return cells

    cells_for_nearest = TreeSearch.cells_for_nearest
    full_ranking = rank_candidates()
    monkeypatch.setattr(TreeSearch, "cells_for_nearest", spy_cells_for_nearest)
    with settings(spark, branch_size_conf(1000, VECTOR_DIMENSION + 1)):
        assert rank_candidates() == full_ranking
    assert len(probed_pair_counts) == 2 and sum(probed_pair_counts) < 0.2 * 1500**2
    with settings(
        spark,
        {
            **branch_size_conf(1000, VECTOR_DIMENSION + 1),
            missing_links.LISTED_LINKS.name: 1,
        },
    ):
        assert rank_candidates() == full_ranking


@pytest.mark.parametrize("noise", [0.4, 100.0])
def test_finds_similar_notes_for_clustered_and_unclustered_vectors(spark, noise):
    vectors = make_clustered_vectors(2000, noise)
    notes = make_vectors_df(spark, "note_id", "embedding", vectors)
    with settings(spark, branch_size_conf(700)):
        pairs = collect_sorted_tuples(
            find_similar_notes(notes, notes, 5, VECTOR_DIMENSION),
            "note_id",
            "related_id",
        )
    nearest = np.argsort(-vectors @ vectors.T)[:, 1:6]
    assert len(pairs) == 5 * len(vectors)
    assert (
        np.mean([related_id in nearest[note_id] for note_id, related_id in pairs])
        >= 0.95
    )


class TestStoredIndex:
    @pytest.fixture
    def workspace(self, spark, tables):
        with settings(spark, branch_size_conf(300)):
            yield Workspace(spark, tables.dir, tables.store)

    def put(self, workspace, vectors: np.ndarray, first_id: int = 0) -> dict:
        df = make_vectors_df(workspace.spark, "number", "embedding", vectors)
        df = df.withColumns(
            dict.fromkeys(SECTIONS.columns.keys() - {"embedding"}, F.lit(None))
        )
        table = workspace.table(SECTIONS)
        df = df.withColumn("id", F.col("number") + first_id)
        (table.upsert if table.exists() else table.replace)(df)
        return {
            str(first_id + i): vector for i, vector in enumerate(unit_rows(vectors))
        }

    def search(self, workspace, query_vectors: np.ndarray, *args):
        queries = make_vectors_df(workspace.spark, "query_id", "vector", query_vectors)
        return (
            SectionIndex(workspace, VECTOR_DIMENSION)
            .refresh()
            .search(queries, 10, *args)
        )

    def test_search_prunes_files_and_refresh_reads_only_changed_vectors(
        self, workspace
    ):
        stored = self.put(workspace, make_clustered_vectors(3000, 0.1))
        query_vectors = make_clustered_vectors(2, 0.1, 1)
        hits = self.search(workspace, query_vectors)
        assert (
            recall(
                collect_sorted_tuples(hits),
                dict(enumerate(unit_rows(query_vectors))),
                stored,
                10,
            )
            >= 0.9
        )
        files = list(Path(workspace.table(ENTRIES).path).rglob("*.parquet"))
        assert 0 < count_files_read(hits, ENTRIES.name) <= len(files) / 4

        outliers = unit_rows(
            np.random.default_rng(5)
            .normal(size=(20, VECTOR_DIMENSION))
            .astype(np.float32)
        )
        stored |= self.put(workspace, outliers.astype(np.float64), first_id=2990)
        with recorded_writes() as writes:
            SectionIndex(workspace, VECTOR_DIMENSION).refresh()
        for spec in (SECTIONS, ENTRIES):
            assert "embedding" not in scanned_columns(
                writes, f"{spec.name}/0000000001-snapshot"
            )
        query_vectors = dict(enumerate(unit_rows(outliers.astype(np.float64))))
        assert (
            recall(
                collect_sorted_tuples(self.search(workspace, outliers, EXACT_REACH)),
                query_vectors,
                stored,
                10,
            )
            == 1
        )

    def test_oversized_branch_is_reclustered(self, workspace):
        stored = self.put(workspace, make_clustered_vectors(20, 0.1))
        query_vectors = make_clustered_vectors(30, 0.1, 1)
        SectionIndex(workspace, VECTOR_DIMENSION).refresh()
        stored |= self.put(workspace, make_clustered_vectors(1000, 0.1, 2), first_id=20)
        hits = collect_sorted_tuples(self.search(workspace, query_vectors))
        assert (
            recall(hits, dict(enumerate(unit_rows(query_vectors))), stored, 10) >= 0.9
        )
        branches = (
            workspace.table(NODES)
            .read()
            .filter("is_cell")
            .groupBy("parent")
            .sum("size")
        )
        branch_sizes = [size for _, size in collect_sorted_tuples(branches)]
        assert sum(branch_sizes) == 1020 and max(branch_sizes) <= 300
