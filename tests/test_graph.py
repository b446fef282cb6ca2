from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from noteloom.operators.graph import communities
from noteloom.plans import graph as jobs
from noteloom.plans.graph_sql import CO_CITED_NOTES
from noteloom.schemas import NOTES, RELATIONSHIPS
from tests import by_hand
from tests.support import assert_same_rows, load, run_sql, collect_sorted_tuples


def put_graph(tables, num_nodes: int, edges: list[tuple[int, int]]) -> None:
    """Write a graph, hashing node IDs so that their order is independent of its structure."""
    ids = [by_hand.md5(str(node)) for node in range(num_nodes)]
    tables.put(NOTES, [{"id": note_id, "file_path": note_id} for note_id in ids])
    tables.put(
        RELATIONSHIPS,
        [{"start_node_id": ids[src], "end_node_id": ids[dst]} for src, dst in edges],
    )


def build_undirected_graph(data_dir: str) -> dict[str, set[str]]:
    graph = by_hand.build_link_graph(data_dir)
    for src, dst in [(src, dst) for src in graph for dst in graph[src]]:
        graph[dst].add(src)
    return graph


def expected_components(data_dir: str) -> list[tuple]:
    graph = build_undirected_graph(data_dir)
    components = {}
    for note in sorted(graph):
        if note not in components:
            members = by_hand.bfs_distances(graph, note)
            components.update(dict.fromkeys(members, (note, len(members))))
    return sorted((note, *component) for note, component in components.items())


def expected_hops(data_dir: str) -> list[tuple]:
    graph = by_hand.build_link_graph(data_dir)
    in_neighbors = defaultdict(list)
    for src in sorted(graph):
        for dst in graph[src]:
            in_neighbors[dst].append(src)
    hops = by_hand.bfs_distances(
        graph, min(graph, key=lambda note: (-len(in_neighbors[note]), note))
    )

    def find_predecessor(note: str) -> str | None:
        return next(
            (n for n in in_neighbors[note] if n in hops and hops[n] + 1 == hops[note]),
            None,
        )

    return sorted((note, hops.get(note), find_predecessor(note)) for note in graph)


def modularity(graph: dict[str, set[str]], labels: dict[str, str]) -> float:
    total_degree = sum(map(len, graph.values()))
    volumes = Counter()
    for note, neighbors in graph.items():
        volumes[labels[note]] += len(neighbors)
    internal_degree = sum(
        labels[src] == labels[dst] for src in graph for dst in graph[src]
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_hops_and_components_match_reference_on_long_chains(spark, tables):
    one_way_edges = list(pairwise(range(400)))
    two_way_edges = list(pairwise(range(399, 700)))
    reverse_edges = [(dst, src) for src, dst in two_way_edges]
    hub_edges = [(node, 0) for node in range(700, 710)]
    put_graph(
        tables,
        712,
        one_way_edges
        + two_way_edges
        + reverse_edges
        + hub_edges
        + [(50, 90), (300, 20)],
    )
    assert collect_sorted_tuples(jobs.link_hops(spark, tables.dir)) == expected_hops(
        tables.dir
    )
    assert collect_sorted_tuples(
        jobs.link_components(spark, tables.dir)
    ) == expected_components(tables.dir)


def test_community_detection_skips_converged_nodes_in_later_iterations(
    spark, tables, monkeypatch
):
    triangle_edges = [(n, n - n % 3 + (n + 1) % 3) for n in range(300)]
    put_graph(tables, 300, triangle_edges)
    active_counts = []
    original_unsettled = communities._unsettled

    def record_active_count(*args):
        active_counts.append((nodes_df := original_unsettled(*args)).count())
        return nodes_df

    monkeypatch.setattr(communities, "_unsettled", record_active_count)
    sizes = collect_sorted_tuples(
        jobs.link_communities(spark, tables.dir), "community_size"
    )
    # A level may terminate while 5% of its nodes are still changing community.
    assert sizes.count((3,)) >= 285 and max(sizes) == (3,)
    assert active_counts and max(active_counts) < 150


def test_approximate_reach_is_within_ten_percent(spark, large_dir):
    graph = by_hand.build_link_graph(large_dir)
    exact = {note: len(by_hand.bfs_distances(graph, note, limit=3)) for note in graph}
    estimated = dict(collect_sorted_tuples(jobs.link_reach_approx(spark, large_dir)))
    assert estimated.keys() == exact.keys()
    assert (
        np.mean(
            [abs(estimated[n] - size) <= max(1, size / 10) for n, size in exact.items()]
        )
        >= 0.99
    )
    assert all(estimated[note] == 1 for note in graph if not graph[note])


def test_co_citation_with_index_notes_matches_sql(spark, tables):
    rng = np.random.default_rng(3)
    index_edges = [(0, n) for n in range(900)] + [(1, n) for n in range(860, 1000)]
    index_edges += [(2, n) for n in range(0, 1000, 9)]
    put_graph(
        tables,
        1000,
        index_edges + [(n // 3, rng.integers(1000)) for n in range(9, 2000)],
    )
    expected = run_sql(tables.dir, CO_CITED_NOTES).to_pylist()
    assert_same_rows(jobs.co_cited_notes(spark, tables.dir), expected)


def test_co_citation_avoids_pair_explosion_for_high_out_degree_note(spark, tables):
    put_graph(tables, 100_000, [(0, n) for n in range(100_000)] + [(1, 2), (1, 3)])
    assert collect_sorted_tuples(
        jobs.co_cited_notes(spark, tables.dir), "common_citers"
    ) == [(2,)]
