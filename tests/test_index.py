from collections import defaultdict

import numpy as np
import pytest
from noteloom.plans import indexing
from noteloom.plans.upkeep_sql import APPLY_SECTION_UPDATES
from noteloom.schemas import NOTE_REQUESTS, SEARCH_REQUESTS, SECTIONS
from noteloom.sources.tables import Table
from tests import by_hand
from tests.support import load, settings, collect_sorted_tuples


def directions(rows: list[dict], key_col: str, vector_col: str) -> dict:
    valid_rows = (
        row for row in rows if by_hand.usable(row[vector_col]) and any(row[vector_col])
    )
    return {row[key_col]: by_hand.unit(row[vector_col]) for row in valid_rows}


def load_query_vectors(data_dir: str) -> dict:
    return directions(load(data_dir, SEARCH_REQUESTS), "query_id", "query_embedding")


def sections_of(data_dir: str) -> dict:
    return directions(load(data_dir, SECTIONS), "id", "embedding")


def recall(
    results: list[tuple], queries: dict, items: dict, k: int, item_filter=None
) -> float:
    """Assert that results are complete, correctly ranked and scored, then return recall@k."""
    hits_by_query, in_top_k = defaultdict(list), []
    for query_id, rank, item_id, cosine in results:
        hits_by_query[query_id].append((rank, -cosine, item_id))
    assert hits_by_query.keys() <= queries.keys()
    matrix = np.array(list(items.values()))
    for query_id, query_vector in queries.items():
        exact_scores = {
            i: c
            for i, c in zip(items, matrix @ query_vector)
            if not item_filter or item_filter(query_id, i)
        }
        ranks = [
            rank
            for rank, *_ in sorted(hits_by_query[query_id], key=lambda hit: hit[1:])
        ]
        assert ranks == list(range(1, min(k, len(exact_scores)) + 1))
        assert len({item_id for *_, item_id in hits_by_query[query_id]}) == len(ranks)
        threshold = min(sorted(exact_scores.values())[-k:], default=0)
        for _, negated_cosine, item_id in hits_by_query[query_id]:
            assert -negated_cosine == pytest.approx(exact_scores[item_id], abs=5.001e-7)
            in_top_k.append(
                by_hand.round_score(exact_scores[item_id])
                >= by_hand.round_score(threshold)
            )
    return np.mean(in_top_k)


def test_index_does_not_depend_on_partitioning(spark, large_dir):
    baseline = collect_sorted_tuples(indexing.ann_search(spark, large_dir))
    conf = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 999,
    }
    with settings(spark, conf):
        assert collect_sorted_tuples(indexing.ann_search(spark, large_dir)) == baseline
    assert (
        recall(baseline, load_query_vectors(large_dir), sections_of(large_dir), 10)
        >= 0.9
    )


def test_unclustered_vectors_get_more_probes(spark, tables):
    random_vectors = np.random.default_rng(1).standard_normal((2050, 64)).tolist()
    tables.put(
        SECTIONS,
        [{"id": str(i), "embedding": v} for i, v in enumerate(random_vectors[50:])],
    )
    tables.put(
        SEARCH_REQUESTS,
        [{"query_id": i, "query_embedding": random_vectors[i]} for i in range(50)],
    )
    results = collect_sorted_tuples(indexing.ann_search(spark, tables.dir))
    assert (
        recall(results, load_query_vectors(tables.dir), sections_of(tables.dir), 10)
        >= 0.9
    )
