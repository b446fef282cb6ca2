import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from noteloom.llm.top_k import BLOCK_BYTES, quantize, top_inner_products
from noteloom.scaling.sizes import QUERY_BATCH_BYTES
from tests.llm.support import (
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import recorded_writes, settings, find_shuffles

VECTOR_SCHEMA = "vec_id long, embedding array<long>"
RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query_vector in queries:
        scores = [
            (sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query_vector)
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        hits += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        ]
    return sort_rows(hits)


@pytest.mark.parametrize(
    "largest, bins", [(2, 4), (300, 1024), (1_518_500_249, 1 << 16)]
)
def test_matches_brute_force_across_tiles_with_many_ties(spark, largest, bins):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(200)]
    vectors += [[largest] * 4] * 100
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -50))
    with settings(spark, {BLOCK_BYTES.name: "3000"}):
        queries_df = table(spark, VECTOR_SCHEMA, rows[::4])
        candidates_df = table(spark, VECTOR_SCHEMA, rows)
        hits_df = top_inner_products(queries_df, candidates_df, 5, bins)
        assert collect_sorted_tuples(hits_df, *RESULT_COLUMNS) == brute_force_top_k(
            rows[::4], rows, 5
        )


def test_candidates_are_not_shuffled_and_broadcasts_respect_size_limit(
    spark, monkeypatch
):
    rng = random.Random(1)
    sc = spark.sparkContext
    broadcast_sizes = []
    rows = [(n, [rng.randint(-100, 100) for _ in range(16)]) for n in range(300)]
    original_broadcast = sc.broadcast
    monkeypatch.setattr(
        sc,
        "broadcast",
        lambda value: broadcast_sizes.append(value.nbytes) or original_broadcast(value),
    )
    conf = {QUERY_BATCH_BYTES.name: 8000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, conf), recorded_writes() as writes:
        vectors_df = table(spark, VECTOR_SCHEMA, rows)
        hits_df = top_inner_products(vectors_df, vectors_df, 3, bins=1 << 12)
        candidates_df, _grouped_queries_df, *pass_dfs = writes
        shuffle_columns = [
            columns for columns, _ in find_shuffles(candidates_df, *pass_dfs, hits_df)
        ]
    assert collect_sorted_tuples(hits_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows, rows, 3
    )
    assert any("bin" in columns for columns in shuffle_columns)
    assert all("query_id" in columns for columns in shuffle_columns)
    assert not any({"id", "vector"} <= columns for columns in shuffle_columns)
    assert len(broadcast_sizes) >= 6 and max(broadcast_sizes) <= 8000


@pytest.mark.parametrize("edge", [2**7, 2**15, 2**31])
def test_scores_are_exact_at_integer_type_boundaries(spark, edge):
    queries = [(0, [edge - 1])]
    rows = [(1, [edge]), (2, [edge - 1]), (3, [-edge])]
    hits_df = top_inner_products(
        table(spark, VECTOR_SCHEMA, queries), table(spark, VECTOR_SCHEMA, rows), 3
    )
    assert collect_sorted_tuples(hits_df, *RESULT_COLUMNS) == brute_force_top_k(
        queries, rows, 3
    )


def test_raises_when_score_overflows_long(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [2**31] * 4), (2, [2**31] * 4)])
    with pytest.raises(PythonException, match="does not fit a long"):
        top_inner_products(vectors_df, vectors_df, 1).collect()


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [0, 0]), (3, [-4, 1]), (4, [7]), (5, []), (6, [])]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None])]
    vectors_df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, [*valid_rows, valid_rows[0], *invalid_rows])
    )
    expected = brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 5)
    assert (
        collect_sorted_tuples(
            top_inner_products(vectors_df, vectors_df, 5), *RESULT_COLUMNS
        )
        == expected
    )


def test_self_matches_can_be_included(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [3]), (2, [1])])
    hits_df = top_inner_products(vectors_df, vectors_df, 1, exclude_own=False)
    assert collect_sorted_tuples(hits_df, *RESULT_COLUMNS) == [
        (1, 1, 1, 9),
        (2, 1, 1, 3),
    ]


def test_quantize_rounds_down_and_rejects_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0039], [], None, [None], [float("nan")], [-float("inf")]]
    quantized_df = table(spark, "vector array<float>", zip(vectors)).select(
        quantize(F.col("vector"), 256)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_empty_tables(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert top_inner_products(empty_df, vectors_df, 5).collect() == []
    assert top_inner_products(vectors_df, empty_df, 5).collect() == []
