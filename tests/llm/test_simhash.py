import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from noteloom.llm.simhash import drop_near_duplicates, cluster_by_simhash
from noteloom.llm.vantage_trees import SHARD_ROWS, find_near_duplicate_edges
from tests.llm.support import (
    TEXT_SCHEMA,
    sort_rows,
    preserves_conflicting_columns,
    find_component_ids,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from tests.support import settings


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [tokens[n : n + 4] for n in range(max(1, len(tokens) - 3))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(3)
    texts = [words(rng, rng.choice([1, 3, 4, 5, 400, 900])) for _ in range(40)]
    texts += [f"{text} {words(rng, 2)}" for text in texts[:25]]
    texts += [
        texts[0].upper(),
        None,
        "",
        " \n",
        "Ä b\xa0c\x1fd",
        "ä b\xa0c\x1fd",
        "la " * 70_000,
    ]
    return list(enumerate(texts))


def expected_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_component_ids(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_clusters_match_brute_force(spark, docs):
    expected = expected_groups(docs)
    edge_cases = [docs[1], (None, docs[2][1]), (None, "all alone")]
    expected += [expected[1], (None, *expected[2][1:])]
    expected += [(None, f"{reference_fingerprint('all alone'):016x}", None)]
    result_df = cluster_by_simhash(
        with_conflicting_columns(table(spark, TEXT_SCHEMA, docs + edge_cases))
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_cluster(spark, docs):
    docs_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, [*docs, *docs[:3], *[(None, "unnamed")] * 2])
    )
    deduplicated = drop_near_duplicates(docs_df).collect()
    component_ids = {(component_id,) for _, _, component_id in expected_groups(docs)}
    assert sort_rows((row.doc_id,) for row in deduplicated) == sort_rows(
        {*component_ids, (None,)}
    )
    assert preserves_conflicting_columns(deduplicated)


@pytest.mark.parametrize(
    "distance, shard_rows", [(4, 100), (4, 10_000), (3, 600), (0, 600)]
)
def test_vp_tree_components_match_brute_force(spark, distance, shard_rows):
    rng = random.Random(distance)

    def flip_random_bits(point: int, count: int, bits: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(bits), count))

    points = [rng.getrandbits(64) for _ in range(1500)]
    points += [
        flip_random_bits(point, rng.choice([distance, distance, distance + 1]))
        for point in points
    ]
    points += [
        flip_random_bits(points[0], rng.randint(1, 6), bits=20) for _ in range(1500)
    ]
    points = np.unique(np.array(points, np.uint64))
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= distance, 1)
    )
    signed_points = points.view(np.int64)
    with settings(spark, {SHARD_ROWS.name: str(shard_rows)}):
        fingerprints_df = table(spark, "fingerprint long", zip(signed_points.tolist()))
        edges = find_near_duplicate_edges(fingerprints_df, distance).collect()
    nodes = signed_points.tolist()
    assert find_component_ids(nodes, edges) == find_component_ids(
        nodes, signed_points[pair_indices].tolist()
    )


def test_empty_table(spark):
    assert cluster_by_simhash(table(spark, TEXT_SCHEMA, [])).collect() == []
