import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from noteloom.llm.offers import CandidatePairs, pack_candidates, merge_offers

THRESHOLD = 0.9
COSINES = st.sampled_from([-0.5, 0.1, 0.8, THRESHOLD, 0.95])
TASKS = st.lists(
    st.lists(st.tuples(st.integers(0, 4), COSINES, st.integers(0, 9))), min_size=1
)


def make_pairs(rows: list[tuple], fresh: bool = True) -> CandidatePairs:
    return CandidatePairs.joined(
        CandidatePairs(*(np.array([value]) for value in (*row, fresh))) for row in rows
    )


def merged(
    candidate_batches: list[pa.RecordBatch], most: int, batch_rows: int
) -> list[dict]:
    sorted_batches = (
        pa.Table.from_batches(candidate_batches).sort_by("node").to_batches(batch_rows)
    )
    return pa.Table.from_batches(
        merge_offers(sorted_batches, THRESHOLD, most)
    ).to_pylist()


@settings(deadline=None, database=None)
@given(TASKS, st.integers(1, 4), st.integers(1, 5))
def test_merge_keeps_top_k_candidates_regardless_of_batching(tasks, most, batch_rows):
    max_cosines = defaultdict(dict)
    for node, cosine, neighbour in sorted(row for rows in tasks for row in rows):
        max_cosines[node][neighbour] = cosine
    candidate_batches = [
        pack_candidates(make_pairs(rows), THRESHOLD, most) for rows in tasks
    ]
    neighbour_lists = merged(candidate_batches, most, batch_rows)
    assert [row["node"] for row in neighbour_lists] == list(max_cosines)
    for row in neighbour_lists:
        ranking = sorted(
            (
                (cosine, neighbour)
                for neighbour, cosine in max_cosines[row["node"]].items()
            )
        )
        expected = ranking[::-1][:most]
        assert [
            (entry["cosine"], entry["other"]) for entry in row["neighbours"]
        ] == expected
        assert (
            row["links"]
            == row["new"]
            == sum(cosine >= THRESHOLD for cosine, _ in expected)
        )


def test_packing_truncates_hints_but_keeps_edges_and_uncertain_pairs():
    cosines = [0.1, 0.2, 0.3, math.nan, math.nan, 0.91, 0.92, 0.93]
    pairs = make_pairs(
        [(7, cosine, neighbour) for neighbour, cosine in enumerate(cosines)] * 2
    )
    (row,) = pack_candidates(pairs, THRESHOLD, most=1).to_pylist()
    assert [entry["cosine"] for entry in row["entries"]] == [
        0.93,
        0.92,
        0.91,
        None,
        None,
    ]
    assert len(row["hints"]) == 16


def test_rediscovered_neighbour_is_not_marked_fresh():
    existing = pack_candidates(make_pairs([(1, 0.95, 2)], fresh=False), THRESHOLD, 4)
    incoming = pack_candidates(make_pairs([(1, 0.95, 2), (1, 0.92, 3)]), THRESHOLD, 4)
    (row,) = merged([incoming, existing], 4, batch_rows=1)
    assert [entry["fresh"] for entry in row["neighbours"]] == [False, True]
    assert (row["links"], row["new"]) == (2, 1)
