import random
from collections import Counter
from itertools import accumulate

import pytest

from noteloom.llm.mixing import TOLERANCE, assign_cyclic_weights, plan_mix
from tests.llm.support import (
    sort_rows,
    preserves_conflicting_columns,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import settings

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {}
    while True:
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        scale = (budget - sum(targets.values())) / sum(uncapped.values())
        capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(7)
    sources = ["b"] * 500 + ["a"] * 20 + ["Z"] * 150 + ["é"] * 260 + [None] * 200
    return [(n, "w " * rng.randint(1, 60), source) for n, source in enumerate(sources)]


def build_mix_plan(spark, docs: list[tuple], **options):
    docs_df = with_conflicting_columns(table(spark, DOCS, docs))
    return plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), 1.5, 2, **options
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    return build_mix_plan(spark, docs)


def test_sources_meet_redistributed_targets(docs, mix):
    sizes, allocated = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(text.split())
    weights = {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total())
    rows = mix.allocation().collect()
    for row in rows:
        _, text, source = docs[row.doc_id]
        assert (row.size, row.source_size) == (len(text.split()), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        allocated[source] += row.taken
    assert len(rows) == len(docs)
    assert all(abs(allocated[source] - targets[source]) < 60 for source in sizes)
    assert 0 <= 1.5 * sizes.total() - allocated.total() < 60


def test_every_prefix_preserves_source_proportions(mix):
    rows = mix.documents().collect()
    sizes = [len(row.text.split()) for row in rows]
    assert [row.mix_offset for row in rows] == [0, *accumulate(sizes)][:-1]
    totals, running_totals = Counter(), Counter()
    for row, size in zip(rows, sizes):
        totals[row.source] += size
    for row, size in zip(rows, sizes):
        running_totals[row.source] += size
        progress = running_totals.total() / totals.total()
        assert all(
            abs(running_totals[source] - progress * totals[source]) < 120
            for source in totals
        )
    assert preserves_conflicting_columns(rows)


def test_schedule_matches_reference_and_long_document_does_not_starve_source(spark):
    docs = [
        (0, "w\n" * 30_000, "b"),
        *((n, "w " * 100, "ab"[n % 6 == 0]) for n in range(1, 600)),
    ]
    mix = build_mix_plan(spark, docs)
    queued_rows = mix.queue.orderBy("draw").collect()
    schedule = []
    for source in "ab":
        queue = [row for row in queued_rows if row.source.name == source]
        offset = 0
        for row in queue * 2:
            remaining = row.target - offset
            tolerance = TOLERANCE * row.target
            size = int(remaining) if row.size > remaining > tolerance else row.size
            if remaining >= 1 and size <= remaining + tolerance:
                schedule.append(
                    ((offset + size) / row.target, source, row.doc.id, size)
                )
            offset += row.size
    schedule.sort()
    end_offsets = accumulate(size for *_, size in schedule)
    expected = [
        entry[2:] for entry, end in zip(schedule, end_offsets) if end <= 1.5 * 89_900
    ]
    rows = mix.documents().collect()
    assert [(row.doc_id, len(row.text.split())) for row in rows] == expected
    for source, target in {row.source.name: row.target for row in queued_rows}.items():
        allocated = sum(len(row.text.split()) for row in rows if row.source == source)
        assert allocated == pytest.approx(target, rel=TOLERANCE)


def test_single_document_source_is_truncated_to_meet_target(spark):
    docs_df = table(spark, DOCS, [(1, " a\tb\n\nc d e f ", "s")])
    mix = plan_mix(docs_df, table(spark, WEIGHTS, [("s", 1)]), 1.5, 2)
    assert [row.text for row in mix.documents().collect()] == [
        " a\tb\n\nc d e f ",
        " a\tb\n\nc",
    ]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, docs, mix):
    expected = collect_sorted_tuples(mix.allocation(), "doc_id", "taken")
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted_tuples(
                build_mix_plan(spark, docs[::-1]).allocation(), "doc_id", "taken"
            )
            == expected
        )
    assert (
        collect_sorted_tuples(
            build_mix_plan(spark, docs, seed=1).allocation(), "doc_id", "taken"
        )
        != expected
    )


def test_edge_case_rows_when_budget_exceeds_available_data(spark):
    docs = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "a\xa0b", "s"),
        (2, None, "s"),
        (3, " ", "t"),
    ]
    docs += [(4, "w " * 200_000, "s"), (5, "unweighted", "u"), (6, "unwanted", "v")]
    weights_df = table(spark, WEIGHTS, [("s", 1), ("t", 1), ("v", 0), ("absent", 9)])
    mix = plan_mix(table(spark, DOCS, docs), weights_df, budget_share=5, max_repeats=2)
    expected = [(1, 4), (1, 4), (None, 2), (2, 0), (3, 0), (4, 400_000), (5, 0), (6, 0)]
    assert collect_sorted_tuples(mix.allocation(), "doc_id", "taken") == sort_rows(
        expected
    )
    assert Counter(row.doc_id for row in mix.documents().collect()) == {
        1: 4,
        None: 2,
        4: 2,
    }


def test_empty_table(spark):
    assert build_mix_plan(spark, []).allocation().collect() == []
