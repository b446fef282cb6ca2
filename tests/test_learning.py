from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from noteloom.functions.matrices import unit_rows
from noteloom.operators.learning import missing_links
from noteloom.schemas import NOTES, SECTIONS
from noteloom.sources.workspace import read_table
from tests import by_hand
from tests.support import load, settings, collect_sorted_tuples


def load_usable_vectors(data_dir: str) -> dict[str, list]:
    sections = sorted(load(data_dir, SECTIONS), key=lambda section: section["id"])
    return {s["id"]: s["embedding"] for s in sections if by_hand.usable(s["embedding"])}


def held_out(note_id: str) -> bool:
    return by_hand.md5(note_id)[0] in "012"


def group_suggestions_by_note(rows: list[tuple]) -> dict[str, list]:
    """Group sorted (note, rank, suggestion) rows, asserting consecutive ranks and no duplicates."""
    suggestions = defaultdict(list)
    for note_id, rank, suggestion, *_ in rows:
        assert (
            rank == len(suggestions[note_id]) + 1
            and suggestion not in suggestions[note_id]
        )
        suggestions[note_id].append(suggestion)
    return suggestions


def load_note_tags(data_dir: str) -> dict[str, set[str]]:
    note_vectors = by_hand.note_vectors(data_dir)
    tags = {}
    for note in load(data_dir, NOTES):
        value = (by_hand.parse_json_object(note["properties"]) or {}).get("tags")
        raw_tags = value if isinstance(value, list) else [value]
        if note["id"] in note_vectors:
            tags[note["id"]] = {tag.lower() for tag in raw_tags if isinstance(tag, str)}
    return tags


def split_edges(data_dir: str) -> tuple[set, set]:
    edges = {
        (a, b)
        for a, targets in by_hand.build_link_graph(data_dir).items()
        for b in targets
    }
    held_out_edges = {(a, b) for a, b in edges if by_hand.md5(a + b)[0] == "0"}
    return edges - held_out_edges, held_out_edges


def test_suggests_links_when_all_initial_candidates_are_already_linked(spark):
    ids = [f"n{n:02}" for n in range(31)]
    angles = np.linspace(0, 1.5, 31, dtype=np.float32)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    notes = pa.table({"id": ids, "file_path": ids})
    edges = pa.table({"src": ids[:1] * 20, "dst": ids[1:21]})
    vectors = pa.table({"note_id": ids, "embedding": list(unit_vectors)})
    dfs = map(spark.createDataFrame, (notes, edges, vectors))
    result = missing_links.suggest_links(
        *dfs, 10, missing_links.CandidateConfig(20, 0.95, 10), 2
    )
    assert group_suggestions_by_note(collect_sorted_tuples(result)) == {
        ids[0]: ids[21:]
    }


def test_hub_links_are_sharded_across_rows(spark):
    sources = spark.range(3).toDF("src")
    with settings(spark, {missing_links.LISTED_LINKS.name: 100}):
        links = spark.range(1, 5000).selectExpr("0L AS src", "id AS dst")
        shards = collect_sorted_tuples(
            missing_links._shard_queries(sources, links), "src", "skipped"
        )
    assert Counter(src for src, _ in shards) == {0: 50, 1: 1, 2: 1}
    assert max(len(skipped) for _, skipped in shards) < 150
    assert sorted(
        dst for src, skipped in shards if src == 0 for dst in skipped
    ) == list(range(5000))


@pytest.mark.parametrize("listed_links", [1000, 3])
def test_link_suggestions_rank_every_unlinked_note(spark, monkeypatch, listed_links):
    weights = dict(cosine=1.0, same_folder=0.2, popularity=-0.1, links_back=-0.3)
    weights |= dict(nearness=0.0, leads_folder=0.0, leads_vault=0.5)
    monkeypatch.setattr(missing_links, "_learn", lambda _: weights)
    ids = [f"n{n:02}" for n in range(40)]
    unit_vectors = unit_rows(np.random.default_rng(3).normal(size=(40, 4))).astype(
        np.float32
    )
    unit_vectors[-2:] = 0
    # The first note is a hub: it links to its nearest neighbors, and most other notes link to it.
    links = {(0, n) for n in np.argsort(-unit_vectors @ unit_vectors[0])[1:28]} | {
        (n, 0) for n in range(1, 30)
    }
    backlinks = Counter(dst for _, dst in links)

    def score(a: int, b: int) -> float:
        adjustment = 0.5 * (b == 0) - 0.3 * ((b, a) in links)
        return (
            adjustment
            + unit_vectors[a] @ unit_vectors[b]
            + 0.2 * (a % 3 == b % 3)
            - 0.1 * np.log1p(backlinks[b])
        )

    def get_top_suggestions(a: int) -> list[str]:
        unlinked = [b for b in range(40) if b != a and (a, b) not in links]
        return [ids[b] for b in sorted(unlinked, key=lambda b: -score(a, b))[:10]]

    paths = [f"{n % 3}/{n}.md" for n in range(40)]
    notes = pa.table({"id": ids, "file_path": paths})
    edges = pa.Table.from_pylist([{"src": ids[a], "dst": ids[b]} for a, b in links])
    vectors = pa.table({"note_id": ids[:-2], "embedding": list(unit_vectors[:-2])})
    dfs = map(spark.createDataFrame, (notes, edges, vectors))
    with settings(spark, {missing_links.LISTED_LINKS.name: listed_links}):
        result = missing_links.suggest_links(
            *dfs, 10, missing_links.CandidateConfig(12, 0.95, 1), 4
        )
    assert group_suggestions_by_note(collect_sorted_tuples(result)) == {
        ids[a]: get_top_suggestions(a) for a in range(30)
    }
