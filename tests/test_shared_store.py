"""Tests for jobs that run sequentially against a shared store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from noteloom.operators.search.index import ENTRIES
from noteloom.operators.sections import EmbeddingConfig
from noteloom.plans import (
    browsing,
    embedding,
    graph,
    indexing,
    linking,
    searching,
    streams,
    upkeep,
)
from noteloom.schemas import (
    FILE_VERSIONS,
    NOTE_REQUESTS,
    NOTES,
    RELATIONSHIPS,
    SEARCH_REQUESTS,
    SECTIONS,
)
from noteloom.sources.workspace import Workspace
from tests import by_hand, fakes
from tests.support import load, timestamp_at_minute, collect_sorted_tuples
from tests.test_index import recall

OUTAGE_RECIPE = EmbeddingConfig(embedder=fakes.make_hosted_embedder(errors=[500] * 60))


def note(name: str, content: str, modified: int = 0) -> dict:
    identifiers = {"id": name, "file_path": f"{name}.md", "title": name.upper()}
    return {
        **identifiers,
        "content": content,
        "file_modified_at": timestamp_at_minute(modified),
    }


def save(version: int, path: str, content: str) -> dict:
    timestamps = dict.fromkeys(
        ["file_created_at", "file_modified_at", "received_at"],
        timestamp_at_minute(version),
    )
    return {
        "version_id": version,
        "file_path": path,
        "content": content.encode(),
        **timestamps,
    }


def put_search_request(tables, text: str) -> None:
    request = {"query_id": 0, "query_embedding": by_hand.hash_embed(text)}
    tables.put(SEARCH_REQUESTS, [{**request, "match_threshold": 0.99}])


def list_table_versions(tables, spec) -> list[Path]:
    return sorted(Path(tables.store, spec.name).glob("0*"))


@pytest.fixture
def run(spark, tables):
    return lambda job, **options: job(
        spark, tables.dir, store_dir=tables.store, **options
    )


@pytest.fixture
def workspace(spark, tables) -> Workspace:
    return Workspace(spark, tables.dir, tables.store)


def test_embedder_outage_preserves_stored_sections(tables, run, workspace):
    tables.put(NOTES, [note("a", "old")])
    run(embedding.embeddings_build, run_time=timestamp_at_minute(1))
    before = collect_sorted_tuples(workspace.read(SECTIONS))
    tables.put(NOTES, [note("a", "new", modified=2)])
    run(embedding.embeddings_build, recipe=OUTAGE_RECIPE)
    run(embedding.embeddings_refresh, recipe=OUTAGE_RECIPE)
    run(embedding.reembed_sections, embedder=OUTAGE_RECIPE.embedder)
    assert (
        run(embedding.hosted_model_embeddings, embedder=OUTAGE_RECIPE.embedder).count()
        == 0
    )
    assert collect_sorted_tuples(workspace.read(SECTIONS)) == before
    assert workspace.rejects("reembed").read().count() == 2


@pytest.mark.parametrize("share, moves", [(0.5, True), (0.4, False)])
def test_partially_failed_reembedding_never_mixes_models(
    tables, run, workspace, share, moves
):
    old_vector = [0.5] * 64
    tables.put(
        SECTIONS,
        [
            {"id": t, "raw_content": t, "embedding": old_vector}
            for t in ("ok", "refuse")
        ],
    )
    run(
        embedding.reembed_sections,
        embedder=fakes.make_hosted_embedder(),
        max_failed_share=share,
    )
    vectors = dict(collect_sorted_tuples(workspace.read(SECTIONS), "id", "embedding"))
    assert vectors == (
        {"ok": [2.0] * 64, "refuse": None}
        if moves
        else {"ok": old_vector, "refuse": old_vector}
    )
    assert workspace.rejects("reembed").read().count() == 1


def test_refresh_backfills_failed_chunk(tables, run):
    tables.put(NOTES, [note("a", "refuse")])
    partial_result = run(
        embedding.embeddings_refresh,
        recipe=EmbeddingConfig(embedder=fakes.make_hosted_embedder()),
    )
    assert collect_sorted_tuples(partial_result, "raw_content") == [("A",)]
    assert collect_sorted_tuples(run(embedding.embeddings_refresh), "raw_content") == [
        ("A",),
        ("refuse",),
    ]


def test_clear_counts_rows_not_yet_in_store(tables, run):
    tables.put(SECTIONS, [{"id": "s"}, {"id": "t"}])
    assert collect_sorted_tuples(run(embedding.embeddings_clear, confirm=True)) == [
        (2, 0)
    ]


def test_incremental_update_writes_only_rows_of_changed_note(tables, run, workspace):
    tables.put(NOTES, [note("a", "[[B]] [[B]]"), note("b", "[[A]]")])
    run(linking.relationships_build)
    run(embedding.embeddings_build, run_time=timestamp_at_minute(1))
    tables.put(NOTES, [note("a", " [[C]]", modified=2), note("b", "[[A]]")])
    tables.put(
        NOTE_REQUESTS, [{"request_id": 1, "request_kind": "relink", "title": "a"}]
    )
    run(linking.relationships_for_titles)
    run(embedding.embeddings_refresh)
    assert collect_sorted_tuples(workspace.read(RELATIONSHIPS), "end_node_title") == [
        ("A",),
        ("C",),
    ]
    for spec, note_id_column in (
        (RELATIONSHIPS, "start_node_id"),
        (SECTIONS, "note_id"),
    ):
        assert set(
            pq.read_table(list_table_versions(tables, spec)[-1])[note_id_column]
            .drop_null()
            .to_pylist()
        ) == {"a"}


def test_readers_see_writes_when_store_is_input_directory(spark, tables):
    tables.put(NOTES, [note("a", ""), note("b", "")])
    tables.put(
        NOTE_REQUESTS, [{"request_id": 1, "request_kind": "delete", "note_id": "a"}]
    )
    upkeep.cascade_delete(spark, tables.dir, store_dir=tables.dir)
    assert browsing.random_notes(spark, tables.dir).count() == 1


def test_out_of_order_save_does_not_overwrite_newer_version_after_batch_job(
    tables, run
):
    tables.put(NOTE_REQUESTS, [])
    tables.deliver(FILE_VERSIONS, [save(2, "a.md", "newer")])
    run(streams.stream_note_sync)
    run(upkeep.cascade_delete)
    tables.deliver(FILE_VERSIONS, [save(1, "a.md", "older")])
    columns = "content", "version_id", "kept_id", "file_created_at"
    assert collect_sorted_tuples(run(streams.stream_note_sync), *columns) == [
        ("newer", 2, None, timestamp_at_minute(1))
    ]


def test_searches_and_graph_jobs_see_streamed_edits(spark, tables, run):
    put_search_request(tables, "see [[Soup]]")
    tables.deliver(FILE_VERSIONS, [save(1, "a.md", "see [[Soup]]")])
    tables.deliver(FILE_VERSIONS, [save(2, "b.md", "# Soup")])
    run(streams.stream_vault_refresh)
    assert collect_sorted_tuples(run(searching.match_notes), "note_path") == [("a.md",)]
    degrees = graph.note_degrees(spark, tables.store)
    assert collect_sorted_tuples(degrees, "notes_out", "notes_in") == [(0, 1), (1, 0)]


def test_small_delete_writes_only_tombstones(tables, run, workspace):
    tables.put(
        NOTES, [note("a", "[[A]] [[B]]"), note("b", "[[A]] [[C]]"), note("c", "[[Z]]")]
    )
    tables.put(
        NOTE_REQUESTS, [{"request_id": 1, "request_kind": "delete", "note_id": "a"}]
    )
    run(linking.relationships_build)
    run(embedding.embeddings_build)
    first_result = collect_sorted_tuples(run(upkeep.cascade_delete))
    edges = collect_sorted_tuples(
        workspace.read(RELATIONSHIPS), "start_node_id", "end_node_id"
    )
    assert edges == [("b", "c"), ("c", None)]
    assert set(collect_sorted_tuples(workspace.read(SECTIONS), "note_id")) == {
        ("b",),
        ("c",),
    }
    tombstones = pq.read_table(list_table_versions(tables, SECTIONS)[-1])
    assert tombstones["raw_content"].to_pylist() == [None, None]
    assert collect_sorted_tuples(run(upkeep.cascade_delete)) == first_result


def test_ann_search_reflects_changes_without_index_rebuild(tables, run, workspace):
    tables.put(NOTES, [note("a", "fox"), note("b", "sea")])
    put_search_request(tables, "tree")
    run(embedding.embeddings_build)
    run(indexing.ann_search)
    tables.put(NOTES, [note("a", "fox"), note("b", "sea"), note("c", "tree")])
    tables.put(
        NOTE_REQUESTS, [{"request_id": 1, "request_kind": "delete", "note_id": "a"}]
    )
    run(embedding.embeddings_refresh)
    run(upkeep.cascade_delete)
    hits = collect_sorted_tuples(run(indexing.ann_search), "section_id")
    assert len(hits) == 4 and hits == collect_sorted_tuples(
        workspace.read(SECTIONS), "id"
    )
    assert [
        path.name.split("-")[1] for path in list_table_versions(tables, ENTRIES)
    ] == ["snapshot", "changes"]


def test_index_maintains_recall_after_build_sync_and_delete(spark, sample_dir):
    initial = by_hand.load_stored_notes(sample_dir)
    synced = initial | by_hand.load_accepted_files(sample_dir)
    deleted_ids = {
        r["note_id"]
        for r in load(sample_dir, NOTE_REQUESTS)
        if r["request_kind"] == "delete"
    }
    remaining = {
        path: n
        for path, n in synced.items()
        if initial.get(path, {"id": ""})["id"] not in deleted_ids
    }
    query_vectors = {
        request["query_id"]: by_hand.unit(by_hand.hash_embed(request["query_text"]))
        for request in load(sample_dir, SEARCH_REQUESTS)
        if (request["query_text"] or "").strip()
    }
    rows = collect_sorted_tuples(indexing.ann_index_follow(spark, sample_dir))
    for stage, notes in {
        "built": initial,
        "synced": synced,
        "deleted": remaining,
    }.items():
        vectors = {
            (path, section["section_order"]): by_hand.unit(section["embedding"])
            for path in notes
            for section in by_hand.sections(notes[path])
        }
        hits = [(*row[1:3], row[3:5], row[5]) for row in rows if row[0] == stage]
        assert recall(hits, query_vectors, vectors, 10) >= 0.9
