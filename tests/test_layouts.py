"""Tests for stored table layouts: single-pass writes, shuffle-free joins and partition pruning."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from noteloom.operators.note_store import NoteStore
from noteloom.operators.sections import EmbeddingConfig
from noteloom.plans import browsing, embedding, streams
from noteloom.plans.browsing_sql import SECTIONS_BY_NOTE
from noteloom.scaling import sizes
from noteloom.schemas import (
    FILE_VERSIONS,
    NOTE_REQUESTS,
    NOTES,
    RELATIONSHIPS,
    SECTIONS,
    VAULT_FILES,
)
from noteloom.sources.layouts import BUCKET_BYTES
from noteloom.sources.workspace import Workspace
from noteloom.streaming import saves
from tests import fakes
from tests.support import (
    assert_same_rows,
    count_files_read,
    load,
    plan_of,
    recorded_writes,
    collect_dicts,
    run_sql,
    scanned_columns,
    settings,
    shuffled_columns,
    collect_sorted_tuples,
)
from tests.test_shared_store import save

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def list_table_files(
    workspace: Workspace, table_name: str, pattern: str = "**/*.parquet"
) -> list[Path]:
    return list(Path(workspace.store_dir, table_name).glob(pattern))


def write_folder(root: Path, names: range, text: str) -> str:
    root.mkdir()
    for name in names:
        (root / f"{name}.md").write_text(text)
    return str(root)


def test_failed_note_retains_existing_sections_without_reembedding(spark, tables):
    tables.put(NOTES, [{"id": name, "content": name} for name in ("fine", "refuse")])
    tables.put(SECTIONS, [{"id": "s", "note_id": "refuse", "raw_content": "earlier"}])
    config = EmbeddingConfig(embedder=fakes.make_hosted_embedder())
    with recorded_writes() as writes:
        sections_df = embedding.embeddings_build(spark, tables.dir, recipe=config)
    assert collect_sorted_tuples(sections_df, "raw_content") == [
        ("earlier",),
        ("fine",),
    ]
    assert sum("Arrow" in plan_of(write) for write in writes) == 1


def test_sections_are_bucketed_without_shuffling_vectors(spark, sample_dir, tables):
    with settings(spark, {BUCKET_BYTES.name: 40_000}), recorded_writes() as writes:
        embedding.embeddings_build(spark, sample_dir, store_dir=tables.store)
    workspace = Workspace(spark, sample_dir, tables.store)
    title_files = list_table_files(
        workspace, SECTIONS.name, "**/outcome=accepted/kind=title/*/*.parquet"
    )
    assert len(title_files) == workspace.table(SECTIONS).buckets() > 1
    assert "embedding" not in shuffled_columns(*writes)


@pytest.fixture(scope="class")
def workspace(spark, sample_dir, tmp_path_factory):
    """Yield a workspace whose sample tables each have many buckets and a post-snapshot upsert."""
    workspace = Workspace(spark, sample_dir, str(tmp_path_factory.mktemp("laid_out")))
    with settings(spark, {BUCKET_BYTES.name: 25_000, sizes.SMALL_INPUT_BYTES.name: 0}):
        for spec in (NOTES, SECTIONS, RELATIONSHIPS):
            table = workspace.adopt(spec)
            table.upsert(table.read().limit(2))
        yield workspace


class TestSingleNotes:
    def ask(self, workspace, requests: list[dict]):
        requests_df = workspace.spark.createDataFrame(requests, NOTE_REQUESTS.ddl)
        workspace.write(NOTE_REQUESTS, requests_df.coalesce(1))
        return browsing.sections_by_note(workspace.spark, workspace.store_dir)

    def test_results_match_unbucketed_table(self, workspace, sample_dir):
        result_df = self.ask(workspace, load(sample_dir, NOTE_REQUESTS))
        assert_same_rows(result_df, run_sql(sample_dir, SECTIONS_BY_NOTE).to_pylist())

    def test_one_request_reads_one_partition(self, workspace, sample_dir):
        section = next(
            row for row in load(sample_dir, SECTIONS) if row["type"] == "title"
        )
        request = {"request_kind": "inspect", "note_id": section["note_id"]}
        result_df = self.ask(workspace, [{**request, "section_type": "title"}])
        assert section["id"] in [row["section_id"] for row in collect_dicts(result_df)]
        assert (
            "dynamicpruning" in plan_of(result_df)
            and len(list_table_files(workspace, SECTIONS.name)) > 16
        )
        assert count_files_read(result_df, f"{SECTIONS.name}/0000000001") == 1

    def test_micro_batch_reads_only_the_bucket_for_its_path(
        self, workspace, sample_dir
    ):
        note = load(sample_dir, NOTES)[7]
        batch_df = workspace.spark.sql("SELECT ? AS file_path", [note["file_path"]])
        notes_table = workspace.table(NOTES)
        state_df = saves._get_path_state(
            batch_df, saves.get_latest_saves_table(notes_table), notes_table
        )
        assert [row["note"]["id"] for row in collect_dicts(state_df)] == [note["id"]]
        assert count_files_read(state_df, f"{NOTES.name}/0000000001") == 1

    def test_lookups_by_any_key_return_matching_rows_and_prune_files(
        self, spark, workspace, sample_dir
    ):
        store = NoteStore(workspace)
        notes = load(sample_dir, NOTES)
        edges = load(sample_dir, RELATIONSHIPS)
        sections = load(sample_dir, SECTIONS)
        target_ids = [edge["end_node_id"] for edge in edges]
        note = next(n for n in notes if n["title"] and target_ids.count(n["id"]) == 2)
        same_title_notes = [
            n for n in notes if (n["title"] or "").lower() == note["title"].lower()
        ]

        def filter_by_note_id(rows: list[dict], column: str) -> list[dict]:
            return [row for row in rows if row[column] == note["id"]]

        for lookup, key, spec, expected in [
            (store.notes_at, note["file_path"], NOTES, [note]),
            (store.notes_with_ids, note["id"], NOTES, [note]),
            (store.notes_titled, note["title"].lower(), NOTES, same_title_notes),
            (
                store.sections_of,
                note["id"],
                SECTIONS,
                filter_by_note_id(sections, "note_id"),
            ),
            (
                store.edges_from,
                note["id"],
                RELATIONSHIPS,
                filter_by_note_id(edges, "start_node_id"),
            ),
            (
                store.edges_to,
                note["id"],
                RELATIONSHIPS,
                filter_by_note_id(edges, "end_node_id"),
            ),
        ]:
            result_df = lookup(spark.sql("SELECT ? AS key", [key]))
            assert sorted(row["id"] for row in collect_dicts(result_df)) == sorted(
                r["id"] for r in expected
            )
            num_files_read = count_files_read(result_df, f"{spec.name}/0000000001")
            assert 0 < num_files_read <= len(list_table_files(workspace, spec.name)) / 4

    def test_streaming_update_to_hub_note_reads_only_its_partitions(
        self, spark, workspace, tables
    ):
        store = NoteStore(workspace)
        hub_key_df = spark.sql("SELECT 'home' AS key")
        assert (
            store.claims_to(hub_key_df).count()
            and store.ends_named(hub_key_df).count() > 100
        )
        tables.deliver(FILE_VERSIONS, [save(1, "Home.md", "# Home\n[[Nowhere]]")])
        with recorded_writes() as writes:
            streams.stream_vault_refresh(
                spark, tables.dir, store_dir=workspace.store_dir
            )
        for spec in (SECTIONS, RELATIONSHIPS):
            snapshot = f"{spec.name}/0000000001"
            (scan_df,) = [
                write for write in writes if scanned_columns([write], snapshot)
            ]
            assert collect_dicts(scan_df)
            assert (
                0
                < count_files_read(scan_df, snapshot)
                <= len(list_table_files(workspace, spec.name)) / 4
            )
