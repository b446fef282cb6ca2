"""Tests for the change feed, request queue and export against pure-Python reference results."""

import json
import random
import re
from pathlib import Path

import numpy as np
import pytest

from noteloom.operators.sections import EmbeddingConfig
from noteloom.plans import embedding, serving
from noteloom.plans.upkeep_sql import CONSTRAINT_VIOLATIONS
from noteloom.schemas import NOTE_REQUESTS, NOTES, RELATIONSHIPS, SECTIONS, VAULT_FILES
from noteloom.sources.workspace import Workspace
from tests import by_hand, fakes
from tests.support import (
    assert_same_rows,
    load,
    timestamp_at_minute,
    stop_before_write,
    collect_sorted_tuples,
)
from tests.test_shared_store import note
from tests.test_sync import file

TABLES = (NOTES, SECTIONS, RELATIONSHIPS)
EDGE_VALUE_COLUMNS = (
    "start_node_id",
    "start_node_title",
    "end_node_id",
    "end_node_title",
    "context",
)


def expected_edges(source: dict, notes) -> list[dict]:
    notes_by_title = by_hand.index_notes_by_title(notes)
    edges = []
    for link in (
        by_hand.links(source["content"] or "") if source["title"] is not None else ()
    ):
        target = notes_by_title.get(link["target"].lower(), {"title": link["target"]})
        start_fields = {
            "start_node_id": source.get("id"),
            "start_node_title": source["title"],
        }
        end_fields = {
            "end_node_id": target.get("id"),
            "end_path": target.get("file_path"),
        }
        edges.append(
            {**link, **start_fields, **end_fields, "end_node_title": target["title"]}
        )
    return edges


def expected_items(notes: dict[str, dict]) -> dict[tuple, tuple]:
    """Map each note, edge and section key to its new text, target path and other compared values."""
    items = {}
    for path, note_row in notes.items():
        items["notes", path, 0] = note_row["title"], None, note_row["content"]
        for edge in expected_edges(note_row, notes.values()):
            columns = (
                "end_node_title",
                "end_path",
                "start_node_title",
                "context",
                "section",
            )
            items["relationships", path, edge["match_start"]] = tuple(
                map(edge.get, columns)
            )
        for order, text in enumerate(by_hand.split_into_sections(note_row)):
            if text and text.split():
                items["note_embeddings", path, order] = text, None
    return items


def read_stored_rows(spark, store_dir: str) -> list[list[tuple]]:
    return [
        collect_sorted_tuples(Workspace(spark, store_dir).read(spec)) for spec in TABLES
    ]


def test_interrupted_or_repeated_sync_emits_each_change_exactly_once(
    spark, tables, tmp_path
):
    def run_sync() -> list[tuple]:
        feed = serving.vault_change_feed(
            spark, tables.dir, store_dir=tables.store, recipe=config
        )
        return collect_sorted_tuples(feed)

    config = EmbeddingConfig(
        embedder=fakes.make_hosted_embedder(log=tmp_path / "calls")
    )
    tables.put(
        NOTES, [note("a", "[[b]] [[new]]"), note("b", "same"), note("c", "[[a]]")]
    )
    tables.put(VAULT_FILES, [file("b.md", "same"), file("new.md", "")])
    with stop_before_write(RELATIONSHIPS._replace(name="vault_changes")):
        run_sync()
    (tmp_path / "calls").write_text("")
    with stop_before_write(RELATIONSHIPS):
        run_sync()
    assert run_sync() == [
        ("note_embeddings", "b.md", 0, "update", "b", None),
        ("note_embeddings", "new.md", 0, "insert", "new", None),
        ("notes", "b.md", 0, "update", "b", None),
        ("notes", "new.md", 0, "insert", "new", None),
        ("relationships", "a.md", 0, "update", "b", "b.md"),
        ("relationships", "a.md", 6, "update", "new", "new.md"),
    ]
    assert (
        run_sync() == []
        and Workspace(spark, tables.store).read(serving.CHANGES).count() == 6
    )
    assert sorted((tmp_path / "calls").read_text().split()) == ["b", "new"]


def serve_sequentially(data_dir: str) -> tuple[list, ...]:
    """Process requests sequentially and return the responses and final notes, sections and edges."""
    notes, sections, edges = (load(data_dir, spec) for spec in TABLES)
    requests = {
        (r["requested_at"], r["request_id"]): r for r in load(data_dir, NOTE_REQUESTS)
    }
    responses = []
    for _, request in sorted(requests.items()):
        kind, matched_note = request["request_kind"], None
        if kind in ("lookup", "relink") and request["title"] is not None:
            matched_note = by_hand.index_notes_by_title(notes).get(
                request["title"].strip().lower()
            )
        elif kind in ("inspect", "delete"):
            matched_note = next(
                (row for row in notes if row["id"] == request["note_id"]), None
            )
        if not matched_note:
            responses.append((request["request_id"], None, None, None, None))
            continue
        note_id = matched_note["id"]
        if kind == "relink":
            edges = [
                e for e in edges if e["start_node_id"] != note_id
            ] + expected_edges(matched_note, notes)
        section_note_ids = [
            s["note_id"]
            for s in sections
            if request["section_type"] in (None, s["type"])
        ]
        start_ids, end_ids = (
            [edge[f"{side}_node_id"] for edge in edges] for side in ("start", "end")
        )
        counts = [ids.count(note_id) for ids in (section_note_ids, start_ids, end_ids)]
        responses.append((request["request_id"], note_id, *counts))
        if kind == "delete":
            notes = [row for row in notes if row is not matched_note]
            sections = [
                section for section in sections if section["note_id"] != note_id
            ]
            edges = [
                e
                for e in edges
                if note_id not in (e["start_node_id"], e["end_node_id"])
            ]
    return sorted(responses), notes, sections, edges


def assert_served(spark, data_dir: str, store_dir: str) -> None:
    responses, notes, sections, edges = serve_sequentially(data_dir)
    assert (
        collect_sorted_tuples(
            serving.serve_note_requests(spark, data_dir, store_dir=store_dir)
        )
        == responses
    )
    workspace = Workspace(spark, data_dir, store_dir)
    assert_same_rows(workspace.read(NOTES), notes)
    assert_same_rows(workspace.read(SECTIONS).select("id"), sections)
    assert_same_rows(workspace.read(RELATIONSHIPS).select(*EDGE_VALUE_COLUMNS), edges)
    assert len(set(collect_sorted_tuples(workspace.read(RELATIONSHIPS), "id"))) == len(
        edges
    )
    assert workspace.rejects("request").read().count() == sum(
        not row[1] for row in responses
    )


def test_serves_duplicate_titles_after_restart_with_new_requests(spark, tables):
    rng = random.Random(4)
    titles = ["A", "a", "B", "C", "D"]
    texts = [
        " ".join(f"[[{title}]]" for title in rng.choices(titles, k=4))
        for _ in range(16)
    ]
    notes = [
        {**note(f"n{n}", text), "title": rng.choice(titles)}
        for n, text in enumerate(texts)
    ]
    requests = [
        {
            "request_id": request_id,
            "request_kind": rng.choices(
                ["lookup", "relink", "inspect", "delete"], [2, 6, 3, 1]
            )[0],
            "title": rng.choice(titles),
            "note_id": rng.choice(notes)["id"],
            "requested_at": timestamp_at_minute(request_id // 3),
        }
        for request_id in range(260)
    ]
    for spec, rows in zip(
        TABLES, (notes, [{"id": "s", "note_id": "n1", "type": "title"}], [])
    ):
        tables.put(spec, rows)
        Workspace(spark, tables.dir, tables.store).adopt(spec)
    tables.put(NOTE_REQUESTS, requests[:150])
    with stop_before_write(NOTES):
        serving.serve_note_requests(spark, tables.dir, store_dir=tables.store)
    tables.put(NOTE_REQUESTS, requests)
    assert_served(spark, tables.dir, tables.store)


def format_copy_field(value: object) -> str:
    if value is None:
        return r"\N"
    if hasattr(value, "strftime"):
        return f"{value:%Y-%m-%d %H:%M:%S.%f}+00"
    return re.sub(r"[\\\t\n\r]", lambda match: repr(match[0])[1:-1], str(value))


def test_second_export_loads_only_its_own_files(spark, tables):
    json_cases = {"a": '{"k": 1, "k": 2}', "b": "NaN", "c": "", "d": '"x"'}
    notes = [
        {**note(name, "\\.\t\r\n"), "properties": text}
        for name, text in json_cases.items()
    ]
    section = {"type": "title", "raw_content": "", "embedding": [0.1, -1e-30]}
    tables.put(NOTES, [*notes, note("e", "made up\0")])
    tables.put(SECTIONS, [{**section, "id": name, "note_id": name} for name in "ae"])
    tables.put(RELATIONSHIPS, [])
    for _ in range(2):
        serving.database_export(spark, tables.dir, store_dir=tables.store, dimension=2)
    rejects = Workspace(spark, tables.dir, tables.store).rejects("export").read()
    reasons = [
        ("b", "bad_json"),
        ("c", "bad_json"),
        ("e", "nul"),
        ("e", "unloadable_note"),
    ]
    assert collect_sorted_tuples(rejects, "item_key", "reason") == reasons
    latest_export = max(Path(tables.store, serving.EXPORTS).iterdir())
    script = (latest_export / serving.LOAD_SCRIPT).read_text()
    copy_commands = re.findall(r"\\copy \S+ \((.*)\) FROM '(.*)'", script)
    loaded = [
        dict(zip(columns.split(", "), line.split("\t"), strict=True))
        for columns, path in copy_commands
        for line in (latest_export / path).read_text().splitlines()
    ]
    assert [row["id"] for row in loaded] == ["a", "d", "a"] and "vector(2)" in script
    assert (loaded[0]["content"], loaded[2]["embedding"]) == (
        r"\\.\t\r\n",
        "[0.1,-1.0E-30]",
    )
    with pytest.raises(ValueError, match="schema"):
        serving.database_export(spark, tables.dir, schema='x"; --')
