import pytest

from noteloom.plans import upkeep
from noteloom.schemas import (
    LINK_UPDATES,
    NOTES,
    RELATIONSHIPS,
    SECTION_UPDATES,
    SECTIONS,
)
from noteloom.sources.workspace import Workspace
from tests.support import (
    load,
    timestamp_at_minute,
    collect_sorted_tuples,
    vector,
)


def test_pruning_without_a_vault_writes_nothing(spark, tables, tmp_path):
    tables.put(NOTES, [{"id": "a", "file_path": "a.md"}])
    with pytest.raises(FileNotFoundError):
        upkeep.prune_missing_notes(spark, tables.dir, store_dir=tables.store)
    assert not (tmp_path / "store").exists()


def test_invalid_updates_are_written_to_rejects_once(spark, tables):
    def make_update(update_id: int, row_id: str, **values) -> dict:
        keys = {"section_id": row_id, "relationship_id": row_id}
        return {
            "update_id": update_id,
            "issued_at": timestamp_at_minute(0),
            **keys,
            **values,
        }

    updates = [
        make_update(1, "no"),
        make_update(1, "no"),
        make_update(2, "r", embedding=[1], end_node_id="no"),
    ]
    for spec in (SECTION_UPDATES, LINK_UPDATES):
        tables.put(spec, [*updates, make_update(3, "r")])
    for spec in (NOTES, SECTIONS, RELATIONSHIPS):
        tables.put(spec, [{"id": "r"}])
    upkeep.apply_section_updates(spark, tables.dir, store_dir=tables.store)
    upkeep.apply_link_updates(spark, tables.dir, store_dir=tables.store)

    def get_reject_reasons(stage: str) -> list[tuple]:
        rejects = Workspace(spark, tables.dir, tables.store).rejects(stage)
        return collect_sorted_tuples(rejects.read(), "item_key", "reason")

    assert get_reject_reasons("section_update") == [
        ("1", "unknown_section"),
        ("2", "bad_vector"),
    ]
    assert get_reject_reasons("link_update") == [
        ("1", "unknown_relationship"),
        ("2", "unknown_end_note"),
    ]


def test_constraint_violations_reports_duplicate_keys_and_null_required_columns(
    spark, tables
):
    paths = [
        ("a", "x.md"),
        ("a", "x.md"),
        ("b", "x.md"),
        ("c", None),
        ("d", None),
        ("e", "X.md"),
    ]
    section = {
        "id": "s",
        "note_id": "e",
        "type": "title",
        "raw_content": "",
        "embedding": vector(),
    }
    tables.put(NOTES, [{"id": note_id, "file_path": path} for note_id, path in paths])
    tables.put(SECTIONS, [section, section, {**section, "id": "t", "note_id": None}])
    tables.put(
        RELATIONSHIPS, [{"id": "r", "start_node_id": "e", "start_node_title": "E"}]
    )
    assert collect_sorted_tuples(upkeep.constraint_violations(spark, tables.dir)) == [
        ("note_embeddings", "s", "duplicate_id"),
        ("note_embeddings", "t", "null_required"),
        ("notes", "a", "duplicate_id"),
        ("notes", "a", "duplicate_path"),
        ("notes", "b", "duplicate_path"),
        ("notes", "c", "null_required"),
        ("notes", "d", "null_required"),
        ("relationships", "r", "null_required"),
    ]
