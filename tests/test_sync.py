import json

import pytest

from noteloom.plans import refresh
from noteloom.plans.upkeep import constraint_violations
from noteloom.schemas import (
    NOTES,
    RELATIONSHIPS,
    RUN_METRICS,
    SEARCH_REQUESTS,
    SECTIONS,
    VAULT_FILES,
)
from noteloom.sources.workspace import Workspace
from tests import by_hand
from tests.support import (
    load,
    timestamp_at_minute,
    stop_before_write,
    collect_sorted_tuples,
)


def file(path: str, content: str, minute: int = 0) -> dict:
    timestamps = {
        "file_created_at": timestamp_at_minute(minute),
        "file_modified_at": timestamp_at_minute(minute),
    }
    return {"file_path": path, "content": content.encode(), **timestamps}


def expected_merged_notes(data_dir: str) -> list[dict]:
    stored = by_hand.load_stored_notes(data_dir)
    merged = {
        path: {**n, "status": "kept", "kept_id": n["id"]} for path, n in stored.items()
    }
    for path, incoming in by_hand.load_accepted_files(data_dir).items():
        if existing := stored.get(path):
            preserved = {
                "kept_id": existing["id"],
                "file_created_at": existing["file_created_at"],
            }
            merged[path] = {**incoming, **preserved, "status": "updated"}
        else:
            merged[path] = {**incoming, "kept_id": None, "status": "inserted"}
    return list(merged.values())


def test_restarted_full_refresh_matches_uninterrupted_run(spark, tables):
    tables.put(
        VAULT_FILES, [file("a.md", "# Alpha\n[[b]] [[a]]"), file("b.md", "[[alpha]]")]
    )
    baseline = Workspace(spark, tables.dir)
    refresh.vault_refresh_all(spark, tables.dir, store_dir=baseline.store_dir)
    with stop_before_write(SECTIONS):
        refresh.vault_refresh_all(spark, tables.dir, store_dir=tables.store)
    refresh.vault_refresh_all(spark, tables.dir, store_dir=tables.store)

    restarted = Workspace(spark, tables.store)
    for spec in (NOTES, RELATIONSHIPS, SECTIONS):
        assert collect_sorted_tuples(restarted.read(spec)) == collect_sorted_tuples(
            baseline.read(spec)
        )
    assert constraint_violations(spark, tables.store).isEmpty()
    metrics = set(collect_sorted_tuples(restarted.read(RUN_METRICS)))
    assert {("link", "edges_dangling", 1), ("embed", "rejects", 0)} <= metrics
