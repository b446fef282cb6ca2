from pathlib import Path

import pytest

from noteloom.plans import streams
from noteloom.scaling import sizes
from noteloom.schemas import FILE_VERSIONS, NOTES
from noteloom.streaming import activity, saves
from tests import by_hand
from tests.support import (
    assert_same_rows,
    load,
    timestamp_at_minute,
    collect_dicts,
    settings,
    collect_sorted_tuples,
)


def winners(data_dir: str) -> list[dict]:
    return [
        sorted_saves[-1]
        for sorted_saves in by_hand.load_saves_by_path(data_dir).values()
    ]


def test_small_batches_against_large_tables_match_single_batch(spark, sample_dir):
    conf = {sizes.SMALL_INPUT_BYTES.name: 200_000}
    for job in (streams.stream_note_sync, streams.stream_relationships):
        with settings(spark, conf):
            incremental_rows = collect_dicts(job(spark, sample_dir, batches=2))
        assert_same_rows(job(spark, sample_dir, batches=1), incremental_rows)


def save(version: int, modified: float, content: bytes = b"") -> dict:
    timestamps = dict.fromkeys(
        ["file_created_at", "file_modified_at", "received_at"],
        timestamp_at_minute(modified),
    )
    return {
        "version_id": version,
        "file_path": "a.md",
        "content": content,
        **timestamps,
    }


def test_out_of_order_save_does_not_restore_links(spark, tables):
    tables.put(NOTES, [])
    for event in (save(1, 10, b"[[A]]"), save(3, 30, b"none"), save(2, 20, b"[[B]]")):
        tables.deliver(FILE_VERSIONS, [event])
        links = streams.stream_relationships(spark, tables.dir, store_dir=tables.store)
        assert links.count() == (event["version_id"] == 1)


def test_late_redelivery_is_deduplicated_without_state_store(spark, tables):
    first_save = save(1, 0)
    later_save = save(2, 5 * 24 * 60)
    for batch in ([first_save], [later_save], [first_save, save(3, 1)], [later_save]):
        tables.deliver(FILE_VERSIONS, batch)
        counts = streams.stream_edit_activity(spark, tables.dir, store_dir=tables.store)
    assert collect_sorted_tuples(counts.select("saves", "notes_edited")) == [
        (1, 1),
        (2, 1),
    ]
    checkpoint = Path(tables.store, activity.EDIT_ACTIVITY.name, "checkpoint")
    assert checkpoint.exists() and not (checkpoint / "state").exists()


def test_late_save_merges_two_sessions(spark, tables):
    tables.deliver(FILE_VERSIONS, [save(1, 0), save(2, 60)])
    assert (
        streams.stream_edit_sessions(spark, tables.dir, store_dir=tables.store).count()
        == 2
    )
    tables.deliver(FILE_VERSIONS, [save(3, 30), save(1, 0)])
    sessions = streams.stream_edit_sessions(spark, tables.dir, store_dir=tables.store)
    assert collect_sorted_tuples(sessions) == [
        ("a.md", timestamp_at_minute(0), timestamp_at_minute(60), 3, 2)
    ]
