"""Tests for the data movement a sync incurs when writing changed links to the store."""

from noteloom.plans import serving
from noteloom.schemas import NOTES, VAULT_FILES
from tests.support import plan_of, recorded_writes, collect_sorted_tuples
from tests.test_sync import file


def test_changed_edges_are_written_without_path_join(spark, tables):
    tables.put(
        NOTES,
        [{"id": "a", "file_path": "a.md", "title": "a", "content": "[[a]] [[b]]"}],
    )
    tables.put(VAULT_FILES, [file("a.md", "[[a]]")])
    with recorded_writes() as writes:
        feed_df = serving.vault_change_feed(spark, tables.dir)
    edges = collect_sorted_tuples(
        feed_df.filter("table_name = 'relationships'"), "change_kind", "end_path"
    )
    assert edges == [("delete", None), ("update", "a.md")]
    (written_edges_df,) = [
        df for df in writes if {"context", "_removed"} <= set(df.columns)
    ]
    assert "Join" not in plan_of(written_edges_df)
