"""Write cost of a sync that incrementally updates the cosine index."""

from noteloom.plans import indexing
from noteloom.schemas import NOTE_REQUESTS, NOTES, SEARCH_REQUESTS, VAULT_FILES
from tests.support import recorded_writes, collect_sorted_tuples
from tests.test_sync import file


def test_merged_notes_are_written_once(spark, tables):
    tables.put(NOTES, [{"id": "a", "file_path": "a.md", "content": "old"}])
    tables.put(VAULT_FILES, [file("b.md", "new")])
    tables.put(SEARCH_REQUESTS, [{"query_id": 1, "query_text": "new"}])
    tables.put(NOTE_REQUESTS, [])
    with recorded_writes() as writes:
        hits_df = indexing.ann_index_follow(spark, tables.dir, count=1)
    path_by_stage = dict(collect_sorted_tuples(hits_df, "stage", "file_path"))
    assert path_by_stage == {"built": "a.md", "synced": "b.md", "deleted": "b.md"}
    assert sum({"content", "status"} <= set(write.columns) for write in writes) == 1
