"""Tests that a synthetic notes table with fewer buckets than cores is still written by all cores."""

import random
from pathlib import Path

import pytest

from noteloom.plans import serving, streams, upkeep
from noteloom.schemas import FILE_VERSIONS, NOTE_REQUESTS, NOTES
from noteloom.sources.layouts import BUCKET_BYTES
from noteloom.sources.workspace import Workspace
from tests.support import settings, collect_sorted_tuples

JOBS = [serving.serve_note_requests, streams.stream_note_sync, upkeep.cascade_delete]


@pytest.mark.parametrize("job", JOBS)
def test_each_notes_bucket_is_written_by_multiple_tasks(spark, tables, job):
    texts = [random.Random(seed).randbytes(4000).hex() for seed in range(200)]
    notes = [
        {"id": f"{n}", "file_path": f"{n}.md", "content": t}
        for n, t in enumerate(texts)
    ]
    tables.put(NOTES, notes)
    tables.put(NOTE_REQUESTS, [])
    Path(tables.dir, f"{FILE_VERSIONS.name}.parquet").mkdir()
    with settings(spark, {BUCKET_BYTES.name: 1 << 20}):
        job(spark, tables.dir, store_dir=tables.store)
    table = Workspace(spark, tables.dir, tables.store).table(NOTES)
    files = list(Path(table.snapshot_path()).rglob("*.parquet"))
    assert table.buckets() == 2 and len(files) >= min(
        4, spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_tuples(
        table.read().filter("file_path = '7.md'"), "content"
    ) == [(texts[7],)]
