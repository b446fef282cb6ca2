import os
from itertools import chain
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from noteloom.schemas import TableSpec
from noteloom.sources.tables import Table
from noteloom.sources.vault import scan_vault
from tests.support import collect_sorted_tuples

# Synthetic test data, including the corrupted files.
FILES = {
    ".trash/a.md": b"hidden",
    "_templates/deep/er/b.md": b"one\r\ntwo\rthree",
    "empty.md": b"",
    "My Dir/é 100%.md": b"\xef\xbb\xbfmarked",
    "folder.md/inner.md": b"inside",
    "A.MD": b"other extension",
    "b.txt": b"other extension",
    "latin.md": b"caf\xe9",
    "nul.md": b"a\0b",
}

PAIRS = TableSpec("pairs", {"key": "string", "value": "int"}, key=("key",))


@pytest.fixture
def vault(tmp_path: Path) -> Path:
    for name, content in FILES.items():
        (tmp_path / "vault" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "vault" / name).write_bytes(content)
    return tmp_path / "vault"


@pytest.mark.parametrize("as_uri", [False, True])
def test_listing_is_distributed_when_per_task_limit_is_reached(spark, vault, as_uri):
    scanned = scan_vault(
        spark, vault.as_uri() if as_uri else str(vault), "", names_per_task=1
    )
    assert collect_sorted_tuples(scanned, "file_path", "content") == sorted(
        FILES.items()
    )


@pytest.mark.parametrize("as_uri", [False, True])
def test_manifest_replaces_directory_listing(spark, vault, as_uri):
    def scan(*paths: str | None) -> list[tuple]:
        manifest = spark.createDataFrame(
            [(path,) for path in paths], "file_path string"
        )
        scanned = scan_vault(
            spark, vault.as_uri() if as_uri else str(vault), manifest=manifest
        )
        return collect_sorted_tuples(scanned, "file_path", "content")

    rows = scan(".trash/a.md", "empty.md", "empty.md", "gone.md", "b.txt", None)
    assert rows == [(".trash/a.md", b"hidden"), ("empty.md", b""), ("gone.md", None)]
    assert scan() == []
    with pytest.raises(ValueError, match="inside the vault"):
        scan("empty.md", "../other.md")


def test_empty_vault_returns_no_files_and_missing_vault_raises(spark, tmp_path):
    assert scan_vault(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        scan_vault(spark, str(tmp_path / "gone"))


@pytest.mark.parametrize("first_rows, rewritten", [(0, True), (20_000, False)])
def test_upsert_replaces_all_rows_for_key_across_compaction(
    spark, tables, first_rows, rewritten
):
    table = Table(spark, tables.store, PAIRS, compact_after=3)
    assert not table.exists() and table.read().isEmpty()
    initial_data = [("a", -1), *((str(i), i) for i in range(first_rows))]
    table.replace(spark.createDataFrame(initial_data, PAIRS.ddl))
    snapshot = table.snapshot_path()
    expected = {row[0]: [row] for row in initial_data}
    for batch_id, keys in enumerate(["aab", "bc", "cc", "a", "d"]):
        rows = [(key, batch_id) for key in keys]
        table.upsert(spark.createDataFrame(rows, PAIRS.ddl), batch_id=batch_id)
        expected.update({key: [row for row in rows if row[0] == key] for key in keys})
        assert collect_sorted_tuples(table.read()) == sorted(
            chain.from_iterable(expected.values())
        )
    assert table.has_batch(0) and not table.has_batch(5)
    assert (table.snapshot_path() != snapshot) == rewritten


def test_failed_write_leaves_table_unchanged(spark, tables):
    table = Table(spark, tables.store, PAIRS)
    original_df = table.replace(spark.createDataFrame([("a", 1)], PAIRS.ddl))
    with pytest.raises(PySparkException):
        table.replace(original_df.withColumn("value", F.raise_error("stopped")))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]

    table.replace(original_df.withColumn("value", F.col("value") + 1))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
    assert collect_sorted_tuples(original_df) == [("a", 1)]
