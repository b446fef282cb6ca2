import tracemalloc
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql.datasource import EqualTo, In, StringStartsWith
from noteloom.sources.vault_source import FilteringVaultReader, register_vault_source

PATHS = [".d.md", "Work/a.md", "Work/x/y/b.md", "Workshop/c.md"]
PATHS += sorted([*(f"flat/{n}.md" for n in range(60)), "flat/inner/e.md"])


@pytest.fixture
def vault(tmp_path: Path) -> Path:
    for path in [*PATHS, "Work/picture.png"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    return tmp_path


def read_paths_by_partition(reader: FilteringVaultReader) -> list[list[str]]:
    return [
        [
            path
            for batch in reader.read(partition)
            for path in batch["file_path"].to_pylist()
        ]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize(
    "planned, per_task, largest", [(1, 10, 61), (99, 10, 20), (99, 2, 20)]
)
def test_reads_each_file_once_and_splits_flat_folder_across_partitions(
    vault, planned, per_task, largest
):
    options = {
        "path": str(vault),
        "files_per_task": per_task,
        "planned_folders": planned,
    }
    partitions = read_paths_by_partition(
        FilteringVaultReader({**options, "min_tasks": 3})
    )
    assert sorted(path for partition in partitions for path in partition) == PATHS
    assert max(map(len, partitions)) <= largest


@pytest.mark.parametrize(
    "pushed, paths, entered",
    [
        ([StringStartsWith(("file_path",), "Work/x")], ["Work/x/y/b.md"], 4),
        ([EqualTo(("file_path",), ".d.md")], [".d.md"], 1),
        ([In(("file_path",), ("Work/a.md", None, "no/e.md"))], ["Work/a.md"], 2),
        (
            [StringStartsWith(("file_path",), prefix) for prefix in ("Works", "W")],
            PATHS[3:4],
            2,
        ),
        ([StringStartsWith(("file_path",), prefix) for prefix in ("flat", "W")], [], 1),
        ([EqualTo(("content",), b"x")], PATHS, 7),
    ],
)
def test_path_filter_pushdown_prunes_folder_listing(vault, pushed, paths, entered):
    reader = FilteringVaultReader({"path": str(vault)})
    listed_folders = set()
    original_names = reader.tree.names
    reader.tree.names = lambda folder: listed_folders.add(folder) or original_names(
        folder
    )
    assert reader.pushFilters(pushed) == pushed
    assert (
        sorted(
            path for partition in read_paths_by_partition(reader) for path in partition
        )
        == paths
    )
    assert len(listed_folders) == entered


def test_small_folders_beyond_planning_limit_share_partitions(tmp_path):
    paths = sorted(f"{i}/note.md" for i in range(300))
    for path in paths:
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_text(path)
    options = {"path": str(tmp_path), "planned_folders": 100, "min_tasks": 2}
    partitions = read_paths_by_partition(FilteringVaultReader(options))
    assert (
        sorted(path for partition in partitions for path in partition) == paths
        and len(partitions) < 10
    )


def test_large_folder_listing_is_not_materialized_in_memory(vault):
    def generate_names(folder: str) -> Iterator[tuple[str, bool]]:
        return ((f"{i:0100d}.md", False) for i in range(50_000))

    reader = FilteringVaultReader(
        {"path": str(vault), "files_per_task": 500, "min_tasks": 100}
    )
    reader.tree.names = generate_names
    read_paths_by_partition(FilteringVaultReader({"path": str(vault)}))
    tracemalloc.start()
    partitions = reader.partitions()
    row_count = sum(map(len, reader.read(partitions[0])))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(partitions) == 100 and 400 < row_count < 600 and peak_bytes < 500_000


def test_filter_does_not_leak_into_later_queries_on_same_dataframe(spark, vault):
    register_vault_source(spark)
    files_df = spark.read.format("vault").load(str(vault), prefix="Work")
    assert [files_df.filter("file_path LIKE 'Work/%'").count(), files_df.count()] == [
        2,
        3,
    ]
