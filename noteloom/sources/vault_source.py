"""Spark data source for vaults: `spark.read.format("vault").load(root)`.

Planning counts a bounded number of entries at the top of the directory tree and splits it into
partitions with roughly equal file counts. Tasks stream the entries, so no process holds the full
listing of a mounted vault in memory. Very large folders are sharded across tasks by path hash.
"""

import math
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from noteloom.scaling.scratch import materialize
from noteloom.schemas import VAULT_FILES
from noteloom.sources.vault import NAMES_PER_TASK, open_file_system, read_in_batches

_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
# Capped because every shard of a folder has to list all of its entries.
_MAX_SHARDS = 1024
# Planning stops counting a folder once it has seen enough files for this many tasks.
_SAMPLED_SHARDS = 8
_PLANNED_FOLDERS = 20_000
_PLANNED_NAMES = 2_000_000
_MIN_FILES_PER_TASK = 256
# Estimated file count for each subtree that planning didn't visit. The estimate may be far off,
# so these subtrees are spread over several tasks per core.
_FILES_IN_A_SUBTREE, _TASKS_PER_CORE = 64, 4


class FolderSplit(NamedTuple):
    """Shard number `share` of a `folder`'s files, including its subtrees if `below` is set."""

    folder: str
    share: int = 0
    shares: int = 1
    below: bool = False


@dataclass
class VaultPartition(InputPartition):
    parts: list[FolderSplit]


class VaultReader(DataSourceReader):
    """Reads the files whose path starts with one of the `prefixes`, pruning unrelated folders."""

    def __init__(self, options: dict[str, str]) -> None:
        self.tree = open_file_system(options["path"])
        self.prefixes = (options.get("prefix", ""),)
        self._suffix = options.get("suffix", ".md")
        self._min_tasks = int(options.get("min_tasks", 1))
        self._files_per_task = int(options.get("files_per_task", NAMES_PER_TASK))
        self._planned_folders = int(options.get("planned_folders", _PLANNED_FOLDERS))

    def partitions(self) -> list[VaultPartition]:
        file_counts, oversized_folders, unvisited_folders = self._count_top()
        avg_files_per_task = math.ceil(sum(file_counts.values()) / self._min_tasks)
        target_file_count = min(
            self._files_per_task, max(avg_files_per_task, _MIN_FILES_PER_TASK)
        )
        num_oversized_shards = min(_MAX_SHARDS, max(self._min_tasks, _SAMPLED_SHARDS))
        tasks = [
            [FolderSplit(folder, shard, num_oversized_shards, True)]
            for folder in oversized_folders
            for shard in range(num_oversized_shards)
        ]
        current_splits, current_count = [], 0
        for folder, file_count in file_counts.items():
            if file_count > target_file_count:
                num_shards = math.ceil(file_count / target_file_count)
                tasks += [
                    [FolderSplit(folder, shard, num_shards)]
                    for shard in range(num_shards)
                ]
            elif file_count:
                current_splits.append(FolderSplit(folder))
                if (current_count := current_count + file_count) >= target_file_count:
                    tasks.append(current_splits)
                    current_splits, current_count = [], 0
        subtrees = [FolderSplit(folder, below=True) for folder in unvisited_folders]
        estimated_tasks = math.ceil(
            len(subtrees) * _FILES_IN_A_SUBTREE / self._files_per_task
        )
        num_subtree_tasks = min(
            len(subtrees), max(estimated_tasks, _TASKS_PER_CORE * self._min_tasks)
        )
        tasks += [subtrees[i::num_subtree_tasks] for i in range(num_subtree_tasks)]
        return [
            VaultPartition(splits) for splits in [*tasks, current_splits] if splits
        ] or [VaultPartition([])]

    def read(self, partition: VaultPartition) -> Iterator[pa.RecordBatch]:
        paths = (path for split in partition.parts for path in self._paths(split))
        return map(pa.RecordBatch.from_struct_array, read_in_batches(self.tree, paths))

    def _count_top(self) -> tuple[dict[str, int], list[str], deque[str]]:
        """Scan breadth-first for per-folder file counts, oversized folders and unvisited ones."""
        file_counts = {}
        oversized_folders = []
        pending = deque([""])
        entries_seen = 0
        max_entries = _SAMPLED_SHARDS * self._files_per_task
        while (
            pending
            and len(file_counts) < self._planned_folders
            and entries_seen < _PLANNED_NAMES
        ):
            folder = pending.popleft()
            file_count = 0
            subfolders = []
            for path, is_folder in islice(self._entries(folder), max_entries + 1):
                file_count += not is_folder
                subfolders += [path] if is_folder else []
            entries_seen += file_count + len(subfolders)
            if file_count + len(subfolders) > max_entries:
                oversized_folders.append(folder)
            else:
                file_counts[folder] = file_count
                pending += subfolders
        return file_counts, oversized_folders, pending

    def _paths(self, split: FolderSplit) -> Iterator[str]:
        for path, is_folder in self._entries(split.folder):
            if zlib.crc32(path.encode()) % split.shares != split.share:
                continue
            if not is_folder:
                yield path
            elif split.below:
                yield from self._paths(FolderSplit(path, below=True))

    def _entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield a folder's matching entries. If listing fails, report it as an unreadable file."""
        try:
            for name, is_folder in self.tree.names(folder):
                path = f"{folder}{name}/" if is_folder else folder + name
                is_prefix_ancestor = is_folder and any(
                    p.startswith(path) for p in self.prefixes
                )
                is_match = path.startswith(self.prefixes) and (
                    is_folder or name.endswith(self._suffix)
                )
                if is_prefix_ancestor or is_match:
                    yield path, is_folder
        except OSError:
            yield folder or "/", False


class FilteringVaultReader(VaultReader):
    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Narrow the prefixes using `file_path` filters. Spark still evaluates every filter."""
        for predicate in filters:
            if isinstance(predicate, (EqualTo, In, StringStartsWith)):
                if predicate.attribute == ("file_path",):
                    self._narrow(
                        predicate.value
                        if isinstance(predicate, In)
                        else (predicate.value,)
                    )
        return filters

    def _narrow(self, filter_prefixes: tuple[str | None, ...]) -> None:
        filter_prefixes = tuple(p for p in filter_prefixes if p is not None)
        narrower_prefixes = {p for p in filter_prefixes if p.startswith(self.prefixes)}
        self.prefixes = tuple(
            narrower_prefixes
            | {p for p in self.prefixes if p.startswith(filter_prefixes)}
        )


class VaultSource(DataSource):
    """Data source with the `vault_files` schema. Unreadable files and folders have null content.

    Options are the `suffix` and `prefix` path filters, `files_per_task`, `min_tasks`, and
    `planned_folders`, the number of folders to visit during planning. Unvisited subtrees are
    assigned to tasks without being split.

    With `push_filters`, filters on `file_path` also prune the listing. Spark 4.1 reuses the filters
    last pushed down to a loaded source in later queries, so such a DataFrame must be used only once.
    """

    @classmethod
    def name(cls) -> str:
        return "vault"

    def schema(self) -> str:
        return VAULT_FILES.ddl

    def reader(self, schema: StructType) -> VaultReader:
        pushdown_enabled = self.options.get("push_filters", "false").lower() == "true"
        return (FilteringVaultReader if pushdown_enabled else VaultReader)(self.options)


def register_vault_source(spark: SparkSession) -> None:
    spark.dataSource.register(VaultSource)


def snapshot_vault(
    spark: SparkSession, root: str, condition: Column | None = None, **options: object
) -> DataFrame:
    """Read the files matching `condition` once and materialize them as an immutable snapshot."""
    fs = open_file_system(root)
    register_vault_source(spark)
    if condition is not None:
        spark.conf.set(_PUSHDOWN_SETTING, "true")
    default_options = {
        "min_tasks": spark.sparkContext.defaultParallelism,
        "push_filters": condition is not None,
    }
    location = root if "://" in root else fs.root
    files_df = spark.read.format(VaultSource.name()).load(
        location, **default_options | options
    )
    return materialize(files_df.filter(F.lit(True) if condition is None else condition))
