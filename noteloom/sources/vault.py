"""Reads a directory tree of notes into a DataFrame, listing and reading files on the executors.

Spark's built-in file sources skip empty files and all names that start with '.' or '_', and they
don't report ctime. A vault contains such files, so this module walks the tree itself.
"""

import os
import stat
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.schemas import VAULT_FILES

NAMES_PER_TASK = 20_000

_BYTES_PER_BATCH = 16 << 20
_TYPICAL_FILE_BYTES = 8 << 10
# Spark can't store a 2 GB value, so larger files are reported as unreadable.
_MAX_FILE_BYTES = (2 << 30) - 2 * _BYTES_PER_BATCH

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FILE_STRUCT = pa.struct(
    zip(
        VAULT_FILES.columns,
        [pa.string(), pa.binary(), _TIMESTAMP_TYPE, _TIMESTAMP_TYPE],
    )
)
_DIR_ENTRY_STRUCT = pa.struct({"file_path": pa.string(), "is_folder": pa.bool_()})


class _MountedFileSystem:
    """A directory tree mounted at the same path on every executor."""

    def __init__(self, root: str) -> None:
        self.root = os.path.abspath(root)

    def exists(self) -> bool:
        return os.path.isdir(self.root)

    def names(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield `(name, is_folder)` for each entry in a folder."""
        with os.scandir(os.path.join(self.root, folder)) as entries:
            for entry in entries:
                if not (entry.is_symlink() and os.path.isdir(entry)):
                    name = os.fsencode(entry.name).decode(errors="backslashreplace")
                    yield name, entry.is_dir(follow_symlinks=False)

    def read(self, file_path: str) -> tuple[bytes, int, int]:
        """Return a file's content, ctime and mtime, with both times in microseconds."""
        file_stat = os.stat(f"{self.root}/{file_path}")
        _check_readable(stat.S_ISREG(file_stat.st_mode), file_stat.st_size)
        with open(f"{self.root}/{file_path}", "rb") as file:
            return (
                file.read(),
                file_stat.st_ctime_ns // 1000,
                file_stat.st_mtime_ns // 1000,
            )


class _RemoteFileSystem:
    """A directory tree on HDFS or an object store. These have no ctime, so mtime is used for it."""

    def __init__(self, uri: str) -> None:
        self.file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return (
            self.file_system.get_file_info(self.root).type
            == pyarrow.fs.FileType.Directory
        )

    def names(self, folder: str) -> Iterator[tuple[str, bool]]:
        selector = pyarrow.fs.FileSelector(f"{self.root}/{folder}")
        for entry in self.file_system.get_file_info(selector):
            yield entry.base_name, entry.type == pyarrow.fs.FileType.Directory

    def read(self, file_path: str) -> tuple[bytes, int, int]:
        file_info = self.file_system.get_file_info(f"{self.root}/{file_path}")
        _check_readable(file_info.is_file, file_info.size)
        with self.file_system.open_input_file(file_info.path) as file:
            return file.read(), file_info.mtime_ns // 1000, file_info.mtime_ns // 1000


_VaultFileSystem = _MountedFileSystem | _RemoteFileSystem


class Vault(NamedTuple):
    """A vault's file `paths`, its estimated `size` in bytes, and functions to load the files."""

    paths: DataFrame
    size: int
    in_buckets: Callable[[int], DataFrame]
    """Returns one row per file, partitioned by `file_path` into the given number of buckets."""
    read: Callable[[DataFrame], DataFrame] = lambda files_df: files_df
    """Populates the remaining `vault_files` columns for the rows flagged as `listed`."""


def open_folder(spark: SparkSession, root: str) -> Vault:
    """List the Markdown files under `root`. Bucketing shuffles only the paths, not the content."""
    fs = open_file_system(root)
    paths_df, file_count = _list_files(spark, fs, ".md", NAMES_PER_TASK)
    return Vault(
        paths_df,
        file_count * _TYPICAL_FILE_BYTES,
        lambda num_buckets: paths_df.repartition(num_buckets, "file_path"),
        lambda df: _with_file_contents(
            fs, df, F.when(F.col("listed"), F.col("file_path"))
        ),
    )


def scan_vault(
    spark: SparkSession,
    root: str,
    suffix: str = ".md",
    names_per_task: int = NAMES_PER_TASK,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Return one `vault_files` row per file under `root` whose name ends in `suffix`.

    `root` is a path that all executors share, or a URI such as `s3://bucket/notes`. Unreadable
    files and folders have null content, and folder paths end in '/'. Symlinks to folders aren't
    followed.

    Each folder is listed by a single task. For very large folders, pass a `manifest` such as an
    object store inventory, with a `file_path` relative to `root`. This skips listing: each distinct
    path is read once, missing files are reported as unreadable, and a path that is absolute or has
    a '..' segment raises an error.
    """
    fs = open_file_system(root)
    if manifest is None:
        paths_df, file_count = _list_files(spark, fs, suffix, names_per_task)
    else:
        paths_df, file_count = _get_manifest_paths(manifest, suffix)
    num_tasks = max(spark.sparkContext.defaultParallelism, file_count // NAMES_PER_TASK)
    return _with_file_contents(
        fs, paths_df.repartition(num_tasks, "file_path"), F.col("file_path")
    )


def _with_file_contents(
    fs: _VaultFileSystem, df: DataFrame, path_col: Column
) -> DataFrame:
    """Add the content and timestamps of the file at `path_col`, where that path is not null."""

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from read_in_batches(fs, batch.to_pylist())

    file_col = F.arrow_udf(read_files, VAULT_FILES.ddl).asNondeterministic()(path_col)
    columns = {name: F.col("file")[name] for name in _FILE_STRUCT.names[1:]}
    return df.withColumn("file", file_col).withColumns(columns).drop("file")


def read_in_batches(
    fs: _VaultFileSystem, paths: Iterable[str | None]
) -> Iterator[pa.StructArray]:
    rows, batch_bytes = [], 0
    for path in paths:
        rows.append(_try_read(fs, path))
        batch_bytes += len(rows[-1][1] or b"")
        if batch_bytes >= _BYTES_PER_BATCH or len(rows) >= NAMES_PER_TASK:
            yield pa.array(rows, _FILE_STRUCT)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.array(rows, _FILE_STRUCT)


def list_vault(spark: SparkSession, root: str) -> DataFrame:
    """Return the `file_path` of every file under `root` and of each folder that can't be listed."""
    return _list_files(spark, open_file_system(root), "", NAMES_PER_TASK)[0]


def open_file_system(root: str) -> _VaultFileSystem:
    fs = (
        _RemoteFileSystem(root)
        if "://" in root
        else _MountedFileSystem(root.removeprefix("file:"))
    )
    if not fs.exists():
        raise FileNotFoundError(f"the vault folder {root} does not exist")
    return fs


def _check_readable(is_regular_file: bool, size: int | None) -> None:
    if not is_regular_file or size > _MAX_FILE_BYTES:
        raise OSError("not a plain file of a size that a row can hold")


def _try_read(fs: _VaultFileSystem, file_path: str | None) -> tuple:
    if file_path is not None:
        with suppress(OSError):
            return file_path, *fs.read(file_path)
    return file_path, None, None, None


def _as_batch(rows: Sequence[tuple], struct_type: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))


def _get_manifest_paths(manifest: DataFrame, suffix: str) -> tuple[DataFrame, int]:
    """Return the distinct paths in `manifest` that end in `suffix`, and their count."""
    path_col = F.col("file_path")
    checkpoint = IterationCheckpoint()
    is_outside_root = path_col.startswith("/") | F.array_contains(
        F.split(path_col, "/"), ".."
    )
    paths_df = checkpoint.advance(
        manifest.select(path_col).filter(path_col.endswith(suffix)).distinct(),
        files=F.count("*"),
        outside=F.min(F.when(is_outside_root, path_col)),
    )
    if checkpoint.measures["outside"]:
        raise ValueError(
            f"{checkpoint.measures['outside']} is not a path inside the vault"
        )
    return paths_df, checkpoint.measures["files"]


def _list_files(
    spark: SparkSession, fs: _VaultFileSystem, suffix: str, names_per_task: int
) -> tuple[DataFrame, int]:
    """Return the paths of the files that end in `suffix`, and their count.

    A task stops descending once it has listed `names_per_task` entries. Its unvisited folders are
    repartitioned for the next iteration, so a large subtree doesn't skew the work onto one task.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _walk(fs, batch["file_path"].to_pylist(), suffix, names_per_task)
            for chunk in batched(entries, NAMES_PER_TASK):
                yield _as_batch(chunk, _DIR_ENTRY_STRUCT)

    is_folder = F.col("is_folder")
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    all_entries_df, file_count = None, 0
    while True:
        checkpoint = IterationCheckpoint()
        entries_df = checkpoint.advance(
            folders_df.mapInArrow(list_folders, "file_path string, is_folder boolean"),
            folders=F.count_if(is_folder),
            files=F.count_if(~is_folder),
        )
        all_entries_df = (
            entries_df if all_entries_df is None else all_entries_df.union(entries_df)
        )
        file_count += checkpoint.measures["files"]
        if not checkpoint.measures["folders"]:
            return all_entries_df.filter(~is_folder).select("file_path"), file_count
        num_tasks = min(
            checkpoint.measures["folders"], 4 * spark.sparkContext.defaultParallelism
        )
        folders_df = (
            entries_df.filter(is_folder).select("file_path").repartition(num_tasks)
        )


def _walk(
    fs: _VaultFileSystem, folders: list[str], suffix: str, entry_budget: int
) -> Iterator[tuple[str, bool]]:
    """Yield matching files under `folders`, and subfolders not visited within `entry_budget`."""
    pending = deque(folders)
    remaining_roots = len(folders)
    while pending and (remaining_roots > 0 or entry_budget > 0):
        folder = pending.popleft()
        remaining_roots -= 1
        try:
            for name, is_folder in fs.names(folder):
                entry_budget -= 1
                if is_folder and entry_budget > 0:
                    pending.append(f"{folder}{name}/")
                elif is_folder:
                    yield f"{folder}{name}/", True
                elif name.endswith(suffix):
                    yield folder + name, False
        except OSError:
            yield folder or "/", False
    yield from ((folder, True) for folder in pending)
