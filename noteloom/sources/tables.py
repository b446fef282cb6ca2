"""Parquet tables that can be safely overwritten or upserted during concurrent reads."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.scaling.sizes import estimate_input_bytes
from noteloom.schemas import TableSpec
from noteloom.sources.folders import Folder
from noteloom.sources.layouts import PLAIN_LAYOUT
from noteloom.sources.writes import (
    SUCCESS_MARKER,
    StagedWrite,
    read_bucket_count,
    read_valid_rows,
    write_draft,
)

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_ALL_CHANGES = "folded"
_VERSION_DIR_PATTERN = re.compile(
    rf"\d{{10}}-({_SNAPSHOT}|{_CHANGES}|{_ALL_CHANGES})(-\d+)?"
)
_TOMBSTONE_COLUMN = "_removed"
# Rewrite a snapshot only once the accumulated changes reach this fraction of its size.
_COMPACTION_RATIO = 0.25


def _version_number() -> Column:
    return F.regexp_extract("_metadata.file_path", r".*/(\d{10})-", 1).cast("long")


class Table:
    """A merge-on-read table stored as numbered versions, each an immutable Parquet directory.

    The current state is the latest snapshot plus subsequent changes. A version becomes visible
    only once committed, so an interrupted job leaves the table unchanged. Only one writer at a
    time is supported. Versions older than the latest snapshot are no longer read.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, compact_after: int = 64
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._folder = Folder(spark, self.path)
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._current_writes())

    def read(self) -> DataFrame:
        """Read the current table state. Later writes don't affect the returned DataFrame."""
        return self._present(self._merge(self._current_writes()))

    def read_laid_out(self) -> DataFrame:
        """Read the current table state, preserving its bucketing or partition columns."""
        merged_df = self._merge(self._current_writes(), aligned=True)
        return merged_df.filter(F.isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)

    def buckets(self) -> int:
        """Return the bucket count of the latest snapshot."""
        return (
            self.exists() and read_bucket_count(self.spark, self.snapshot_path())
        ) or 1

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the first column of `keys_df`, scanning as few files as possible.

        The key filter is applied first, so only matching rows are checked against later versions.
        """
        versions = self._current_writes()
        num_buckets = self.buckets()
        layout = self.spec.layout
        if len(versions) < 2 or not self.spec.key:
            return self._present(
                layout.fetch(self._scan(versions), num_buckets, keys_df)
            )
        derived_cols = {"_write": _version_number(), **layout.partitions(num_buckets)}
        key_cols = self.spec.key
        changes_df = self._scan(versions[1:]).withColumns(derived_cols)
        df = (
            self._scan(versions[:1])
            .withColumn("_write", F.lit(0))
            .unionByName(changes_df)
        )
        latest = changes_df.groupBy(
            *(F.col(name).alias(f"_{name}") for name in key_cols)
        )
        latest = latest.agg(F.max("_write").alias("_latest"))
        is_superseded = " AND ".join(
            [*(f"`{name}` = `_{name}`" for name in key_cols), "_write < _latest"]
        )
        matched_df = layout.fetch(df, num_buckets, keys_df)
        return self._present(
            matched_df.join(latest, F.expr(is_superseded), "left_anti")
        )

    def changes_since(self, version: str) -> tuple[DataFrame, DataFrame] | None:
        """Return the keys changed after `version` and their current rows.

        Return None if `version` has since been overwritten or compacted.
        """
        versions = self._current_writes()
        if version not in versions:
            return None
        later_versions = versions[versions.index(version) + 1 :]
        keys_df = self._scan(later_versions).select(*self.spec.key).distinct()
        return keys_df, self._present(self._merge(later_versions))

    def read_unmerged(self) -> DataFrame:
        """Read without merging versions. This avoids a join but may include superseded rows."""
        return self._present(self._scan(self._current_writes()))

    def version(self) -> str | None:
        """Return the name of the latest committed version."""
        return next(reversed(self._current_writes()), None)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows.

        Columns outside the table schema are audit metadata for the write. They are included in
        the returned DataFrame, but not in the output of `read`.
        """
        return self.draft(df).publish()

    def draft(
        self, df: DataFrame, dealt: int | None = None, reason: str | None = None
    ) -> StagedWrite:
        """Stage an overwrite that takes effect once it is published.

        If `df` is already distributed by the layout, `dealt` is its bucket count. Rows with a value
        in the column named by `reason` are rejects, written separately and excluded from the table.
        """
        return self._write(df, _SNAPSHOT, dealt, reason)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, reason: str | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing all rows with matching keys, and return the written rows.

        Tables without a key are append-only. Cost scales with the changes, not the table size.
        """
        write_type = _CHANGES if batch_id is None else f"{_CHANGES}-{batch_id}"
        written_df = self._write(df, write_type, reason=reason).publish()
        if self.spec.key and len(self._current_writes()) > self._compact_after:
            self._compact()
        return written_df

    def append(self, df: DataFrame, dealt: int) -> DataFrame:
        """Append `df`, already distributed into `dealt` buckets, to a table without a key."""
        return self._write(df, _CHANGES, dealt).publish()

    def exchange(self, deletes_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        """Atomically apply deletes and upserts by key, and return the upserted rows."""
        tombstones_df = deletes_df.select(*self.spec.key).withColumn(
            _TOMBSTONE_COLUMN, F.lit(True)
        )
        written_df = self.upsert(
            upserts_df.unionByName(tombstones_df, allowMissingColumns=True)
        )
        return written_df.filter(F.isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)

    def clear(self, *, confirm: bool = False) -> int:
        """Truncate the table, preserving its schema, and return the number of rows removed."""
        if not confirm:
            raise PermissionError(f"clearing {self.path} must be confirmed")
        df = self.read()
        self.replace(df.limit(0))
        return df.count()

    def snapshot_path(self) -> str:
        """Return the Parquet directory of the latest snapshot."""
        return f"{self.path}/{self._current_writes()[0]}"

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the streaming micro-batch has been committed."""
        suffix = f"-{_CHANGES}-{batch_id}"
        return any(
            name.endswith(suffix) and self._complete(name)
            for name in self._all_writes()
        )

    def _all_writes(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def _complete(self, name: str) -> bool:
        return self._folder.exists(f"{name}/{SUCCESS_MARKER}")

    def _current_writes(self) -> list[str]:
        versions, seen_compaction = [], False
        for name in reversed(self._all_writes()):
            if (name.endswith(_SNAPSHOT) or not seen_compaction) and self._complete(
                name
            ):
                versions.insert(0, name)
                seen_compaction = name.endswith(_ALL_CHANGES)
                if name.endswith(_SNAPSHOT):
                    break
        return versions

    def _present(self, df: DataFrame) -> DataFrame:
        columns = [f"`{name}`" for name in self.spec.columns]
        return df.filter(F.isnull(_TOMBSTONE_COLUMN)).selectExpr(*columns)

    def _merge(self, versions: list[str], aligned: bool = False) -> DataFrame:
        """Merge `versions`, keeping each key's rows from the latest version that contains it."""
        if len(versions) < 2 or not self.spec.key:
            return self._scan(versions)
        key_cols = list(self.spec.key)
        changes_df = self._scan(versions[1:])
        unchanged_df = self._scan(versions[:1]).join(
            changes_df.select(key_cols).distinct(), key_cols, "left_anti"
        )
        if len(versions) > 2:
            changes_df = changes_df.withColumn("_write", _version_number())
            latest = changes_df.groupBy(key_cols).agg(F.max("_write").alias("_write"))
            changes_df = changes_df.join(
                latest, [*key_cols, "_write"], "left_semi"
            ).drop("_write")
        if (layout := self.spec.layout) is not PLAIN_LAYOUT:
            num_buckets = (
                read_bucket_count(self.spark, f"{self.path}/{versions[0]}") or 1
            )
            changes_df = changes_df.withColumns(layout.partitions(num_buckets))
            changes_df = (
                layout.align(changes_df, num_buckets) if aligned else changes_df
            )
        return unchanged_df.unionByName(changes_df)

    def _compact(self) -> None:
        base, *deltas = self._current_writes()
        is_below_threshold = estimate_input_bytes(
            self._scan(deltas)
        ) < _COMPACTION_RATIO * estimate_input_bytes(self._scan([base]))
        if is_below_threshold and base.endswith(_SNAPSHOT):
            compacted_df = self._merge(deltas).select(
                *self.spec.columns, _TOMBSTONE_COLUMN
            )
            self._write(compacted_df, _ALL_CHANGES).publish()
        else:
            self.replace(self.read())

    def _scan(self, versions: list[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in versions]
        ddl = f"{self.spec.ddl}, {_TOMBSTONE_COLUMN} boolean"
        return read_valid_rows(self.spark, paths, ddl, self.spec.layout)

    def _write(
        self,
        df: DataFrame,
        write_type: str,
        dealt: int | None = None,
        reason: str | None = None,
    ) -> StagedWrite:
        cast_exprs = [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in self.spec.columns.items()
        ]
        extra_cols = [
            f"`{name}`" for name in df.columns if name not in self.spec.columns
        ]
        df = df.selectExpr(*cast_exprs, *extra_cols)
        versions = self._all_writes()
        next_version = int(versions[-1].partition("-")[0]) + 1 if versions else 1
        layout = self.spec.layout if write_type == _SNAPSHOT or dealt else PLAIN_LAYOUT
        return write_draft(
            df, f"{self.path}/{next_version:010d}-{write_type}", layout, dealt, reason
        )
