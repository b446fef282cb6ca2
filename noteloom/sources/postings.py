"""An inverted index of a stored table: one posting per source row and term, partitioned by term."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.scaling.scratch import materialize
from noteloom.schemas import TableSpec
from noteloom.sources.bookmarks import Bookmark
from noteloom.sources.layouts import PartitionedLayout, hash_partitioner
from noteloom.sources.workspace import Workspace

TERM_LAYOUT = PartitionedLayout("term", {"term_bucket": hash_partitioner("term")})


class IndexSpec(NamedTuple):
    """Defines how the index `name` is derived from the key and `inputs` of a `source` table."""

    name: str
    source: TableSpec
    inputs: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]
    """Returns one posting per source row and `term`, with the key and the `carried` columns.

    At least one posting per source row must retain the row's `origin` hash.
    """
    carried: dict[str, str]

    @property
    def spec(self) -> TableSpec:
        key_cols = {name: self.source.columns[name] for name in self.source.key}
        columns = {"term": "string", **key_cols, **self.carried, "origin": "bigint"}
        return TableSpec(self.name, columns, self.source.key, TERM_LAYOUT)


class InvertedIndex:
    def __init__(self, workspace: Workspace, index_spec: IndexSpec) -> None:
        self.table = workspace.table(index_spec.spec)
        self._workspace = workspace
        self._indexing = index_spec
        self._bookmark = Bookmark(workspace, index_spec.name)

    def of(self, terms_df: DataFrame) -> DataFrame:
        """Read the postings for the single-column `terms_df` from the matching partitions."""
        return self.table.fetch(terms_df.toDF("term")).drop("origin")

    def refresh(self) -> DataFrame | None:
        """Index source changes from any job. Return the postings written, or None if up to date.

        Only rows written since the last refresh are read. If the source was fully rewritten, rows
        are compared by a hash of their input columns, and only changed rows are reindexed.
        """
        source = self._indexing.source
        derive = self._indexing.derive
        source_version = self._workspace.version(source)
        indexed_version = self._bookmark.get().get("version")
        if source_version == indexed_version:
            return None
        source_df = self._with_origin(self._workspace.read(source, missing_ok=True))
        if indexed_version is None:
            written_df = self.table.replace(derive(source_df))
        elif changes := self._workspace.changes_since(source, indexed_version):
            written_df = self.table.exchange(
                changes[0], derive(self._with_origin(changes[1]))
            )
        else:
            key_cols = list(source.key)
            hashed_df = self.table.read().filter(F.col("origin").isNotNull())
            indexed_df = hashed_df.select(
                *key_cols, F.col("origin").alias("known")
            ).distinct()
            joined_df = source_df.select(*key_cols, "origin").join(
                indexed_df, key_cols, "full"
            )
            changed_df = materialize(
                joined_df.filter("NOT origin <=> known").select(key_cols)
            )
            written_df = self.table.exchange(
                changed_df, derive(source_df.join(changed_df, key_cols, "left_semi"))
            )
        self._bookmark.set(version=source_version)
        return written_df

    def _with_origin(self, df: DataFrame) -> DataFrame:
        input_cols = self._indexing.inputs
        input_hash = F.xxhash64(*input_cols, *map(F.isnull, input_cols)).alias("origin")
        return df.select(*self._indexing.source.key, *input_cols, input_hash)
