"""Compute the note, edge and section changes for a sync, reading only the rows it can affect.

Affected notes are those that were edited and those linking to a title that now resolves
differently. Only their edges are rebuilt, and only sections whose text changed are embedded.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.embedders import embed
from noteloom.functions.keys import derive_id, fingerprint
from noteloom.operators import links, sections
from noteloom.operators.frames import union_by_name
from noteloom.operators.note_store import NoteStore
from noteloom.operators.rejects import REASON_COLUMN, accepted
from noteloom.operators.sections import EmbeddingConfig
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import lookup

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_NOTE_NAME_COLUMNS = ("file_path", "id", "title")
_EDGE_VALUE_COLUMNS = (
    "start_node_title",
    "end_node_id",
    "end_node_title",
    "context",
    "section",
)


class SyncChanges:
    """The changes from upserting `incoming` notes into `store`. Note ids must already be final."""

    def __init__(
        self,
        store: NoteStore,
        incoming: DataFrame,
        run_time: datetime,
        recipe: EmbeddingConfig,
    ) -> None:
        self._store, self._incoming = store, incoming
        self._run_time, self._recipe = run_time, recipe

    @cached_property
    def notes(self) -> DataFrame:
        """Notes that are new or whose title or content changed, with previous values in `old`."""
        stored = self._store.notes_at(self._incoming.select("file_path"))
        old = stored.select("file_path", F.struct("title", "content").alias("old"))
        return materialize(
            self._incoming.select(*_NOTE_NAME_COLUMNS, "content")
            .join(old, "file_path", "left")
            .filter(~F.col("old").eqNullSafe(F.struct("title", "content")))
            .withColumn(
                "change_kind", F.when(F.isnull("old"), INSERT).otherwise(UPDATE)
            )
        )

    @cached_property
    def sections(self) -> DataFrame:
        """Changed sections with their `change_kind`, plus rejected sections with their reason."""
        recipe = self._recipe
        text_hash = fingerprint(F.col("raw_content"))
        split_sections = sections.split_into_sections(
            sections.with_note_path(self.notes), recipe, "note_path"
        )
        rebuilt = sections.add_section_metadata(
            accepted(split_sections), recipe.tokenizer, self._run_time
        )
        stored = self._store.sections_of(self.notes.select("id"))
        position_cols = ["note_id", "section_order", "note_path"]
        changed = _diff_rows(
            *(df.withColumn("value", text_hash) for df in (stored, rebuilt)),
            position_cols,
        )
        embedded = changed.withColumn(
            "embedding", embed(F.col("raw_content"), recipe.embedder)
        )
        embedding_failed = (F.col("change_kind") != DELETE) & F.isnull("embedding")
        validated = embedded.withColumn(
            REASON_COLUMN, F.when(embedding_failed, sections.NO_VECTOR)
        )
        return materialize(
            union_by_name([validated, split_sections.dropna(subset=REASON_COLUMN)])
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Changed edges with their `change_kind`. Stored edges are compared by fingerprint."""
        edge_hash = fingerprint(F.to_json(F.struct(*_EDGE_VALUE_COLUMNS)))
        rebuilt = links.build_edges(self._sources, self._ends, self._run_time)
        stored = self._store.edges_from(self._sources.select("id")).withColumn(
            "value", edge_hash
        )
        versions = stored.join(self._old_offsets(), "id", "left"), rebuilt.withColumn(
            "value", edge_hash
        )
        return materialize(_diff_rows(*versions, ["start_node_id", "match_start"]))

    def feed(self) -> DataFrame:
        """Return the change feed, with one row per changed note, edge and section."""
        changes_by_table = {
            "notes": self.notes.selectExpr(
                "*", "0 AS item_position", "title AS new_text"
            ),
            "relationships": self._edges_with_paths().selectExpr(
                "*", "match_start AS item_position", "end_node_title AS new_text"
            ),
            "note_embeddings": accepted(self.sections).selectExpr(
                "*",
                "note_path AS file_path",
                "section_order AS item_position",
                "raw_content AS new_text",
            ),
        }
        changes = union_by_name(
            df.withColumn("table_name", F.lit(name))
            for name, df in changes_by_table.items()
        )
        item_cols = ["table_name", "id AS row_id", "file_path", "item_position"]
        return changes.selectExpr(*item_cols, "change_kind", "new_text", "end_path")

    @cached_property
    def _sources(self) -> DataFrame:
        """Notes whose outgoing edges must be rebuilt."""
        linking_ids = self._store.ends_named(self._titles_changing_hands()).select(
            "start_node_id"
        )
        unedited_ids = (
            linking_ids.toDF("id").distinct().join(self.notes, "id", "left_anti")
        )
        affected = union_by_name([self.notes, self._store.notes_with_ids(unedited_ids)])
        return materialize(affected.select(*_NOTE_NAME_COLUMNS, "content"))

    @cached_property
    def _ends(self) -> DataFrame:
        """Candidate target notes for the rebuilt edges."""
        targets = links.find_targets(self._sources).select(F.lower("target"))
        return materialize(self._store.claims_after(targets, self.notes))

    def _edges_with_paths(self) -> DataFrame:
        start_paths = self._sources.selectExpr("id AS start_node_id", "file_path")
        with_start_paths = lookup(self.edges, start_paths, "start_node_id")
        end_paths = self._ends.selectExpr("id AS end_node_id", "file_path AS end_path")
        return lookup(
            with_start_paths, end_paths, "end_node_id", "left", like=self.edges
        )

    def _titles_changing_hands(self) -> DataFrame:
        """Return each `title_key` that resolves to a different note or spelling after the sync."""
        retitled = self.notes.filter("NOT title <=> old.title")
        keys = retitled.selectExpr(
            "explode(array(lower(title), lower(old.title))) AS title_key"
        )
        return self._store.titles_changing_hands(keys, self.notes)

    def _old_offsets(self) -> DataFrame:
        """Recover offsets for deleted edges from the old content, since offsets aren't stored."""
        old_links = links.find_links(
            self.notes.select("id", "old.title", "old.content")
        )
        return old_links.select(
            derive_id("start_node_id", "match_start").alias("id"), "match_start"
        )


def _diff_rows(
    stored: DataFrame, rebuilt: DataFrame, position_cols: list[str]
) -> DataFrame:
    """Return inserts, updates and deletes by comparing `value`. Deletes retain `position_cols`."""
    old = stored.select("id", F.struct("value", *position_cols).alias("old"))
    kind = (
        F.when(F.isnull("old"), INSERT)
        .when(F.isnull("value"), DELETE)
        .otherwise(UPDATE)
    )
    positions = {name: F.coalesce(name, f"old.{name}") for name in position_cols}
    changed = rebuilt.join(old, "id", "full").filter(
        "value IS NULL OR NOT value <=> old.value"
    )
    return changed.withColumns({**positions, "change_kind": kind}).drop("old", "value")
