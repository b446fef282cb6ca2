"""Looks up notes, sections and links by key without full table scans.

Notes are bucketed by path, and sections and edges are partitioned by note. Two inverted indexes
cover the secondary keys: a note's id and title, and an edge's target.
Every method takes a single-column DataFrame of keys, which may contain duplicates and nulls.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.operators import links, selection
from noteloom.scaling.scratch import materialize
from noteloom.schemas import NOTES, RELATIONSHIPS, SECTIONS
from noteloom.sources.postings import IndexSpec, InvertedIndex
from noteloom.sources.workspace import Workspace


def _make_index_term(kind: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{kind}:"), value)


def _make_postings_builder(
    id_column: str, title_column: str
) -> Callable[[DataFrame], DataFrame]:
    def build_postings(df: DataFrame) -> DataFrame:
        terms = F.array(
            _make_index_term("id", id_column),
            _make_index_term("title", F.lower(title_column)),
        )
        return df.withColumn("term", F.explode(terms)).dropna(subset="term")

    return build_postings


NOTE_NAME_INDEX = IndexSpec(
    "note_names",
    NOTES,
    ("id", "title"),
    _make_postings_builder("id", "title"),
    {"id": "string", "title": "string"},
)
LINK_TARGET_INDEX = IndexSpec(
    "link_ends",
    RELATIONSHIPS,
    ("start_node_id", "end_node_id", "end_node_title"),
    _make_postings_builder("end_node_id", "end_node_title"),
    {"start_node_id": "string", "end_node_id": "string"},
)


class NoteStore:
    """Key-based lookups on the stored tables.

    Each index is refreshed only on first use, so create a new `NoteStore` after a write.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace

    def notes_at(self, paths: DataFrame) -> DataFrame:
        return self._workspace.fetch(NOTES, paths.toDF("file_path"))

    def notes_with_ids(self, note_ids: DataFrame) -> DataFrame:
        return self.notes_at(self.names_of(note_ids).select("file_path"))

    def notes_titled(self, title_keys: DataFrame) -> DataFrame:
        return self.notes_at(self.claims_to(title_keys).select("file_path"))

    def names_of(self, note_ids: DataFrame) -> DataFrame:
        """Return `file_path`, `id` and `title` for the given note ids, reading only the index."""
        return _lookup_postings(self._names, "id", note_ids)

    def claims_to(self, title_keys: DataFrame) -> DataFrame:
        """Like `names_of`, but for all notes whose lowercased title is in `title_keys`."""
        return _lookup_postings(self._names, "title", title_keys)

    def claims_after(self, title_keys: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return a superset of what `claims_to` would return after upserting `incoming`."""
        unchanged = self.claims_to(title_keys).join(incoming, "file_path", "left_anti")
        return unchanged.unionByName(incoming.select(unchanged.columns))

    def titles_changing_hands(
        self, title_keys: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        """Return each given `title_key` whose owner or casing changes on upserting `incoming`."""
        keys = title_keys.toDF("title_key")
        before = links.get_title_owners(self.claims_to(keys)).selectExpr(
            "title_key", "owner AS was"
        )
        after = links.get_title_owners(self.claims_after(keys, incoming))
        changed = after.join(before, "title_key", "full").filter("NOT owner <=> was")
        return materialize(
            changed.join(keys.distinct(), "title_key").select("title_key")
        )

    def sections_of(
        self, note_ids: DataFrame, section_type: str | None = None
    ) -> DataFrame:
        keys = note_ids.toDF("note_id").withColumn("section_type", F.lit(section_type))
        if section_type is None:
            return self._workspace.fetch(SECTIONS, keys.select("note_id"))
        sections = self._workspace.fetch(SECTIONS, selection.section_partitions(keys))
        return sections.filter(F.col("type") == section_type)

    def edges_from(self, note_ids: DataFrame) -> DataFrame:
        return self._workspace.fetch(RELATIONSHIPS, note_ids.toDF("start_node_id"))

    def edges_to(self, note_ids: DataFrame) -> DataFrame:
        incoming = self.ends_at(note_ids)
        return self.edges_from(incoming.select("start_node_id")).join(
            incoming, "id", "left_semi"
        )

    def ends_at(self, note_ids: DataFrame) -> DataFrame:
        """Return `id`, `start_node_id` and `end_node_id` of incoming edges from the index alone."""
        return _lookup_postings(self._ends, "id", note_ids)

    def ends_named(self, title_keys: DataFrame) -> DataFrame:
        """Like `ends_at`, but for edges that reference these titles, including dangling edges."""
        return _lookup_postings(self._ends, "title", title_keys)

    @cached_property
    def _names(self) -> InvertedIndex:
        return self._current(NOTE_NAME_INDEX)

    @cached_property
    def _ends(self) -> InvertedIndex:
        return self._current(LINK_TARGET_INDEX)

    def _current(self, spec: IndexSpec) -> InvertedIndex:
        index = InvertedIndex(self._workspace, spec)
        index.refresh()
        return index


def _lookup_postings(index: InvertedIndex, kind: str, keys: DataFrame) -> DataFrame:
    return index.of(keys.toDF("key").select(_make_index_term(kind, "key"))).drop("term")
