"""A persistent index for cosine search, updated incrementally from the sections table.

The index is a `Tree` stored in two tables. `index_nodes` holds the bounding balls. `index_entries`
holds the vectors, partitioned by branch and sorted by cell, so a search opens only the files that
it probes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.vectors import is_nonzero_vector
from noteloom.operators.search.balls import COSINE
from noteloom.operators.search.descent import (
    BY_COSINE,
    DEFAULT_PROBES,
    DEFAULT_REACH,
    TreeSearch,
)
from noteloom.operators.search.tree import NODE_COLUMNS, Tree, get_level, get_parent
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import semi_join, lookup
from noteloom.schemas import NOTES, SECTIONS, TableSpec
from noteloom.sources.bookmarks import Bookmark
from noteloom.sources.layouts import PartitionedLayout
from noteloom.sources.workspace import Workspace

ENTRIES = TableSpec(
    "index_entries",
    {
        "item_id": "string",
        "note_id": "string",
        "note_path": "string",
        "embedding": "array<float>",
        "origin": "bigint",
        "cell": "string",
    },
    key=("item_id",),
    layout=PartitionedLayout("cell", {"branch": lambda _: get_parent(F.col("cell"))}),
)
NODES = TableSpec("index_nodes", NODE_COLUMNS, key=("node",))

# A branch is reclustered once it exceeds this multiple of the vector count it was fitted on.
_MAX_GROWTH_FACTOR = 4


class SectionIndex:
    """The index of a workspace's sections. Entries store their note's path for folder filters."""

    def __init__(self, workspace: Workspace, dimension: int) -> None:
        self._workspace = workspace
        self._dimension = dimension
        self._entries = workspace.table(ENTRIES)
        self._nodes = workspace.table(NODES)
        self._bookmark = Bookmark(workspace, "index")
        self._depth = 0

    def refresh(self, rebuild: bool = False) -> "SectionIndex":
        """Build the index if it doesn't exist, or update it incrementally from the source tables."""
        versions = {
            spec.name: self._workspace.version(spec) for spec in (SECTIONS, NOTES)
        }
        last_state = self._bookmark.get()
        if rebuild or last_state.get("dimension") != self._dimension:
            self._build(replaces=bool(last_state))
        else:
            self._depth = last_state["depth"]
            if versions.items() <= last_state.items():
                return self
            self._follow(last_state)
        self._bookmark.set(**versions, depth=self._depth, dimension=self._dimension)
        return self

    def search(
        self,
        queries: DataFrame,
        count: int,
        reach: float = DEFAULT_REACH,
        probes: int = DEFAULT_PROBES,
    ) -> DataFrame:
        """Return the approximate `count` nearest sections for each `query_id` and `vector`.

        An optional `folder_path` restricts the search. A higher `reach` improves recall at a higher
        cost, and an infinite `reach` gives exact results.
        """
        queries = queries.filter(is_nonzero_vector(F.col("vector"), self._dimension))
        entries = self._entries.read_laid_out().drop("note_id", "origin")
        if "folder_path" in queries.columns:
            entries = entries.filter(F.col("note_path").isNotNull())
        tree_search = TreeSearch(
            self._tree(), entries, queries.withColumn("limit", F.lit(count))
        )
        hits = tree_search.nearest(count, BY_COSINE, reach, probes)
        return hits.selectExpr(
            "query_id", "rank", "item_id AS section_id", "score AS cosine"
        )

    def _tree(self) -> Tree:
        return Tree(self._nodes.read(), self._depth, COSINE, self._dimension)

    def _build(self, replaces: bool) -> None:
        if replaces:
            # Clear the bookmark so an interrupted rebuild can't pair new entries with old nodes.
            self._bookmark.set()
        items = self._with_paths(self._items(self._workspace.read(SECTIONS)))

        def write_entries(assigned: DataFrame) -> DataFrame:
            return self._entries.draft(assigned, dealt=1).publish()

        tree = Tree.grow(items, COSINE, self._dimension, write_entries)[0]
        self._nodes.replace(tree.nodes.sortWithinPartitions("parent"))
        self._depth = tree.depth

    def _follow(self, last_state: dict) -> None:
        """Apply changes, widening node bounds before writing entries so the bounds stay valid."""
        checkpoint = IterationCheckpoint()
        vector = F.col("embedding")
        changes = checkpoint.advance(
            self._changes(last_state), rows=F.count("*"), arrivals=F.count(vector)
        )
        if checkpoint.measures["arrivals"]:
            assigned, widened_nodes = self._tree().place(
                changes.filter(vector.isNotNull())
            )
            self._nodes.upsert(widened_nodes)
            self._entries.exchange(changes, assigned)
            self._regrow()
        elif checkpoint.measures["rows"]:
            self._entries.exchange(changes, self._entries.read().limit(0))

    def _changes(self, last_state: dict) -> DataFrame:
        """Return the items that differ from their index entries. Deletes have a null vector.

        Only sections written since `last_state` are read. If the table was fully overwritten, all
        of its rows are compared by hash. Neither comparison reads the vectors stored in the index.
        """
        entries = self._entries.read()
        key = ["item_id", "origin"]
        delta = self._workspace.changes_since(SECTIONS, last_state[SECTIONS.name])
        items = self._items(delta[1] if delta else self._workspace.read(SECTIONS))
        indexed = (
            entries.join(delta[0].toDF("item_id"), "item_id") if delta else entries
        )
        changed_ids = materialize(
            items.select(key)
            .union(indexed.select(key))
            .groupBy("item_id")
            .agg(F.expr("count(*) = 2 AND min(origin) = max(origin) AS same"))
            .filter("NOT same")
            .select("item_id")
        )
        changes = changed_ids.join(
            items.join(changed_ids, "item_id", "left_semi"), "item_id", "left"
        )
        if last_state[NOTES.name] != self._workspace.version(NOTES):
            old_paths = entries.selectExpr("item_id", "note_id", "note_path AS former")
            stale_ids = (
                self._with_paths(old_paths)
                .filter("NOT note_path <=> former")
                .select("item_id")
            )
            moved_ids = materialize(stale_ids.join(changed_ids, "item_id", "left_anti"))
            if not moved_ids.isEmpty():
                moved_entries = entries.join(moved_ids, "item_id", "left_semi")
                changes = changes.unionByName(moved_entries.select(changes.columns))
        return self._with_paths(changes)

    def _regrow(self) -> None:
        """Recluster only the branches that have grown by more than `_MAX_GROWTH_FACTOR`."""
        entries = self._entries.read_laid_out()
        nodes = self._nodes.read()
        fitted_sizes = (
            nodes.filter("is_cell").groupBy(F.col("parent").alias("branch")).sum("size")
        )
        sizes = entries.groupBy("branch").count().join(fitted_sizes, "branch", "left")
        oversized = sizes.filter(
            F.col("count") > _MAX_GROWTH_FACTOR * F.zeroifnull("sum(size)")
        )
        if oversized.isEmpty():
            return
        branches = materialize(oversized.select("branch"))
        rows = semi_join(entries, "branch", branches).withColumnRenamed(
            "branch", "root"
        )
        tree, assigned = Tree.grow(rows, COSINE, self._dimension)
        self._bookmark.set()
        new_nodes = self._nodes.exchange(
            semi_join(nodes, "parent", branches), tree.nodes
        )
        self._entries.upsert(assigned)
        self._depth = max(
            self._depth, new_nodes.agg(F.max(get_level(F.col("node")))).first()[0]
        )

    def _items(self, sections: DataFrame) -> DataFrame:
        """Return the indexable sections, with a hash of the indexed values as their `origin`."""
        valid = sections.filter(is_nonzero_vector(F.col("embedding"), self._dimension))
        hash_expr = "xxhash64(embedding, note_id) AS origin"
        return valid.selectExpr("id AS item_id", "note_id", "embedding", hash_expr)

    def _with_paths(self, items: DataFrame) -> DataFrame:
        notes = self._workspace.read(NOTES, missing_ok=True)
        paths = notes.selectExpr("id AS note_id", "file_path AS note_path")
        return lookup(items, paths, "note_id", "left")
