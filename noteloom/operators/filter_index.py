"""A persistent inverted index over note front matter and paths, used to evaluate saved filters.

Each note is indexed by its properties, path prefixes and trigrams, directories and depth. A folder
or path filter is evaluated only against the notes that contain its rarest required term.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.operators import properties, selection
from noteloom.operators.frames import union_by_name
from noteloom.operators.properties import MEMBERSHIP_COLUMNS
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import lookup
from noteloom.schemas import NOTES, TableSpec
from noteloom.sources.postings import TERM_LAYOUT, IndexSpec, InvertedIndex
from noteloom.sources.workspace import Workspace


def _build_postings(notes: DataFrame) -> DataFrame:
    """Build the property and path postings for `notes`.

    A path yields dozens of terms, so its postings store only the term and path, with `origin` set
    on just the first.
    """
    notes, path = spread(notes), F.col("file_path")
    terms = (
        selection.prefix_terms(path),
        selection.trigram_terms(path),
        selection.path_terms(path),
    )
    path_postings = notes.select(
        path, "origin", F.posexplode(F.concat(*terms)).alias("number", "term")
    )
    path_postings = path_postings.selectExpr(
        "term", "file_path", "if(number = 0, origin, NULL) AS origin"
    )
    return union_by_name(
        [
            properties.build_note_postings(properties.with_documents(notes)),
            path_postings,
        ]
    )


FILTER_POSTINGS = IndexSpec(
    "filter_postings",
    NOTES,
    ("id", "properties"),
    _build_postings,
    {"note_id": "string", "document": "variant"},
)

TERM_COUNTS = TableSpec(
    "filter_counts", {"term": "string", "count": "bigint"}, layout=TERM_LAYOUT
)
"""Historical posting count per term, used only to pick a filter's most selective term."""


class FilterIndex:
    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._postings = InvertedIndex(workspace, FILTER_POSTINGS)
        self._counts = workspace.table(TERM_COUNTS)

    def refresh(self) -> "FilterIndex":
        """Build the index if it doesn't exist; otherwise update it incrementally from the notes."""
        if (new_postings := self._postings.refresh()) is not None:
            write = (
                self._counts.upsert if self._counts.exists() else self._counts.replace
            )
            write(new_postings.groupBy("term").count())
        return self

    def members(self, filters: DataFrame, with_ids: bool = True) -> DataFrame:
        """Return `filter_id`, `file_path` and optionally `note_id` for each filter match."""
        path_matches = self.by_place(filters, with_ids)
        return path_matches.union(
            self.by_property(filters).select(path_matches.columns)
        )

    def by_property(self, filters: DataFrame) -> DataFrame:
        property_filters = selection.filters_of_kind(filters, "property")
        return properties.members(self._postings.of, property_filters)

    def by_place(self, filters: DataFrame, with_ids: bool = True) -> DataFrame:
        """Return `members` for 'folder' and 'path' filters. Ids are read from the notes table."""
        path = F.col("file_path")
        is_match = _select_by_kind(
            selection.matches_folder(path), selection.matches_path(path)
        )
        matches = self.candidates(filters).filter(is_match).select("filter_id", path)
        if not with_ids:
            return matches
        matches = materialize(matches.distinct())
        ids = self._workspace.fetch(NOTES, matches.select(path)).select(path, "id")
        return matches.join(ids.withColumnRenamed("id", "note_id"), "file_path").select(
            *MEMBERSHIP_COLUMNS
        )

    def candidates(self, filters: DataFrame) -> DataFrame:
        """Join each 'folder' and 'path' filter to the notes containing its rarest required term."""
        required_terms = _select_by_kind(
            selection.required_folder_terms(), selection.required_path_terms()
        )
        anchors = filters.select("filter_id", F.explode(required_terms).alias("anchor"))
        counts = self._counts.fetch(anchors.select("anchor").toDF("term")).toDF(
            "anchor", "count"
        )
        rarest_terms = selection.select_rarest_terms(anchors, counts, "filter_id")
        keyed_filters = selection.with_folder_patterns(filters).join(
            rarest_terms, "filter_id"
        )
        keyed_filters = materialize(keyed_filters.withColumnRenamed("anchor", "term"))
        return lookup(
            self._postings.of(keyed_filters.select("term")), keyed_filters, "term"
        )


def membership_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return (`filter_id`, `file_path`) pairs in only one input, marked 'entered' or 'left'."""
    deltas = before.withColumn("gain", F.lit(-1)).union(
        after.withColumn("gain", F.lit(1))
    )
    net_deltas = deltas.groupBy("filter_id", "file_path").agg(
        F.sum("gain").alias("gain")
    )
    change_expr = "if(gain > 0, 'entered', 'left') AS change_kind"
    return net_deltas.filter("gain <> 0").selectExpr(
        "filter_id", "file_path", change_expr
    )


def _select_by_kind(folder_expr: Column, path_expr: Column) -> Column:
    kind = F.col("filter_kind")
    return F.when(kind == "folder", folder_expr).when(kind == "path", path_expr)
