"""Extracts wiki links from notes and resolves them into edges of the link graph."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions import markdown
from noteloom.functions.keys import derive_id
from noteloom.operators.rejects import REASON_COLUMN
from noteloom.scaling.sizes import is_small, spread
from noteloom.scaling.skew import HotKeys, semi_join, lookup

LINK_TYPE = "default"


def outline(notes: DataFrame) -> DataFrame:
    """Return one row per heading: `note_id`, `heading_start` and `heading`."""
    texts = spread(notes.select(F.col("id").alias("note_id"), "content"))
    return texts.select(
        "note_id", F.inline(markdown.extract_headings(F.col("content")))
    )


def filter_titled_notes(notes: DataFrame) -> DataFrame:
    """Keep only notes with a title, since an edge requires its source note's title."""
    return notes.filter(F.col("title").isNotNull())


def _select_link_sources(notes: DataFrame, *extra_columns: str) -> DataFrame:
    sources = notes.filter(F.col("content").contains("[["))
    source_columns = ["id AS start_node_id", "title AS start_node_title"]
    return spread(sources.selectExpr(*source_columns, "content", *extra_columns))


def find_targets(notes: DataFrame) -> DataFrame:
    """Return one row per link, with only its `start_node_id` and `target`."""
    targets = F.explode(markdown.extract_link_targets(F.col("content")))
    return _select_link_sources(notes).select("start_node_id", targets.alias("target"))


def find_links(notes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per link: its source note, `match_start`, `target`, `context`, `section`."""
    links = F.inline(markdown.links(F.col("content")))
    return (
        _select_link_sources(notes, *extra_columns).select("*", links).drop("content")
    )


def check_untitled_notes(notes: DataFrame) -> DataFrame:
    """Return untitled notes, with a reject reason on those whose links would be dropped."""
    has_links = F.size(markdown.extract_link_targets(F.col("content"))) > 0
    return notes.filter(F.col("title").isNull()).withColumn(
        REASON_COLUMN, F.when(has_links, "no_title")
    )


def get_title_owners(notes: DataFrame) -> DataFrame:
    """Return the note count (`claims`) and `owner` for each lowercased title (`title_key`).

    The owner is the note whose path sorts first.
    """
    return (
        notes.filter(F.col("title").isNotNull())
        .groupBy(F.lower("title").alias("title_key"))
        .agg(
            F.min(F.struct("file_path", "id", "title")).alias("owner"),
            F.count("*").alias("claims"),
        )
    )


def _ends(notes: DataFrame) -> DataFrame:
    return get_title_owners(notes).select(
        "title_key",
        F.col("owner.id").alias("found_id"),
        F.col("owner.title").alias("found_title"),
    )


def resolve(
    links: DataFrame, notes: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Add the `end_node_id` and `end_node_title` of the note whose title matches each `target`.

    Matching is case-insensitive and does not fall back to file names. An unmatched link is
    dangling: it has a null end id and keeps its target as the title. `sources` are the notes the
    links came from, defaulting to `notes`; they are sampled to detect hot join keys.
    """

    def with_title_key(df: DataFrame) -> DataFrame:
        return df.withColumn("title_key", F.lower("target"))

    sources = notes if sources is None else sources
    hot_keys = HotKeys.find(
        sources, "title_key", lambda sample: with_title_key(find_targets(sample))
    )
    if is_small(sources) and not is_small(notes):
        # With few links, prefilter to the referenced titles to avoid shuffling every note's title.
        target_keys = (
            with_title_key(find_targets(sources)).select("title_key").distinct()
        )
        notes = semi_join(
            notes.withColumn("title_key", F.lower("title")), "title_key", target_keys
        )
    return hot_keys.join(with_title_key(links), _ends(notes), "left").select(
        *links.columns,
        F.col("found_id").alias("end_node_id"),
        F.coalesce("found_title", "target").alias("end_node_title"),
    )


def build_edges(sources: DataFrame, notes: DataFrame, run_time: datetime) -> DataFrame:
    """Build relationships table rows, plus `match_start`, for the links in `sources`."""
    sources = filter_titled_notes(sources)
    return as_edges(resolve(find_links(sources), notes, sources), run_time).drop(
        "target"
    )


def as_edges(resolved: DataFrame, run_time: datetime) -> DataFrame:
    """Convert resolved links to relationships table rows by adding an id, type and timestamps."""
    metadata_columns = {
        "id": derive_id("start_node_id", "match_start"),
        "relationship_type": F.lit(LINK_TYPE),
        "created_at": F.lit(run_time),
        "updated_at": F.lit(run_time),
    }
    return resolved.withColumns(metadata_columns)


def find_retargeted_edges(
    edges: DataFrame, notes: DataFrame, titles: DataFrame
) -> DataFrame:
    """Re-resolve the `edges` that reference `titles` and return those whose target changed."""
    keys = titles.select(F.lower("title")).dropna().distinct()
    matching_edges = semi_join(
        edges.withColumn("title_key", F.lower("end_node_title")), "title_key", keys
    )
    matching_notes = semi_join(
        notes.withColumn("title_key", F.lower("title")), "title_key", keys
    )
    return (
        lookup(matching_edges, _ends(matching_notes), "title_key", "left")
        .filter(~F.col("found_id").eqNullSafe(F.col("end_node_id")))
        .withColumn("end_node_id", F.col("found_id"))
        .withColumn("end_node_title", F.coalesce("found_title", "end_node_title"))
        .select(*edges.columns)
    )


def resolve_dangling_edges(
    relationships: DataFrame, notes: DataFrame, run_time: datetime
) -> DataFrame:
    """Re-resolve dangling edges and return all edges, flagging new matches as `repaired`."""
    is_dangling = F.col("end_node_id").isNull()
    dangling = relationships.filter(is_dangling).withColumn(
        "title_key", F.lower("end_node_title")
    )
    is_matched = F.col("found_id").isNotNull()
    retried = lookup(dangling, _ends(notes), "title_key", "left").withColumns(
        {
            "end_node_id": F.col("found_id"),
            "end_node_title": F.coalesce("found_title", "end_node_title"),
            "updated_at": F.when(is_matched, F.lit(run_time)).otherwise(
                F.col("updated_at")
            ),
        }
    )
    unchanged = relationships.filter(~is_dangling).withColumn("repaired", F.lit(False))
    return unchanged.unionByName(
        retried.select(*relationships.columns, is_matched.alias("repaired"))
    )


def distinct_targets(files: DataFrame) -> DataFrame:
    """Return each decoded file's distinct link targets, with their `position` in sorted order."""
    targets = F.sort_array(
        F.array_distinct(markdown.extract_link_targets(F.col("content")))
    )
    return files.select(
        "file_path", F.posexplode(targets).alias("index", "target")
    ).select("file_path", "target", (F.col("index") + 1).alias("position"))


def find_link_drift(notes: DataFrame, relationships: DataFrame) -> DataFrame:
    """Find targets only in a note's text ('added') or only in its stored edges ('removed')."""

    def tag_targets(links: DataFrame, title_column: str, is_current: bool) -> DataFrame:
        return links.select(
            F.col("start_node_id").alias("note_id"),
            F.lower(title_column).alias("target"),
            F.lit(is_current).alias("current"),
        )

    stored = tag_targets(relationships, "end_node_title", False)
    mismatches = (
        tag_targets(find_targets(filter_titled_notes(notes)), "target", True)
        .unionByName(stored)
        .groupBy("note_id", "target")
        .agg(F.count_if("current").alias("in_text"), F.count("*").alias("occurrences"))
        .filter((F.col("in_text") == 0) | (F.col("in_text") == F.col("occurrences")))
    )
    # A note's length bounds the links in its text, so only the stored side can be skewed by note.
    note_ids = notes.select(F.col("id").alias("note_id"))
    return lookup(mismatches, note_ids, "note_id", "left_semi", like=stored).select(
        "note_id",
        "target",
        F.when(F.col("in_text") > 0, "added").otherwise("removed").alias("change_kind"),
        "occurrences",
    )


def count_missing_titles(relationships: DataFrame, notes: DataFrame) -> DataFrame:
    """Count the dangling edges for each target that matches no note title."""
    by_note = (
        relationships.filter(F.col("end_node_id").isNull())
        .groupBy(
            F.lower("end_node_title").alias("target"), "end_node_title", "start_node_id"
        )
        .agg(F.count("*").alias("links"), F.min("created_at").alias("first_seen"))
    )
    source_counts = by_note.groupBy("target").agg(
        F.count_distinct("start_node_id").alias("source_notes")
    )
    most_frequent_first = F.struct(-F.col("links"), "end_node_title")
    totals = (
        by_note.groupBy("target", "end_node_title")
        .agg(F.sum("links").alias("links"), F.min("first_seen").alias("first_seen"))
        .groupBy("target")
        .agg(
            F.min_by("end_node_title", most_frequent_first).alias("spelling"),
            F.sum("links").alias("link_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    titles = notes.select(F.lower("title").alias("target")).distinct()
    return (
        totals.join(source_counts, "target")
        .join(titles.withColumn("exists", F.lit(True)), "target", "left")
        .filter(F.col("exists").isNull())
        .select("target", "spelling", "link_count", "source_notes", "first_seen")
    )


def find_duplicate_titles(notes: DataFrame) -> DataFrame:
    """Return notes with duplicate titles, and the `winner_id` that links resolve to."""
    duplicate_titles = (
        get_title_owners(notes)
        .filter(F.col("claims") > 1)
        .selectExpr("title_key", "claims AS group_size", "owner.id AS winner_id")
    )
    note_titles = notes.selectExpr(
        "id AS note_id", "file_path", "lower(title) AS title_key"
    )
    return lookup(note_titles, duplicate_titles, "title_key").select(
        *note_titles.columns, "group_size", "winner_id"
    )
