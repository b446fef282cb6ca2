"""Jobs that select, show and summarise the stored notes.

With a `store_dir`, saved filters use the index stored there, which is built on first use and kept
in sync with the notes. Without one, the notes table is scanned.
"""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.functions import paths
from noteloom.operators import properties, reports, selection
from noteloom.operators.filter_index import FilterIndex
from noteloom.scaling.skew import lookup
from noteloom.schemas import (
    DIMENSION,
    NOTE_REQUESTS,
    NOTES,
    RELATIONSHIPS,
    SAVED_FILTERS,
    SECTIONS,
)
from noteloom.sources.workspace import Workspace, read_table, read_tables

PERCENTILES = (1, 25, 50, 75, 90, 99)


def _read_filters(workspace: Workspace, kind: str) -> DataFrame:
    return selection.filters_of_kind(workspace.read(SAVED_FILTERS), kind)


def _read_note_paths(workspace: Workspace) -> DataFrame:
    return workspace.read(NOTES).selectExpr("id AS note_id", "file_path")


def notes_in_folder(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Select the notes under the path prefix of each saved 'folder' filter."""
    workspace = Workspace(spark, data_dir, store_dir)
    filters = _read_filters(workspace, "folder")
    if store_dir:
        return FilterIndex(workspace).refresh().by_place(filters)
    return selection.join_folder_filters(_read_note_paths(workspace), filters).select(
        *properties.MEMBERSHIP_COLUMNS
    )


def notes_by_path(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Select the notes for each saved 'path' filter: by exact path, directory, level or depth."""
    workspace = Workspace(spark, data_dir, store_dir)
    filters = _read_filters(workspace, "path")
    if store_dir:
        matches = FilterIndex(workspace).refresh().by_place(filters)
    else:
        matches = selection.join_path_filters(_read_note_paths(workspace), filters)
    return matches.select(
        *properties.MEMBERSHIP_COLUMNS, paths.depth(F.col("file_path")).alias("depth")
    )


def notes_by_property(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Select the notes whose front matter has the key or values of each 'property' filter."""
    workspace = Workspace(spark, data_dir, store_dir)
    filters = _read_filters(workspace, "property")
    if store_dir:
        return FilterIndex(workspace).refresh().by_property(filters)
    return properties.by_property(workspace.read(NOTES), filters)


def notes_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each 'lookup' request to at most one note by case-insensitive title match."""
    notes, requests = read_tables(spark, data_dir, NOTES, NOTE_REQUESTS)
    lookup_requests = selection.requests_of_kind(requests, "lookup").select(
        "request_id", "title"
    )
    resolved = selection.resolve_request_titles(notes, lookup_requests.distinct()).drop(
        "title"
    )
    details = notes.selectExpr("id AS note_id", "title", "file_path", "content")
    return lookup(resolved, details, "note_id", "left").select(
        "request_id", *details.columns
    )


def sections_by_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored sections matching 'inspect' requests.

    If a job wrote the table, partitions are pruned to the requested notes and section types.
    """
    workspace = Workspace(spark, data_dir, data_dir)
    requests = selection.requests_of_kind(workspace.read(NOTE_REQUESTS), "inspect")
    sections = workspace.fetch(SECTIONS, selection.section_partitions(requests))
    return selection.requested_sections(sections, requests).selectExpr(
        "id AS section_id",
        "note_id",
        "type",
        "section_order",
        "raw_content",
        "token_count",
    )


def note_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outgoing links and backlinks of the notes referenced by 'inspect' requests."""
    edges, requests = read_tables(spark, data_dir, RELATIONSHIPS, NOTE_REQUESTS)
    return selection.neighbors(edges, selection.requested_note_ids(requests, "inspect"))


def random_notes(
    spark: SparkSession, data_dir: str, *, size: int = 25, seed: int | None = 42
) -> DataFrame:
    """Sample notes uniformly. The result is deterministic per `seed`; None uses a random seed."""
    seed = random.getrandbits(63) if seed is None else seed
    sample = selection.draw_sample(read_table(spark, data_dir, NOTES), size, seed)
    return sample.select(
        "draw", F.col("id").alias("note_id"), "file_path", "title", "content"
    )


def note_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a preview card for each note: folder, timestamps, properties and an opening excerpt."""
    return reports.build_preview_cards(read_table(spark, data_dir, NOTES))


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate note count, text size and last modified time per folder, including subfolders."""
    return reports.folder_totals(read_table(spark, data_dir, NOTES))


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the front matter schema: which keys occur with which types, and how often."""
    return reports.property_types(read_table(spark, data_dir, NOTES))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count front matter tags and their pairwise co-occurrences."""
    return reports.tag_cooccurrence(read_table(spark, data_dir, NOTES))


def embedding_coverage(
    spark: SparkSession, data_dir: str, *, dimension: int = DIMENSION
) -> DataFrame:
    """Report how much of each top-level folder is searchable and how much is stale."""
    return reports.compute_search_coverage(
        *read_tables(spark, data_dir, NOTES, SECTIONS), dimension
    )


def section_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate section size quantiles per section type, for tuning the chunk size."""
    return reports.size_quantiles(read_table(spark, data_dir, SECTIONS), PERCENTILES)
