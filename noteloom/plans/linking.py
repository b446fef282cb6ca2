"""Jobs that extract wiki links, store them as edges and validate them against the notes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.operators import links, mentions, reports, selection
from noteloom.operators.link_repair import repair_links
from noteloom.operators.notes import (
    as_notes,
    decode_files,
    filter_note_files,
    parse_files,
    upsert_notes,
)
from noteloom.operators.rejects import REASON_COLUMN
from noteloom.plans.common import RUN_TIME, quarantine_rejects, write_rejects
from noteloom.scaling.scratch import materialize
from noteloom.schemas import NOTE_REQUESTS, NOTES, RELATIONSHIPS, RUN_METRICS, TableSpec
from noteloom.sources.workspace import Workspace, read_table, read_tables

LINK_METRICS = RUN_METRICS._replace(name="link_metrics")
REPAIRED_NOTES = TableSpec(
    "repaired_notes",
    {
        "file_path": "string",
        "content": "string",
        "links_repaired": "bigint",
        "links_left": "bigint",
    },
)

_LINK_POSITION_COLUMNS = ("start_node_id", "match_start")
_END_NODE_COLUMNS = ("end_node_id", "end_node_title")
_DETAIL_COLUMNS = ("relationship_type", "context", "section")


def relationships_build(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the relationships table with one edge per wiki link."""
    workspace = Workspace(spark, data_dir, store_dir)
    notes = workspace.read(NOTES)
    write_rejects(workspace, links.check_untitled_notes(notes), "link", "id")
    edges = workspace.write(RELATIONSHIPS, links.build_edges(notes, notes, run_time))
    workspace.write(LINK_METRICS, reports.link_metrics(notes, edges))
    return edges.select(
        *_LINK_POSITION_COLUMNS,
        "start_node_title",
        *_END_NODE_COLUMNS,
        *_DETAIL_COLUMNS,
    )


def relationships_for_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the stored edges of notes whose titles are listed in 'relink' requests."""
    workspace = Workspace(spark, data_dir, store_dir)
    notes = workspace.read(NOTES)
    requests = selection.requests_of_kind(workspace.read(NOTE_REQUESTS), "relink")
    resolved = materialize(
        selection.resolve_request_titles(notes, requests.select("title").distinct())
    )
    reject_reason = F.when(F.col("note_id").isNull(), "unknown_title")
    write_rejects(
        workspace, resolved.withColumn(REASON_COLUMN, reject_reason), "relink", "title"
    )
    note_ids = resolved.select("note_id").distinct()
    rebuilt_edges = links.build_edges(
        notes.join(note_ids.toDF("id"), "id", "left_semi"), notes, run_time
    )
    return workspace.write_owned(
        RELATIONSHIPS, "start_node_id", note_ids, rebuilt_edges
    ).select(
        "kept_id",
        "start_node_id",
        "start_node_title",
        *_END_NODE_COLUMNS,
        *_DETAIL_COLUMNS,
        "created_at",
        "updated_at",
    )


def relink_dangling(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Resolve stored dangling edges whose target title now exists and return the repaired edges."""
    workspace = Workspace(spark, data_dir, store_dir)
    edges = links.resolve_dangling_edges(
        workspace.read(RELATIONSHIPS), workspace.read(NOTES), run_time
    )
    table = workspace.table(RELATIONSHIPS)
    written = (
        table.upsert(edges.filter("repaired"))
        if table.exists()
        else table.replace(edges)
    )
    return written.filter("repaired").select(
        F.col("id").alias("relationship_id"),
        "start_node_id",
        *_END_NODE_COLUMNS,
        "created_at",
        "updated_at",
    )


def retitled_link_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
) -> DataFrame:
    """Repair links that title changes in the next sync would break, preserving backlinks.

    Writes each note's content as it would be after the sync and repairs, with counts of repaired
    and still-broken links. The vault and the notes table are not modified.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    existing = workspace.read(NOTES)
    files = quarantine_rejects(
        workspace, parse_files(workspace.read_vault(vault_dir)), "sync", "file_path"
    )
    merged = materialize(upsert_notes(existing, as_notes(files, RUN_TIME)))
    return workspace.write(REPAIRED_NOTES, repair_links(existing, merged))


def note_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outline of every note: each heading with its offset."""
    return links.outline(read_table(spark, data_dir, NOTES))


def note_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every wiki link with its offset and its target, without alias or anchor."""
    return links.find_links(read_table(spark, data_dir, NOTES)).select(
        *_LINK_POSITION_COLUMNS, "target"
    )


def link_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every wiki link with the 50 characters on either side of it."""
    links_df = links.find_links(read_table(spark, data_dir, NOTES))
    return links_df.select(*_LINK_POSITION_COLUMNS, "target", "context")


def link_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every wiki link with its nearest preceding heading."""
    links_df = links.find_links(read_table(spark, data_dir, NOTES))
    return links_df.select(*_LINK_POSITION_COLUMNS, "target", "section")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every wiki link to its target note, without writing the results."""
    notes = read_table(spark, data_dir, NOTES)
    return links.resolve(links.find_links(notes), notes).select(
        *_LINK_POSITION_COLUMNS, "target", *_END_NODE_COLUMNS
    )


def related_titles(
    spark: SparkSession, data_dir: str, *, vault_dir: str | None = None
) -> DataFrame:
    """List the distinct link targets of each vault file, sorted and unresolved."""
    files = Workspace(spark, data_dir).read_vault(vault_dir)
    return links.distinct_targets(decode_files(filter_note_files(files)))


def relationships_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report links added to or removed from the notes since their edges were stored."""
    return links.find_link_drift(*read_tables(spark, data_dir, NOTES, RELATIONSHIPS))


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List link targets that match no note title, i.e. notes that have yet to be written."""
    return links.count_missing_titles(
        *read_tables(spark, data_dir, RELATIONSHIPS, NOTES)
    )


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List notes with duplicate titles and the note that each title resolves to."""
    return links.find_duplicate_titles(read_table(spark, data_dir, NOTES))


def unlinked_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a note mentions another note's title without linking to it."""
    return mentions.find_unlinked_mentions(read_table(spark, data_dir, NOTES))
