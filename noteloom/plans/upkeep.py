"""Maintenance jobs that update, delete from, compact and audit the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.operators import maintenance, selection
from noteloom.operators.rejects import accepted
from noteloom.plans.common import RUN_TIME, write_rejects
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import semi_join, anti_join
from noteloom.schemas import (
    DIMENSION,
    LINK_UPDATES,
    NOTE_REQUESTS,
    NOTES,
    RELATIONSHIPS,
    SECTION_UPDATES,
    SECTIONS,
    VAULT_FILES,
)
from noteloom.sources.vault import list_vault
from noteloom.sources.workspace import Workspace, read_tables

_AUDIT_COLUMNS = ("updates_applied", "created_at", "updated_at")


def apply_section_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Apply a batch of section text and embedding updates, setting `updated_at` on updated rows."""
    workspace = Workspace(spark, data_dir, store_dir)
    sections = workspace.read(SECTIONS)
    updates = workspace.read(SECTION_UPDATES)
    checked = materialize(
        maintenance.check_section_updates(updates, sections, dimension)
    )
    write_rejects(workspace, checked, "section_update", "update_id")
    updated = maintenance.apply_updates(
        sections,
        accepted(checked),
        "section_id",
        ["raw_content", "embedding"],
        run_time,
    )
    output_df = updated.drop("new_raw_content")
    written = workspace.write_edits(
        SECTIONS, output_df, F.col("updates_applied") > 0, checked
    )
    return written.selectExpr(
        "id AS section_id", "raw_content", "new_embedding", *_AUDIT_COLUMNS
    )


def apply_link_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply a batch of edge type and target updates, setting `updated_at` on updated rows."""
    workspace = Workspace(spark, data_dir, store_dir)
    edges = workspace.read(RELATIONSHIPS)
    updates = workspace.read(LINK_UPDATES)
    checked = materialize(
        maintenance.check_link_updates(updates, edges, workspace.read(NOTES))
    )
    write_rejects(workspace, checked, "link_update", "update_id")
    update_columns = ["relationship_type", "end_node_id"]
    updated = maintenance.apply_updates(
        edges, accepted(checked), "relationship_id", update_columns, run_time
    )
    output_df = updated.select(*edges.columns, "updates_applied")
    written = workspace.write_edits(
        RELATIONSHIPS, output_df, F.col("updates_applied") > 0, checked
    )
    return written.select(
        F.col("id").alias("relationship_id"), *update_columns, *_AUDIT_COLUMNS
    )


def _delete_notes(workspace: Workspace, note_ids: DataFrame) -> None:
    """Delete the given notes, cascading to their edges and sections.

    Notes are deleted last, so an interrupted run leaves no orphans and a retry finds the same notes.
    """
    edges = workspace.read(RELATIONSHIPS, missing_ok=True)
    retained = maintenance.exclude_incident_edges(edges, note_ids)
    deleted = maintenance.get_incident_edges(edges, note_ids)
    workspace.write_removal(RELATIONSHIPS, retained, deleted, note_ids)
    for spec, join_key in ((SECTIONS, "note_id"), (NOTES, "id")):
        df = workspace.read(spec, missing_ok=True)
        retained = anti_join(df, join_key, note_ids)
        deleted = semi_join(df, join_key, note_ids)
        workspace.write_removal(spec, retained, deleted, note_ids)


def cascade_delete(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested notes with their sections and edges, and list the remaining rows."""
    workspace = Workspace(spark, data_dir, store_dir)
    requested_ids = selection.requested_note_ids(
        workspace.read(NOTE_REQUESTS), "delete"
    )
    existing_notes = workspace.read(NOTES).join(
        requested_ids.toDF("id"), "id", "left_semi"
    )
    _delete_notes(workspace, materialize(existing_notes.select("id")))
    notes, sections, edges = (
        workspace.read(spec).select(F.lit(spec.name), "id").toDF("table_name", "row_id")
        for spec in (NOTES, SECTIONS, RELATIONSHIPS)
    )
    return notes.union(sections).union(edges)


def prune_missing_notes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
) -> DataFrame:
    """Delete notes whose files are no longer in the vault, along with their sections and edges."""
    workspace = Workspace(spark, data_dir, store_dir)
    files = list_vault(spark, vault_dir) if vault_dir else workspace.read(VAULT_FILES)
    paths = files.select("file_path")
    if vault_dir and (
        unreadable_dir := paths.filter(F.col("file_path").endswith("/")).first()
    ):
        raise OSError(
            f"cannot list {unreadable_dir['file_path']}, so its notes would seem to be gone"
        )
    notes = workspace.read(NOTES).select("id", "file_path")
    missing_notes = materialize(notes.join(paths, "file_path", "left_anti"))
    delete_counts = maintenance.count_cascading_deletes(
        missing_notes,
        workspace.read(SECTIONS, missing_ok=True),
        workspace.read(RELATIONSHIPS, missing_ok=True),
    )
    _delete_notes(workspace, missing_notes.select("id"))
    return delete_counts.selectExpr(
        "id AS note_id",
        "file_path",
        "sections_removed",
        "links_removed",
        "backlinks_removed",
    )


def relationships_compact(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Remove stale edges left by repeated linking runs, keeping each note's latest run."""
    workspace = Workspace(spark, data_dir, store_dir)
    latest_edges = maintenance.get_latest_run_edges(workspace.read(RELATIONSHIPS))
    return workspace.write(RELATIONSHIPS, latest_edges).selectExpr(
        "id AS relationship_id",
        "start_node_id",
        "end_node_id",
        "end_node_title",
        "created_at",
    )


def embeddings_compact(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate sections left by repeated embedding runs to avoid duplicate search results."""
    workspace = Workspace(spark, data_dir, store_dir)
    deduplicated = workspace.write(
        SECTIONS, maintenance.deduplicate_sections(workspace.read(SECTIONS))
    )
    return deduplicated.selectExpr(
        "id AS section_id",
        "note_id",
        "type",
        "section_order",
        "created_at",
        "copies_removed",
    )


def constraint_violations(
    spark: SparkSession, data_dir: str, *, dimension: int = DIMENSION
) -> DataFrame:
    """Audit the stored tables for duplicate keys, missing values, orphans and invalid vectors."""
    tables = read_tables(spark, data_dir, NOTES, SECTIONS, RELATIONSHIPS)
    return maintenance.find_constraint_violations(*tables, dimension)
