"""Shared helpers for jobs that write tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from noteloom.operators import sections
from noteloom.operators.rejects import REASON_COLUMN, accepted, rejected
from noteloom.operators.sections import EmbeddingConfig
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.sizes import estimate_input_bytes, estimate_task_count
from noteloom.scaling.skew import semi_join
from noteloom.schemas import NOTES, SECTIONS, TableSpec
from noteloom.sources.layouts import bucket_count_for_bytes
from noteloom.sources.workspace import Workspace

RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)
"""Default timestamp for written rows. Jobs never read the system clock, so reruns are
deterministic; a scheduler passes in its own run time."""


def write_rejects(
    workspace: Workspace, validated: DataFrame, stage: str, key: Column | str
) -> None:
    """Overwrite the rejects table for `stage` with the flagged rows of `validated`."""
    workspace.rejects(stage).replace(rejected(validated, stage, key))


def quarantine_rejects(
    workspace: Workspace, validated: DataFrame, stage: str, key: Column | str
) -> DataFrame:
    """Write the rejects and return the valid rows, running the expensive validation only once."""
    validated = materialize(validated)
    write_rejects(workspace, validated, stage, key)
    return accepted(validated)


def write_valid_rows(
    workspace: Workspace,
    spec: TableSpec,
    validated: DataFrame,
    stage: str,
    key: Column | str,
    input_buckets: int | None = None,
) -> DataFrame:
    """Publish the valid rows of `validated` as a table and return them.

    Valid and rejected rows are written in a single pass. Only the rejects' own partition is read
    back to report them.
    """
    staged = workspace.table(spec).draft(validated, input_buckets, REASON_COLUMN)
    write_rejects(workspace, staged.rows, stage, key)
    return accepted(staged.publish())


def overwrite_sections(
    workspace: Workspace, new_sections: DataFrame, input_buckets: int | None = None
) -> DataFrame:
    """Overwrite and return the section table, writing valid and rejected rows in a single pass.

    A note that fails to embed is reported and keeps its existing rows. If it has none, its
    successful sections are written with a null `created_at`, so the next refresh retries it. Only
    failures cause a second write, which reuses the computed vectors, so that readers never see
    missing rows.
    """
    failure_metrics = Observation()
    observed = new_sections.observe(
        failure_metrics,
        F.count_if(F.col(REASON_COLUMN) == sections.NO_VECTOR).alias("rows"),
    )
    staged = workspace.table(SECTIONS).draft(observed, input_buckets, REASON_COLUMN)
    write_rejects(workspace, staged.rows, "embed", sections.section_key())
    if not failure_metrics.get["rows"]:
        return accepted(staged.publish())
    stored_sections = workspace.read(SECTIONS, missing_ok=True)
    retained_ids, valid_sections = sections.split_failed_notes(
        staged.rows, stored_sections
    )
    return workspace.write(
        SECTIONS,
        valid_sections.unionByName(semi_join(stored_sections, "note_id", retained_ids)),
    )


def embed_all(
    workspace: Workspace, run_time: datetime, config: EmbeddingConfig
) -> DataFrame:
    """Rebuild the sections of all notes and return the stored table.

    Notes are first repartitioned to match the section table's buckets to avoid shuffling vectors.
    """
    notes = workspace.read(NOTES)
    num_buckets = bucket_count_for_bytes(workspace.spark, estimate_input_bytes(notes))
    if num_buckets > 1:
        # Having more partitions than buckets is fine, since both counts are powers of two.
        num_partitions = bucket_count_for_bytes(
            workspace.spark, estimate_input_bytes(notes), estimate_task_count(notes)
        )
        notes = notes.repartition(num_partitions, "id")
    return overwrite_sections(
        workspace, sections.build_sections(notes, run_time, config), num_buckets
    )


def embed_notes(
    workspace: Workspace,
    notes: DataFrame,
    note_ids: DataFrame,
    run_time: datetime,
    config: EmbeddingConfig,
) -> DataFrame:
    """Rebuild sections like `embed_all`, but only for `note_ids`. Return the full section table."""
    selected_notes = notes.join(note_ids.toDF("id"), "id", "left_semi")
    checkpoint = IterationCheckpoint()
    new_sections = checkpoint.advance(
        sections.build_sections(selected_notes, run_time, config),
        failures=F.count_if(F.col(REASON_COLUMN) == sections.NO_VECTOR),
    )
    write_rejects(workspace, new_sections, "embed", sections.section_key())
    valid_sections = accepted(new_sections)
    if checkpoint.measures["failures"]:
        stored_sections = workspace.read(SECTIONS, missing_ok=True)
        retained_ids, valid_sections = sections.split_failed_notes(
            new_sections, stored_sections
        )
        note_ids = note_ids.toDF("note_id").join(retained_ids, "note_id", "left_anti")
    return workspace.write_owned(SECTIONS, "note_id", note_ids, valid_sections)
