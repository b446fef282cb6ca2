"""Streaming jobs that process all available input and return the table they maintain.

A job rerun with the same `store_dir` resumes from its checkpoint. To run continuously, start the
writers in `noteloom.streaming` with your own trigger.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from noteloom.operators.reports import note_summary
from noteloom.operators.search.adaptive import (
    DEFAULT_THRESHOLD_SCHEDULE,
    ThresholdSchedule,
)
from noteloom.operators.search.exact import Corpus
from noteloom.operators.sections import DEFAULT_EMBEDDING_CONFIG, EmbeddingConfig
from noteloom.plans.common import RUN_TIME
from noteloom.schemas import (
    DIMENSION,
    FILE_VERSIONS,
    NOTES,
    RELATIONSHIPS,
    SEARCH_REQUESTS,
    SECTIONS,
)
from noteloom.sources.workspace import Workspace
from noteloom.streaming import activity, saves, searches
from noteloom.streaming.feeds import run_available_now, read_input_stream

BATCHES = 3


def stream_note_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the notes table from the stream of file save events."""
    workspace = Workspace(spark, data_dir, store_dir)
    stream = read_input_stream(workspace, FILE_VERSIONS, batches)
    table = workspace.adopt(NOTES)
    run_available_now(
        saves.sync_notes(stream, table, workspace.rejects("stream_sync"), run_time)
    )
    notes = saves.with_lineage(table.read(), saves.get_latest_saves_table(table))
    note_columns = [
        "title",
        "content",
        "properties",
        "file_created_at",
        "file_modified_at",
    ]
    return notes.select("file_path", "kept_id", "version_id", *note_columns)


def stream_vault_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Apply save events to the notes, edges and sections used by the search and graph jobs.

    Returns each note with its latest applied version and its link, section and token counts.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    specs = NOTES, RELATIONSHIPS, SECTIONS
    for spec in specs:
        workspace.adopt(spec)
    stream = read_input_stream(workspace, FILE_VERSIONS, batches)
    run_available_now(saves.sync_vault(stream, workspace, run_time, recipe))
    notes, edges, sections = map(workspace.read, specs)
    notes = saves.with_lineage(notes, saves.vault_winners(workspace))
    return note_summary(notes, edges, sections, "kept_id", "version_id")


def stream_relationships(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each edited note's links as save events arrive."""
    workspace = Workspace(spark, data_dir, store_dir)
    stream = read_input_stream(workspace, FILE_VERSIONS, batches)
    table = workspace.table(saves.LIVE_LINKS)
    run_available_now(
        saves.sync_links(
            stream, table, workspace.rejects("stream_link"), workspace.read(NOTES)
        )
    )
    link_columns = ["end_node_id", "end_node_title", "context", "section"]
    return table.read().select("file_path", "match_start", "version_id", *link_columns)


def stream_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Update each edited note's sections and embeddings as save events arrive."""
    workspace = Workspace(spark, data_dir, store_dir)
    stream = read_input_stream(workspace, FILE_VERSIONS, batches)
    table = workspace.table(saves.LIVE_SECTIONS)
    run_available_now(
        saves.sync_sections(stream, table, workspace.rejects("stream_embed"), recipe)
    )
    section_columns = ["version_id", "type", "raw_content", "token_count", "embedding"]
    return table.read().select("file_path", "section_order", *section_columns)


def stream_edit_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count saves, edited notes and late-arriving events per day and top-level folder."""
    workspace = Workspace(spark, data_dir, store_dir)
    table = workspace.table(activity.EDIT_ACTIVITY)
    run_available_now(
        activity.count_activity(
            read_input_stream(workspace, FILE_VERSIONS, batches), table
        )
    )
    return table.read()


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize save events so that a note is embedded once per editing session."""
    workspace = Workspace(spark, data_dir, store_dir)
    table = workspace.table(activity.EDIT_SESSIONS)
    run_available_now(
        activity.track_sessions(
            read_input_stream(workspace, FILE_VERSIONS, batches), table
        )
    )
    return table.read()


def stream_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Process search requests as they arrive and append the results to a table."""
    workspace = Workspace(spark, data_dir, store_dir)
    corpus = Corpus(workspace.read(SECTIONS), workspace.read(NOTES), dimension)
    table = workspace.table(searches.ANSWERS)
    rejects = workspace.rejects("stream_search")
    requests = read_input_stream(workspace, SEARCH_REQUESTS, batches)
    run_available_now(
        searches.answer_search_requests(requests, table, rejects, corpus, ladder)
    )
    return table.read()


def stream_standing_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = BATCHES,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Update the top matches for saved searches as newly embedded sections arrive."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests = workspace.read(SEARCH_REQUESTS)
    notes = workspace.read(NOTES)
    table = workspace.table(searches.STANDING_MATCHES)
    sections = read_input_stream(workspace, SECTIONS, batches)
    run_available_now(
        searches.maintain_top_matches(sections, table, requests, notes, dimension)
    )
    return table.read()
