"""Incrementally updates notes, links and sections from a stream of file saves.

For each path, the latest accepted save by modification time and version wins, even with late or
duplicate delivery. Each stream tracks its latest saves in its own narrow table, which batch jobs
never rewrite. As a result, no text is held in streaming state or read to compare save order.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from noteloom.functions.embedders import embed
from noteloom.operators import links, sections
from noteloom.operators.history import SAVE_ORDER
from noteloom.operators.note_store import NoteStore
from noteloom.operators.notes import as_notes, parse_files
from noteloom.operators.rejects import REASON_COLUMN, accepted, rejected
from noteloom.operators.sections import (
    DEFAULT_EMBEDDING_CONFIG,
    EmbeddingConfig,
    split_into_sections,
)
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.sizes import fits_broadcast, is_small
from noteloom.scaling.skew import anti_join
from noteloom.schemas import NOTES, RELATIONSHIPS, SECTIONS, TableSpec
from noteloom.sources.tables import Table
from noteloom.sources.workspace import Workspace
from noteloom.streaming.feeds import build_stream_writer

_SAVE_COLUMNS = {
    "file_path": "string",
    "file_modified_at": "timestamp",
    "version_id": "bigint",
}

LATEST_SAVES = TableSpec(
    "winners",
    {
        **_SAVE_COLUMNS,
        "batch_id": "bigint",
        "file_created_at": "timestamp",
        "from_feed": "boolean",
    },
    key=("file_path",),
    layout=NOTES.layout,
)
"""Per-path state: the latest save and its batch id, the earliest creation time across all saves,
and whether the note was created by the feed."""

LIVE_LINKS = TableSpec(
    "live_links",
    {
        **_SAVE_COLUMNS,
        "match_start": "int",
        "end_node_id": "string",
        "end_node_title": "string",
        "context": "string",
        "section": "string",
    },
    key=("file_path",),
)

LIVE_SECTIONS = TableSpec(
    "live_sections",
    {
        **_SAVE_COLUMNS,
        "section_order": "int",
        "type": "string",
        "raw_content": "string",
        "token_count": "int",
        "embedding": "array<float>",
    },
    key=("file_path",),
)


def get_latest_saves_table(table: Table) -> Table:
    """Return the latest-saves table for the stream writing `table`, stored next to its checkpoint."""
    return Table(table.spark, table.path, LATEST_SAVES)


def vault_winners(workspace: Workspace) -> Table:
    """Return the latest-saves table used by `sync_vault`."""
    return workspace.table(LATEST_SAVES._replace(name="vault_winners"))


def sync_notes(
    feed: DataFrame, notes: Table, rejects: Table, run_time: datetime
) -> DataStreamWriter:
    """Upsert the latest save for each path into `notes`.

    A note that predates the stream keeps its id and creation time. A new note uses the earliest
    creation time across its saves, so a late-arriving save can still backdate it.
    """

    def write_saves(saves: DataFrame) -> None:
        notes.upsert(
            _add_backdated_notes(_build_note_rows(saves, run_time), saves, notes)
        )

    return _process_latest_saves(
        feed, get_latest_saves_table(notes), rejects, write_saves, notes
    )


def sync_vault(
    feed: DataFrame,
    workspace: Workspace,
    run_time: datetime,
    config: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataStreamWriter:
    """Upsert notes as in `sync_notes`, and replace each saved note's edges and sections.

    Links from the feed are re-resolved when a note later gains or loses their target title. If
    embedding fails for a note, it keeps its existing sections and the failure is reported.

    A batch reads the partitions of its own notes and of notes linking to a reassigned title.
    Titles come from the store's indexes, so editing a heavily linked note doesn't read its backlinks.
    """
    notes, edges, sections_table = map(
        workspace.table, (NOTES, RELATIONSHIPS, SECTIONS)
    )
    state_table = vault_winners(workspace)
    rejects = workspace.rejects("stream_refresh")
    sections_checkpoint = IterationCheckpoint()
    edges_checkpoint = IterationCheckpoint()

    def write_sections(store: NoteStore, saved_notes: DataFrame) -> None:
        built_df = sections_checkpoint.advance(
            sections.build_sections(saved_notes, run_time, config),
            failures=F.count_if(F.col(REASON_COLUMN) == sections.NO_VECTOR),
        )
        existing_df = store.sections_of(saved_notes.select("id"))
        new_df = accepted(built_df)
        if sections_checkpoint.measures["failures"]:
            rejects.upsert(rejected(built_df, "embed", sections.section_key()))
            failed_note_ids, new_df = sections.split_failed_notes(built_df, existing_df)
            existing_df = anti_join(existing_df, "note_id", failed_note_ids)
        sections_table.exchange(existing_df, new_df)

    def write_edges(
        store: NoteStore, saved_notes: DataFrame, previous_titles: DataFrame
    ) -> None:
        titles = (
            saved_notes.select("title").union(previous_titles).select(F.lower("title"))
        )
        reassigned_titles = store.titles_changing_hands(titles, saved_notes)
        targets = links.find_targets(saved_notes).select(F.lower("target"))
        target_notes = materialize(
            store.claims_after(targets.union(reassigned_titles), saved_notes)
        )
        changes = links.build_edges(saved_notes, target_notes, run_time).select(
            *RELATIONSHIPS.columns
        )
        if not reassigned_titles.isEmpty():
            candidate_edges = store.edges_from(
                _find_linking_note_ids(
                    store, state_table, saved_notes, reassigned_titles
                )
            )
            retargeted = links.find_retargeted_edges(
                candidate_edges, target_notes, reassigned_titles.toDF("title")
            )
            changes = changes.unionByName(
                retargeted.withColumn("updated_at", F.lit(run_time))
            )
        edges.exchange(
            store.edges_from(saved_notes.select("id")),
            edges_checkpoint.advance(changes),
        )

    def write_saves(saves: DataFrame) -> None:
        store = NoteStore(workspace)
        saved_notes = _build_note_rows(saves, run_time)
        write_sections(store, saved_notes)
        write_edges(
            store,
            saved_notes,
            saves.filter("is_later").select(F.explode("note.titles")),
        )
        # Write notes last so that a retried batch still sees the previous titles.
        notes.upsert(_add_backdated_notes(saved_notes, saves, notes))

    return _process_latest_saves(feed, state_table, rejects, write_saves, notes)


def with_lineage(notes: DataFrame, state_table: Table) -> DataFrame:
    """Add each note's latest `version_id`, and its id as `kept_id` if it predates the feed."""
    latest_versions = state_table.read().select("file_path", "version_id", "from_feed")
    kept_id = F.when(~F.col("from_feed").eqNullSafe(True), F.col("id"))
    return notes.join(latest_versions, "file_path", "left").withColumn(
        "kept_id", kept_id
    )


def sync_links(
    feed: DataFrame, table: Table, rejects: Table, notes: DataFrame
) -> DataStreamWriter:
    """Sync a `LIVE_LINKS` table with the links in the latest saves, resolved against `notes`."""

    def derive_links(saves: DataFrame) -> DataFrame:
        return links.resolve(links.find_links(saves, *_SAVE_COLUMNS), notes, saves)

    write_saves = partial(_replace_rows, table, derive=derive_links)
    return _process_latest_saves(
        feed, get_latest_saves_table(table), rejects, write_saves
    )


def sync_sections(
    feed: DataFrame,
    table: Table,
    rejects: Table,
    config: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataStreamWriter:
    """Sync a `LIVE_SECTIONS` table with the sections of the latest saves.

    A section that fails to embed is stored with a null embedding, because its save will not be
    redelivered.
    """

    def derive_sections(saves: DataFrame) -> DataFrame:
        sections_df = accepted(split_into_sections(saves, config, *_SAVE_COLUMNS))
        embedded_df = sections_df.withColumn(
            "embedding", embed(F.col("raw_content"), config.embedder)
        )
        return embedded_df.withColumn(
            "token_count", config.tokenizer.count(F.col("raw_content"))
        )

    write_saves = partial(_replace_rows, table, derive=derive_sections)
    return _process_latest_saves(
        feed, get_latest_saves_table(table), rejects, write_saves
    )


def _process_latest_saves(
    feed: DataFrame,
    state_table: Table,
    rejects: Table,
    write_saves: Callable[[DataFrame], None],
    notes: Table | None = None,
) -> DataStreamWriter:
    """Pass each batch's latest accepted save per path to `write_saves`, and record rejected saves.

    Each save has an `is_later` flag (newer than all previous saves) and, if `notes` is given, its
    stored `note`. State is written first; a retried batch recognises its own saves by batch id.
    """
    checkpoint = IterationCheckpoint()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = F.struct(*SAVE_ORDER, F.expr(f"-{batch_id}L AS age"))
        stored = F.col("held")
        path_state = _get_path_state(batch_df, state_table, notes)
        saves = _latest_saves(batch_df).join(path_state, "file_path", "left")
        saves = saves.withColumns(
            {
                "is_later": stored.isNull() | (incoming >= stored),
                "winner": F.greatest(incoming, stored),
                "from_feed": F.isnull("note.id") | F.col("from_feed").eqNullSafe(True),
                "file_created_at": F.least("file_created_at", "first_created_at"),
            }
        )
        saves = checkpoint.advance(saves, rejects=F.count(REASON_COLUMN))
        if checkpoint.measures["rejects"]:
            rejects.upsert(rejected(saves, "sync", "version_id"))
        saves = accepted(saves)
        version_columns = [f"winner.{name}" for name in SAVE_ORDER]
        metadata_columns = ["file_created_at", "from_feed"]
        state_table.upsert(
            saves.selectExpr(
                "file_path",
                *version_columns,
                "-winner.age AS batch_id",
                *metadata_columns,
            )
        )
        write_saves(saves)

    return build_stream_writer(state_table, feed, write_batch)


def _get_path_state(
    batch_df: DataFrame, state_table: Table, notes: Table | None
) -> DataFrame:
    """Aggregate stored state for the batch's paths. Superseded rows don't affect the aggregates."""
    state_df = state_table.read_unmerged().select(
        "file_path",
        "from_feed",
        F.struct(*SAVE_ORDER, F.expr("-batch_id AS age")).alias("held"),
        F.col("file_created_at").alias("first_created_at"),
    )
    notes_df = (
        notes.read_unmerged()
        if notes
        else batch_df.sparkSession.read.schema(NOTES.ddl).parquet()
    )
    notes_df = notes_df.select("file_path", "id", "title", "file_created_at")
    note = F.struct(
        F.max("id").alias("id"),
        F.collect_set("title").alias("titles"),
        F.min("file_created_at").alias("file_created_at"),
    )
    return (
        _filter_to_batch_paths(
            state_df.unionByName(notes_df, allowMissingColumns=True), batch_df
        )
        .groupBy("file_path")
        .agg(
            F.max("held").alias("held"),
            F.min("first_created_at").alias("first_created_at"),
            F.bool_or("from_feed").alias("from_feed"),
            note.alias("note"),
        )
    )


def _find_linking_note_ids(
    store: NoteStore, state_table: Table, saved_notes: DataFrame, title_keys: DataFrame
) -> DataFrame:
    """Return the ids of notes from earlier batches that link to any of these lowercase titles."""
    linking_notes = store.names_of(store.ends_named(title_keys).select("start_node_id"))
    other_notes = materialize(linking_notes.join(saved_notes, "file_path", "left_anti"))
    streamed_saves = state_table.fetch(other_notes.select("file_path"))
    return other_notes.join(streamed_saves, "file_path", "left_semi").select("id")


def _latest_saves(batch_df: DataFrame) -> DataFrame:
    """Keep the latest accepted save per path and each rejected one, aggregating before the shuffle."""
    reject_key = F.when(F.col(REASON_COLUMN).isNotNull(), F.col("version_id"))
    save = F.struct(*SAVE_ORDER, "title", "content", "properties")
    return (
        parse_files(batch_df)
        .groupBy("file_path", REASON_COLUMN, reject_key)
        .agg(
            F.max(save).alias("save"), F.min("file_created_at").alias("file_created_at")
        )
        .select("file_path", REASON_COLUMN, "save.*", "file_created_at")
    )


def _build_note_rows(saves: DataFrame, run_time: datetime) -> DataFrame:
    """Build notes table rows from the saves flagged `is_later`."""
    feed_created_at = F.when(F.col("from_feed"), F.col("file_created_at"))
    preserved_columns = {
        "id": F.coalesce("note.id", "id"),
        "file_created_at": feed_created_at.otherwise(F.col("note.file_created_at")),
    }
    return (
        as_notes(saves.filter("is_later"), run_time)
        .withColumns(preserved_columns)
        .select(*NOTES.columns)
    )


def _add_backdated_notes(
    updates_df: DataFrame, saves: DataFrame, notes: Table
) -> DataFrame:
    """Add stored notes whose creation time is backdated by a stale save, keeping their content."""
    backdating_saves = saves.filter(
        "from_feed AND NOT is_later AND file_created_at < note.file_created_at"
    )
    if backdating_saves.isEmpty():
        return updates_df
    creation_times = backdating_saves.select("file_path", "file_created_at")
    existing_df = notes.fetch(creation_times.select("file_path"))
    return updates_df.unionByName(
        existing_df.drop("file_created_at").join(creation_times, "file_path")
    )


def _filter_to_batch_paths(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter a large table to a small batch's paths, so that only their buckets are read."""
    paths = batch_df.select("file_path").distinct()
    if is_small(df) or not fits_broadcast(paths):
        return df
    return NOTES.layout.fetch(df, 1, paths)


def _replace_rows(
    table: Table, saves: DataFrame, derive: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the rows of each path with a newer save, even if `derive` returns no rows for it."""
    newer_saves = saves.filter("is_later")
    derived_df = derive(newer_saves.withColumn("id", F.col("file_path"))).select(
        *table.spec.columns
    )
    table.exchange(newer_saves, derived_df)
