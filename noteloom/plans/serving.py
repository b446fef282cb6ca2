"""Jobs that serve a store's downstream consumers, at a cost proportional to the changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.operators import bulk_export, notes
from noteloom.operators.change_feed import DELETE, SyncChanges
from noteloom.operators.filter_index import FilterIndex, membership_changes
from noteloom.operators.frames import union_by_name
from noteloom.operators.note_store import NoteStore
from noteloom.operators.rejects import accepted, rejected
from noteloom.operators.request_queue import RequestQueue
from noteloom.operators.sections import (
    DEFAULT_EMBEDDING_CONFIG,
    EmbeddingConfig,
    section_key,
)
from noteloom.plans import linking, sync, upkeep
from noteloom.plans.common import RUN_TIME, embed_all, quarantine_rejects, write_rejects
from noteloom.scaling.scratch import materialize
from noteloom.schemas import (
    DIMENSION,
    NOTE_REQUESTS,
    NOTES,
    RELATIONSHIPS,
    SAVED_FILTERS,
    SECTIONS,
    TableSpec,
)
from noteloom.sources.folders import Folder
from noteloom.sources.workspace import Workspace

CHANGES = TableSpec(
    "vault_changes",
    {
        "sync_number": "bigint",
        "row_id": "string",
        "table_name": "string",
        "file_path": "string",
        "item_position": "int",
        "change_kind": "string",
        "new_text": "string",
        "end_path": "string",
    },
    key=("sync_number", "table_name", "row_id"),
)
"""Change feed for each sync. Consumers use the highest `sync_number` read as their offset."""

ANSWERS = TableSpec(
    "request_answers",
    {
        "request_id": "bigint",
        "note_id": "string",
        "sections": "bigint",
        "links_out": "bigint",
        "links_in": "bigint",
        "notes_version": "string",
    },
    key=("request_id",),
)
"""The response to each request, with the notes table version that its queue started from."""

EXPORTS, LOAD_SCRIPT = "exports", "load.sql"


def vault_change_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Incrementally sync the stored notes, links and sections, and return the changed rows.

    The result matches a full rebuild, but only changed rows are written or embedded. Changing a
    note's title also updates the edges of notes that link to the old or new title. Changes are
    recorded in `vault_changes`. Missing link or section tables are built first.

    A section that fails to embed is recorded as a reject and left unchanged.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    files = workspace.read_vault(vault_dir)
    notes_table = workspace.adopt(NOTES)
    edges, sections, feed = map(workspace.table, (RELATIONSHIPS, SECTIONS, CHANGES))
    if not edges.exists():
        linking.relationships_build(
            spark, data_dir, store_dir=workspace.store_dir, run_time=run_time
        )
    if not sections.exists():
        embed_all(workspace, run_time, recipe)

    parsed = notes.as_notes(notes.parse_files(files), run_time)
    notes_with_ids = notes.with_identities(
        parsed, notes_table.fetch(files.select("file_path"))
    )
    incoming = quarantine_rejects(workspace, notes_with_ids, "sync", "file_path")
    changes = SyncChanges(NoteStore(workspace), incoming, run_time, recipe)
    write_rejects(workspace, changes.sections, "embed", section_key())

    # Write the change feed first and the notes last, so an interrupted run reuses its sync number
    # on restart and applies the remaining changes.
    sync_number = int(notes_table.version().partition("-")[0])
    feed.upsert(changes.feed().withColumn("sync_number", F.lit(sync_number)))
    for table, changed_rows in (
        (sections, accepted(changes.sections)),
        (edges, changes.edges),
    ):
        is_delete = F.col("change_kind") == DELETE
        table.exchange(
            changed_rows.filter(is_delete),
            changed_rows.filter(~is_delete).select(*table.spec.columns),
        )
    notes_table.upsert(incoming)
    return (
        feed.read()
        .filter(F.col("sync_number") == sync_number)
        .drop("sync_number", "row_id")
    )


def serve_note_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process lookup, inspect, relink and delete requests in time order and return the responses.

    Each response has the matched note and its section and link counts at the time of the request.
    Reruns are idempotent: they return stored responses and process only new requests. Requests that
    match no note are recorded as rejects. If this job is interrupted, rerun it before any other job
    writes to the notes table.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    requests = workspace.read(NOTE_REQUESTS)
    responses = workspace.table(ANSWERS)
    notes_table, sections, edges = map(
        workspace.adopt, (NOTES, SECTIONS, RELATIONSHIPS)
    )

    def apply_changes(queue: RequestQueue) -> None:
        """Apply the queue's changes, writing notes last so their version marks completion."""
        deleted_notes = queue.deleted_notes()
        edges.exchange(queue.removed_edges(), queue.added_edges(run_time))
        sections.exchange(
            sections.fetch(deleted_notes.select("note_id")), sections.read().limit(0)
        )
        notes_table.exchange(deleted_notes, notes_table.read().limit(0))

    unapplied_responses = responses.read().filter(
        F.col("notes_version") == notes_table.version()
    )
    if not unapplied_responses.isEmpty():
        interrupted_requests = requests.join(
            unapplied_responses, "request_id", "left_semi"
        )
        apply_changes(RequestQueue(NoteStore(workspace), interrupted_requests))
    pending_requests = requests.join(responses.read(), "request_id", "left_anti")
    if not pending_requests.isEmpty():
        queue = RequestQueue(NoteStore(workspace), pending_requests)
        workspace.rejects("request").upsert(
            rejected(queue.picks, "request", "request_id")
        )
        responses.upsert(
            queue.answers().withColumn("notes_version", F.lit(notes_table.version()))
        )
        apply_changes(queue)
    return (
        responses.read().join(requests, "request_id", "left_semi").drop("notes_version")
    )


def filter_index_follow(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the filter index across a sync and a delete, and return the membership changes.

    Every saved filter is evaluated against the stored index at the 'built', 'synced' and 'deleted'
    stages. Each row records a note that 'entered' or 'left' a filter since the previous stage.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    filters = workspace.read(SAVED_FILTERS)
    index = FilterIndex(workspace)
    job_kwargs = {"store_dir": workspace.store_dir}
    stages = {
        "built": lambda: workspace.adopt(NOTES),
        "synced": lambda: sync.vault_sync(
            spark, data_dir, vault_dir=vault_dir, run_time=run_time, **job_kwargs
        ),
        "deleted": lambda: upkeep.cascade_delete(spark, data_dir, **job_kwargs),
    }
    previous, changes = None, []
    for stage, run_stage in stages.items():
        run_stage()
        current = materialize(index.refresh().members(filters, with_ids=False))
        stage_changes = membership_changes(
            current.limit(0) if previous is None else previous, current
        )
        changes.append(stage_changes.select(F.lit(stage).alias("stage"), "*"))
        previous = current
    return union_by_name(changes)


def database_export(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    schema: str = "noteloom",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Export the notes, sections and links as PostgreSQL bulk-load files and return their lines.

    Each run creates a new numbered folder under `exports` in the store and writes `load.sql` last.
    The latest folder containing that script is the current export and supersedes earlier ones. Rows
    that would fail the load go to `export_rejects`. No database connection is made.
    """
    bulk_export.check_schema_name(schema)
    workspace = Workspace(spark, data_dir, store_dir)
    tables = [workspace.read(spec) for spec in bulk_export.EXPORTED_TABLES]
    invalid_rows = bulk_export.find_unloadable_rows(*tables, dimension)
    rejects = workspace.rejects("export").replace(
        invalid_rows.toDF("stage", "item_key", "reason")
    )

    root = f"{workspace.store_dir}/{EXPORTS}"
    export_number = 1 + max(
        map(int, filter(str.isdecimal, Folder(spark, root).names())), default=0
    )
    export_dir = f"{root}/{export_number:010d}"
    line_dfs = []
    files = {}
    for spec, df in zip(bulk_export.EXPORTED_TABLES, tables):
        line_dfs.append(
            bulk_export.format_copy_lines(spec, df, rejects.toDF(*invalid_rows.columns))
        )
        records = line_dfs[-1].select(F.concat_ws("\t", "line", "vector_text"))
        records.write.text(
            f"{export_dir}/{spec.name}", compression="none", lineSep="\n"
        )
        files[spec.name] = Folder(spark, f"{export_dir}/{spec.name}").matching("part-*")
    Folder(spark, export_dir).create(
        LOAD_SCRIPT, bulk_export.build_load_script(files, schema, dimension)
    )
    return union_by_name(line_dfs)
