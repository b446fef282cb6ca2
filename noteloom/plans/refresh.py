"""End-to-end jobs: the full pipeline from vault files to searchable tables, and its reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.operators import links, reports, sections
from noteloom.operators.notes import parse_files
from noteloom.operators.rejects import accepted, rejected
from noteloom.operators.search.exact import register_match_function
from noteloom.operators.search.requests import check_texts
from noteloom.operators.sections import DEFAULT_EMBEDDING_CONFIG, EmbeddingConfig
from noteloom.plans import embedding, linking, sync
from noteloom.plans.common import RUN_TIME
from noteloom.schemas import NOTES, REJECTS, RUN_METRICS, SEARCH_REQUESTS
from noteloom.sources.workspace import Workspace


def vault_refresh_all(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Sync the notes, rebuild all links and sections, and summarize each note.

    Each stage reads the previous stage's persisted output, so an interrupted run is safe to retry.
    On completion, the three tables and the `match_notes` function are registered for use in SQL.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    common_kwargs = {"store_dir": workspace.store_dir, "run_time": run_time}
    notes = sync.vault_sync(spark, data_dir, vault_dir=vault_dir, **common_kwargs)
    edges = linking.relationships_build(spark, data_dir, **common_kwargs)
    embedded = embedding.embeddings_build(
        spark, data_dir, recipe=recipe, **common_kwargs
    )

    metrics = reports.sync_metrics(notes).union(workspace.read(linking.LINK_METRICS))
    metrics = metrics.union(reports.embed_metrics(embedded))
    for stage in ("sync", "link", "embed"):
        rejects = workspace.rejects(stage).read()
        metrics = metrics.union(reports.metrics(rejects, stage, rejects=F.lit(True)))
    workspace.write(RUN_METRICS, metrics)
    workspace.register_views()
    register_match_function(spark)
    return reports.note_summary(notes, edges, embedded)


def run_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Write the note, edge and section counts that linking and embedding runs would produce."""
    workspace = Workspace(spark, data_dir, store_dir)
    notes = workspace.read(NOTES)
    edges = links.resolve(links.find_targets(links.filter_titled_notes(notes)), notes)
    sections_df = accepted(sections.split_into_sections(notes, recipe))
    metrics = reports.link_metrics(notes, edges).union(
        reports.embed_metrics(sections_df)
    )
    return workspace.write(RUN_METRICS, metrics).select("metric", "total")


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Record every file, note, section and query that a run would reject, with the reason."""
    workspace = Workspace(spark, data_dir, store_dir)
    notes = workspace.read(NOTES)
    queries = workspace.read(SEARCH_REQUESTS, missing_ok=True)
    rejects = (
        rejected(parse_files(workspace.read_vault(vault_dir)), "sync", "file_path")
        .union(rejected(links.check_untitled_notes(notes), "link", "id"))
        .union(
            rejected(
                sections.split_into_sections(notes, recipe),
                "embed",
                sections.section_key(),
            )
        )
        .union(rejected(check_texts(queries), "search", "query_id"))
    )
    return workspace.write(REJECTS, rejects)
