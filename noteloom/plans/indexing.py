"""Jobs for approximate nearest neighbor (ANN) search over a persisted cosine index.

The index is built on first use and saved in the store. Before each search it is refreshed with any
changes to the sections and notes. Pass `rebuild` to retrain its cells, e.g. after switching
models. A larger `reach` improves recall at a higher compute cost, and `inf` is exact; see
`noteloom.operators.search.descent`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.functions.vectors import is_valid_vector
from noteloom.operators.graph.summaries import mark_linked
from noteloom.operators.maintenance import compact_updates
from noteloom.operators.notes import (
    as_notes,
    changed_note_ids,
    parse_files,
    upsert_notes,
)
from noteloom.operators.search.descent import (
    DEFAULT_PROBES,
    DEFAULT_REACH,
    find_similar_notes,
)
from noteloom.operators.search.index import SectionIndex
from noteloom.operators.search.requests import embed_questions
from noteloom.operators.sections import DEFAULT_EMBEDDING_CONFIG, EmbeddingConfig
from noteloom.operators.selection import requested_note_ids
from noteloom.operators.vector_sums import note_vectors
from noteloom.plans import upkeep
from noteloom.plans.common import RUN_TIME, embed_all, embed_notes, quarantine_rejects
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import estimate_input_bytes, task_count_for_bytes
from noteloom.scaling.skew import lookup, anti_join, top_n_per_group
from noteloom.schemas import (
    DIMENSION,
    NOTE_REQUESTS,
    NOTES,
    RELATIONSHIPS,
    SEARCH_REQUESTS,
    SECTION_UPDATES,
    SECTIONS,
)
from noteloom.sources.layouts import bucket_count_for_bytes
from noteloom.sources.workspace import Workspace, read_tables


def _queries(workspace: Workspace, *columns: str) -> DataFrame:
    requests = workspace.read(SEARCH_REQUESTS)
    return requests.select(
        "query_id", F.col("query_embedding").alias("vector"), *columns
    )


def ann_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    count: int = 10,
    reach: float = DEFAULT_REACH,
    probes: int = DEFAULT_PROBES,
    rebuild: bool = False,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find each query's nearest sections by cosine similarity, scanning only part of the index."""
    workspace = Workspace(spark, data_dir, store_dir)
    index = SectionIndex(workspace, dimension).refresh(rebuild)
    return index.search(_queries(workspace), count, reach, probes)


def ann_folder_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    count: int = 10,
    reach: float = DEFAULT_REACH,
    probes: int = DEFAULT_PROBES,
    rebuild: bool = False,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Search the index within each query's folder, with full results even for small folders."""
    workspace = Workspace(spark, data_dir, store_dir)
    queries = _queries(workspace, "folder_path").filter(
        F.col("folder_path").isNotNull()
    )
    return (
        SectionIndex(workspace, dimension)
        .refresh(rebuild)
        .search(queries, count, reach, probes)
    )


def ann_index_update(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    count: int = 10,
    reach: float = DEFAULT_REACH,
    probes: int = DEFAULT_PROBES,
    run_time: datetime = RUN_TIME,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Apply section vector updates, remove the sections of deleted notes, and search the index.

    Changes are written to the section table and the index is refreshed from it, so both stay
    consistent for downstream jobs. Only changed rows are written, and no other vectors are read.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    table = workspace.adopt(SECTIONS)
    index = SectionIndex(workspace, dimension).refresh()
    updates = workspace.read(SECTION_UPDATES).filter(
        is_valid_vector(F.col("embedding"), dimension)
    )
    vectors = compact_updates(updates, "section_id", ["embedding"])
    deleted_ids = requested_note_ids(workspace.read(NOTE_REQUESTS), "delete")
    assignments = {"embedding": F.col("new_embedding"), "updated_at": F.lit(run_time)}
    updated_sections = (
        table.read()
        .join(vectors, "id")
        .withColumns(assignments)
        .select(*SECTIONS.columns)
    )
    table.exchange(
        table.fetch(deleted_ids),
        anti_join(updated_sections, "note_id", deleted_ids, table.read()),
    )
    return index.refresh().search(_queries(workspace), count, reach, probes)


def ann_index_follow(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
    count: int = 10,
    reach: float = DEFAULT_REACH,
    probes: int = DEFAULT_PROBES,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Update the index incrementally through a sync and requested deletes, searching at each stage.

    The stages are 'built', 'synced' and 'deleted'. Only new and changed notes are re-embedded,
    and the index is never rebuilt. The hits show how each change affects the text query results.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    dimension = recipe.embedder.dimension
    embedded_queries = embed_questions(workspace.read(SEARCH_REQUESTS), recipe.embedder)
    queries = quarantine_rejects(workspace, embedded_queries, "search", "query_id")
    queries = queries.selectExpr("query_id", "query_embedding AS vector")

    def search(stage: str) -> DataFrame:
        index = SectionIndex(workspace, dimension).refresh()
        hits = materialize(index.search(queries, count, reach, probes))
        location_columns = ["file_path", "section_order"]
        locations = workspace.read(SECTIONS).select("id", "note_path", "section_order")
        enriched_hits = lookup(
            hits, locations.toDF("section_id", *location_columns), "section_id"
        )
        ranked = top_n_per_group(
            enriched_hits, ["query_id"], [F.desc("cosine"), *location_columns], count
        )
        return ranked.select(
            F.lit(stage).alias("stage"), "query_id", "rank", *location_columns, "cosine"
        )

    existing = workspace.adopt(NOTES).read()
    embed_all(workspace, run_time, recipe)
    hits_after_build = search("built")

    files = quarantine_rejects(
        workspace, parse_files(workspace.read_vault(vault_dir)), "sync", "file_path"
    )
    input_bytes = estimate_input_bytes(files) + estimate_input_bytes(existing)
    buckets = bucket_count_for_bytes(
        spark, input_bytes, task_count_for_bytes(spark, input_bytes)
    )
    incoming = NOTES.layout.deal(as_notes(files, run_time), buckets)
    merged = upsert_notes(workspace.in_buckets(NOTES, buckets), incoming)
    staged = workspace.table(NOTES).draft(merged, dealt=buckets)
    upserted = staged.rows.filter("status != 'kept'")
    embed_notes(
        workspace,
        upserted,
        materialize(changed_note_ids(existing, upserted)),
        run_time,
        recipe,
    )
    # Commit the notes last so that a retry after an interruption detects the same changed notes.
    staged.publish()
    hits_after_sync = search("synced")

    upkeep.cascade_delete(spark, data_dir, store_dir=workspace.store_dir)
    return hits_after_build.union(hits_after_sync).union(search("deleted"))


def related_notes_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    reach: float = DEFAULT_REACH,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find the most similar notes for each note and flag those it already links to."""
    sections, notes, edges = read_tables(
        spark, data_dir, SECTIONS, NOTES, RELATIONSHIPS
    )
    vectors = materialize(note_vectors(sections, notes, dimension))
    related = mark_linked(
        find_similar_notes(vectors, vectors, count, dimension, reach), edges
    )
    return related.select("note_id", "rank", "related_id", "cosine", "linked")
