"""Jobs that chunk notes, compute text statistics and embeddings, and maintain the section table."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from noteloom.functions.embedders import Embedder, embed
from noteloom.functions.hosted_embedder import HOSTED_DIMENSION, HostedEmbedder
from noteloom.functions.token_model import TokenTableModel
from noteloom.functions.tokenizers import (
    CHUNK_TOKENS,
    DEFAULT_SPLIT_PATTERN,
    DEFAULT_VOCABULARY,
    BytePairTokenizer,
)
from noteloom.operators import sections, vector_sums
from noteloom.operators.rejects import REASON_COLUMN, accepted
from noteloom.operators.search import requests
from noteloom.operators.sections import DEFAULT_EMBEDDING_CONFIG, EmbeddingConfig
from noteloom.operators.selection import requested_note_ids
from noteloom.operators.vector_cache import EmbeddingCache
from noteloom.plans.common import (
    RUN_TIME,
    embed_all,
    embed_notes,
    write_rejects,
    write_valid_rows,
    overwrite_sections,
)
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import spread
from noteloom.schemas import (
    DIMENSION,
    MODEL_TOKENS,
    NOTE_REQUESTS,
    NOTES,
    SCRATCH_SECTIONS,
    SEARCH_REQUESTS,
    SECTIONS,
    TableSpec,
)
from noteloom.sources.workspace import Workspace, read_table, read_tables

NOTE_VECTORS = TableSpec(
    "note_vectors",
    {"note_id": "string", "sections": "bigint", "embedding": "array<double>"},
)

_TEXT_COLUMNS = ("section_order", "type", "raw_content")
_SIZE_COLUMNS = ("word_count", "character_count", "token_count")


def embeddings_build(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Embed the title and chunks of every note and overwrite the section table.

    Notes that fail to embed keep their existing rows and are recorded as rejects.
    """
    sections_df = embed_all(Workspace(spark, data_dir, store_dir), run_time, recipe)
    return sections_df.select("note_id", *_TEXT_COLUMNS, *_SIZE_COLUMNS, "embedding")


def embeddings_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Incrementally embed notes with missing or stale sections, leaving other rows unchanged."""
    workspace = Workspace(spark, data_dir, store_dir)
    notes = workspace.read(NOTES)
    sections_df = workspace.read(SECTIONS, missing_ok=True)
    stale_ids = materialize(sections.get_stale_note_ids(notes, sections_df))
    merged = embed_notes(workspace, notes, stale_ids, run_time, recipe)
    return merged.select(
        "kept_id",
        "note_id",
        "type",
        "section_order",
        "raw_content",
        "token_count",
        "created_at",
    )


def embeddings_for_notes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Re-embed the notes listed in 'inspect' requests, leaving other sections unchanged.

    Returns the full table, with `kept_id` set on retained rows and `new_embedding` on new rows.
    Unknown note IDs are recorded as rejects. Notes that fail to embed are also recorded as
    rejects and keep their existing rows.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    notes = workspace.read(NOTES)
    requested_ids = requested_note_ids(workspace.read(NOTE_REQUESTS), "inspect").toDF(
        "id"
    )
    matched_ids = materialize(requested_ids.join(notes, "id", "left_semi"))
    unknown_ids = requested_ids.join(matched_ids, "id", "left_anti").withColumn(
        REASON_COLUMN, F.lit("unknown_note")
    )
    write_rejects(workspace, unknown_ids, "embed_request", "id")
    new_embedding = F.when(F.isnull("kept_id"), F.col("embedding")).alias(
        "new_embedding"
    )
    return embed_notes(workspace, notes, matched_ids, run_time, recipe).select(
        "kept_id",
        "note_id",
        "type",
        "section_order",
        "raw_content",
        *_SIZE_COLUMNS,
        new_embedding,
        "created_at",
    )


def scratch_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    vault_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Embed vault files that are not in the notes table and overwrite the scratch table."""
    workspace = Workspace(spark, data_dir, store_dir)
    notes = workspace.read(NOTES, missing_ok=True)
    files = sections.get_untracked_files(
        workspace.read_vault(vault_dir, suffix=""), notes
    )
    write_rejects(workspace, files, "scratch_read", "file_path")
    sections_df = sections.build_sections(accepted(files), run_time, recipe)
    key = sections.section_key()
    written = write_valid_rows(
        workspace, SCRATCH_SECTIONS, sections_df, "scratch_embed", key
    )
    return written.select(
        F.col("note_path").alias("file_path"),
        *_TEXT_COLUMNS,
        *_SIZE_COLUMNS,
        "embedding",
    )


def embeddings_clear(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Truncate the section table and return the deleted and remaining row counts.

    Truncating the table in `store_dir` requires `confirm`. Without a `store_dir` this is a dry
    run: the job copies the input table into its own store and truncates the copy.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    table = workspace.table(SECTIONS)
    can_truncate = confirm or store_dir is None
    if can_truncate and not table.exists():
        table.replace(workspace.read(SECTIONS, missing_ok=True))
    deleted_count = table.clear(confirm=can_truncate)
    return table.read().agg(
        F.lit(deleted_count).cast("long").alias("rows_deleted"),
        F.count("*").alias("rows_left"),
    )


def reembed_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    embedder: Embedder = DEFAULT_EMBEDDING_CONFIG.embedder,
    max_failed_share: float = 0.01,
) -> DataFrame:
    """Re-embed the stored sections with another model, without re-chunking the notes.

    The table never mixes vectors from both models. Sections that fail to embed are recorded as
    rejects and lose their vector. If the failure rate exceeds `max_failed_share`, e.g. during an
    outage, the new vectors are not committed and the existing table is returned unchanged.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    observation = Observation()
    existing = workspace.read(SECTIONS)
    embedded = sections.reembed(existing, embedder, run_time).observe(
        observation, F.count("*").alias("rows"), F.count(REASON_COLUMN).alias("failed")
    )
    staged = workspace.table(SECTIONS).draft(embedded)
    write_rejects(workspace, staged.rows, "reembed", "id")
    within_threshold = (
        observation.get["failed"] <= max_failed_share * observation.get["rows"]
    )
    result = staged.publish() if within_threshold else existing
    return result.selectExpr(
        "id AS section_id", "note_id", "embedding", "created_at", "updated_at"
    )


def hosted_model_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    embedder: Embedder | None = None,
    vocabulary: str = DEFAULT_VOCABULARY,
    split_pattern: str = DEFAULT_SPLIT_PATTERN,
    texts_per_commit: int = 1_000_000,
) -> DataFrame:
    """Embed all sections and queries with an expensive model, skipping failed texts.

    Texts are deduplicated and their embeddings cached, so a rerun on the same store requests only
    the missing vectors. Uses `embedder` if given, otherwise the endpoint in the session config,
    and chunks notes with the subword `vocabulary`. If neither model is set, the `model_tokens`
    table serves as both model and tokenizer. If it is also missing, the job fails before writing.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    if embedder := embedder or HostedEmbedder.from_settings(spark):
        tokenizer = BytePairTokenizer(spark, vocabulary, split_pattern)
    else:
        embedder = tokenizer = TokenTableModel(
            workspace.read(MODEL_TOKENS), HOSTED_DIMENSION
        )
    recipe = EmbeddingConfig(tokenizer, embedder=embedder)
    sections_df = sections.split_into_sections(
        sections.with_note_path(workspace.read(NOTES)), recipe, "note_path"
    )
    sections_df = materialize(
        sections.add_section_metadata(sections_df, recipe.tokenizer, run_time)
    )
    queries = read_table(spark, data_dir, SEARCH_REQUESTS, missing_ok=True).drop(
        "query_embedding"
    )

    cache = EmbeddingCache(spark, workspace.store_dir, embedder)
    query_texts = queries.selectExpr("query_text", "string(query_id)")
    buckets = cache.fill(
        sections_df.select("raw_content", "note_id").union(query_texts),
        texts_per_commit,
    )

    embedded = cache.attach(sections_df, "raw_content", "embedding", "note_id", buckets)
    written = overwrite_sections(
        workspace, sections.mark_missing_vectors(embedded), buckets
    )
    written = written.filter(F.col("updated_at") == run_time)
    queries = cache.attach(queries, "query_text", "query_embedding", "query_id")
    queries = workspace.write(SEARCH_REQUESTS, queries)
    queries = requests.check_vectors(requests.check_texts(queries), embedder.dimension)
    write_rejects(workspace, queries, "search", "query_id")
    return (
        written.select(F.lit("section"), sections.section_key(), "embedding")
        .union(
            accepted(queries).selectExpr(
                "'question'", "string(query_id)", "query_embedding"
            )
        )
        .toDF("item_kind", "item_key", "embedding")
        .withColumn("model", F.lit(embedder.name))
    )


def embed_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = DEFAULT_EMBEDDING_CONFIG.embedder,
) -> DataFrame:
    """Embed all stored section and query texts to evaluate a model, without writing the results.

    Texts with no words get a null vector.
    """
    sections_df, queries = read_tables(spark, data_dir, SECTIONS, SEARCH_REQUESTS)
    texts = spread(
        sections_df.selectExpr(
            "'section' AS item_kind", "id AS item_key", "raw_content"
        )
    )
    texts = texts.union(
        queries.selectExpr("'question'", "string(query_id)", "query_text")
    )
    return texts.withColumn("embedding", embed(F.col("raw_content"), embedder)).drop(
        "raw_content"
    )


def note_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """List the texts that would be embedded: each note's title, then its chunks."""
    sections_df = sections.split_into_sections(
        read_table(spark, data_dir, NOTES), recipe
    )
    return accepted(sections_df).select("note_id", *_TEXT_COLUMNS)


def token_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Split each note's content into token chunks that together cover the full text."""
    sections_df = sections.split_into_sections(
        read_table(spark, data_dir, NOTES), recipe
    )
    token_count = recipe.tokenizer.count(F.col("raw_content")).alias("token_count")
    chunks = sections_df.filter(F.col("type") == "content")
    return chunks.select("note_id", "section_order", "raw_content", token_count)


def subword_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = DEFAULT_VOCABULARY,
    split_pattern: str = DEFAULT_SPLIT_PATTERN,
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Split each note's content into chunks of subword tokens for input to a neural model."""
    tokenizer = BytePairTokenizer(spark, vocabulary, split_pattern)
    return sections.build_subword_chunks(
        read_table(spark, data_dir, NOTES), tokenizer, chunk_tokens
    )


def text_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Count the words, characters and tokens of every note."""
    return sections.compute_content_stats(
        read_table(spark, data_dir, NOTES), recipe.tokenizer
    )


def note_token_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = DEFAULT_VOCABULARY,
    split_pattern: str = DEFAULT_SPLIT_PATTERN,
) -> DataFrame:
    """Count the subword tokens in each note's title and content to estimate embedding cost."""
    tokenizer = BytePairTokenizer(spark, vocabulary, split_pattern)
    return sections.count_note_tokens(read_table(spark, data_dir, NOTES), tokenizer)


def note_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Write one vector per note: the L2-normalized mean of its section vectors."""
    workspace = Workspace(spark, data_dir, store_dir)
    pooled = vector_sums.note_vectors(
        workspace.read(SECTIONS), workspace.read(NOTES), dimension
    )
    return workspace.write(NOTE_VECTORS, pooled)
