"""Splits notes into sections and embeds them. A section is a note's title or a content chunk."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions import paths, text
from noteloom.functions.embedders import Embedder, HashingEmbedder, embed
from noteloom.functions.keys import derive_id
from noteloom.functions.tokenizers import (
    CHUNK_TOKENS,
    BytePairTokenizer,
    Tokenizer,
    WordTokenizer,
)
from noteloom.operators.notes import decode_files
from noteloom.operators.rejects import REASON_COLUMN, accepted
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import semi_join, anti_join

NO_VECTOR = "no_vector"
"""Reject reason for a section that contains words but failed to embed."""


@dataclass(frozen=True)
class EmbeddingConfig:
    """Chunking and embedding settings. Search queries must use the same `embedder`."""

    tokenizer: Tokenizer = field(default_factory=WordTokenizer)
    chunk_tokens: int = CHUNK_TOKENS
    embedder: Embedder = field(default_factory=HashingEmbedder)


DEFAULT_EMBEDDING_CONFIG = EmbeddingConfig()


def section_key() -> Column:
    """Return the key that identifies a section in reports: `<note_id>/<section_order>`."""
    return F.concat_ws("/", "note_id", "section_order")


def split_into_sections(
    notes: DataFrame,
    config: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
    *extra_columns: str
) -> DataFrame:
    """Split each note into its title (section 0) and chunks (from 1), keeping `extra_columns`.

    Empty sections are dropped. Whitespace-only sections are flagged as rejects because they have
    nothing to embed. The remaining sections are not renumbered.
    """
    texts = spread(
        notes.select(F.col("id").alias("note_id"), "title", "content", *extra_columns)
    )
    chunks = config.tokenizer.chunks(F.col("content"), config.chunk_tokens)
    exploded = F.posexplode(F.concat(F.array("title"), chunks)).alias(
        "section_order", "raw_content"
    )
    return (
        texts.select("note_id", exploded, *extra_columns)
        .filter(F.col("raw_content") != "")
        .withColumn(
            "type", F.when(F.col("section_order") == 0, "title").otherwise("content")
        )
        .withColumn(
            REASON_COLUMN, F.when(~text.has_words(F.col("raw_content")), "no_words")
        )
    )


def add_section_metadata(
    sections: DataFrame, tokenizer: Tokenizer, run_time: datetime
) -> DataFrame:
    """Add the id, text statistics and timestamps to each section."""
    raw_content = F.col("raw_content")
    return sections.withColumns(
        {
            "id": derive_id("note_id", "section_order"),
            "word_count": text.word_count(raw_content),
            "character_count": text.character_count(raw_content),
            "token_count": tokenizer.count(raw_content),
            "created_at": F.lit(run_time),
            "updated_at": F.lit(run_time),
        }
    )


def mark_missing_vectors(sections: DataFrame) -> DataFrame:
    no_vector_reason = F.when(F.col("embedding").isNull(), NO_VECTOR)
    return sections.withColumn(
        REASON_COLUMN, F.coalesce(REASON_COLUMN, no_vector_reason)
    )


def split_failed_notes(
    new_sections: DataFrame, stored_sections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of failed notes that keep their stored rows, and other notes' valid sections.

    A failed note with no stored rows gets a null `created_at` on its sections, so it stays stale
    and is retried.
    """
    failed_ids = (
        new_sections.filter(F.col(REASON_COLUMN) == NO_VECTOR)
        .select("note_id")
        .distinct()
    )
    retained_ids = materialize(
        failed_ids.join(stored_sections.select("note_id").distinct(), "note_id")
    )
    partial_sections = semi_join(
        accepted(new_sections),
        "note_id",
        failed_ids.join(retained_ids, "note_id", "left_anti"),
    )
    stale_sections = partial_sections.withColumn(
        "created_at", F.lit(None).cast("timestamp")
    )
    return retained_ids, anti_join(
        accepted(new_sections), "note_id", failed_ids
    ).unionByName(stale_sections)


def with_note_path(notes: DataFrame) -> DataFrame:
    return notes.withColumn("note_path", F.col("file_path"))


def build_sections(
    notes: DataFrame,
    run_time: datetime,
    config: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
) -> DataFrame:
    """Build the section table rows for `notes`, flagging sections without a vector as rejects."""
    sections = split_into_sections(with_note_path(notes), config, "note_path")
    embedded = sections.withColumn(
        "embedding", embed(F.col("raw_content"), config.embedder)
    )
    return mark_missing_vectors(
        add_section_metadata(embedded, config.tokenizer, run_time)
    )


def get_untracked_files(files: DataFrame, notes: DataFrame) -> DataFrame:
    """Decode files of any type that are not in `notes`, using the full file name as the title."""
    untracked = files.join(notes.select("file_path"), "file_path", "left_anti")
    return decode_files(untracked).withColumns(
        {"id": derive_id("file_path"), "title": paths.base_name(F.col("file_path"))}
    )


def get_stale_note_ids(notes: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the ids of notes with no timestamped section, or modified since last embedded."""
    last_embedded = sections.groupBy(F.col("note_id").alias("id")).agg(
        F.max("created_at").alias("embedded_at")
    )
    is_stale = F.col("embedded_at").isNull() | (
        F.col("file_modified_at") > F.col("embedded_at")
    )
    return notes.join(last_embedded, "id", "left").filter(is_stale).select("id")


def reembed(sections: DataFrame, embedder: Embedder, run_time: datetime) -> DataFrame:
    """Re-embed sections with another model. Sections without words get a null vector.

    Sections that fail to embed are flagged as rejects. They also get a null vector, since the old
    model's vectors are not comparable with the new ones.
    """
    raw_content = F.col("raw_content")
    embedding_failed = F.isnull("embedding") & text.has_words(raw_content)
    embedded = spread(sections).withColumn("embedding", embed(raw_content, embedder))
    return embedded.withColumns(
        {
            "updated_at": F.lit(run_time),
            REASON_COLUMN: F.when(embedding_failed, NO_VECTOR),
        }
    )


def _select_note_texts(notes: DataFrame, *columns: str) -> DataFrame:
    return spread(notes.select(F.col("id").alias("note_id"), *columns))


def compute_content_stats(notes: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the words, characters and tokens in each note's full content."""
    content = F.col("content")
    return _select_note_texts(notes, "content").select(
        "note_id",
        text.word_count(content).alias("word_count"),
        text.character_count(content).alias("character_count"),
        tokenizer.count(content).alias("token_count"),
    )


def count_note_tokens(notes: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the title, content and total token counts for each note."""
    token_counts = _select_note_texts(notes, "title", "content").select(
        "note_id",
        tokenizer.count(F.col("title")).alias("title_tokens"),
        tokenizer.count(F.col("content")).alias("content_tokens"),
    )
    return token_counts.withColumn(
        "total_tokens", F.col("title_tokens") + F.col("content_tokens")
    )


def build_subword_chunks(
    notes: DataFrame, tokenizer: BytePairTokenizer, target_tokens: int
) -> DataFrame:
    """Return each content chunk with its window size and its `token_count` when encoded alone."""
    windows = tokenizer.windows(F.col("content"), target_tokens)
    # Single-chunk texts already have a token count, so skip tokenizing them again.
    is_single_chunk = F.col("whole")
    recomputed_count = tokenizer.count(
        F.when(~is_single_chunk, F.col("window.raw_content"))
    )
    token_count = (
        F.when(is_single_chunk, F.col("window.window_tokens"))
        .otherwise(recomputed_count)
        .alias("token_count")
    )
    return (
        _select_note_texts(notes, "content")
        .withColumn("windows", windows)
        .withColumn("whole", F.size("windows") == 1)
        .select(
            "note_id", is_single_chunk, F.posexplode("windows").alias("index", "window")
        )
        .select(
            "note_id",
            (F.col("index") + 1).alias("section_order"),
            "window.*",
            token_count,
        )
    )
