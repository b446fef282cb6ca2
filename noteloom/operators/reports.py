"""Human-readable reports on the stored notes and sections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions import json_values, paths
from noteloom.functions.arrays import bind
from noteloom.functions.text import truncate_text
from noteloom.functions.times import format_utc
from noteloom.functions.vectors import is_valid_vector
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.scaling.sizes import shuffle_partitions, spread
from noteloom.scaling.skew import lookup

# Display settings for preview cards.
PREVIEW_LENGTH = 500
TRUNCATION_MARK = "...\n[Content truncated]"
MISSING_TIME = "N/A"

_QUANTILE_ACCURACY = 10_000


def build_preview_cards(notes: DataFrame) -> DataFrame:
    """Format each note's folder, timestamps, content preview and properties for display."""

    def format_folder(metadata: Column) -> Column:
        directories = F.try_variant_get(metadata["directories"], "$", "array<string>")
        return F.when(F.size(directories) > 0, F.array_join(directories, "/")).when(
            metadata.isNotNull(), paths.ROOT_LABEL
        )

    def format_timestamp(column: str) -> Column:
        return F.coalesce(format_utc(F.col(column)), F.lit(MISSING_TIME))

    preview = truncate_text(
        F.col("content"), PREVIEW_LENGTH, PREVIEW_LENGTH, TRUNCATION_MARK
    )
    cards = spread(notes).select(
        F.col("id").alias("note_id"),
        "title",
        bind(
            json_values.parse_json_object(F.col("path_metadata")), format_folder
        ).alias("folder"),
        format_timestamp("file_created_at").alias("created"),
        format_timestamp("file_modified_at").alias("modified"),
        preview.alias("preview"),
        json_values.entries(F.col("properties")).alias("entries"),
    )
    lines = F.transform(
        "entries", lambda e: F.concat(F.lit("- "), e.key, F.lit(": "), e.shown)
    )
    property_lines = F.when(F.size("entries") > 0, F.array_join(lines, "\n"))
    return cards.withColumn("property_lines", property_lines).drop("entries")


def folder_totals(notes: DataFrame) -> DataFrame:
    """Roll up note count, character count and last modified time by folder. The root is ''."""
    direct_totals = notes.groupBy(
        paths.parent_folder(F.col("file_path")).alias("parent")
    ).agg(
        F.count("*").alias("notes"),
        F.sum(F.length("content")).alias("characters"),
        F.max("file_modified_at").alias("modified"),
    )
    parent, depth = F.col("parent"), F.col("depth")
    direct_notes = F.when(depth == paths.depth(parent), F.col("notes")).otherwise(0)
    return (
        direct_totals.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), paths.depth(parent)))
        )
        .groupBy(paths.folder_at(parent, depth).alias("folder"), "depth")
        .agg(
            F.sum(direct_notes).alias("direct_notes"),
            F.sum("notes").alias("total_notes"),
            F.zeroifnull(F.sum("characters")).alias("total_characters"),
            F.max("modified").alias("last_modified"),
        )
    )


def property_types(notes: DataFrame) -> DataFrame:
    """Count notes by top-level property key and JSON type."""
    entries = F.explode(json_values.parse_json_object(F.col("properties"))).alias(
        "property_key", "value"
    )
    key_total = F.sum("note_count").over(Window.partitionBy("property_key"))
    return (
        spread(notes.select("file_path", "properties"))
        .select("file_path", entries)
        .groupBy(
            "property_key",
            json_values.json_type_name(F.col("value")).alias("value_type"),
        )
        .agg(F.count("*").alias("note_count"), F.min("file_path").alias("example_path"))
        .withColumn("key_share", F.col("note_count") / key_total)
        .select("property_key", "value_type", "note_count", "key_share", "example_path")
    )


def tag_cooccurrence(notes: DataFrame) -> DataFrame:
    """Compute the note count and `lift` for each pair of co-occurring tags.

    A tag paired with itself gives its own count. Notes are pre-aggregated by tag set, so pairs are
    generated once per distinct set, and every generated pair appears in the result.
    """
    checkpoint = IterationCheckpoint()
    tag_sets = checkpoint.advance(
        spread(notes.select("properties"))
        .groupBy(json_values.tags(F.col("properties")).alias("tags"))
        .agg(F.count("*").alias("notes")),
        tagged=F.sum(F.when(F.size("tags") > 0, F.col("notes")).otherwise(0)),
    )
    exploded_tags = tag_sets.select(
        F.posexplode("tags").alias("index", "tag_a"), "tags", "notes"
    )
    tag_counts = exploded_tags.groupBy("tag_a").agg(F.sum("notes").cast("double"))
    pairs = (
        # Repartition to distribute pair generation for notes with very many tags.
        exploded_tags.repartition(
            shuffle_partitions(notes.sparkSession), "tag_a", F.xxhash64("tags")
        )
        .withColumn(
            "tag_b", F.explode(F.slice("tags", F.col("index") + 1, F.size("tags")))
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("notes").alias("note_count"))
    )
    pairs = lookup(pairs, tag_counts.toDF("tag_a", "with_a"), "tag_a")
    pairs = lookup(pairs, tag_counts.toDF("tag_b", "with_b"), "tag_b")
    tagged_count = float(checkpoint.measures["tagged"] or 0)
    lift = F.col("note_count") * tagged_count / (F.col("with_a") * F.col("with_b"))
    return pairs.select("tag_a", "tag_b", "note_count", lift.alias("lift"))


def compute_search_coverage(
    notes: DataFrame, sections: DataFrame, dimension: int
) -> DataFrame:
    """Count searchable, title-only and stale notes per top-level folder."""
    usable = F.col("usable")
    section_stats = (
        sections.withColumn("usable", is_valid_vector(F.col("embedding"), dimension))
        .groupBy(F.col("note_id").alias("id"))
        .agg(
            F.count_if(usable).alias("good"),
            F.count_if(~usable).alias("bad"),
            F.bool_or(usable & (F.col("type") == "content")).alias("has_content"),
            F.max(F.when(usable, F.col("created_at"))).alias("embedded_at"),
        )
    )
    searchable = F.col("good") > 0
    return (
        notes.join(section_stats, "id", "left")
        .groupBy(paths.top_folder(F.col("file_path")).alias("top_folder"))
        .agg(
            F.count("*").alias("note_count"),
            F.count_if(searchable).alias("searchable_notes"),
            F.count_if(searchable & ~F.col("has_content")).alias("title_only_notes"),
            F.count_if(F.col("file_modified_at") > F.col("embedded_at")).alias(
                "stale_notes"
            ),
            F.zeroifnull(F.sum("good")).alias("usable_sections"),
            F.zeroifnull(F.sum("bad")).alias("unusable_sections"),
        )
    )


def size_quantiles(sections: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate `token_count` percentiles per type, using mergeable sketches (0.01% rank error)."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sections.filter(F.col("token_count").isNotNull())
        .groupBy("type")
        .agg(
            F.count("*").alias("sections"),
            F.percentile_approx("token_count", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("type", "sections", F.posexplode("quantiles").alias("index", "tokens"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("type", "percentile", "sections", "tokens")
    )


def metrics(rows: DataFrame, stage: str, **conditions: Column) -> DataFrame:
    """Count the rows matching each condition, as one `stage`, `metric`, `total` row each."""
    totals = rows.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return totals.withColumn("stage", F.lit(stage)).unpivot(
        "stage", list(conditions), "metric", "total"
    )


def sync_metrics(synced: DataFrame) -> DataFrame:
    statuses = ("inserted", "updated", "kept")
    return metrics(
        synced,
        "sync",
        **{f"notes_{status}": F.col("status") == status for status in statuses},
    )


def link_metrics(notes: DataFrame, edges: DataFrame) -> DataFrame:
    match_all = F.lit(True)
    is_dangling = F.col("end_node_id").isNull()
    is_empty = F.coalesce("content", F.lit("")) == ""
    return metrics(
        notes, "link", notes_processed=match_all, notes_empty=is_empty
    ).union(
        metrics(
            edges,
            "link",
            edges=match_all,
            edges_resolved=~is_dangling,
            edges_dangling=is_dangling,
        )
    )


def embed_metrics(sections: DataFrame) -> DataFrame:
    is_title = F.col("type") == "title"
    return metrics(sections, "embed", title_sections=is_title, content_chunks=~is_title)


def note_summary(
    notes: DataFrame, edges: DataFrame, sections: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each note's path and title with its edge, section and token counts."""
    outgoing = edges.groupBy(F.col("start_node_id").alias("id")).agg(
        F.count("*").alias("links_out"),
        F.count_if(F.col("end_node_id").isNull()).alias("links_dangling"),
    )
    incoming = edges.groupBy(F.col("end_node_id").alias("id")).agg(
        F.count("*").alias("links_in")
    )
    section_stats = sections.groupBy(F.col("note_id").alias("id")).agg(
        F.count("*").alias("sections"), F.sum("token_count").alias("tokens")
    )
    summary = notes.select("id", "file_path", *extra_columns, "title")
    for counts in (outgoing, incoming, section_stats):
        summary = summary.join(counts, "id", "left")
    count_columns = ["links_out", "links_dangling", "links_in", "sections", "tokens"]
    return summary.drop("id").fillna(0, count_columns)
