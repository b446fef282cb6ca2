"""Graph metrics that depend only on each edge and its two endpoints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.paths import top_folder
from noteloom.functions.vectors import SCORE_DECIMALS, dot
from noteloom.operators.graph.model import linked_pairs, note_edges, with_ends


def compute_degrees(notes: DataFrame, relationships: DataFrame) -> DataFrame:
    """Count each note's outgoing, dangling and incoming links and its distinct in/out neighbors."""
    pairs = relationships.groupBy(
        F.col("start_node_id").alias("src"), F.col("end_node_id").alias("dst")
    ).count()
    flagged = with_ends(
        pairs, relationships, notes.selectExpr("id", "true AS known"), "left"
    )

    def to_endpoint(side: str) -> Column:
        return F.struct(
            F.col(side).alias("note_id"), F.lit(side == "src").alias("outgoing")
        )

    is_outgoing = F.col("outgoing")
    link_count = F.col("count")
    is_valid_edge = (
        F.col("src_known") & F.col("dst_known") & (F.col("src") != F.col("dst"))
    )
    counts = (
        flagged.select("*", F.inline(F.array(to_endpoint("src"), to_endpoint("dst"))))
        .groupBy("note_id")
        .agg(
            F.sum(F.when(is_outgoing, link_count)).alias("links_out"),
            F.sum(F.when(F.col("dst").isNull(), link_count)).alias("links_dangling"),
            F.sum(F.when(~is_outgoing, link_count)).alias("links_in"),
            F.count_if(is_outgoing & is_valid_edge).alias("notes_out"),
            F.count_if(~is_outgoing & is_valid_edge).alias("notes_in"),
        )
    )
    return (
        notes.select(F.col("id").alias("note_id"))
        .join(counts, "note_id", "left")
        .fillna(0)
        .withColumn("isolated", F.col("notes_out") + F.col("notes_in") == 0)
    )


def count_folder_links(notes: DataFrame, relationships: DataFrame) -> DataFrame:
    """Count edges per pair of top-level folders, with their `share` of the source's total."""
    folders = notes.select("id", top_folder(F.col("file_path")).alias("folder"))
    total_outgoing = F.sum("edges").over(Window.partitionBy("from_folder"))
    return (
        with_ends(linked_pairs(relationships), relationships, folders)
        .groupBy(
            F.col("src_folder").alias("from_folder"),
            F.col("dst_folder").alias("to_folder"),
        )
        .agg(F.count("*").alias("edges"), F.count_distinct("src").alias("source_notes"))
        .withColumn("share", F.col("edges") / total_outgoing)
    )


def compute_edge_cosines(
    notes: DataFrame, relationships: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute each edge's `cosine` similarity from unit `vectors`; null if either is missing."""
    edges = note_edges(relationships, notes)
    cosine = dot(F.col("src_embedding"), F.col("dst_embedding"))
    return with_ends(
        edges, relationships, vectors.select("note_id", "embedding"), "left"
    ).select(
        F.col("src").alias("start_node_id"),
        F.col("dst").alias("end_node_id"),
        "link_count",
        F.round(cosine, SCORE_DECIMALS).alias("cosine"),
    )


def mark_linked(pairs: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add a `linked` column indicating whether `note_id` links to `related_id`."""
    links = linked_pairs(relationships).toDF("note_id", "related_id", "link_count")
    joined = pairs.join(links, ["note_id", "related_id"], "left")
    return joined.select(
        *pairs.columns, F.col("link_count").isNotNull().alias("linked")
    )
