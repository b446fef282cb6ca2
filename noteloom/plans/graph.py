"""Link graph jobs. Edges are deduplicated and exclude self-links and missing notes."""

from pyspark.sql import DataFrame, SparkSession

from noteloom.operators.graph import summaries
from noteloom.operators.graph.cocitation import find_cocited_pairs
from noteloom.operators.graph.communities import detect_communities
from noteloom.operators.graph.components import find_connected_components
from noteloom.operators.graph.distances import (
    estimate_neighborhood_sizes,
    hops_from_hub,
)
from noteloom.operators.graph.model import Graph
from noteloom.operators.graph.pagerank import pagerank
from noteloom.operators.vector_sums import note_vectors
from noteloom.scaling.scratch import materialize
from noteloom.schemas import DIMENSION, NOTES, RELATIONSHIPS, SECTIONS
from noteloom.sources.workspace import read_tables


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(*read_tables(spark, data_dir, NOTES, RELATIONSHIPS))


def note_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every note's links and backlinks, to find hubs and isolated notes."""
    return summaries.compute_degrees(
        *read_tables(spark, data_dir, NOTES, RELATIONSHIPS)
    )


def folder_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges between the vault's top-level folders."""
    return summaries.count_folder_links(
        *read_tables(spark, data_dir, NOTES, RELATIONSHIPS)
    )


def link_similarity(
    spark: SparkSession, data_dir: str, *, dimension: int = DIMENSION
) -> DataFrame:
    """Compute the cosine similarity of linked notes, to find unexpected or incorrect links."""
    notes, edges, sections = read_tables(
        spark, data_dir, NOTES, RELATIONSHIPS, SECTIONS
    )
    vectors = materialize(note_vectors(sections, notes, dimension))
    return summaries.compute_edge_cosines(notes, edges, vectors)


def co_cited_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of notes that are co-cited by at least two notes."""
    return find_cocited_pairs(_load_graph(spark, data_dir))


def note_pagerank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each note's PageRank in the link graph, accurate to within 0.1%."""
    return pagerank(_load_graph(spark, data_dir), damping)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph, to identify isolated groups of notes."""
    return find_connected_components(_load_graph(spark, data_dir)).toDF(
        "note_id", "component_id", "component_size"
    )


def link_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_gain: float = 0.02,
    settled_share: float = 0.05
) -> DataFrame:
    """Group the notes into densely linked communities, as candidates for folders.

    Lowering `min_gain` and `settled_share` improves quality at the cost of more iterations.
    """
    communities = detect_communities(
        _load_graph(spark, data_dir), min_gain, settled_share
    )
    return communities.toDF("note_id", "community_id", "community_size")


def link_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hop count and shortest path from the vault's main hub to each note."""
    return hops_from_hub(_load_graph(spark, data_dir))


def link_reach_approx(
    spark: SparkSession, data_dir: str, *, links: int = 3
) -> DataFrame:
    """Estimate each note's neighborhood size: the number of notes within `links` hops."""
    return estimate_neighborhood_sizes(_load_graph(spark, data_dir), links)
