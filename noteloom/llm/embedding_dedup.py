"""Clusters near-duplicate embeddings by cosine similarity on a neighbour graph with audited recall."""

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions.matrices import batch_slices, to_matrix, unit_rows
from noteloom.llm.components import connected_components
from noteloom.llm.crowds import find_dense_bridges, count_dense_links
from noteloom.llm.groups import attach, with_group_values
from noteloom.llm.neighbour_graph import NNDescentConfig, NeighbourGraph
from noteloom.llm.rows import dot
from noteloom.llm.sketches import with_sketches
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import lookup

# The recall audit keeps sampling until it has enough linked vectors or reaches the sample limit.
_ENOUGH_LINKED, _MAX_SAMPLES = 20, 16


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float,
    descent: NNDescentConfig = NNDescentConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Link and cluster vectors whose double-precision cosine similarity is at least `threshold`.

    Returns each input row's id, `n_links` (other rows linked directly), `component_id` (the
    smallest reachable id), `kept` (whether the two ids are equal) and `recall`. There are no false
    positives, but links may be missed: `recall` is the mean fraction of true links found per audited
    vector, measured against brute force over all rows, or null if no audited vector has a link.
    Warns if recall stays below the target. Vectors with a full neighbour list get all their links.

    Only vectors of equal length are compared, and with `label_col` only those of equal, non-null
    labels. A vector that is null, empty or zero, or contains a null or non-finite value, has no
    links. Identical vectors are searched once and always linked, including duplicate rows. A row
    with a null id is linked normally but never kept. Other columns are ignored, and empty input
    gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    label = F.col(label_col) if label_col else F.lit(0)
    rows = vectors.select(id_col, label, vector_col, _digest(label, F.col(vector_col)))
    rows = rows.toDF("id", "label", "vector", "digest")
    nodes = materialize(with_sketches(_deduplicate_vectors(rows)))

    graph = NeighbourGraph(nodes, threshold, descent)
    for forest_index in range(descent.max_forests):
        graph.plant_forest(seed=forest_index)
        graph.descend()
        clusters = materialize(_assign_components(graph))
        recall = estimate_recall(
            nodes, clusters, threshold, descent.audit_rows, seed=forest_index
        )
        if recall is None or recall >= descent.min_recall:
            break
    else:
        warnings.warn(
            f"only {recall:.1%} of the audited links were found", stacklevel=2
        )

    assignments = clusters.select("digest", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return attach(rows, assignments, "digest", spread_by="id").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def estimate_recall(
    nodes: DataFrame, clusters: DataFrame, threshold: float, sample_rows: int, seed: int
) -> float | None:
    """Estimate recall by comparing `n_links` in `clusters` with exact counts for sampled `nodes`.

    Sampled vectors with links are weighted equally, so large clusters don't mask missed pairs.
    Links between identical vectors can't be missed and are excluded. Returns None if no sampled
    vector has a link.
    """
    sample_key = F.xxhash64(F.lit(seed), "space", "vector").alias("draw")
    remaining = nodes.select("node", "space", "vector", "copies", sample_key)
    recalls = []
    for _ in range(_MAX_SAMPLES):
        sampled_nodes = remaining.orderBy("draw").limit(sample_rows)
        sample = sampled_nodes.join(
            clusters.select("node", "n_links"), "node"
        ).toArrow()
        recalls += _compute_sample_recalls(nodes, sample, threshold)
        if len(recalls) >= _ENOUGH_LINKED or len(sample) < sample_rows:
            break
        remaining = remaining.filter(F.col("draw") > max(sample["draw"].to_pylist()))
    return min(1.0, float(np.mean(recalls))) if recalls else None


def _compute_sample_recalls(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> list[float]:
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)
    totals = (
        nodes.select("space", "vector", "copies")
        .mapInArrow(
            lambda batches: _count_similar_vectors(
                batches, broadcast_sample.value, threshold
            ),
            "probe long, rows long",
        )
        .groupBy("probe")
        .sum("rows")
        .collect()
    )
    copies = sample["copies"].to_pylist()
    link_counts = sample["n_links"].to_pylist()
    return [
        (link_counts[probe] + 1 - copies[probe]) / (num_similar - copies[probe])
        for probe, num_similar in totals
        if num_similar > copies[probe]
    ]


def _digest(label: Column, vector: Column) -> Column:
    """Hash a label and a vector into a 128-bit join key."""
    # xxhash64 skips nulls, so also hash the label's null flag and the array size.
    hash_inputs = F.isnull(label), label, F.array_size(vector), vector
    return F.struct(
        *[F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and a null element makes the norm null.
    is_valid = (
        F.isnotnull("label") & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    )
    return (
        rows.groupBy("digest", "label", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("norm", F.sqrt(dot("vector", "vector")))
        .filter(is_valid)
        .withColumn("space", F.xxhash64("label", F.size("vector")))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_components(graph: NeighbourGraph) -> DataFrame:
    """Return each `node` of the graph with its `digest`, `n_links` and `component_id`."""
    members = materialize(
        graph.nodes.select("node", "digest", "copies", "first_id")
        .join(connected_components(graph.links()), "node", "left")
        .join(graph.lists.select("node", "crowded"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .fillna({"crowded": False})
    )
    if graph.has_crowds:
        members = _merge_bridged_components(graph, members)
    assignments = with_group_values(
        members,
        "component",
        "node",
        component_id=F.min("first_id"),
        has_crowd=F.max("crowded"),
    )
    links = _get_sparse_links(graph, members)
    if graph.has_crowds:
        dense_members = assignments.filter("has_crowd").join(
            graph.nodes["node", "vector", "norm"], "node"
        )
        links = links.union(
            count_dense_links(materialize(dense_members), graph.threshold)
        )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return assignments.join(link_counts, "node", "left").select(
        "node", "digest", n_links.alias("n_links"), "component_id"
    )


def _merge_bridged_components(graph: NeighbourGraph, members: DataFrame) -> DataFrame:
    """Merge components of `members` that are connected by a link from a dense (`crowded`) node."""
    member_vectors = members.join(
        graph.nodes["node", "space", "vector", "norm"], "node"
    )
    checkpoint = IterationCheckpoint()
    bridges = checkpoint.advance(
        find_dense_bridges(member_vectors, graph.threshold), rows=F.count("*")
    )
    if not checkpoint.measures["rows"]:
        return members
    component_mapping = connected_components(bridges).toDF("component", "merged")
    return materialize(
        attach(members, component_mapping, "component", spread_by="node")
        .withColumn("component", F.coalesce("merged", "component"))
        .drop("merged")
    )


def _get_sparse_links(graph: NeighbourGraph, members: DataFrame) -> DataFrame:
    """Return each endpoint (`node`) of links between sparse nodes, with the other's copy count."""
    edges = (
        graph.lists.filter("NOT crowded AND links > 0")
        .join(members.select("node", "copies"), "node")
        .select("node", "copies", F.inline("neighbours"))
        .filter(F.col("cosine") >= graph.threshold)
    )
    sparse_nodes = members.filter("NOT crowded").selectExpr(
        "node AS other", "copies AS other_copies"
    )
    symmetric_edges = F.expr("stack(2, node, other, other_copies, other, node, copies)")
    endpoints = lookup(edges, sparse_nodes, "other").select(
        symmetric_edges.alias("node", "other", "links")
    )
    return endpoints.distinct().drop("other")


def _count_similar_vectors(
    batches: Iterator[pa.RecordBatch], probes: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    spaces = np.asarray(probes["space"])
    totals = np.zeros(len(probes), np.int64)
    for batch in batches:
        for space in np.intersect1d(spaces, batch["space"]):
            probe_indices = np.flatnonzero(spaces == space)
            rows = batch.filter(np.asarray(batch["space"]) == space)
            probe_vectors = unit_rows(to_matrix(probes["vector"].take(probe_indices)))
            unit_vectors = unit_rows(to_matrix(rows["vector"]))
            copies = np.asarray(rows["copies"])
            for probe_slice in batch_slices(len(probe_indices), len(rows)):
                totals[probe_indices[probe_slice]] += (
                    probe_vectors[probe_slice] @ unit_vectors.T >= threshold
                ) @ copies
    yield pa.record_batch({"probe": np.flatnonzero(totals), "rows": totals[totals > 0]})
