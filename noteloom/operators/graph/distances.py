"""Graph distances: shortest paths from the top hub note and neighborhood size estimates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.operators.graph.model import Graph
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.scaling.skew import HotKeys, lookup, anti_join

# Most notes in a linked vault are within this many hops of the hub. The rest are mostly chains.
_INITIAL_BFS_STEPS = 8
_LATER_BFS_STEPS = 3
_DOUBLINGS_PER_ROUND = 3
_SHORTCUTS_PER_EDGE = 4
_MIN_SHORTCUT_BUDGET = 2_000_000
# HyperLogLog sketches with 2^11 registers have a standard error of 2.3%.
_SKETCH_BITS = 11


def hops_from_hub(graph: Graph) -> DataFrame:
    """Return each `note_id` with its `hops` from the most linked note and its path predecessor.

    `hops` and `previous_id` are null for unreachable notes. Ties are broken by the smaller id.
    """
    targets = graph.edges.select(F.col("dst").alias("node")).union(
        graph.nodes.select("node")
    )
    hub = targets.groupBy("node").count().orderBy(F.desc("count"), "node").limit(1)
    hops = shortest_paths(graph, hub.select("node"))
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, hops.toDF(endpoint, f"{endpoint}_hops"), endpoint, like=graph.edges
        )
    parents = (
        edges.filter(F.col("src_hops") + 1 == F.col("dst_hops"))
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("src").alias("src"))
    )
    parent_ids = lookup(
        parents, graph.nodes.toDF("previous_id", "src"), "src", like=graph.edges
    )
    result = graph.nodes.join(hops, "node", "left").join(parent_ids, "node", "left")
    return result.select("note_id", "hops", "previous_id")


def shortest_paths(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` and its distance in `hops`, with no depth limit.

    Runs a breadth-first search that prunes edges once they are no longer needed. A long chain would
    cost one join per edge, so after the first levels, path doubling adds shortcuts of up to 2, 4,
    ... hops to the remaining edges, within a row budget. A single join then advances that many
    levels.
    """
    paths = graph.edges.withColumn("length", F.lit(1)).union(
        _zero_length_paths(graph.nodes)
    )
    frontier = sources.withColumn("hops", F.lit(0))
    settled = []
    checkpoint = IterationCheckpoint()
    depth = 0
    stride = 1
    steps = _INITIAL_BFS_STEPS
    row_budget = _MIN_SHORTCUT_BUDGET
    while True:
        bfs_checkpoint = IterationCheckpoint()
        visited = bfs_checkpoint.advance(
            _follow(paths, frontier, steps), farthest=F.max("hops")
        )
        depth += steps * stride
        if bfs_checkpoint.measures["farthest"] != depth:
            return reduce(lambda acc, df: acc.union(df), settled, visited)

        settled.append(visited.filter(F.col("hops") < depth))
        frontier = visited.filter(F.col("hops") == depth)
        steps = _LATER_BFS_STEPS
        remaining = anti_join(paths, "dst", visited.select("node"))
        remaining = anti_join(remaining, "src", settled[-1].select("node"), like=paths)
        paths = checkpoint.advance(
            remaining.union(_zero_length_paths(frontier)), rows=F.count("*")
        )
        if stride == 1:
            row_budget = max(
                row_budget, _SHORTCUTS_PER_EDGE * checkpoint.measures["rows"]
            )
        for _ in range(_DOUBLINGS_PER_ROUND):
            if _estimate_doubling_rows(paths, stride) > row_budget:
                break
            paths = checkpoint.advance(_double_paths(paths, stride))
            stride = 2 * stride


def _zero_length_paths(nodes: DataFrame) -> DataFrame:
    """Build zero-length self-loops, which preserve visited nodes through the next join."""
    return nodes.selectExpr("node AS src", "node AS dst", "0 AS length")


def _follow(paths: DataFrame, visited: DataFrame, steps: int) -> DataFrame:
    hot_keys = HotKeys.find(paths, "src")
    for _ in range(steps):
        visited = (
            hot_keys.join(paths, visited.toDF("src", "hops"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min(F.col("hops") + F.col("length")).alias("hops"))
        )
    return visited


def _get_path_prefixes(paths: DataFrame, stride: int) -> DataFrame:
    """Return the paths of length 0 or `stride`, which prefix all paths of up to two strides."""
    return paths.filter(F.col("length").isin(0, stride)).toDF(
        "src", "via", "first_length"
    )


def _estimate_doubling_rows(paths: DataFrame, stride: int) -> float:
    """Estimate the row count of the join in `_double_paths` from node degrees alone."""
    incoming = _get_path_prefixes(paths, stride).selectExpr("via", "true AS arrives")
    endpoints = incoming.union(paths.selectExpr("src", "false"))
    pairs = F.count_if("arrives").cast("double") * F.count_if(~F.col("arrives"))
    return (
        endpoints.groupBy("via")
        .agg(pairs.alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend all shortest paths of up to `stride` hops to those of up to `2 * stride` hops."""
    return (
        lookup(
            _get_path_prefixes(paths, stride),
            paths.withColumnRenamed("src", "via"),
            "via",
        )
        .groupBy("src", "dst")
        .agg(F.min(F.col("first_length") + F.col("length")).alias("length"))
    )


def estimate_neighborhood_sizes(graph: Graph, max_hops: int) -> DataFrame:
    """Estimate `reach` per `note_id`: the number of notes within `max_hops`, including itself.

    Exact neighbor sets would grow quadratically around a hub, so each note propagates a fixed-size
    HyperLogLog sketch instead (Boldi et al., 2011).
    """
    if max_hops < 1:
        raise ValueError(f"reach needs at least one link, not {max_hops}")
    edges = graph.edges.union(graph.nodes.select("node", "node"))
    hot_keys = HotKeys.find(graph.edges, "dst")
    # Sketch the note ids, because node numbers can differ between runs.
    sketches = (
        hot_keys.join(edges, graph.nodes.toDF("note_id", "dst"))
        .groupBy("src")
        .agg(F.hll_sketch_agg(F.xxhash64("note_id"), _SKETCH_BITS))
    )
    for _ in range(max_hops - 1):
        # Use a sort-merge join: Spark underestimates sketch sizes and might broadcast far too much.
        propagated = hot_keys.join(edges, sketches.toDF("dst", "sketch").hint("merge"))
        sketches = propagated.groupBy("src").agg(F.hll_union_agg("sketch"))
    return graph.nodes.join(sketches.toDF("node", "sketch"), "node").select(
        "note_id", F.hll_sketch_estimate("sketch").alias("reach")
    )
