"""Parallel Louvain community detection by greedy modularity optimization (Blondel et al., 2008).

In each sweep, nodes move to the neighboring community with the highest modularity gain. A quarter
of the nodes, chosen by hash, is skipped per sweep to prevent oscillation. Once few nodes move, only
moved nodes, their neighbors and nodes with a deferred move are re-evaluated (Ozaki et al., 2016).
On convergence, each community is contracted to one node and the process repeats on that graph.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.operators.graph.model import Graph, both_directions, regroup
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import HotKeys, semi_join, lookup

# Skip pruning if more than this fraction of nodes moved, since nearly every node neighbors one.
_FEW_MOVES = 0.2


def detect_communities(
    graph: Graph, min_gain: float, move_tolerance: float
) -> DataFrame:
    """Return each `note_id` with its community's minimum id and size, ignoring edge direction.

    Stops at the first level that improves modularity by less than `min_gain`. A level ends when
    the fraction of nodes moved in a sweep is at most `move_tolerance`, or is at least as high as
    in both previous sweeps, which indicates that the remaining nodes are oscillating.
    """
    edge_checkpoint = IterationCheckpoint()
    edges = edge_checkpoint.advance(
        both_directions(graph.edges)
        .distinct()
        .withColumn("weight", F.lit(1).cast("long")),
        total=F.count("*"),
    )
    total = float(edge_checkpoint.measures["total"])
    strengths = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("strength")
    )
    # Derive seeds from note ids, since node numbers can differ between runs.
    seeds = graph.nodes.select("node", F.xxhash64("note_id").alias("draw"))
    nodes = materialize(strengths.join(seeds, "node"))
    merges, modularity = [], -1.0
    for level in count() if total else ():
        members = _move_nodes(nodes, edges, total, level, move_tolerance)
        edges = edge_checkpoint.advance(
            regroup(edges, members)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight")),
            inside=F.sum(
                F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
            ),
        )
        node_checkpoint = IterationCheckpoint()
        nodes = node_checkpoint.advance(
            members.groupBy(F.col("group").alias("node")).agg(
                F.sum("strength").alias("strength"), F.bit_xor("draw").alias("draw")
            ),
            by_chance=F.sum(F.pow(F.col("strength") / total, 2)),
        )
        new_modularity = (
            edge_checkpoint.measures["inside"] / total
            - node_checkpoint.measures["by_chance"]
        )
        gain = new_modularity - modularity
        if gain > 0:
            merges.append(members)
            modularity = new_modularity
        if gain < min_gain:
            break
    return graph.name_groups(merges)


def _move_nodes(
    nodes: DataFrame, edges: DataFrame, total: float, level: int, move_tolerance: float
) -> DataFrame:
    """Run the local moving phase for one level and return each node with its assigned `group`."""
    # Zero-weight self-loops make a node's current group a candidate alongside its neighbors'.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0L AS weight")
    adjacency = edges.filter(F.col("src") != F.col("dst")).unionByName(self_loops)
    adjacency = materialize(
        lookup(adjacency.withColumnRenamed("src", "node"), nodes, "node")
    )
    hot_keys = HotKeys.find(adjacency, "dst")

    is_own_group = F.col("own")
    volume_without_node = F.col("volume") - F.when(
        is_own_group, F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - F.col("strength") / total * volume_without_node
    members = nodes.withColumn("group", F.col("node"))
    checkpoint = IterationCheckpoint()
    move_rates = [math.inf, math.inf]
    active_edges = adjacency
    for sweep in count():
        volumes = members.groupBy("group").agg(F.sum("strength").alias("volume"))
        dst_groups = lookup(members, volumes, "group").selectExpr(
            "node AS dst", "group", "volume"
        )
        proposed_moves = (
            hot_keys.join(active_edges, dst_groups)
            .groupBy("node", "strength", "group", "volume")
            .agg(F.sum("weight").alias("weight"), F.expr("bool_or(node = dst) AS own"))
            .groupBy("node")
            .agg(
                F.max_by(
                    F.struct("group", is_own_group), F.struct(gain, -F.col("group"))
                ).alias("best")
            )
            .filter("NOT best.own")
            .selectExpr("node", "best.group AS wish")
        )
        can_move = F.pmod(F.xxhash64("draw", F.lit(f"{level}/{sweep}")), F.lit(4)) > 0
        is_moving = F.isnotnull("wish") & can_move
        is_deferred = F.isnotnull("wish") & ~can_move
        new_group = F.when(is_moving, F.col("wish")).otherwise(F.col("group"))
        members = checkpoint.advance(
            members.join(proposed_moves, "node", "left")
            .withColumns(
                {"group": new_group, "moved": is_moving, "waiting": is_deferred}
            )
            .drop("wish"),
            moved=F.avg(F.col("moved").cast("int")),
        )
        move_rates.append(checkpoint.measures["moved"])
        if move_rates[-1] <= move_tolerance or move_rates[-1] >= max(move_rates[-3:-1]):
            return members.drop("moved", "waiting")
        should_prune = move_rates[-1] <= _FEW_MOVES
        active_edges = (
            semi_join(adjacency, "node", _unsettled(adjacency, members, hot_keys))
            if should_prune
            else adjacency
        )


def _unsettled(views: DataFrame, members: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the nodes that moved, their neighbors, and the nodes whose move was deferred."""
    moved_nodes = members.filter("moved").selectExpr("node AS dst")
    affected_nodes = hot.join(views, moved_nodes, "left_semi").select("node")
    return materialize(
        affected_nodes.union(members.filter("waiting").select("node")).distinct()
    )
