"""Connected components by randomized contraction (Bögeholz et al., 2020).

Each iteration rehashes the nodes, labels every node with the minimum-hash node within a few hops,
and contracts nodes that share a label. The graph shrinks by a constant factor each time, so even a
very long chain converges in a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.operators.graph.model import Graph, both_directions, regroup
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import HotKeys

_RADIUS = 3


def find_connected_components(graph: Graph) -> DataFrame:
    """Return each `note_id` with its component's minimum id and size, ignoring edge direction."""
    edges = graph.edges
    checkpoint = IterationCheckpoint()
    merges = []
    for iteration in count():
        merges.append(materialize(_label_by_neighborhood_min(edges, iteration)))
        edges = checkpoint.advance(
            regroup(edges, merges[-1])
            .filter(F.col("src") != F.col("dst"))
            .select(
                F.least("src", "dst").alias("src"),
                F.greatest("src", "dst").alias("dst"),
            )
            .distinct(),
            edges=F.count("*"),
        )
        if not checkpoint.measures["edges"]:
            return graph.name_groups(merges)


def _label_by_neighborhood_min(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each non-isolated `node` a `group`: the minimum-hash node within `_RADIUS` hops."""
    neighbors = both_directions(edges)
    hot_keys = HotKeys.find(neighbors, "src")

    def propagate_min_label(labeled_edges: DataFrame) -> DataFrame:
        min_label = F.min_by("group", F.xxhash64(F.lit(iteration), "group")).alias(
            "group"
        )
        candidates = labeled_edges.select(
            F.explode(F.array("src", "dst")).alias("node"), "group"
        )
        return candidates.groupBy("node").agg(min_label)

    groups = propagate_min_label(neighbors.withColumn("group", F.col("src")))
    for _ in range(_RADIUS - 1):
        groups = propagate_min_label(
            hot_keys.join(neighbors, groups.toDF("src", "group"))
        )
    return groups
