"""Connected components of the near-duplicate graph.

Each task runs union-find on a bounded batch of edges. A node that appears in several batches
connects its roots, and only those connections become edges in the next iteration. Each iteration
picks roots in a new hash order, so even a path graph shrinks by a constant fraction each time.
"""

import math
import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.llm.batches import coalesce_batches
from noteloom.llm.groups import attach
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.sizes import ConfigurableLimit

EDGES_PER_TASK = ConfigurableLimit("spark.noteloom.linksPerTask", 500_000)
"""Approximate number of edges merged in memory at a time."""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node as its `component`.

    `edges` must have `src` and `dst` columns of type long.
    """
    per_task = EDGES_PER_TASK.get(edges.sparkSession)
    checkpoint, levels = IterationCheckpoint(), []
    edges = checkpoint.advance(edges.select("src", "dst"), links=F.count("*"))
    while checkpoint.measures["links"]:
        find_roots = partial(
            _find_local_components, per_task=per_task, seed=len(levels)
        )
        node_roots = (
            edges.coalesce(math.ceil(checkpoint.measures["links"] / per_task))
            .mapInArrow(find_roots, "node long, root long")
            .groupBy("node")
            .agg(F.sort_array(F.collect_set("root")).alias("roots"))
        )
        checkpoint = IterationCheckpoint()
        node_roots = checkpoint.advance(node_roots, links=F.sum(F.size("roots") - 1))
        min_root = F.col("roots")[0]
        other_roots = F.slice("roots", 2, F.size("roots"))
        levels.append(node_roots.select("node", min_root.alias("component")))
        edges = node_roots.select(
            min_root.alias("src"), F.explode(other_roots).alias("dst")
        )

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        joined = attach(
            level, labels.toDF("component", "merged"), "component", spread_by="node"
        )
        final_component = F.coalesce("merged", "component").alias("component")
        labels = materialize(joined.select("node", final_component))
    return labels


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the (`left`, `right`) edges into `roots`; return each node's lowest reachable index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch], per_task: int, seed: int
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 64-bit values.
    multiplier = np.uint64(random.Random(seed).getrandbits(64) | 1)
    for batch in coalesce_batches(batches, per_task):
        endpoints = np.concatenate([batch["src"], batch["dst"]])
        _, first_indices, node_indices = np.unique(
            endpoints.view(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = merge_trees(np.arange(len(nodes)), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
