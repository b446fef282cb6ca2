"""Finds all 64-bit fingerprints within a Hamming distance with vantage-point trees (Yianilos 1993).

Each node partitions its fingerprints into a near and a far branch by distance to a vantage point.
By the triangle inequality, two close fingerprints have similar distances to that point. The
branches overlap by that margin at the boundary, so no cross-branch comparison is needed.

Over all 64 bits the overlap would cover most of the data, so the bits are assigned round-robin to
several trees, each measuring distance on its own bits. A pair that differs in at most 4 bits
differs in at most one bit of the first tree, at most one of the second, or none of the third. This
reduces the overlap to at most one distance value without missing any pair.

The upper levels define shards that Spark distributes. The lower levels are built within each task.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions.matrices import batch_slices
from noteloom.llm.components import merge_trees
from noteloom.llm.groups import with_group_values
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.scaling.sizes import ConfigurableLimit

SHARD_ROWS = ConfigurableLimit("spark.noteloom.fingerprintsPerShard", 16_384)
"""Approximate target number of fingerprints per shard."""

_LEAF_ROWS = 256
_VANTAGE_TRIALS = 4
# Fraction of a node's rows in one branch: the typical value, and the maximum for a useful split.
_USUAL_BRANCH, _WORST_BRANCH = 0.6, 0.75


class _TreeSpec(NamedTuple):
    """Defines a tree that finds pairs differing in at most `reach` of the bits in `mask`."""

    mask: int
    reach: int

    def shards(self, fingerprint: Column, depth: int) -> Column:
        """Return the ids of the nodes at `depth` that contain the fingerprint.

        Hash bits are balanced, so the median distance from any point is half the bit count. These
        levels therefore need no fitting: a node's vantage point is the hash of its id.
        """
        num_bits = self.mask.bit_count()
        mask = F.lit(int(np.uint64(self.mask).view(np.int64)))

        def select_children(node: Column) -> Column:
            distance = F.bit_count(
                fingerprint.bitwiseXOR(F.xxhash64(node)).bitwiseAND(mask)
            )
            far_only = distance > num_bits // 2
            includes_far = distance > num_bits // 2 - self.reach
            return F.sequence(
                2 * node + far_only.cast("long"), 2 * node + includes_far.cast("long")
            )

        return F.aggregate(
            F.array_repeat(F.lit(0), min(depth, num_bits)),
            F.array(F.lit(1).cast("long")),
            lambda nodes, _: F.flatten(F.transform(nodes, select_children)),
        )

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each leaf's point indices. Leaves overlap so every pair within `reach` shares one."""
        points = points & np.uint64(self.mask)
        stack = [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            if branches := self._split(points[indices]):
                stack += [indices[branch] for branch in branches]
            else:
                yield indices

    def _split(self, points: np.ndarray) -> tuple[np.ndarray, ...]:
        if len(points) > _LEAF_ROWS:
            for vantage_point in points[:: len(points) // _VANTAGE_TRIALS][1:]:
                distances = np.bitwise_count(points ^ vantage_point)
                median = int(np.median(distances))
                near = distances <= median
                far = distances >= median + 1 - self.reach
                if max(near.mean(), far.mean()) <= _WORST_BRANCH:
                    return near, far
        return ()


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`src`, `dst`) that form the same components as all pairs within `max_distance`.

    `fingerprints` needs a `fingerprint` column of type long. Every close pair is found, but a task
    emits at most one edge per fingerprint to avoid quadratic output for dense clusters.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    forest = _plan_forest(max_distance)
    shard_rows = SHARD_ROWS.get(fingerprints.sparkSession)
    checkpoint = IterationCheckpoint()
    points = checkpoint.advance(
        fingerprints.select("fingerprint").distinct(), rows=F.count("*")
    )
    depth = math.ceil(
        math.log(max(1, checkpoint.measures["rows"] / shard_rows), 1 / _USUAL_BRANCH)
    )
    nodes = F.array(*[tree.shards(F.col("fingerprint"), depth) for tree in forest])
    sharded = (
        points.select("fingerprint", F.posexplode(nodes).alias("tree", "nodes"))
        .withColumn("node", F.explode("nodes"))
        .select("fingerprint", F.struct("tree", "node").alias("shard"))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tree = forest[tile["tree"][0].as_py()]
        return _find_spanning_edges(np.sort(tile["fingerprint"]), tree, max_distance)

    return (
        _split_into_tiles(sharded, block_rows=2 * shard_rows)
        .groupBy("tree", "node", "tile")
        .applyInArrow(search_tile, "src long, dst long")
    )


def _plan_forest(max_distance: int) -> list[_TreeSpec]:
    """Partition the bits across trees so every pair within `max_distance` is found by some tree."""
    num_trees = max_distance // 2 + 1
    return [
        _TreeSpec(
            sum(1 << bit for bit in range(i, 64, num_trees)),
            min(1, max_distance - 2 * i),
        )
        for i in range(num_trees)
    ]


def _split_into_tiles(sharded: DataFrame, block_rows: int) -> DataFrame:
    """Split shards skewed by dense clusters into blocks, with one tile per pair of blocks."""
    with_block_counts = with_group_values(
        sharded, "shard", "fingerprint", blocks=F.ceil(F.count("*") / block_rows)
    )
    num_blocks = F.col("blocks")
    other_block = F.col("other")
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    tile_id = F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    return (
        with_block_counts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        .filter((block != other_block) | (num_blocks == 1))
        .select("shard.*", tile_id.alias("tile"), "fingerprint")
    )


def _find_spanning_edges(
    fingerprints: np.ndarray, tree: _TreeSpec, max_distance: int
) -> pa.Table:
    points = fingerprints.view(np.uint64)
    roots = np.arange(len(points))
    for leaf in tree.leaves(points):
        for row_slice in batch_slices(len(leaf), len(leaf)):
            rows = leaf[row_slice]
            columns = leaf[row_slice.start :]
            is_close = (
                np.bitwise_count(points[rows, None] ^ points[columns]) <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(columns))
            roots = merge_trees(roots, rows[left], columns[right])
    is_non_root = roots != np.arange(len(points))
    return pa.table(
        {"src": fingerprints[is_non_root], "dst": fingerprints[roots[is_non_root]]}
    )
