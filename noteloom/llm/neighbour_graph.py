"""Builds a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialised from the leaves of random-projection trees. Each iteration compares
every vector with its neighbours' neighbours and keeps the best candidates. A list containing only
links (pairs at or above the similarity threshold) may be incomplete, so its capacity doubles.

A vector belongs to many blocks, so only its sketch is shuffled to them. The few pairs whose sketch
similarity is within the error margin of the threshold are rescored using the full vectors.

The `nodes` DataFrame has one row per distinct vector: `node`, `vector`, `norm`, `sketch`, `slack`,
and the `space` within which it is compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.matrices import (
    find_run_starts,
    batch_slices,
    to_matrix,
    to_vectors,
    unit_rows,
)
from noteloom.llm.batches import rebatch_by_key
from noteloom.llm.offers import (
    NEIGHBOUR_LISTS_SCHEMA,
    CANDIDATES_SCHEMA,
    CandidatePairs,
    pack_candidates,
    merge_offers,
)
from noteloom.llm.rows import dot, union_all
from noteloom.llm.sketches import is_within_error_margin
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import lookup, top_n_per_group

_TREE_DEPTH = 48
# A list's `floor` is the cosine a candidate must exceed. These sentinels accept all and reject all.
_ANY_OFFER, _NO_OFFER = -2.0, 2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for NN-descent.

    - Lists start with `neighbours` entries and grow to `max_neighbours`. A vector with more links
      is marked `crowded`, and its links are counted exactly instead of listed.
    - Each forest has `trees` trees with `leaf_rows` vectors per leaf.
    - The descent converges when an iteration adds at most `tolerance` times the known links.
    - Recall is measured on `audit_rows` vectors. While it is below `min_recall`, another forest is
      built and the descent resumes, up to `max_forests` times.
    """

    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 8
    leaf_rows: int = 128
    tolerance: float = 0.001
    audit_rows: int = 2000
    min_recall: float = 0.95
    max_forests: int = 8


class NeighbourGraph:
    """NN-descent state. `lists` has each node's `neighbours`, `links` count and `crowded` flag."""

    def __init__(
        self, nodes: DataFrame, threshold: float, descent: NNDescentConfig
    ) -> None:
        self.nodes = nodes
        self.threshold = threshold
        self.descent = descent
        self.lists: DataFrame | None = None
        self._state = IterationCheckpoint()
        self._offers = IterationCheckpoint()
        self._found: list[DataFrame] = []

    @property
    def has_crowds(self) -> bool:
        return bool(self._state.measures["crowded"])

    def links(self) -> DataFrame:
        """Return the distinct (`src`, `dst`) pairs found at or above the threshold."""
        return (
            union_all(self._found)
            .filter(F.col("cosine") >= self.threshold)
            .select(
                F.least("node", "other").alias("src"),
                F.greatest("node", "other").alias("dst"),
            )
            .distinct()
        )

    def plant_forest(self, seed: int) -> None:
        """Add vectors that share a leaf as candidates. Sorting by path keeps leaf sizes equal."""
        paths = F.posexplode(
            _compute_tree_paths(F.col("vector"), self.descent.trees, seed)
        )
        sort_keys = "tree", "space", "path", F.xxhash64(F.lit(seed), "tree", "node")
        compare = partial(
            _compare_leaves, threshold=self.threshold, descent=self.descent
        )
        self._accept(
            self.nodes.select(
                "node", "space", "sketch", "slack", paths.alias("tree", "path")
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(
                F.xxhash64("tree", "space").alias("block"),
                "node",
                "sketch",
                "slack",
                F.lit(_ANY_OFFER).alias("floor"),
                F.lit(True).alias("fresh"),
            )
            .mapInArrow(compare, CANDIDATES_SCHEMA)
        )

    def descend(self) -> None:
        """Repeat the local join until the number of new links is within tolerance."""
        while True:
            self._accept(self._local_join())
            new_links, total_links = (
                self._state.measures[name] or 0 for name in ("fresh_links", "links")
            )
            if new_links <= self.descent.tolerance * total_links:
                return

    def _local_join(self) -> DataFrame:
        """Generate candidate pairs among each node's forward and reverse neighbours.

        A pair is considered only if one member is new to the list; the rest were already compared.
        """
        both_directions = F.array(
            F.struct(F.col("node").alias("block"), F.col("other").alias("node")),
            F.struct(F.col("other").alias("block"), F.col("node").alias("node")),
        )
        adjacency = (
            self.lists.select("node", "crowded", F.inline("neighbours"))
            .select(
                F.inline(both_directions),
                "cosine",
                F.expr("fresh AND NOT crowded AS fresh"),
            )
            .groupBy("block", "node")
            .agg(F.max("cosine").alias("cosine"), F.max("fresh").alias("fresh"))
        )
        sort_keys = F.desc("fresh"), F.desc("cosine"), "node"
        members = (
            top_n_per_group(
                adjacency, ["block"], sort_keys, self.descent.max_neighbours
            )
            .withColumn("active", F.max("fresh").over(Window.partitionBy("block")))
            .filter("active")
            .select("block", "node", "fresh")
        )
        sketches = self.nodes["node", "sketch", "slack"].join(
            self.lists["node", "floor"], "node"
        )
        neighbour_ids = self.lists.select(F.explode("neighbours.other").alias("node"))
        compare = partial(
            _compare_neighbours, threshold=self.threshold, descent=self.descent
        )
        return (
            lookup(members, sketches, "node", like=neighbour_ids)
            .repartition("block")
            .sortWithinPartitions("block", "node")
            .mapInArrow(compare, CANDIDATES_SCHEMA)
        )

    def _settled(self, candidates: DataFrame) -> list[DataFrame]:
        """Checkpoint the candidates and compute exact cosines for those too close to the threshold.

        All links are recorded, even if they don't fit in a neighbour list.
        """
        max_neighbours = self.descent.max_neighbours
        needs_rescoring = F.expr("exists(entries, e -> isnull(e.cosine))")
        candidates = self._offers.advance(
            candidates,
            entries=F.sum(F.size("entries")),
            unmeasured=F.count_if(needs_rescoring),
        )
        pairs = candidates.select("node", F.inline("entries")).drop("fresh")
        pairs = (
            materialize(pairs) if self._offers.measures["entries"] else pairs.limit(0)
        )
        self._found.append(pairs)
        scored_entries = F.slice(
            F.expr("filter(entries, e -> isnotnull(e.cosine))"), 1, max_neighbours
        )
        candidates = candidates.withColumn("entries", scored_entries)
        if not self._offers.measures["unmeasured"]:
            return [candidates]
        self._found.append(self._measured(pairs.filter(F.isnull("cosine"))))
        top_rescored = top_n_per_group(
            self._found[-1],
            ["node"],
            [F.desc("cosine"), F.desc("other")],
            max_neighbours,
        )
        entry = F.struct("cosine", "other", F.lit(True).alias("fresh"))
        return [
            candidates,
            top_rescored.select("node", F.array(entry).alias("entries"), _null_hints()),
        ]

    def _measured(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact cosine similarity of `pairs`, returning each in both directions."""
        pairs = pairs.selectExpr("sort_array(array(node, other)) AS pair")
        endpoints = materialize(pairs.distinct().withColumn("node", F.explode("pair")))
        first, second = F.col("ends")[0], F.col("ends")[1]
        cosine = dot(first["vector"], second["vector"]) / (
            first["norm"] * second["norm"]
        )
        both_directions = F.expr("stack(2, pair[0], pair[1], pair[1], pair[0])")
        return materialize(
            lookup(endpoints, self.nodes["node", "vector", "norm"], "node")
            .groupBy("pair")
            .agg(F.collect_list(F.struct("vector", "norm")).alias("ends"))
            .select(both_directions.alias("node", "other"), cosine.alias("cosine"))
        )

    def _accept(self, candidates: DataFrame) -> None:
        """Merge the candidates into the neighbour lists in a single shuffle."""
        entries = self._settled(candidates)
        if self.lists is not None:
            existing = F.transform(
                "neighbours", lambda entry: entry.withField("fresh", F.lit(False))
            )
            entries.append(
                self.lists.select("node", existing.alias("entries"), _null_hints())
            )
        merge = partial(
            merge_offers, threshold=self.threshold, most=self.descent.max_neighbours
        )
        by_node = union_all(entries).repartition("node").sortWithinPartitions("node")
        neighbour_lists = by_node.mapInArrow(merge, NEIGHBOUR_LISTS_SCHEMA)
        not_crowded = ~F.col("crowded")
        self.lists = self._state.advance(
            self._resized(neighbour_lists),
            links=F.sum(F.when(not_crowded, F.col("links"))),
            fresh_links=F.sum(F.when(not_crowded, F.col("new"))),
            crowded=F.count_if("crowded"),
        )

    def _resized(self, neighbour_lists: DataFrame) -> DataFrame:
        """Double each list's capacity until it exceeds the link count or is capped, then trim."""
        min_capacity = self.descent.neighbours
        max_capacity = self.descent.max_neighbours
        doublings = F.greatest(
            F.ceil(F.log2((F.col("links") + 1) / min_capacity)), F.lit(0)
        )
        capacity = F.least(
            min_capacity * F.pow(2, doublings), F.lit(max_capacity)
        ).cast("int")
        is_crowded = F.col("links") >= max_capacity
        min_cosine = F.coalesce(
            F.try_element_at("neighbours", capacity)["cosine"], F.lit(_ANY_OFFER)
        )
        return neighbour_lists.withColumns(
            {
                "neighbours": F.slice("neighbours", 1, capacity),
                "crowded": is_crowded,
                "floor": F.when(is_crowded, _NO_OFFER).otherwise(min_cosine),
            }
        )


def _null_hints() -> Column:
    return F.lit(None).cast("binary").alias("hints")


def _compute_tree_paths(vector: Column, num_trees: int, seed: int) -> Column:
    """Return a bitmask per tree encoding which side of each random hyperplane the vector is on."""

    @F.arrow_udf("array<long>")
    def compute_paths(vectors: pa.Array) -> pa.Array:
        dims = np.asarray(pc.list_value_length(vectors))
        tree_paths = np.zeros((len(vectors), num_trees), np.int64)
        for dim in np.unique(dims):
            planes = np.random.default_rng(seed).standard_normal(
                (dim, num_trees * _TREE_DEPTH)
            )
            sides = to_matrix(vectors.filter(dims == dim)) @ planes > 0
            bits = sides.reshape(-1, num_trees, _TREE_DEPTH)
            tree_paths[dims == dim] = bits @ (1 << np.arange(_TREE_DEPTH))
        return to_vectors(tree_paths)

    return compute_paths(vector)


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], threshold: float, descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_starts = find_run_starts(batch["block"])
        offsets = np.arange(len(batch)) - np.repeat(
            block_starts, np.diff(block_starts, append=len(batch))
        )
        leaf_starts = np.flatnonzero(offsets % descent.leaf_rows == 0)
        yield _build_candidate_batch(batch, leaf_starts, threshold, descent)


def _compare_neighbours(
    batches: Iterator[pa.RecordBatch], threshold: float, descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block"):
        yield _build_candidate_batch(
            batch, find_run_starts(batch["block"]), threshold, descent
        )


def _build_candidate_batch(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    threshold: float,
    descent: NNDescentConfig,
) -> pa.RecordBatch:
    pairs = CandidatePairs.joined(_compare_blocks(batch, starts, threshold, descent))
    return pack_candidates(pairs, threshold, descent.max_neighbours)


def _compare_blocks(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    threshold: float,
    descent: NNDescentConfig,
) -> Iterator[CandidatePairs]:
    """Yield each node's top candidates within the small blocks that begin at `starts`.

    An uncertain link is always emitted if it could enter a list or connect two components.
    """
    nodes, min_cosines, is_new, error_margins = (
        np.asarray(batch[name]) for name in ("node", "floor", "fresh", "slack")
    )
    for rows in _stack_blocks_by_shape(batch, starts):
        unit_vectors = unit_rows(to_matrix(batch["sketch"].take(rows.ravel()))).reshape(
            *rows.shape, -1
        )
        cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1)
        cosines[:, np.eye(rows.shape[1], dtype=bool)] = -np.inf
        uncertain = is_within_error_margin(cosines, error_margins[rows], threshold)
        linked = (cosines >= threshold) & ~uncertain
        has_capacity = (linked.sum(axis=2) < descent.max_neighbours) & (
            min_cosines[rows] < _NO_OFFER
        )
        ranks = np.argsort(np.argsort(-cosines))
        selected = ranks < np.where(linked, descent.max_neighbours, descent.neighbours)
        selected &= cosines > min_cosines[rows, None]
        selected |= uncertain & has_capacity[:, :, None]
        selected &= is_new[rows, None] | is_new[rows][:, None]
        forest, disconnected = _spanning_forest(linked)
        pair_indices = block, src, dst = np.nonzero(
            selected | forest | (uncertain & disconnected)
        )
        pair_cosines = np.where(uncertain[pair_indices], np.nan, cosines[pair_indices])
        src_nodes = nodes[rows[block, src]]
        dst_nodes = nodes[rows[block, dst]]
        yield CandidatePairs(
            src_nodes, pair_cosines, dst_nodes, np.ones(len(pair_cosines), bool)
        )


def _stack_blocks_by_shape(
    batch: pa.RecordBatch, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of same-shaped blocks, one block per row, for a batched matmul."""
    sizes = np.diff(starts, append=len(batch))
    dims = np.asarray(pc.list_value_length(batch["sketch"]))[starts]
    for size, dim in np.unique(np.column_stack([sizes, dims])[sizes > 1], axis=0):
        matching_starts = starts[(sizes == size) & (dims == dim)]
        for chunk in batch_slices(len(matching_starts), size * max(size, dim)):
            yield matching_starts[chunk, None] + np.arange(size)


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each block's spanning forest edges and of pairs in different components.

    Emitting these edges keeps components connected even when neighbour lists are full.
    """
    size = adjacency.shape[1]
    labels = np.broadcast_to(np.arange(size, dtype=np.int32), adjacency.shape[:2])
    parents = np.full(labels.shape, -1)
    while True:
        neighbour_labels = np.where(adjacency, labels[:, None, :], np.int32(size))
        min_labels = neighbour_labels.min(axis=2)
        if not (min_labels < labels).any():
            return (
                parents[:, :, None] == np.arange(size),
                labels[:, :, None] != labels[:, None, :],
            )
        parents = np.where(
            min_labels < labels, neighbour_labels.argmin(axis=2), parents
        )
        labels = np.minimum(labels, min_labels)
