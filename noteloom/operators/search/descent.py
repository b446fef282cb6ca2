"""Branch-and-bound search over a `Tree`, pruning nodes whose bounding ball rules out a match.

A nearest-neighbour query first probes a few cells and takes the k-th best score as its threshold.
It then traverses the tree again, visiting all nodes whose bound meets that threshold. The number
of probes therefore adapts to each query's neighbourhood, with no prior tuning on other vectors.
Queries are paired with nodes and rows by branch, so distant branches are never tiled or read.

Only a small batch lists the candidate cells for its nearest rows. A large one uses `visits`.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noteloom.operators.frames import union_by_name
from noteloom.operators.search.balls import COSINE, SIMILARITY, Metric
from noteloom.operators.search.batch import (
    BY_SIMILARITY,
    NODE_NAME_BYTES,
    QueryBatch,
    Summary,
)
from noteloom.operators.search.kernels import TIE_MARGIN, Ranking, by_cosine
from noteloom.operators.search.tree import (
    ROOT,
    Tree,
    max_branch_rows,
    choose_cell_count,
    get_level,
    get_parent,
)
from noteloom.operators.search.visits import nearest_by_branch
from noteloom.operators.selection import join_folder_filters
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import ConfigurableLimit, fits_broadcast
from noteloom.scaling.skew import semi_join, anti_join, top_n_per_group

DEFAULT_PROBES = 3
"""The minimum number of cells that a query probes to find its pruning threshold."""

DEFAULT_REACH = 1.5
"""For approximate search, how far a cell's members are assumed to extend towards a query, in
multiples of the cell's spread. Higher values improve recall at a higher cost. `EXACT_REACH` uses
only the radius and gives exact results."""

EXACT_REACH = math.inf

SCAN_QUERIES = ConfigurableLimit("spark.noteloom.scanQueries", 4096)
"""Up to this many queries, a full scan of the rows is cheaper than clustering them."""

BY_COSINE = Ranking(scorer=by_cosine, ties=("item_id",))


class TreeSearch:
    """A single search of a `tree` and its `rows`, for `queries` in the `QueryBatch` format.

    A query with a `root` searches that tree of a forest. A query with a `folder_path` visits only
    the nodes with rows in that folder, so a small folder is found anywhere in the tree.
    """

    def __init__(self, tree: Tree, rows: DataFrame, queries: DataFrame) -> None:
        self._tree = tree
        self._nodes = tree.nodes
        self._broadcast = True
        if "branch" not in rows.columns:
            rows = rows.withColumn("branch", get_parent(F.col("cell")))
        if "root" not in queries.columns:
            queries = queries.withColumn("root", F.lit(ROOT))
        self._rows, self._queries = rows, queries
        if "folder_path" in queries.columns:
            self._view_by_folder()

    def nearest(
        self,
        most: int,
        ranking: Ranking,
        reach: float = EXACT_REACH,
        probes: int = DEFAULT_PROBES,
    ) -> DataFrame:
        """Return each query's top rows. With `EXACT_REACH`, this equals `QueryBatch.nearest`."""
        _check_search_params(reach, probes)
        queries = self._queries
        if "folder_path" not in queries.columns and self._as_batch(queries).is_tiled:
            return nearest_by_branch(
                self._tree, self._rows, queries, most, ranking, reach, probes
            )
        batch = self._batch(
            self._queries, self.cells_for_nearest(most, ranking, reach, probes)
        )
        return batch.nearest(batch.in_probed_cells(self._rows), most, ranking)

    def above(self, summary: Summary | None) -> DataFrame:
        """Return the same rows as `QueryBatch.above`."""
        batch = self._batch(self._queries, self.cells_above(self._queries))
        return batch.above(batch.in_probed_cells(self._rows), summary)

    def cells_for_nearest(
        self, most: int, ranking: Ranking, reach: float, probes: int
    ) -> DataFrame:
        """Return a (`query_id`, `node`) pair for each cell whose rows the query must score."""
        _check_search_params(reach, probes)
        batch = self._batch(self._queries, self._nearest_cells(most, probes))
        rows = batch.in_probed_cells(self._rows).withColumn("home", F.col("cell"))
        initial_hits = (
            batch.nearest(rows, most, ranking)
            .groupBy("query_id")
            .agg(F.count("*"), F.min("score"), F.collect_set("home"))
            .toDF("query_id", "hits", "bar", "homes")
        )
        threshold = F.when(F.col("hits") >= F.col("limit"), F.col("bar")).otherwise(
            -math.inf
        )
        with_threshold = materialize(
            self._queries.join(initial_hits, "query_id", "left").select(
                "query_id", "vector", "root", "homes", threshold.alias("threshold")
            )
        )
        hit_cells = with_threshold.select("query_id", F.explode("homes"))
        return self.cells_above(with_threshold, reach).union(hit_cells)

    def cells_above(self, queries: DataFrame, reach: float = EXACT_REACH) -> DataFrame:
        """Return (`query_id`, `node`) pairs for cells that may score at least the `threshold`."""
        threshold = (F.col("threshold") - TIE_MARGIN).alias("threshold")
        relaxed = queries.select("query_id", "vector", "root", threshold)
        bounds = self._bounds(reach)
        return self._descend(
            relaxed, lambda batch, nodes: batch.above(nodes, None, bounds)
        )

    def _nearest_cells(self, most: int, probes: int) -> DataFrame:
        """Select the `probes` nearest nodes per level, or more to cover twice the query's limit."""
        rank_window = Window.partitionBy("query_id").orderBy("rank")

        def select_nodes(batch: QueryBatch, nodes: DataFrame) -> DataFrame:
            ranked = batch.nearest(nodes, max(probes, most), self._bounds(0))
            totals = ranked.withColumn(
                "before", F.sum("size").over(rank_window) - F.col("size")
            )
            return totals.filter(
                (F.col("rank") <= probes) | (F.col("before") < F.col("wanted"))
            )

        limits = ["2 * limit AS wanted", f"greatest(limit, {probes:d}) AS limit"]
        return self._descend(
            self._queries.selectExpr("query_id", "vector", "root", *limits),
            select_nodes,
        )

    def _descend(
        self,
        queries: DataFrame,
        select_nodes: Callable[[QueryBatch, DataFrame], DataFrame],
    ) -> DataFrame:
        """Traverse by level, applying `select_nodes` to the children of each query's frontier."""
        nodes = self._nodes.withColumnsRenamed(
            {"parent": "cell", "centre": "embedding"}
        )
        nodes = nodes.withColumn("branch", get_parent(F.col("cell")))
        root_columns = {"branch": F.col("root"), "cells": F.array("root")}
        batch = self._as_batch(queries.withColumns(root_columns))
        levels = []
        while True:
            levels.append(select_nodes(batch, batch.in_probed_cells(nodes)))
            if len(levels) == self._tree.depth:
                cell = F.substring_index("node", ":", -1).alias("node")
                return union_by_name(levels).filter("is_cell").select("query_id", cell)
            batch = self._batch(queries, levels[-1].filter("NOT is_cell"))

    def _batch(self, queries: DataFrame, frontier: DataFrame) -> QueryBatch:
        """Build a batch with one row per query and branch, listing its `frontier` nodes there."""
        by_branch = frontier.groupBy(
            "query_id", get_parent(F.col("node")).alias("branch")
        )
        cells = by_branch.agg(F.collect_set("node").alias("cells"))
        return self._as_batch(cells.join(queries, "query_id"))

    def _as_batch(self, queries: DataFrame) -> QueryBatch:
        dimension = self._tree.dimension
        list_bytes = NODE_NAME_BYTES * choose_cell_count(
            max_branch_rows(queries, dimension)
        )
        batch = QueryBatch(queries.drop("root"), dimension, self._broadcast, list_bytes)
        # Later batches have at least as many rows, so skip the size check once one is too large.
        self._broadcast = not batch.is_tiled
        return batch

    def _bounds(self, reach: float) -> Ranking:
        return Ranking(partial(self._tree.metric.bounds, reach), ties=("node",))

    def _view_by_folder(self) -> None:
        """Build a tree per folder from the nodes with its rows, prefixed with the folder's hash."""
        self._queries = self._queries.fillna({"folder_path": ""})
        folders = self._queries.select("folder_path").distinct()
        cell = F.col("cell")
        ancestors = F.transform(
            F.sequence(F.lit(2), get_level(cell) + 1),
            lambda num_parts: F.call_function(
                "substring_index", cell, F.lit("."), num_parts
            ),
        )
        node_sizes = (
            join_folder_filters(
                self._rows.select("note_path", "cell"), folders, "note_path"
            )
            .select("folder_path", F.explode(ancestors).alias("node"))
            .groupBy("folder_path", "node")
            .agg(F.count("*").alias("size"))
        )

        def add_prefix(*names: str) -> dict:
            return {
                name: F.concat_ws(":", F.md5("folder_path"), name) for name in names
            }

        nodes = node_sizes.join(self._nodes.drop("size"), "node").withColumns(
            add_prefix("parent", "node")
        )
        self._nodes = materialize(nodes.drop("folder_path"))
        self._queries = self._queries.withColumns(add_prefix("root"))


class PrunedBatch(QueryBatch):
    """A `QueryBatch` with the same results that builds a tree when both sides are large.

    With few queries, a scan is cheaper than shuffling the rows. With few rows, it is cheaper than
    routing the queries.
    """

    def __init__(
        self, queries: DataFrame, dimension: int, metric: Metric = SIMILARITY
    ) -> None:
        super().__init__(queries.drop("root"), dimension)
        self._rooted = queries
        self._dimension = dimension
        self._metric = metric

    def nearest(
        self, rows: DataFrame, most: int, ranking: Ranking = BY_SIMILARITY
    ) -> DataFrame:
        if ranking.per or not self.prunes(rows):
            return super().nearest(rows.drop("root"), most, ranking)
        if self.is_tiled and "root" in rows.columns:
            return self._nearest_by_root(rows, most, ranking)
        return self.descent(rows).nearest(most, ranking)

    def above(
        self, rows: DataFrame, summary: Summary | None, ranking: Ranking = BY_SIMILARITY
    ) -> DataFrame:
        if ranking != BY_SIMILARITY or not self.prunes(rows):
            return super().above(rows, summary, ranking)
        return self.descent(rows).above(summary)

    @property
    def rereads(self) -> bool:
        """Whether the batch is so large that it reads the rows more than once."""
        return self.is_tiled or len(self._local) > SCAN_QUERIES.get(
            self.queries.sparkSession
        )

    def prunes(self, rows: DataFrame) -> bool:
        limit = max_branch_rows(rows, self._dimension)
        return self.rereads and rows.limit(limit + 1).count() > limit

    def descent(self, rows: DataFrame) -> TreeSearch:
        if "folder_path" not in self.queries.columns:
            rows = rows.drop("note_path")
        tree, assigned = Tree.grow(rows, self._metric, self._dimension)
        return TreeSearch(_materialize_tree(tree), assigned, self._rooted)

    def _nearest_by_root(
        self, rows: DataFrame, most: int, ranking: Ranking
    ) -> DataFrame:
        """Search each root. If it fits in one task, a full scan is cheaper than building a tree."""
        sizes = rows.groupBy("root").count()
        limit = max_branch_rows(rows, self._dimension)
        large_roots = materialize(sizes.filter(F.col("count") > limit).select("root"))
        queries = anti_join(self._rooted, "root", large_roots).withColumn(
            "cells", F.array("root")
        )
        scan_rows = anti_join(rows, "root", large_roots).withColumnRenamed(
            "root", "cell"
        )
        hits = QueryBatch(queries.drop("root"), self._dimension).nearest(
            scan_rows, most, ranking
        )
        if large_roots.isEmpty():
            return hits
        batch = PrunedBatch(
            semi_join(self._rooted, "root", large_roots), self._dimension, self._metric
        )
        return hits.unionByName(
            batch.descent(semi_join(rows, "root", large_roots)).nearest(most, ranking)
        )


def find_similar_notes(
    query_notes: DataFrame,
    candidates: DataFrame,
    count: int,
    dimension: int,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Find the approximate `count` nearest other notes in `candidates` for each of `query_notes`.

    Returns `note_id`, `related_id`, `exact_cosine`, the rounded `cosine` and `rank`. Ties go to the
    smaller id, so among notes with identical vectors only the first few can be neighbours, and only
    those are searched. The number of times a note is shuffled or written doesn't depend on how many
    branches it probes. Both inputs are read several times, so they should be materialized.
    """
    items = candidates.selectExpr("note_id AS item_id", "embedding")
    tree, assigned = Tree.grow(
        _limit_duplicate_vectors(items, count + 1), COSINE, dimension
    )
    queries = query_notes.selectExpr("note_id AS query_id", "embedding AS vector")
    neighbours = (
        TreeSearch(
            _materialize_tree(tree),
            assigned,
            queries.withColumn("limit", F.lit(count + 1)),
        )
        .nearest(count + 1, BY_COSINE, reach)
        .filter(F.col("query_id") != F.col("item_id"))
        .select("query_id", "item_id", "score", "exact_score")
        .toDF("note_id", "related_id", "cosine", "exact_cosine")
    )
    return top_n_per_group(
        neighbours, ["note_id"], [F.desc("cosine"), "related_id"], count
    )


def _limit_duplicate_vectors(items: DataFrame, count: int) -> DataFrame:
    """Keep the first `count` items for each distinct vector.

    Vectors are compared only if their hash occurs more than `count` times.
    """
    hashed = items.withColumn("hash", F.xxhash64("embedding"))
    hot_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > count).drop("count")
    )
    duplicates = semi_join(hashed, "hash", hot_hashes)
    first_n = top_n_per_group(duplicates, ["hash", "embedding"], ["item_id"], count)
    excess = materialize(
        duplicates.select("item_id").join(first_n, "item_id", "left_anti")
    )
    filtered = items.join(excess, "item_id", "left_anti")
    return filtered if fits_broadcast(excess) else materialize(filtered)


def _check_search_params(reach: float, probes: int) -> None:
    if probes < 1 or not reach >= 0:
        raise ValueError(
            "a search needs at least one probe, and a reach that isn't negative"
        )


def _materialize_tree(tree: Tree) -> Tree:
    return Tree(materialize(tree.nodes), tree.depth, tree.metric, tree.dimension)
