"""Takes a large batch of queries to the branches of a `Tree`, where each task chooses their cells.

A query first visits its home, the branch with the nearest centre, and its last hit there sets its
bar. It then scores the cells of other branches that can reach that bar. A larger table has more such
branches, so a query is shuffled only to its home, and meets the others in stored parcels. Pairs of
a query and a branch or cell are never written: only hits that meet the bar leave a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from noteloom.functions.matrices import steps_for, to_matrix
from noteloom.operators.frames import stacked
from noteloom.operators.search import kernels
from noteloom.operators.search.balls import Metric
from noteloom.operators.search.batch import Pairing, QueryBatch, ranked
from noteloom.operators.search.kernels import (
    TIE_MARGIN,
    Picks,
    Ranking,
    Scorer,
    Standings,
)
from noteloom.operators.search.tree import Tree
from noteloom.scaling.parcels import in_parcels, paired, unpacked
from noteloom.scaling.scratch import Iteration, materialize
from noteloom.scaling.skew import lookup

# Fewer queries than this aren't worth a copy of their branch, even if cores are idle.
_FEWEST_VISITORS = 4096
# Beyond one block's worth, a copy of a branch needs a query for every so many of its rows.
_ROWS_PER_VISITOR = 3
# Beyond this share of a branch's cells, products over long runs of rows beat one for each cell.
_MOST_CELLS, _ROWS_IN_A_RUN = 0.4, 4096
# A bound takes about this many temporary matrices.
_BOUND_TERMS = 8


def nearest_by_branch(
    tree: Tree,
    rows: DataFrame,
    queries: DataFrame,
    most: int,
    ranking: Ranking,
    reach: float,
    probes: int,
) -> DataFrame:
    """As `Descent.nearest`, for `rows` with their `branch` and `queries` with their `root`."""
    # A threshold of the caller's has no say in the nearest rows. Here that name carries the bar.
    queries = queries.drop("threshold")
    centre = F.col("centre").alias("embedding")
    ball = F.struct(
        "node", "is_cell", centre, "inner", "radius", "spread", "size"
    ).alias("ball")
    cells = tree.nodes.where("is_cell").select(F.col("parent").alias("branch"), ball)
    kernel = partial(_search_branch, tree.metric, reach, probes)

    def visit(visitors: DataFrame) -> DataFrame:
        return _Visits(visitors.drop("root"), cells, tree.dimension).pick(
            rows, kernel, ranking
        )

    if tree.depth == 1:
        return ranked(visit(queries.withColumn("branch", F.col("root"))), most, ranking)

    own = tree.nodes.where("NOT is_cell").select(F.col("node").alias("branch"), ball)
    held = (
        cells.groupBy("branch")
        .agg(F.collect_list("ball").alias("held"))
        .join(own, "branch")
    )
    branches = materialize(held.withColumn("root", F.substring_index("branch", ".", 1)))
    homes = _homes(tree, branches, queries)
    housed = queries.join(homes, "query_id", "left")
    at_home = visit(
        housed.withColumn("branch", F.coalesce("home", "root")).drop("home")
    )
    bar = F.when(F.count("*") >= F.max("limit"), F.min("score")).alias("threshold")
    barred = homes.join(at_home.groupBy("query_id").agg(bar), "query_id", "left")
    asking = queries.join(barred.fillna({"threshold": -np.inf}), "query_id")
    away = _hits_away(
        tree.metric, reach, asking, rows.drop("note_path"), branches, ranking
    )
    return ranked(at_home.unionByName(away), most, ranking)


def _homes(tree: Tree, branches: DataFrame, queries: DataFrame) -> DataFrame:
    """Each `query_id` with its `home`. For this the branches ask, and the queries are the rows."""
    signposts = branches.selectExpr(
        "branch AS query_id",
        "root AS tree",
        "array(ball) AS balls",
        "double('-inf') AS threshold",
    )
    askers = queries.selectExpr("query_id AS asker", "vector AS embedding", "root")
    by_centre = Ranking(partial(_by_centre, tree.metric), ties=("asker",))
    return materialize(
        QueryBatch(signposts, tree.dimension)
        .above(askers, None, by_centre)
        .groupBy("asker")
        .agg(F.max(F.struct("exact_score", "query_id"))["query_id"])
        .toDF("query_id", "home")
    )


def _hits_away(
    metric: Metric,
    reach: float,
    queries: DataFrame,
    rows: DataFrame,
    branches: DataFrame,
    ranking: Ranking,
) -> DataFrame:
    """For each query, the best rows beside its `home` that meet its `threshold`."""
    pairing = Pairing(queries.drop("root", "home"), rows)

    def search(pair: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        askers = unpacked(pair["askers"])
        members = unpacked(pair["members"])
        askers = askers.drop_columns("vector").append_column(
            "vector", _packed(askers["vector"])
        )
        near = np.flatnonzero(np.asarray(pc.not_equal(askers["home"], pair["branch"])))
        own = pa.Table.from_struct_array(pa.repeat(pair["ball"], 1))
        bars = askers["threshold"]
        askers = askers.take(
            near[_reached(metric, reach, askers, own, near, bars.to_numpy())[0]]
        )
        cells = pa.Table.from_struct_array(pair["held"].values)
        cells = cells.filter(pc.is_in(cells["node"], pc.unique(members["cell"])))
        if len(askers) and len(cells):
            picks = _search_cells(metric, reach, 0, askers, members, cells, ranking)
            yield from pairing.pairs(askers, members, picks).to_batches()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                yield from search(pair)

    stored = in_parcels(rows, "branch", "members").join(branches, "branch")
    pairs = paired(in_parcels(queries, "root", "askers"), stored, "root")
    return materialize(pairs.mapInArrow(scan, pairing.schema))


class _Visits(QueryBatch):
    """Queries with a `branch`. A tile is a block of them, and that branch's rows and `cells`."""

    def __init__(self, queries: DataFrame, cells: DataFrame, dimension: int) -> None:
        super().__init__(queries, dimension, broadcast=False)
        self._cells = cells

    def _tiles(self, rows: DataFrame) -> PandasCogroupedOps:
        step = Iteration()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        visitors = step.advance(
            self.queries.groupBy("branch").count(), all=F.sum("count")
        )
        size = min(
            self._block_rows,
            max(_FEWEST_VISITORS, (step.measures["all"] or 0) // cores),
        )
        held = rows.groupBy("branch").agg(F.count("*").alias("held"))
        worth_a_copy = (F.col("held") - self._block_rows) / _ROWS_PER_VISITOR
        size = F.least(F.lit(self._block_rows), F.greatest(F.lit(size), worth_a_copy))
        grid = visitors.join(held, "branch").withColumn(
            "blocks", F.ceil(F.col("count") / size)
        )
        grid = step.advance(grid.select("branch", "blocks"))
        one = F.pmod(F.xxhash64("query_id"), F.col("blocks"))
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        blocks, copies = (
            lookup(side, grid, "branch").withColumn("block", block).drop("blocks")
            for side, block in (
                (self.queries, one),
                (stacked([rows, self._cells]), each),
            )
        )
        return blocks.groupBy("branch", "block").cogroup(
            copies.groupBy("branch", "block")
        )


def _by_centre(metric: Metric, branches: pa.Table, askers: pa.Table) -> Scorer:
    """Scores only the branch of each asker's own tree whose centre is nearest."""
    asked = pa.table({"vector": _packed(askers["embedding"])})
    trees, roots = (
        np.asarray(pc.index_in(names, branches["tree"]).fill_null(-1))
        for names in (branches["tree"], askers["root"])
    )

    def score(lines: np.ndarray) -> np.ndarray:
        own = pa.Table.from_struct_array(
            pc.list_element(branches["balls"].take(lines), 0)
        )
        centres = own.drop_columns("inner").append_column(
            "inner", pa.array(np.zeros(len(own)))
        )
        scores = metric.bounds(0, asked, centres)(np.arange(len(asked))).T
        scores[trees[lines, None] != roots] = -np.inf
        return np.where(scores == scores.max(axis=0), scores, -np.inf)

    return score


def _reached(
    metric: Metric,
    reach: float,
    queries: pa.Table,
    balls: pa.Table,
    askers: np.ndarray,
    bars: np.ndarray,
) -> np.ndarray:
    """For each of the `balls`, which of the `askers` may find a row in it that meets their bar."""
    bounds = metric.bounds(reach, queries, balls)
    reached = np.empty((len(balls), len(askers)), bool)
    for step in steps_for(len(askers), _BOUND_TERMS * len(balls)):
        reached[:, step] = (
            bounds(askers[step]) > bars[askers[step], None] - TIE_MARGIN
        ).T
    return reached


def _search_branch(
    metric: Metric,
    reach: float,
    probes: int,
    queries: pa.Table,
    tile: pa.Table,
    ranking: Ranking,
) -> Iterator[Picks]:
    """Each query's best rows of a `tile`, which holds a branch's rows and its cells."""
    cells = pa.Table.from_struct_array(tile["ball"].combine_chunks().drop_null())
    yield _search_cells(
        metric, reach, probes, queries, tile.drop_columns("ball"), cells, ranking
    )


def _search_cells(
    metric: Metric,
    reach: float,
    probes: int,
    queries: pa.Table,
    rows: pa.Table,
    cells: pa.Table,
    ranking: Ranking,
) -> Picks:
    """Each query's best `rows` of the `cells`. Without a `threshold`, the nearest set its bar."""
    cells, rows, everyone = (
        cells.sort_by("node"),
        rows.combine_chunks(),
        np.arange(len(queries)),
    )
    vectors = _packed(queries["vector"])
    limits = queries["limit"].to_numpy()
    queries = (
        queries.drop_columns("vector").combine_chunks().append_column("vector", vectors)
    )
    standings = Standings(limits, rows, ranking)
    cell_of = np.asarray(pc.index_in(rows["cell"], cells["node"]).fill_null(-1))
    order = standings.order[cell_of[standings.order] >= 0]
    order = order[np.argsort(cell_of[order], kind="stable")]
    members = np.split(order, np.searchsorted(cell_of[order], np.arange(1, len(cells))))

    def scored(
        askers: np.ndarray, some: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(askers) and len(some):
            score = ranking.scorer(queries.take(askers), rows.take(some))
            lines = np.arange(len(askers))
            for step in steps_for(len(askers), len(some)):
                yield askers[step], score(lines[step])

    def probe(askers: np.ndarray, some: np.ndarray) -> None:
        for asking, scores in scored(askers, some):
            picks = kernels.shortlist(scores, standings.bars[asking]).placed(
                asking, some
            )
            standings.add(picks.select(wanted[cell_of[picks.rows], picks.queries]))

    first = np.zeros((len(cells), len(queries)), bool)
    if "threshold" in queries.schema.names:
        standings.bars[:] = queries["threshold"].to_numpy()
    else:
        for picks in _nearest_cells(metric, queries, cells, probes):
            first[picks.rows, picks.queries] = True
        for probing, some in zip(first, members):
            for asking, scores in scored(np.flatnonzero(probing), some):
                standings.add(
                    kernels.best_of(scores, limits[asking]).placed(asking, some)
                )
        standings.settle()
    wanted = _reached(metric, reach, queries, cells, everyone, standings.bars)
    wanted[first] = False
    choosy = wanted.sum(axis=0) <= _MOST_CELLS * len(cells)
    for probing, some in zip(wanted, members):
        probe(np.flatnonzero(probing & choosy), some)
    for start in range(0, len(order), _ROWS_IN_A_RUN):
        probe(everyone[~choosy], order[start : start + _ROWS_IN_A_RUN])
    return standings.settle()


def _nearest_cells(
    metric: Metric, queries: pa.Table, cells: pa.Table, probes: int
) -> Iterator[Picks]:
    """Each query's nearest `probes` cells, and more until they hold twice its limit."""
    bounds = metric.bounds(0, queries, cells)
    limits = queries["limit"].to_numpy()
    everyone = np.arange(len(queries))
    sizes = cells["size"].to_numpy()
    for step in steps_for(len(queries), _BOUND_TERMS * len(cells)):
        near = kernels.best_of(bounds(everyone[step]), np.maximum(limits[step], probes))
        near = near.placed(everyone[step], np.arange(len(cells)))
        starts = np.searchsorted(near.queries, near.queries)
        before = np.cumsum(sizes[near.rows]) - sizes[near.rows]
        too_few = before - before[starts] < 2 * limits[near.queries].astype(np.int64)
        yield near.select((np.arange(len(starts)) - starts < probes) | too_few)


def _packed(vectors: pa.ChunkedArray) -> pa.FixedSizeListArray:
    """The same vectors in the form from which Arrow takes rows fastest."""
    matrix = to_matrix(vectors)
    return pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])
