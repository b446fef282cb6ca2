"""A ball tree over a vector table, built with hierarchical k-means (Fukunaga and Narendra, 1975).

The tree is itself a table and centroids are never collected to the driver, so it can be any size.
All nodes in a level that are too large for one task are split in parallel. A branch that fits in a
task is split into cells (leaf nodes). Each node is identified by its path, such as '0.17.4'.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from noteloom.functions.matrices import find_run_starts, to_matrix, to_vectors
from noteloom.operators.frames import union_by_name
from noteloom.operators.search.balls import (
    BALL,
    Metric,
    Points,
    describe,
    fit_centroids,
    assign_centroids,
)
from noteloom.operators.search.batch import estimate_row_bytes
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import ConfigurableLimit
from noteloom.scaling.skew import lookup, anti_join

ROOT = "0"

BRANCH_BYTES = ConfigurableLimit("spark.noteloom.branchBytes", 64 << 20)
"""Maximum bytes of vectors clustered per task. Larger nodes fit centroids on a hash-based sample of
about this size. All rows are then assigned and measured, so bounds never rely on the sample."""

NODE_COLUMNS = {
    "parent": "string",
    "node": "string",
    "is_cell": "boolean",
    "centre": "array<float>",
    "inner": "double",
    "radius": "double",
    "spread": "double",
    "size": "bigint",
}

_MAX_CHILDREN = 256


def get_parent(node: Column) -> Column:
    """Return the path of the parent node. A root is its own parent."""
    return F.regexp_replace(node, r"\.\d+$", "")


def get_level(node: Column) -> Column:
    return F.regexp_count(node, F.lit(r"\."))


def max_branch_rows(rows: DataFrame, dimension: int) -> int:
    return max(8, BRANCH_BYTES.get(rows.sparkSession) // estimate_row_bytes(dimension))


def choose_cell_count(num_rows: int) -> int:
    """Choose a branch's cell count so that cell selection costs about as much as a few probes."""
    return min(num_rows, 2 * math.isqrt(num_rows))


@dataclass(frozen=True)
class Tree:
    """A ball tree whose `nodes` follow `NODE_COLUMNS` and extend `depth` levels below a root."""

    nodes: DataFrame
    depth: int
    metric: Metric
    dimension: int

    @classmethod
    def grow(
        cls,
        rows: DataFrame,
        metric: Metric,
        dimension: int,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> tuple["Tree", DataFrame]:
        """Build a tree and return it along with the stored rows, each assigned to a `cell`.

        Rows must have a valid `embedding`. If there is a `root` column, each root gets its own
        tree. The result is independent of input partitioning. Rows are shuffled once per level of
        branches and once more for the cells.
        """
        root = F.col("root") if "root" in rows.columns else F.lit(ROOT)
        rows, max_rows = rows.withColumn("cell", root).drop("root"), max_branch_rows(
            rows, dimension
        )
        sizes = rows.groupBy("cell").agg(F.count("*").alias("size"))
        completed, levels = [], []
        while not (oversized := sizes.where(F.col("size") > max_rows)).isEmpty():
            oversized = materialize(oversized)
            completed.append(anti_join(rows, "cell", oversized.select("cell")))
            rows = lookup(rows, oversized, "cell")
            rows = materialize(
                _assign_to_children(
                    rows, _fit_children(rows, metric, max_rows), metric, max_rows
                )
            )
            levels.append(materialize(_measured(rows, is_cell=False)))
            rows = rows.drop("ball")
            sizes = levels[-1].selectExpr("node AS cell", "size")
        branch_rows = union_by_name([rows, *completed])
        assigned = store(_split_into_cells(branch_rows, metric))
        nodes = union_by_name([*levels, _measured(assigned, is_cell=True)])
        return cls(nodes, len(levels) + 1, metric, dimension), assigned.drop("ball")

    def place(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return new rows with their `cell`, and the nodes on their paths with expanded bounds."""
        max_rows = max_branch_rows(rows, self.dimension)
        rows = rows.withColumn("cell", F.lit(ROOT))
        assignments = []
        for _ in range(self.depth):
            sizes = rows.groupBy("cell").agg(F.count("*").alias("size"))
            children = self.nodes.drop("size").join(
                sizes.toDF("parent", "size"), "parent"
            )
            rows = lookup(rows, sizes, "cell")
            rows = materialize(
                _assign_to_children(rows, children, self.metric, max_rows)
            )
            assignments.append(rows.select("cell", "ball"))
            rows = rows.drop("ball")
        new_stats = _measured(union_by_name(assignments), is_cell=False)
        sum_squares = "size * spread * spread + new.size * new.spread * new.spread"
        expanded_bounds = {
            "inner": F.least("inner", "new.inner"),
            "radius": F.greatest("radius", "new.radius"),
            "spread": F.greatest(
                "spread", F.expr(f"sqrt(({sum_squares}) / (size + new.size))")
            ),
        }
        affected_nodes = self.nodes.join(
            new_stats.select("node", F.struct("*").alias("new")), "node"
        )
        return rows, affected_nodes.withColumns(expanded_bounds).select(*NODE_COLUMNS)


def _measured(assigned: DataFrame, is_cell: bool) -> DataFrame:
    """Aggregate nodes from the partial `ball` statistics each task attaches to one row per node."""
    return (
        assigned.where(F.col("ball").isNotNull())
        .select(
            get_parent(F.col("cell")).alias("parent"),
            F.col("cell").alias("node"),
            "ball",
        )
        .repartition("parent")
        .groupBy("parent", "node")
        .agg(
            F.first("ball.centre").alias("centre"),
            F.min("ball.inner").alias("inner"),
            F.max("ball.radius").alias("radius"),
            F.max("ball.spread").alias("spread"),
            F.sum("ball.size").alias("size"),
        )
        .withColumn("is_cell", F.lit(is_cell))
        .select(*NODE_COLUMNS)
    )


def _with_random_draw(rows: DataFrame) -> DataFrame:
    """Add a deterministic pseudorandom `draw` column by hashing the row and its node."""
    return rows.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(*rows.drop("size").columns), 1)
    )


def _assignment_schema(rows: DataFrame) -> StructType:
    ball_field = StructField("ball", from_arrow_type(BALL))
    return StructType([*rows.drop("size").schema, ball_field]).toNullable()


def _fit_children(rows: DataFrame, metric: Metric, max_rows: int) -> DataFrame:
    """Fit the children of each `parent`, returning `node`, `centre` and the parent's `size`."""

    def fit(sample: pa.Table) -> pa.Table:
        parent = sample["cell"][0].as_py()
        size = sample["size"][0].as_py()
        points = _to_shuffled_points(sample, metric)
        centroids = fit_centroids(
            points, min(_MAX_CHILDREN, math.ceil(3 * size / max_rows))
        )
        children = {
            "parent": [parent] * len(centroids),
            "node": [f"{parent}.{i}" for i in range(len(centroids))],
            "centre": to_vectors(centroids.astype(np.float32)),
            "size": [size] * len(centroids),
        }
        return pa.table(children)

    sample = _with_random_draw(rows).where(F.col("draw") % F.col("size") < max_rows)
    by_node = sample.select("cell", "size", "draw", "embedding").groupBy("cell")
    ddl = "parent string, node string, centre array<float>, size long"
    return materialize(by_node.applyInArrow(fit, ddl))


def _assign_to_children(
    rows: DataFrame, children: DataFrame, metric: Metric, max_rows: int
) -> DataFrame:
    """Reassign each row to the nearest child of its `cell`, if that node has children.

    Both inputs must include the parent node's `size`. A node's rows are salted into buckets of
    bounded size, and its children are replicated to every bucket.
    """
    schema = _assignment_schema(rows)
    arrow_schema = to_arrow_schema(schema)

    def assign_bucket(bucket: pa.Table, child_nodes: pa.Table) -> pa.Table:
        if not (len(bucket) and len(child_nodes)):
            unchanged = bucket.append_column("ball", pa.nulls(len(bucket), BALL))
            return unchanged.select(arrow_schema.names).cast(arrow_schema)
        child_nodes = child_nodes.sort_by("node")
        centroids = to_matrix(child_nodes["centre"])
        return _assign_to_cells(
            bucket,
            _to_shuffled_points(bucket, metric),
            centroids,
            child_nodes["node"],
            arrow_schema,
        )

    num_buckets = F.ceil(F.col("size") / max_rows)
    salted_rows = (
        _with_random_draw(rows)
        .withColumn("part", F.col("draw") % num_buckets)
        .groupBy("cell", "part")
    )
    all_buckets = F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1)).alias(
        "copy"
    )
    replicated_children = children.select(
        "parent", all_buckets, "node", "centre"
    ).groupBy("parent", "copy")
    return salted_rows.cogroup(replicated_children).applyInArrow(assign_bucket, schema)


def _split_into_cells(rows: DataFrame, metric: Metric) -> DataFrame:
    schema = _assignment_schema(rows)
    arrow_schema = to_arrow_schema(schema)

    def split_branch(branch: pa.Table) -> pa.Table:
        points = _to_shuffled_points(branch, metric)
        parent = branch["cell"][0].as_py()
        centroids = fit_centroids(points, choose_cell_count(len(branch)))
        cell_ids = pa.array(f"{parent}.{i}" for i in range(len(centroids)))
        return _assign_to_cells(branch, points, centroids, cell_ids, arrow_schema)

    return _with_random_draw(rows).groupBy("cell").applyInArrow(split_branch, schema)


def _to_shuffled_points(rows: pa.Table, metric: Metric) -> Points:
    """Convert the embeddings in `rows` to points, ordered by the `draw` column."""
    values = np.concatenate(
        [np.asarray(chunk.flatten()) for chunk in rows["embedding"].chunks]
    )
    order = np.argsort(rows["draw"].to_numpy(), kind="stable")
    return Points(values.reshape(len(rows), -1), order, metric.points)


def _assign_to_cells(
    rows: pa.Table,
    points: Points,
    centroids: np.ndarray,
    cell_ids: pa.Array,
    schema: pa.Schema,
) -> pa.Table:
    """Assign rows to the nearest centroid's `cell`, setting `ball` on each cell's first row."""
    labels = assign_centroids(points, centroids, rows["draw"].to_numpy()[points.order])
    order = np.argsort(labels, kind="stable")
    starts = find_run_starts(pa.array(labels[order]))
    clusters = [order[start:end] for start, end in pairwise([*starts, len(order)])]
    balls = pa.array(
        [
            describe(points[indices], centroids[labels[indices[0]]])
            for indices in clusters
        ],
        BALL,
    )
    ball_indices = np.full(len(rows), -1)
    ball_indices[starts] = np.arange(len(starts))
    row_indices = points.order[order]
    dimension = points.vectors.shape[1]
    offsets = pa.array(np.arange(len(rows) + 1) * dimension, pa.int32())
    updates = {
        "embedding": pa.ListArray.from_arrays(
            offsets, points.vectors[row_indices].ravel()
        ),
        "cell": cell_ids.take(labels[order]),
        "ball": balls.take(pa.array(ball_indices, mask=ball_indices < 0)),
    }
    columns = [
        updates[name] if name in updates else rows[name].take(row_indices)
        for name in schema.names
    ]
    return pa.table(columns, schema=schema)
