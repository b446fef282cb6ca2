"""Computes exact edge counts for dense vectors without materializing a row per pair.

A vector is dense (`crowded`) if it has too many neighbors to list. Dense vectors within half the
threshold angle of their component's centroid form its *core*. By the triangle inequality the core
is a clique, so a large cluster of near duplicates needs no pairwise comparisons. All other pairs
involving a dense vector are scored in tiles of bounded size.

Truncated neighbor lists can also miss edges between components. The other endpoint of such an edge
lies within the dense cluster's radius plus the threshold angle of its centroid, so every external
vector in that range is scored against the cluster.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from noteloom.functions.matrices import to_matrix, unit_rows
from noteloom.llm.groups import attach, with_group_values
from noteloom.llm.rows import dot
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.sizes import ConfigurableLimit
from noteloom.scaling.skew import lookup

BLOCK_ROWS = ConfigurableLimit("spark.noteloom.crowdBlockRows", 2048)
"""Approximate number of vectors per block. Each tile compares two blocks."""

# Zones of a component: the core, other dense vectors, and vectors with complete neighbor lists.
_CORE, _MANTLE, _FRINGE = _ZONES = range(3)
_COMPARABLE_ZONES = {
    _CORE: (_MANTLE, _FRINGE),
    _MANTLE: _ZONES,
    _FRINGE: (_CORE, _MANTLE),
}
_ROUNDING_TOLERANCE = 1e-9
_ANGLE_TOLERANCE = 1e-6


def find_dense_bridges(members: DataFrame, threshold: float) -> DataFrame:
    """Return component pairs (`src`, `dst`) connected by an edge from a dense vector in `src`.

    `members` must contain all vectors, with columns `node`, `space`, `vector`, `norm`, `component`
    and `crowded`.
    """
    dense = members.where("crowded")
    # Materialize so the radii and the candidate search use exactly the same centroids.
    centroids = materialize(_compute_centroids(dense))
    clusters = materialize(
        _with_zones(dense, centroids, threshold).select(
            F.struct("component", "zone").alias("ball"),
            "space",
            "node",
            "vector",
            "cosine",
        )
    )
    radius = F.acos(F.greatest(F.least(F.min("cosine"), F.lit(1.0)), F.lit(-1.0)))
    max_angle = F.least(
        radius + math.acos(threshold) + _ANGLE_TOLERANCE, F.lit(math.pi)
    )
    balls = (
        clusters.groupBy("space", "ball")
        .agg(
            F.min("node").alias("node"),
            (F.cos(max_angle) - _ROUNDING_TOLERANCE).alias("floor"),
        )
        .select("*", "ball.*")
        .join(centroids, "component")
    )
    all_vectors = members.select("space", "node", "component", "vector")
    checkpoint = IterationCheckpoint()
    schema = "component long, zone int, node long"
    candidates = checkpoint.advance(
        _compare_block_pairs(
            balls, all_vectors, "space", _find_external_candidates, schema
        ),
        rows=F.count("*"),
    )
    if not checkpoint.measures["rows"]:
        return candidates.selectExpr("component AS src", "component AS dst")
    candidates = candidates.select(F.struct("component", "zone").alias("ball"), "node")
    find_bridges = partial(_find_linked_components, threshold=threshold)
    candidate_vectors = lookup(candidates, all_vectors, "node")
    return _compare_block_pairs(
        clusters, candidate_vectors, "ball", find_bridges, "src long, dst long"
    ).distinct()


def count_dense_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count each node's edges that have at least one dense endpoint.

    Returns partial counts (`node`, `links`) to be summed per node. `members` must have columns
    `node`, `vector`, `norm`, `copies`, `component` and `crowded`. Each edge is weighted by the
    `copies` of its other endpoint.
    """
    zoned = _with_zones(
        members, _compute_centroids(members.where("crowded")), threshold
    )
    zoned = materialize(zoned.select("component", "node", "vector", "copies", "zone"))
    zone = F.col("zone")
    block_rows = BLOCK_ROWS.get(members.sparkSession)
    with_counts = with_group_values(
        zoned,
        "component",
        spread_by="node",
        core_copies=F.sum(F.when(zone == _CORE, F.col("copies"))),
        blocks=F.array(
            *[F.ceil(F.count_if(zone == zone_id) / block_rows) for zone_id in _ZONES]
        ),
    )
    core_counts = with_counts.where(zone == _CORE).selectExpr(
        "node", "core_copies - copies AS links"
    )
    tile_counts = (
        _assign_tiles(with_counts)
        .groupBy("component", "tile")
        .applyInArrow(
            lambda tile: _count_tile_links(tile, threshold), "node long, links long"
        )
    )
    return core_counts.union(tile_counts)


def _compute_centroids(members: DataFrame) -> DataFrame:
    return (
        members.select(
            "component", "norm", F.posexplode("vector").alias("axis", "value")
        )
        .groupBy("component", "axis")
        .agg(F.sum(F.col("value") / F.col("norm")).alias("value"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )


def _with_zones(
    members: DataFrame, centroids: DataFrame, threshold: float
) -> DataFrame:
    """Add each vector's `zone` and `cosine` similarity to its centroid (-1 for a zero centroid)."""
    cosine = F.try_divide(
        dot("vector", "centre"), F.col("norm") * F.sqrt(dot("centre", "centre"))
    )
    is_core = cosine >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    zone = F.when(~F.col("crowded"), _FRINGE).when(is_core, _CORE).otherwise(_MANTLE)
    return (
        attach(members, centroids, "component", spread_by="node")
        .where(F.isnotnull("centre"))
        .withColumns({"zone": zone, "cosine": F.coalesce(cosine, F.lit(-1.0))})
    )


def _compare_block_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash both sides into blocks by `node` and `compare` every left/right block pair per `key`."""
    is_left = F.col("is_left")
    block_rows = BLOCK_ROWS.get(left.sparkSession)
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    with_counts = with_group_values(
        combined,
        key,
        spread_by="node",
        having=F.least("lefts", "rights") > 0,
        lefts=F.ceil(F.count_if(is_left) / block_rows),
        rights=F.ceil(F.count_if(~is_left) / block_rows),
    )
    block_id = F.pmod(F.xxhash64("node"), F.expr("if(is_left, lefts, rights)"))
    other_blocks = F.expr("sequence(0L, if(is_left, rights, lefts) - 1)")
    tile_key = F.when(is_left, F.array(block_id, "other")).otherwise(
        F.array("other", block_id)
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_sides(tile: pa.Table) -> pa.Table:
        left_mask = np.asarray(tile["is_left"])
        if left_mask.all() or not left_mask.any():
            return empty_result
        return compare(tile.filter(left_mask), tile.filter(~left_mask))

    return (
        with_counts.withColumn("other", F.explode(other_blocks))
        .select(*combined.columns, tile_key.alias("tile"))
        .groupBy(key, "tile")
        .applyInArrow(compare_sides, schema)
    )


def _cosine_similarities(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    return unit_rows(to_matrix(left)) @ unit_rows(to_matrix(right)).T


def _find_external_candidates(balls: pa.Table, rows: pa.Table) -> pa.Table:
    is_candidate = (
        _cosine_similarities(balls["centre"], rows["vector"])
        >= np.asarray(balls["floor"])[:, None]
    )
    is_candidate &= np.asarray(balls["component"])[:, None] != np.asarray(
        rows["component"]
    )
    ball_indices, row_indices = np.nonzero(is_candidate)
    matches = balls.select(["component", "zone"]).take(ball_indices)
    return matches.append_column("node", rows["node"].take(row_indices))


def _find_linked_components(
    crowd: pa.Table, visitors: pa.Table, threshold: float
) -> pa.Table:
    is_linked = (
        _cosine_similarities(crowd["vector"], visitors["vector"]) >= threshold
    ).any(axis=0)
    dst_components = np.unique(np.asarray(visitors["component"])[is_linked])
    src_component = crowd["ball"][0]["component"].as_py()
    return pa.table(
        {"src": np.full_like(dst_components, src_component), "dst": dst_components}
    )


def _assign_tiles(df: DataFrame) -> DataFrame:
    zone = F.col("zone")
    block_counts = F.col("blocks")

    def get_block_ids(zone_id: int) -> Column:
        slots = F.array_repeat(F.lit(0), block_counts[zone_id].cast("int"))
        return F.transform(slots, lambda _, index: index * len(_ZONES) + zone_id)

    block_id = (
        F.pmod(F.xxhash64("node"), block_counts[zone]).cast("int") * len(_ZONES) + zone
    )
    other_blocks = F.array(
        *[
            F.concat(*map(get_block_ids, _COMPARABLE_ZONES[zone_id]))
            for zone_id in _ZONES
        ]
    )
    return (
        df.withColumn("other", F.explode(other_blocks[zone]))
        .withColumn(
            "tile", F.array(F.least(block_id, "other"), F.greatest(block_id, "other"))
        )
        .withColumn("side", F.signum(block_id - F.col("other")))
        .select("component", "tile", "side", "node", "vector", "copies")
    )


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count each node's edges within a tile, weighted by `copies`.

    `side` is -1 or 1 for a tile of two blocks, and 0 when a block is compared with itself.
    """
    unit_vectors = unit_rows(to_matrix(tile["vector"]))
    sides = np.asarray(tile["side"])
    copies = np.asarray(tile["copies"])
    is_left, is_right = sides <= 0, sides >= 0
    adjacency = unit_vectors[is_left] @ unit_vectors[is_right].T >= threshold
    if not sides.any():
        np.fill_diagonal(adjacency, False)
    counts = np.zeros(len(tile), np.int64)
    counts[is_left], counts[is_right] = (
        adjacency @ copies[is_right],
        copies[is_left] @ adjacency,
    )
    return pa.table({"node": tile["node"], "links": counts}).filter(counts > 0)
