"""Per-task ball tree routines: cluster points and compute score bounds from centroids.

A ball stores its `centre`, the minimum and maximum distance of its members from it (`inner`,
`radius`), their root mean square offset along the principal axis (`spread`), and their count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from noteloom.functions.matrices import (
    find_run_starts,
    squared_norms,
    batch_slices,
    to_matrix,
    unit_rows,
)
from noteloom.operators.search.kernels import Scorer

BALL = pa.struct(
    {
        "centre": pa.list_(pa.float32()),
        **dict.fromkeys(["inner", "radius", "spread"], pa.float64()),
        "size": pa.int64(),
    }
)

_LLOYD_PASSES = 5
_POWER_STEPS = 6
# Replicate a centroid if its cluster exceeds this multiple of the target size or share of points.
_CROWDED_SHARES, _MOST = 4, 0.75
# Maximum error of a distance computed by matrix product, relative to the vector norms.
_ROUNDING = 1e-7
# Internal nodes have far more members than leaf cells, so their outliers lie more spreads away.
_BRANCH_REACH = 2


@dataclass(frozen=True)
class Points:
    """A lazy view of stored `vectors` in a given `order`, converted to float64 points on access.

    A task holds its vectors once, avoiding a full copy at twice the size for each processing step.
    """

    vectors: np.ndarray
    order: np.ndarray
    convert: Callable[[np.ndarray], np.ndarray]

    def __len__(self) -> int:
        return len(self.order)

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        return self.convert(np.asarray(self.vectors[self.order[indices]], np.float64))


def fit_centroids(points: Points | np.ndarray, count: int) -> np.ndarray:
    """Fit about `count` k-means centroids to shuffled `points`, rounded to storage precision.

    No centroid can separate duplicate points. An oversized cluster's centroid is therefore
    replicated, and `assign_centroids` distributes its points across the replicas, so that every
    split makes progress.
    """
    sample = points[: 4 * count]
    centroids = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:count]]
    for _ in range(_LLOYD_PASSES):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        starts = find_run_starts(pa.array(labels[order]))
        sizes = np.diff(starts, append=len(points))
        sums = [
            _total(points, indices, centroids.shape[1])
            for indices in np.split(order, starts[1:])
        ]
        centroids = np.concatenate(sums) / sizes[:, None]
    target_size = len(points) / count
    is_oversized = sizes > min(_CROWDED_SHARES * target_size, _MOST * len(points))
    replicas = np.where(is_oversized, np.ceil(sizes / target_size), 1).astype(int)
    return np.repeat(centroids, replicas, axis=0).astype(np.float32).astype(np.float64)


def assign_centroids(
    points: Points, centroids: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Return each point's nearest centroid index, using its random salt to pick among replicas."""
    distinct, inverse, replicas = np.unique(
        centroids, axis=0, return_inverse=True, return_counts=True
    )
    labels = _find_nearest_centroids(points, distinct)
    return np.argsort(inverse, kind="stable")[
        (replicas.cumsum() - replicas)[labels] + salts % replicas[labels]
    ]


def describe(points: np.ndarray, centre: np.ndarray) -> tuple:
    """Compute the `BALL` statistics of `points` around `centre`."""
    offsets = points - centre
    distances = np.sqrt(squared_norms(offsets))
    principal_axis = unit_rows(offsets[[distances.argmax()]])
    for _ in range(_POWER_STEPS):
        principal_axis = unit_rows(principal_axis @ offsets.T @ offsets)
    spread = np.sqrt(np.mean((principal_axis @ offsets.T) ** 2))
    return (
        centre.astype(np.float32),
        distances.min(),
        distances.max(),
        spread,
        len(points),
    )


def _total(points: Points, indices: np.ndarray, width: int) -> np.ndarray:
    return sum(
        np.add.reduceat(points[indices[batch]], [0])
        for batch in batch_slices(len(indices), width)
    )


def _find_nearest_centroids(points: Points, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = squared_norms(centroids) / 2
    batches = batch_slices(len(points), max(centroids.shape))
    return np.concatenate(
        [
            (points[batch] @ centroids.T - half_sq_norms).argmax(axis=1)
            for batch in batches
        ]
    )


class _Balls(NamedTuple):
    centres: np.ndarray
    inner: np.ndarray
    radius: np.ndarray
    lean: np.ndarray
    """The assumed maximum offset of a member from its centre in the direction of a query."""


@dataclass(frozen=True)
class Metric:
    """A vector transform (`points`) and per-ball upper bounds on query scores (`best_scores`)."""

    points: Callable[[np.ndarray], np.ndarray]
    best_scores: Callable[[np.ndarray, _Balls], np.ndarray]

    def bounds(self, max_spreads: float, queries: pa.Table, nodes: pa.Table) -> Scorer:
        """Return a scorer that gives an upper bound on the member scores of each node.

        It assumes that no member is offset towards a query by more than `max_spreads` spreads.
        If `max_spreads` is infinite, only the radius is used and the bound is guaranteed.
        """
        inner, radius, spread = (
            nodes[name].to_numpy() for name in ("inner", "radius", "spread")
        )
        spread = spread * np.where(nodes["is_cell"], 1, _BRANCH_REACH)
        max_offset = (
            radius
            if np.isinf(max_spreads)
            else np.minimum(radius, max_spreads * spread)
        )
        balls = _Balls(to_matrix(nodes["embedding"]), inner, radius, max_offset)

        def score(query_indices: np.ndarray) -> np.ndarray:
            return self.best_scores(
                self.points(to_matrix(queries["vector"].take(query_indices))), balls
            )

        return score


def _distance_lower_bounds(points: np.ndarray, balls: _Balls) -> np.ndarray:
    """Bound member distances by the triangle inequality, given both radii and the offset limit."""
    sq_norm_sums = squared_norms(points)[:, None] + squared_norms(balls.centres)
    centre_distances = np.sqrt(
        np.maximum(sq_norm_sums - 2 * points @ balls.centres.T, 0)
    )
    offset = np.maximum(np.minimum(centre_distances, balls.lean), balls.inner)
    projection = np.minimum(offset, balls.lean)
    lower_bounds = np.sqrt(
        (centre_distances - projection) ** 2 + (offset**2 - projection**2)
    )
    return np.maximum(
        lower_bounds - _ROUNDING * np.sqrt(sq_norm_sums + balls.radius**2), 0
    )


def _inner_product_upper_bounds(points: np.ndarray, balls: _Balls) -> np.ndarray:
    return (
        points @ balls.centres.T + np.sqrt(squared_norms(points))[:, None] * balls.lean
    )


SIMILARITY = Metric(
    np.asarray, lambda points, balls: 1 - _distance_lower_bounds(points, balls)
)
COSINE = Metric(
    unit_rows, lambda points, balls: 1 - _distance_lower_bounds(points, balls) ** 2 / 2
)
INNER_PRODUCT = Metric(np.asarray, _inner_product_upper_bounds)
