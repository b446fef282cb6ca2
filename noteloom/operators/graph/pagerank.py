"""PageRank (Page et al., 1999) with a guaranteed relative error bound for every note.

A dangling node distributes its score uniformly, just as teleportation does. That mass can therefore
be dropped during iteration and restored by normalizing at the end, so no step needs a global sum:
each step is a join and the aggregation `value = 1 + damping * received`. Between batches of steps,
Anderson acceleration (Anderson, 1965) extrapolates from the last few values, which roughly halves
the number of steps.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.operators.graph.model import Graph
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.scaling.skew import HotKeys

_STEPS_PER_CHECKPOINT = 10
_HISTORY_SIZE = 4
_HISTORY_PAIRS = list(combinations_with_replacement(range(_HISTORY_SIZE), 2))


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Compute the PageRank `score` of each `note_id`. The scores sum to 1."""
    if not (0 < damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "damping must lie between 0 and 1, and the tolerance be at least 1e-9"
        )
    hot_keys = HotKeys.find(graph.edges, "src")
    edge_checkpoint = IterationCheckpoint()
    shares = graph.edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    # Zero-weight self-loops keep every note in the result and carry its previous values forward.
    self_loops = graph.nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    edges = edge_checkpoint.advance(
        hot_keys.join(graph.edges, shares).unionByName(self_loops), rows=F.count("*")
    )

    # Errors propagate along paths whose mean length is at most `horizon`. If no value changes by
    # more than c * (1 + value / horizon), the relative error is at most 2c for each value and 4c
    # for each normalized score.
    horizon = 1 + math.log(
        (1 + edge_checkpoint.measures["rows"]) / (1 - damping) ** 2, 1 / damping
    )
    residuals = [
        (F.col(f"value_{lag}") - F.col(f"value_{lag + 1}"))
        / (1 + F.abs("value_0") / horizon)
        for lag in range(_HISTORY_SIZE)
    ]
    inner_products = F.array(
        *[F.sum(residuals[i] * residuals[j]) for i, j in _HISTORY_PAIRS]
    )
    initial = graph.nodes.selectExpr("node AS src", "1D AS value_0")
    checkpoint = IterationCheckpoint()
    best_residual = math.inf
    while True:
        values = checkpoint.advance(
            _run_steps(edges, initial, hot_keys),
            change=F.max(F.abs(residuals[0])),
            total=F.sum("value_0"),
            products=inner_products,
        )
        residual = checkpoint.measures["change"] or 0
        if residual <= tolerance / 4:
            break
        # Fall back to plain iteration, which always converges, if extrapolation hasn't helped.
        improved = residual < best_residual / 2
        weights = (
            _solve_mixing_weights(checkpoint.measures["products"])
            if improved
            else [1.0]
        )
        extrapolated = sum(
            weight * F.col(f"value_{lag}") for lag, weight in enumerate(weights)
        )
        initial = values.select("src", extrapolated.alias("value_0"))
        best_residual = min(residual, best_residual)
    score = (F.col("value_0") / (checkpoint.measures["total"] or 1)).alias("score")
    return graph.nodes.join(values, F.col("node") == F.col("src")).select(
        "note_id", score
    )


def _run_steps(edges: DataFrame, values: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Run a batch of steps. `value_0` is the latest value and `value_<n>` is `n` steps older."""
    for steps_left in reversed(range(_STEPS_PER_CHECKPOINT)):
        history_cols = [
            F.expr(f"max(if(src = dst, value_{lag}, NULL)) AS value_{lag + 1}")
            for lag in range(_HISTORY_SIZE - steps_left)
        ]
        values = (
            hot_keys.join(edges, values)
            .groupBy("dst")
            .agg(F.expr("1 + sum(share * value_0) AS value_0"), *history_cols)
            .withColumnRenamed("dst", "src")
        )
    return values


def _solve_mixing_weights(inner_products: list[float]) -> list[float]:
    """Solve for the weights, summing to 1, that minimize the combined recent residuals."""
    gram = np.zeros((_HISTORY_SIZE, _HISTORY_SIZE))
    for (i, j), product in zip(_HISTORY_PAIRS, inner_products):
        gram[i, j] = gram[j, i] = product
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-12 * np.eye(len(gram)), np.ones(len(gram))
    )
    return (weights / weights.sum()).tolist()
