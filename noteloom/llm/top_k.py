"""Exact top-k inner product search using distributed histogram selection.

Candidates are materialized once and scored within their partitions, against one size-limited batch
of queries at a time. Instead of raw scores, each task emits a histogram over each query's score
range. The bin of the merged histogram that contains the k-th score becomes the next range. Once
that score is located, a final pass selects the rows at or above it. No pass shuffles the candidates.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.matrices import batch_slices
from noteloom.llm.batches import coalesce_batches
from noteloom.llm.rows import dot, union_all
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.sizes import QUERY_BATCH_BYTES, ConfigurableLimit, spread
from noteloom.scaling.skew import top_n_per_group

BLOCK_BYTES = ConfigurableLimit("spark.noteloom.searchBlockBytes", 4 << 20)
"""Approximate size in bytes of the candidate block that a task scores at a time."""

# -MAX_SCORE - 1 (the minimum long) is reserved as the sentinel for excluded pairs.
MAX_SCORE = 2**63 - 1
_MAX_EXACT_DOUBLE_INT = 2**53
_QUERY_FIELDS = ("query_id", "exclude_own", "low", "high", "wanted")
_ROW_OVERHEAD_BYTES = 64
_INT_TYPES_BY_WIDTH = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}
_TILE_RESULT_SCHEMA = "query_id long, item long, value long"

_TileReducer = Callable[
    [dict[str, np.ndarray], np.ndarray, np.ndarray], list[np.ndarray]
]


def quantize(vector: Column, scale: float) -> Column:
    """Return `floor(scale * x)` for each element, or null if any element is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, the id and `score`.

    Both inputs need an integer id and an integer vector. Ties are broken by ascending id. With
    `exclude_own`, candidates with the same id as the query are skipped. Scores are exact, and a
    score that overflows a long raises an error.

    Rows with a null id, vector or element are dropped, and only vectors of the same dimension are
    compared. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the smallest vector. Other columns are ignored. Empty input returns an empty result.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and a histogram needs two bins")
    queries_by_id = _select_valid_vectors(queries, id_col, vector_col).groupBy(
        F.col("id").alias("query_id")
    )
    candidate_store = _Candidates(
        spread(_select_valid_vectors(candidates, id_col, vector_col))
    )
    # Cauchy-Schwarz bound on the score, with a margin for rounding error in the norms.
    score_bound = F.ceil(
        F.sqrt(dot("vector", "vector")) * candidate_store.longest * 1.000001
    )
    score_bound = F.least(score_bound, F.lit(MAX_SCORE))
    ranges = queries_by_id.agg(F.min("vector").alias("vector")).select(
        "*",
        F.lit(exclude_own).alias("exclude_own"),
        (-score_bound).alias("low"),
        score_bound.alias("high"),
        F.lit(k).cast("long").alias("wanted"),
        F.lit(False).alias("located"),
    )

    converged_ranges = []
    initial_stats = None
    is_pending = ~F.col("located")
    while True:
        checkpoint = IterationCheckpoint()
        ranges = checkpoint.advance(
            ranges, **_VectorStats.measures(F.when(is_pending, F.col("vector")))
        )
        converged_ranges.append(ranges.filter("located"))
        stats = _VectorStats(**checkpoint.measures)
        initial_stats = initial_stats or stats
        if not stats.rows:
            break
        ranges = ranges.filter(is_pending)
        counts = candidate_store.scan(
            ranges, stats, partial(_build_top_histograms, bins=bins), _merge_histograms
        )
        ranges = _narrow_score_ranges(ranges, counts, bins)

    def rank_hits(df: DataFrame) -> DataFrame:
        order = F.desc("score"), "id"
        return top_n_per_group(
            df.toDF("query_id", "id", "score"), ["query_id"], order, k
        )

    hits = candidate_store.scan(
        union_all(converged_ranges), initial_stats, _select_top_scores, rank_hits
    )
    return hits.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    ).filter(F.isnotnull("id") & F.forall("vector", lambda value: value.isNotNull()))


def _merge_histograms(histograms: DataFrame) -> DataFrame:
    grouped = histograms.toDF("query_id", "bin", "count").groupBy("query_id", "bin")
    return grouped.agg(F.sum("count").alias("count"))


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame, bins: int) -> DataFrame:
    """Narrow each query's score range to the bin that contains its k-th score."""
    window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    cutoff_bins = (
        counts.withColumn("above", F.sum("count").over(window) - F.col("count"))
        .join(ranges.select("query_id", "wanted"), "query_id")
        .filter(F.col("above") < F.col("wanted"))
        .groupBy("query_id")
        .agg(F.min(F.struct("bin", "above", "count")).alias("chosen"))
    )
    bin_width = F.expr(f"((high::DECIMAL(20) - low) DIV {bins})::DECIMAL(20) + 1")
    low = F.col("low") + F.col("chosen.bin") * bin_width
    low, high = low.cast("long"), F.least(low + bin_width - 1, "high").cast("long")
    remaining = F.col("wanted") - F.col("chosen.above")
    has_converged = (low == high) | (F.col("chosen.count") <= remaining)
    return (
        ranges.join(cutoff_bins, "query_id")
        .withColumns(
            {"low": low, "high": high, "wanted": remaining, "located": has_converged}
        )
        .drop("chosen")
    )


class _VectorStats(NamedTuple):
    """Vector count (`rows`), maximum dimension (`width`) and maximum absolute value (`largest`)."""

    rows: int
    width: int
    largest: float

    @staticmethod
    def measures(vector: Column) -> dict[str, Column]:
        abs_extremes = [
            F.abs(func(vector).cast("double")) for func in (F.array_min, F.array_max)
        ]
        return {
            "rows": F.count(vector),
            "width": F.zeroifnull(F.max(F.array_size(vector))),
            "largest": F.zeroifnull(F.max(F.greatest(*abs_extremes))),
        }

    @property
    def value_bytes(self) -> int:
        return next(
            (
                size
                for size in _INT_TYPES_BY_WIDTH
                if self.largest < 2 ** (8 * size - 1)
            ),
            8,
        )

    def narrow(self, vector_col: str) -> Column:
        """Downcast the vectors to the narrowest integer type that fits their values."""
        return F.col(vector_col).cast(f"array<{_INT_TYPES_BY_WIDTH[self.value_bytes]}>")


class _Candidates:
    """Materialized candidate vectors that can be scored against any number of queries."""

    def __init__(self, candidates: DataFrame) -> None:
        checkpoint = IterationCheckpoint()
        max_norm = F.zeroifnull(F.max(F.sqrt(dot("vector", "vector"))))
        df = checkpoint.advance(
            candidates, longest=max_norm, **_VectorStats.measures(F.col("vector"))
        )
        self.longest = checkpoint.measures.pop("longest")
        stats = _VectorStats(**checkpoint.measures)
        self._rows = df.select("id", stats.narrow("vector"))
        row_bytes = 8 * stats.width + _ROW_OVERHEAD_BYTES
        self._block_rows = max(1, BLOCK_BYTES.get(df.sparkSession) // row_bytes)

    def scan(
        self,
        ranges: DataFrame,
        stats: _VectorStats,
        report: _TileReducer,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Score queries against all candidates, reduce each tile with `report`, then `combine`.

        The query `stats` determine how many batches keep each broadcast within its size limit.
        """
        spark, results = ranges.sparkSession, []
        total_bytes = stats.rows * (
            stats.value_bytes * stats.width + _ROW_OVERHEAD_BYTES
        )
        num_batches = max(1, math.ceil(total_bytes / QUERY_BATCH_BYTES.get(spark)))
        queries = ranges.select(*_QUERY_FIELDS, stats.narrow("vector"))
        for batch_index in range(num_batches):
            batch = queries.filter(
                F.pmod(F.xxhash64("query_id"), F.lit(num_batches)) == batch_index
            )
            broadcast_queries = spark.sparkContext.broadcast(
                batch.toArrow().combine_chunks()
            )
            score_partition = partial(
                _scan,
                queries=broadcast_queries,
                block_rows=self._block_rows,
                report=report,
            )
            results.append(
                materialize(
                    combine(self._rows.mapInArrow(score_partition, _TILE_RESULT_SCHEMA))
                )
            )
            broadcast_queries.destroy()
        return union_all(results)


def _scan(
    batches: Iterator[pa.RecordBatch],
    queries: Broadcast,
    block_rows: int,
    report: _TileReducer,
) -> Iterator[pa.RecordBatch]:
    query_dims = pc.list_value_length(queries.value["vector"])
    for batch in coalesce_batches(batches, block_rows):
        for block in pa.table(batch).to_batches(max_chunksize=2 * block_rows):
            candidate_dims = pc.list_value_length(block["vector"])
            for dim in np.intersect1d(query_dims, candidate_dims):
                tile_queries = queries.value.filter(pc.equal(query_dims, dim))
                tile_candidates = pa.table(block.filter(pc.equal(candidate_dims, dim)))
                yield from _scan_tile(tile_queries, tile_candidates, report)


def _scan_tile(
    queries: pa.Table, candidates: pa.Table, report: _TileReducer
) -> Iterator[pa.RecordBatch]:
    candidates = candidates.sort_by("id")
    ids = np.asarray(candidates["id"])
    fields = {name: np.asarray(queries[name])[:, None] for name in _QUERY_FIELDS}
    for query_slice, scores in _compute_inner_products(
        queries["vector"], candidates["vector"]
    ):
        query_batch = {name: values[query_slice] for name, values in fields.items()}
        scores[query_batch["exclude_own"] & (query_batch["query_id"] == ids)] = (
            -MAX_SCORE - 1
        )
        yield pa.record_batch(
            report(query_batch, ids, scores), ["query_id", "item", "value"]
        )


def _compute_inner_products(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> Iterator[tuple]:
    """Yield exact inner products for one slice of the queries at a time."""
    left, right = (
        np.asarray(vectors.combine_chunks().flatten()).reshape(
            len(vectors), len(vectors[0])
        )
        for vectors in (queries, candidates)
    )
    max_product = math.prod(
        np.abs(matrix, dtype=float).max(initial=0) for matrix in (left, right)
    )
    exact_type = (
        float if max_product * left.shape[1] < _MAX_EXACT_DOUBLE_INT else object
    )
    left, right = left.astype(exact_type), right.astype(exact_type)
    for query_slice in batch_slices(len(left), len(right)):
        scores = left[query_slice] @ right.T
        if exact_type is object and np.abs(scores).max() > MAX_SCORE:
            raise OverflowError(
                "an inner product does not fit a long; quantize more coarsely"
            )
        yield query_slice, scores.astype(np.int64)


def _build_top_histograms(
    asked: dict, _: np.ndarray, scores: np.ndarray, bins: int
) -> list[np.ndarray]:
    """Build per-query histograms, pruning bins that this tile alone shows are below the k-th score."""
    low, high = asked["low"], asked["high"]
    # Subtracting two longs may overflow, but the result is correct when viewed as unsigned.
    bin_indices = (scores - low).view(np.uint64) // (
        (high - low).view(np.uint64) // bins + 1
    )
    flat_indices = bin_indices.view(np.int64) + bins * np.arange(len(scores))[:, None]
    in_range_indices = flat_indices[(scores >= low) & (scores <= high)]
    counts = np.bincount(in_range_indices, minlength=bins * len(scores)).reshape(
        -1, bins
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_indices = np.nonzero((counts > 0) & (counts_above < asked["wanted"]))
    return [asked["query_id"][rows, 0], bin_indices, counts[rows, bin_indices]]


def _select_top_scores(
    asked: dict, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select all scores above each query's range, plus the first `wanted` within it in id order."""
    in_range = (scores >= asked["low"]) & (scores <= asked["high"])
    first_ties = in_range & (in_range.cumsum(axis=1) <= asked["wanted"])
    rows, columns = np.nonzero((scores > asked["high"]) | first_ties)
    return [asked["query_id"][rows, 0], ids[columns], scores[rows, columns]]
