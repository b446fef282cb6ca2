"""Adaptive search that lowers the similarity threshold until enough sections match.

Each request's candidate pool is fetched once. No loop over thresholds is needed: the final
threshold is the first one at or below the score of the `min_results`-th best candidate.
"""

from dataclasses import dataclass
from itertools import accumulate, repeat, takewhile
from operator import sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.text import capitalize, truncate_text
from noteloom.functions.vectors import SCORE_DECIMALS
from noteloom.operators.rejects import accepted
from noteloom.operators.search.batch import BY_SIMILARITY, QueryBatch
from noteloom.operators.search.descent import PrunedBatch
from noteloom.operators.search.exact import (
    POOL_SIZE,
    Corpus,
    build_query_batch,
    find_most_similar,
)
from noteloom.operators.search.kernels import Ranking
from noteloom.operators.search.requests import check_adaptive_requests

# Longer passages are truncated to this length, including the ellipsis.
SNIPPET_LENGTH = 300
ELLIPSIS = "..."

_MAX_THRESHOLDS = 10_000


@dataclass(frozen=True)
class ThresholdSchedule:
    """The thresholds to try, decreasing from `initial` by `step` without going below `minimum`."""

    initial: float = 0.8
    minimum: float = 0.3
    step: float = 0.1

    def __post_init__(self) -> None:
        if not self.step > 0:
            raise ValueError(f"the threshold step must be positive, not {self.step}")
        is_decreasing = self.initial - self.step < self.initial
        if not (
            is_decreasing
            and (self.initial - self.minimum) / self.step < _MAX_THRESHOLDS
        ):
            raise ValueError(
                f"a threshold step of {self.step} is too fine for this range"
            )

    @property
    def thresholds(self) -> list[float]:
        """Thresholds from repeated subtraction. Float error puts the second default above 0.7."""
        descending = accumulate(repeat(self.step), sub, initial=float(self.initial))
        return list(takewhile(lambda threshold: threshold >= self.minimum, descending))

    @property
    def exhausted(self) -> float:
        """The untried value one step below the last threshold, reported when none succeeds."""
        return (
            self.thresholds[-1] - self.step if self.thresholds else float(self.initial)
        )

    def as_array(self) -> Column:
        return F.lit(self.thresholds).cast("array<double>")

    def first_reached_by(self, score: Column) -> Column:
        return F.array_max(
            F.filter(self.as_array(), lambda threshold: threshold <= score)
        )


DEFAULT_THRESHOLD_SCHEDULE = ThresholdSchedule()


def build_adaptive_batch(
    requests: DataFrame, dimension: int, *columns: str
) -> PrunedBatch:
    """Build a batch of the valid requests. `folder_path` applies only if it is in `columns`."""
    limit_columns = ["min_results", "max_results", F.lit(POOL_SIZE).alias("limit")]
    return build_query_batch(
        check_adaptive_requests(requests, dimension),
        dimension,
        *limit_columns,
        *columns,
    )


def apply_adaptive_threshold(
    batch: QueryBatch,
    vectors: DataFrame,
    schedule: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    ranking: Ranking = BY_SIMILARITY,
) -> DataFrame:
    """Return each request's candidate pool with its `final_threshold` and an `is_result` flag.

    Results are the rows that meet the threshold, up to `max_results`. If no threshold yields
    `min_results` rows, the top-ranked rows are used instead and `fallback` is true.
    """
    similarity = F.col("similarity")
    rank = F.col("rank")
    threshold = F.col("reached")
    cutoff_score = F.max(F.when(rank == F.col("min_results"), similarity))
    is_eligible = threshold.isNull() | (similarity >= threshold)
    return (
        find_most_similar(batch, vectors, POOL_SIZE, ranking)
        .withColumn("decisive", cutoff_score.over(Window.partitionBy("query_id")))
        .withColumn("reached", schedule.first_reached_by(F.col("decisive")))
        .withColumns(
            {
                "final_threshold": F.coalesce(threshold, F.lit(schedule.exhausted)),
                "fallback": threshold.isNull(),
                "is_result": is_eligible & (rank <= F.col("max_results")),
            }
        )
        .drop("decisive", "reached", "min_results", "max_results")
    )


def search(
    corpus: Corpus,
    requests: DataFrame,
    schedule: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
) -> DataFrame:
    """Return each request's results within its `folder_path`, with note and section details."""
    batch = build_adaptive_batch(requests, corpus.dimension, "folder_path")
    candidates = apply_adaptive_threshold(batch, corpus.filed_vectors, schedule)
    return corpus.describe(batch, candidates.filter("is_result"))


def get_candidate_pool(
    corpus: Corpus,
    requests: DataFrame,
    schedule: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
) -> DataFrame:
    """Run `apply_adaptive_threshold` within each request's `folder_path`, without adding text."""
    batch = build_adaptive_batch(requests, corpus.dimension, "folder_path")
    return apply_adaptive_threshold(batch, corpus.filed_vectors, schedule)


def get_detailed_candidate_pool(
    corpus: Corpus,
    requests: DataFrame,
    schedule: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
) -> DataFrame:
    """Run `apply_adaptive_threshold` across all folders, adding each row's text and `distance`."""
    batch = build_adaptive_batch(requests, corpus.dimension)
    candidates = apply_adaptive_threshold(batch, corpus.vectors, schedule)
    distance = F.round(1 - F.col("exact_score"), SCORE_DECIMALS)
    return corpus.describe(batch, candidates.withColumn("distance", distance))


def trace(
    corpus: Corpus,
    requests: DataFrame,
    schedule: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
) -> DataFrame:
    """Return one row per request and attempted threshold, with the number of `hits` meeting it."""
    pools = (
        get_candidate_pool(corpus, requests, schedule)
        .groupBy("query_id", "final_threshold")
        .agg(F.collect_list("similarity").alias("scores"))
    )
    scores = F.coalesce("scores", F.array().cast("array<double>"))
    final_threshold = F.coalesce("final_threshold", F.lit(schedule.exhausted))
    return (
        accepted(check_adaptive_requests(requests, corpus.dimension))
        .select(
            "query_id", F.posexplode(schedule.as_array()).alias("index", "threshold")
        )
        .join(pools, "query_id", "left")
        .filter(F.col("threshold") >= final_threshold)
        .select(
            "query_id",
            (F.col("index") + 1).alias("attempt"),
            "threshold",
            F.size(F.filter(scores, lambda score: score >= F.col("threshold"))).alias(
                "hits"
            ),
            F.size(scores).alias("pool_size"),
            final_threshold.alias("final_threshold"),
        )
    )


def build_score_histogram(candidates: DataFrame) -> DataFrame:
    """Count candidates and results per 0.1 score bucket.

    Scores are rounded to 2 decimal places, then truncated toward zero.
    """
    hundredths = F.rint(F.round("similarity", 2) * 100)
    bucket = (hundredths / 10).try_cast("int").alias("bucket_tenths")
    return candidates.groupBy("query_id", bucket).agg(
        F.count("*").alias("pool_count"), F.count_if("is_result").alias("hit_count")
    )


def snippet(text: Column) -> Column:
    return truncate_text(text, SNIPPET_LENGTH, SNIPPET_LENGTH - len(ELLIPSIS), ELLIPSIS)


def format_hits(hits: DataFrame) -> DataFrame:
    """Format detailed hits for display with a match percentage, a type label and a snippet."""
    # The inner round removes the product's floating-point error, so ties round away from zero.
    percent = F.round(F.round(F.col("similarity") * 100, SCORE_DECIMALS - 2), 1)
    return hits.select(
        "query_id",
        "rank",
        "note_title",
        "note_path",
        percent.alias("match_percent"),
        capitalize(F.col("section_type")).alias("type_label"),
        snippet(F.col("raw_content")).alias("snippet"),
    )
