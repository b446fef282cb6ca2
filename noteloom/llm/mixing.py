"""Mixes sources to target weights by weighted fair queueing (Demers et al., 1989).

Each source is a queue of shuffled documents. A document's virtual finish time is its source's
cumulative token count through that document, divided by the source's share of the mix. Sorting by
finish time interleaves the sources so that every prefix has the target proportions, and the mix is
the prefix that fits the token budget. Only Spark built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.llm.groups import attach, with_running_total
from noteloom.llm.rows import (
    document_key,
    deduplicate_documents,
    pack_rows,
    unpack_rows,
)
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.sizes import shuffle_partitions

TOLERANCE = 0.05
"""The fraction by which a source may miss its target to avoid truncating a document."""


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `queue` has one row per input row, and `schedule` one per sampled document."""

    rows: DataFrame
    id_col: str
    text_col: str
    queue: DataFrame
    schedule: DataFrame

    def allocation(self) -> DataFrame:
        """Return each input row's id, `size`, `source_size`, source `target` and tokens `taken`."""
        sampled_tokens = self.schedule.groupBy("ticket").agg(
            F.sum("size").alias("taken")
        )
        return self.queue.join(sampled_tokens, "ticket", "left").select(
            F.col("doc.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows in order, including repeats, with token offsets as `mix_offset`.

        A partially sampled document is truncated to the same fraction of its words. Other columns
        are preserved, except an existing `mix_offset`. Rows with the same id, text and source are
        treated as duplicates and represented by one of them.
        """
        schedule = self.schedule.select("doc", "offset", "portion")
        sampled_docs = deduplicate_documents(self.rows).join(schedule, "doc")
        text = F.col("row")[self.text_col]
        words = F.regexp_extract_all(
            text, F.lit(r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+"), 0
        )
        prefix = F.slice(
            words, 1, F.round(F.size(words) * F.col("portion")).cast("int")
        )
        output_text = F.when(F.col("portion") < 1, F.array_join(prefix, "")).otherwise(
            text
        )
        return unpack_rows(
            sampled_docs.orderBy("offset"),
            **{self.text_col: output_text},
            mix_offset=F.col("offset")
        )


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select(_source_key(source_col)).distinct()
    partitioned = materialize(
        sources.repartitionByRange("source").withColumn("range", F.spark_partition_id())
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return with_running_total(partitioned, "rank", F.lit(1), order=["source"]).select(
        F.col("source.name").alias("source"),
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `budget_share` times the total tokens, using `weights` (`source`, `weight`).

    `size` gives the token count and defaults to the word count. A document is sampled at most
    `max_repeats` times, and a source's shortfall is redistributed by weight. Only a source's last
    document is truncated, and only if the source would miss its target by more than `TOLERANCE`.

    Null is treated as a regular source. Sources without a positive weight are excluded, as are null
    and blank texts, which have size 0. Duplicate rows and rows with a null id count separately.
    Ties in finish time are broken by source name, so the same `seed` gives the same mix regardless
    of partitioning. Empty input gives an empty mix.
    """
    if budget_share <= 0 or max_repeats < 1:
        raise ValueError(
            "the budget must be positive and allow each document at least once"
        )
    key = document_key(id_col, text_col, source_col)
    size = count_words(F.col(text_col)) if size is None else F.greatest(size, F.lit(0))
    doc_sizes = materialize(
        docs.select(key, _source_key(source_col), size.cast("long").alias("size"))
    )
    targets, budget = _compute_source_targets(
        doc_sizes, weights, budget_share, max_repeats
    )
    queue = _with_shuffled_running_total(
        attach(doc_sizes, targets, "source", spread_by="doc"), seed
    )
    queue = materialize(queue.withColumn("ticket", F.monotonically_increasing_id()))
    return MixPlan(
        pack_rows(docs, key),
        id_col,
        text_col,
        queue,
        _build_schedule(queue, budget, max_repeats),
    )


def _source_key(source_col: str) -> Column:
    name = F.col(source_col).cast("string")
    return F.struct(name.isNull().alias("unnamed"), name.alias("name")).alias("source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> tuple[DataFrame, float]:
    """Return each `source` with its `source_size` and `target`, and the sum of the targets.

    Uses water-filling: sources get equal tokens per unit of weight, capped at their capacity.
    """
    weights = weights.groupBy(_source_key("source")).agg(
        F.sum("weight").alias("weight")
    )
    checkpoint = IterationCheckpoint()
    sources = checkpoint.advance(
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))),
        tokens=F.sum("source_size"),
    )
    budget = budget_share * (checkpoint.measures["tokens"] or 0)
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_repeats)
    tokens_per_weight = 0.0
    while True:
        is_capped = capacity <= tokens_per_weight * weight
        capped_tokens, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight)))
            .first()
        )
        if not uncapped_weight:
            budget = capped_tokens or 0.0
            break
        required_per_weight = (budget - (capped_tokens or 0.0)) / uncapped_weight
        if required_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = required_per_weight
    target = F.least(capacity, tokens_per_weight * weight).alias("target")
    return sources.select("source", "source_size", target), budget


def _with_shuffled_running_total(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `served`, the inclusive running total of tokens per source, in seeded hash order."""
    num_ranges = shuffle_partitions(doc_sizes.sparkSession)
    hashed = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc"))
    bucketed = hashed.withColumn("range", F.floor(F.col("draw") / 2.0**64 * num_ranges))
    return with_running_total(
        bucketed, "served", F.col("size"), ["draw", "doc"], within=["source"]
    )


def _build_schedule(queue: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    num_ranges = shuffle_partitions(queue.sparkSession)
    size, target = F.col("size"), F.col("target")
    cumulative_tokens = F.col("epoch") * F.col("source_size") + F.col("served")
    # Each source stops at its target, so it can't make up for another source's shortfall.
    remaining = target - (cumulative_tokens - size)
    tolerance = TOLERANCE * target
    sampled_tokens = (
        F.when(size <= remaining, size)
        .when(remaining > tolerance, F.floor(remaining))
        .when((remaining > 0) & (size - remaining <= tolerance), size)
    )
    finish_time = F.try_divide(cumulative_tokens - size + sampled_tokens, target)
    candidates = (
        queue.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
        )
        .filter(sampled_tokens > 0)
        .withColumns(
            {
                "size": sampled_tokens,
                "portion": F.try_divide(sampled_tokens, size),
                "finish": finish_time,
            }
        )
        .select("ticket", "doc", "source", "size", "portion", "finish")
    )
    # Finish time is a fraction of the budget. Tokens accrue evenly, so equal ranges avoid skew.
    bucketed = candidates.withColumn(
        "range", F.floor(F.least("finish", F.lit(1.0)) * num_ranges)
    )
    return (
        with_running_total(bucketed, "end", size, order=["finish", "source"])
        .filter(F.col("end") <= budget)
        .select(
            "ticket", "doc", "size", "portion", (F.col("end") - size).alias("offset")
        )
    )
