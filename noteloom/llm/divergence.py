"""Measures vocabulary divergence between sources of a language and finds overrepresented terms.

Each source is modelled as a smoothed distribution over the language's frequent terms, in fixed
point with a scale of 1e9. Probabilities p and q are compared by triangular discrimination,
floor((p - q)^2 / (p + q)). Integer arithmetic keeps the results independent of partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.matrices import batch_slices
from noteloom.llm.batches import to_utf8_bytes
from noteloom.llm.iceberg import find_frequent_terms, count_terms
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import ConfigurableLimit, shuffle_partitions
from noteloom.scaling.skew import lookup, top_n_per_group

SCALE = 1_000_000_000

# Slices with fewer term counts than this don't justify the overhead of a separate task.
_MIN_SLICE_SIZE = 2000

SLICE_ROWS = ConfigurableLimit("spark.noteloom.divergenceSliceRows", 250_000)
"""Approximate maximum number of term counts in one slice of a language."""

BLOCK_PAIRS = ConfigurableLimit("spark.noteloom.divergenceBlockPairs", 1_000_000)
"""Approximate number of source pairs aggregated in one block."""


def audit_sources(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10, smoothing: int = 2
) -> DataFrame:
    """Return `lang`, `source`, `part`, `item`, `value` and `rank` rows per language and source.

    Terms are runs of lower-cased ASCII letters and non-ASCII characters. A language's vocabulary is
    the terms in at least `min_documents` of its documents. `smoothing` is added to every count.

    - Part 'pair' ranks all other sources of the language by their divergence over the vocabulary,
      which is 0 if the vocabulary is empty.
    - Part 'term' ranks the source's `top_terms` most overrepresented terms relative to its language.

    Ties are broken by ascending item. A null `text`, `lang` or `source` is treated as empty, and
    sources without terms are included. Every row counts as a document, including duplicates. Texts
    and terms may have any length, other columns are ignored, and empty input gives an empty result.
    """
    if min(min_documents, top_terms, smoothing) < 1:
        raise ValueError("min_documents, top_terms and smoothing must be at least 1")
    group_cols = [
        to_utf8_bytes(F.col(name)).cast("string").alias(name)
        for name in ("lang", "source")
    ]
    texts = docs.select(*group_cols, to_utf8_bytes(F.col("text")).alias("text"))
    term_counts = count_terms(texts)
    terms = find_frequent_terms(term_counts, min_documents)
    counts = materialize(_count_terms_by_source(term_counts, terms))
    group_stats = materialize(_compute_group_stats(texts, terms, counts, smoothing))

    probs = _with_group_stats(counts, group_stats).withColumn(
        "p", share("count", "mass", smoothing)
    )
    pairs = _rank_pairwise_divergences(
        probs, group_stats.withColumn("p", share("0L", "mass", smoothing))
    )
    overrepresented = probs.withColumn(
        "q", share("total", "lang_mass", smoothing)
    ).filter("p > q")
    scored = overrepresented.selectExpr(
        "lang",
        "source",
        "string(term) AS item",
        "(p - q) * (p - q) div (p + q) AS value",
    )
    ranked_terms = top_n_per_group(
        scored, ["lang", "source"], [F.desc("value"), "item"], top_terms
    )
    return (
        pairs.withColumn("part", F.lit("pair"))
        .unionByName(ranked_terms.withColumn("part", F.lit("term")))
        .select("lang", "source", "part", "item", "value", "rank")
    )


def share(count: str, mass: str, smoothing: int) -> Column:
    """Return the smoothed `count` divided by `mass` in billionths, rounded down, plus 1.

    Falls back to decimals when the product overflows 64 bits, at about nine billion occurrences.
    """
    smoothed = f"({count} + {smoothing})"
    divisor = f"greatest({mass}, 1)"
    long_expr = f"try_multiply({smoothed}, {SCALE}L) div {divisor}"
    decimal_expr = f"CAST({smoothed} AS DECIMAL(20, 0)) * {SCALE} div {divisor}"
    return F.expr(f"1 + coalesce({long_expr}, {decimal_expr})")


def _count_terms_by_source(term_counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each frequent term's `count` per source containing it, and its language-wide `total`.

    A term has one input row per text block, regardless of its frequency. The aggregation reuses
    the join's partitioning, so it needs no extra shuffle.
    """
    frequent_terms = terms.select("lang", "term", "total").hint("shuffle_hash")
    return (
        term_counts.drop("total")
        .join(frequent_terms, ["lang", "term"])
        .select(
            "lang",
            "term",
            "total",
            "counts",
            F.posexplode("sources").alias("at", "source"),
        )
        .groupBy("lang", "term", "source")
        .agg(
            F.sum(F.col("counts")[F.col("at")]).alias("count"),
            F.max("total").alias("total"),
        )
    )


def _compute_group_stats(
    texts: DataFrame, terms: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each source's index, smoothed source and language totals, and slice and block counts."""
    source_totals = counts.groupBy("lang", "source").agg(
        F.sum("count").alias("n"), F.count("*").alias("v")
    )
    smoothing_totals = terms.groupBy("lang").agg(
        (F.count("*") * smoothing).alias("added")
    )
    lang_window = Window.partitionBy("lang")
    slice_rows = SLICE_ROWS.get(texts.sparkSession)
    num_pairs = F.count("*").over(lang_window) ** 2
    block_pairs = BLOCK_PAIRS.get(texts.sparkSession)
    # Each slice emits a partial sum per pair, so it should have at least that many input rows.
    num_rows = F.sum("v").over(lang_window)
    num_partitions = F.lit(shuffle_partitions(texts.sparkSession))
    parallelism = F.least(
        num_rows / F.greatest(num_pairs, F.lit(_MIN_SLICE_SIZE)), num_partitions
    )
    return (
        texts.select("lang", "source")
        .distinct()
        .join(source_totals, ["lang", "source"], "left")
        .join(smoothing_totals, "lang", "left")
        .fillna(0)
        .select(
            "lang",
            "source",
            (F.row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
            (F.col("n") + F.col("added")).alias("mass"),
            (F.sum("n").over(lang_window) + F.col("added")).alias("lang_mass"),
            (F.floor(F.greatest(num_rows / slice_rows, parallelism)) + 1).alias(
                "slices"
            ),
            F.ceil(num_pairs / block_pairs).alias("blocks"),
        )
    )


def _with_group_stats(counts: DataFrame, group_stats: DataFrame) -> DataFrame:
    join_key = F.concat_ws(":", F.length("lang"), "lang", "source")
    keyed_stats = group_stats.withColumn("group", join_key).drop("lang", "source")
    return lookup(counts.withColumn("group", join_key), keyed_stats, "group").drop(
        "group"
    )


def _rank_pairwise_divergences(probs: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Rank source pairs by divergence. In `group_stats`, `p` is the probability of an absent term.

    A language's terms are partitioned into slices and its sources into blocks, both of bounded size.
    A task reduces one slice to partial sums for one block, which avoids a self-join on terms.
    """

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    slice_id = F.pmod(F.xxhash64("term"), "slices").alias("slice")
    block_id = explode_range("blocks").alias("block")
    present = probs.select("lang", slice_id, block_id, "term", "number", "p")
    absent = group_stats.withColumn("slice", explode_range("slices")).withColumn(
        "block", explode_range("blocks")
    )
    # Rename the columns to avoid ambiguous references, as both sides derive from `group_stats`.
    absent = absent.select(
        "lang", "slice", "block", "blocks", "source", "number", "p"
    ).toDF("language", "part", "first", "stride", "name", "place", "floor")
    partial_sums = (
        present.groupBy("lang", "slice", "block")
        .cogroup(absent.groupBy("language", "part", "first"))
        .applyInArrow(
            _compute_tile_divergences,
            "lang string, source string, item string, value long",
        )
    )
    symmetric_pairs = (
        "inline(array(struct(source, item), struct(item AS source, source AS item)))"
    )
    rank_window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        partial_sums.groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .selectExpr("lang", symmetric_pairs, "value")
        .withColumn("rank", F.row_number().over(rank_window))
    )


def _compute_tile_divergences(present: pa.Table, sources: pa.Table) -> pa.Table:
    """Compute partial pairwise divergences for one slice of terms and one block of sources.

    Starts from a baseline in which every term is absent from both sources, then corrects it for the
    observed counts only, so small sources cost no more than their own terms. Contributions shared
    by both sources of a pair are added once, by the source with the lower index.
    """
    sources = sources.sort_by("place")
    absent_probs = sources["floor"].to_numpy()
    source_ids = np.arange(len(sources))
    block = source_ids[sources["first"][0].as_py() :: sources["stride"][0].as_py()]
    terms = present["term"].combine_chunks().dictionary_encode()
    order = np.argsort(np.asarray(terms.indices))
    term_ids = np.asarray(terms.indices)[order]
    term_source_ids = present["number"].to_numpy()[order]
    probs = present["p"].to_numpy()[order]
    baseline = _triangular_discrimination(absent_probs[block, None], absent_probs)
    divergences = len(terms.dictionary) * baseline * (block[:, None] < source_ids)
    for term_slice in batch_slices(len(terms.dictionary), len(sources)):
        row_slice = slice(
            *np.searchsorted(term_ids, [term_slice.start, term_slice.stop])
        )
        prob_matrix = np.zeros(
            (term_ids[row_slice][-1] - term_slice.start + 1, len(sources)), np.int64
        )
        prob_matrix[
            term_ids[row_slice] - term_slice.start, term_source_ids[row_slice]
        ] = probs[row_slice]
        for row, source in enumerate(block):
            observed = prob_matrix[prob_matrix[:, source] > 0]
            delta = (
                _triangular_discrimination(
                    observed[:, [source]],
                    np.where(observed > 0, observed, absent_probs),
                )
                - baseline[row]
            )
            delta[:, :source] *= observed[:, :source] == 0
            divergences[row] += delta.sum(axis=0)
    rows, other_ids = np.nonzero(block[:, None] != source_ids)
    return pa.table(
        {
            "lang": sources["language"].take(other_ids),
            "source": sources["name"].take(np.minimum(block[rows], other_ids)),
            "item": sources["name"].take(np.maximum(block[rows], other_ids)),
            "value": divergences[rows, other_ids],
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
