"""Operators that combine vector search with text, notes, properties, links or other rankings."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.embedders import embed
from noteloom.operators import properties, selection
from noteloom.operators.search import adaptive, exact
from noteloom.operators.search.batch import QueryBatch, Summary
from noteloom.operators.search.exact import Corpus
from noteloom.operators.search.kernels import Ranking
from noteloom.operators.sections import EmbeddingConfig, split_into_sections
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import lookup, top_n_per_group

# Rank constant for reciprocal rank fusion (Cormack et al., 2009).
RRF_K = 60

_ONE_PER_NOTE = Ranking(ties=("note_id", "section_id"), distinct=True)
_BY_SECTION_ORDER = Ranking(ties=("note_id", "section_order"))
_LONG_NOTE_SECTIONS = 32
_MAX_DEDICATED_CELLS = 1000


def search_unembedded_notes(
    notes: DataFrame,
    queries: DataFrame,
    config: EmbeddingConfig,
    schedule: adaptive.ThresholdSchedule,
) -> DataFrame:
    """Run an adaptive search for embedded `queries` over notes that have no embeddings yet.

    Notes are chunked, embedded and scored in one pass, and only the top passages are shuffled.
    """
    labelled = notes.withColumns(
        {"note_title": F.col("title"), "note_path": F.col("file_path")}
    )
    passages = split_into_sections(
        labelled, config, "note_title", "note_path", "file_path"
    ).select(
        "note_id",
        "section_order",
        "note_title",
        "note_path",
        "file_path",
        adaptive.snippet(F.col("raw_content")).alias("snippet"),
        embed(F.col("raw_content"), config.embedder, known_only=True).alias(
            "embedding"
        ),
    )
    batch = adaptive.build_adaptive_batch(
        queries, config.embedder.dimension, "folder_path"
    )
    passages = (materialize(passages) if batch.rereads else passages).dropna(
        subset="embedding"
    )
    candidates = adaptive.apply_adaptive_threshold(
        batch, passages, schedule, _BY_SECTION_ORDER
    )
    return candidates.filter("is_result").withColumnRenamed("file_path", "note_path")


def find_top_notes(corpus: Corpus, requests: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` notes per request, each represented by its highest-scoring section."""
    batch = exact.build_query_batch(
        requests, corpus.dimension, "folder_path", F.lit(top_k).alias("limit")
    )
    hits = exact.find_most_similar(batch, corpus.filed_vectors, top_k, _ONE_PER_NOTE)
    titles = corpus.notes.selectExpr("id AS note_id", "title AS note_title")
    return batch.attach(hits, titles, "note_id")


def find_top_sections_per_filter(
    corpus: Corpus, requests: DataFrame, filters: DataFrame, top_k: int
) -> DataFrame:
    """For each request and property filter, return the `top_k` sections from matching notes."""
    matching_notes = materialize(
        properties.by_property(corpus.notes, filters).drop("file_path")
    )
    rows = lookup(corpus.all_vectors(), matching_notes, "note_id", like=corpus.sections)
    batch = exact.build_query_batch(
        requests, corpus.dimension, F.lit(top_k).alias("limit")
    )
    return exact.find_most_similar(batch, rows, top_k, Ranking(per=("filter_id",)))


def search_with_linked_notes(
    corpus: Corpus,
    requests: DataFrame,
    relationships: DataFrame,
    max_hits: int,
    max_linked: int,
) -> DataFrame:
    """Return the notes of each request's top sections ('hit') and their top neighbors ('linked').

    The sections of a seed note's neighbors form one cell, shared by all requests with that seed.
    A hub note matched by many requests is therefore expanded once rather than once per request.
    """
    seeds = materialize(
        exact.candidates(corpus, requests, max_hits, described=False)
        .groupBy("query_id", "note_id")
        .agg(F.min_by("section_id", "rank"), F.max("similarity"))
        .toDF("query_id", "note_id", "section_id", "similarity")
    )
    neighbors = materialize(
        _assign_neighbor_cells(seeds, relationships, corpus.sections)
    )
    # Over-fetch, since seeds can be each other's neighbors and are filtered out afterwards.
    fetch_limit = max_hits + max_linked
    queries = (
        lookup(
            seeds,
            neighbors.selectExpr("seed AS note_id", "cell").distinct(),
            "note_id",
            "left",
        )
        .groupBy("query_id")
        .agg(
            F.collect_set("note_id").alias("seeds"),
            F.collect_set("cell").alias("cells"),
        )
        .withColumn("limit", F.lit(fetch_limit))
        .join(exact.select_valid_queries(requests, corpus.dimension), "query_id")
    )
    note_cells = neighbors.select("note_id", "cell").distinct()
    rows = lookup(corpus.vectors, note_cells, "note_id", like=corpus.sections)
    neighbor_hits = exact.find_most_similar(
        QueryBatch(queries, corpus.dimension), rows, fetch_limit, _ONE_PER_NOTE
    )
    non_seed_hits = neighbor_hits.filter(
        ~F.array_contains("seeds", F.col("note_id"))
    ).select(*seeds.columns)
    top_linked = top_n_per_group(
        non_seed_hits, ["query_id"], [F.desc("similarity"), "note_id"], max_linked
    ).drop("rank")
    return seeds.withColumn("origin", F.lit("hit")).unionByName(
        top_linked.withColumn("origin", F.lit("linked"))
    )


def _assign_neighbor_cells(
    seeds: DataFrame, relationships: DataFrame, sections: DataFrame
) -> DataFrame:
    """Pair each `seed` with each neighboring `note_id` and the `cell` used to search that note.

    The longest notes get dedicated cells to avoid replicating their sections for every seed.
    """
    longest_notes = (
        sections.groupBy("note_id")
        .count()
        .filter(F.col("count") > _LONG_NOTE_SECTIONS)
        .orderBy(F.desc("count"), "note_id")
        .limit(_MAX_DEDICATED_CELLS)
    )
    dedicated_cell = F.concat(F.lit("in "), "note_id")
    shared_cell = F.concat(F.lit("around "), "seed")
    return (
        selection.neighbors(relationships, seeds.select("note_id").distinct())
        .selectExpr("note_id AS seed", "neighbor_id AS note_id")
        .distinct()
        .join(F.broadcast(longest_notes), "note_id", "left")
        .withColumn(
            "cell",
            F.when(F.col("count").isNull(), shared_cell).otherwise(dedicated_cell),
        )
        .drop("count")
    )


def pack_context(hits: DataFrame, token_budget: int) -> DataFrame:
    """Build one context string per request from hits enriched with section details.

    Chunks are deduplicated, then added in rank order until the next would exceed `token_budget`.
    """
    dedup_window = Window.partitionBy("query_id", "raw_content").orderBy("rank")
    cumulative_window = Window.partitionBy("query_id").orderBy("rank")
    passage = F.concat(F.lit("["), "note_path", F.lit("]\n"), "raw_content").alias(
        "text"
    )
    return (
        hits.filter((F.col("section_type") == "content") & (F.col("token_count") > 0))
        .repartition("query_id")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .withColumn("spent", F.sum("token_count").over(cumulative_window))
        .filter(F.col("spent") <= token_budget)
        .groupBy("query_id")
        .agg(
            F.max("spent").alias("total_tokens"),
            F.sort_array(F.collect_list(F.struct("rank", "section_id", passage))).alias(
                "taken"
            ),
        )
        .select(
            "query_id",
            F.size("taken").alias("passages"),
            "total_tokens",
            F.col("taken.section_id").alias("section_ids"),
            F.array_join("taken.text", "\n\n").alias("context_text"),
        )
    )


def fuse_rankings(
    vector_hits: DataFrame, keyword_hits: DataFrame, top_k: int
) -> DataFrame:
    """Merge two rankings with reciprocal rank fusion, which needs no score normalization."""
    join_keys = ["query_id", "section_id"]
    joined = vector_hits.select(*join_keys, F.col("rank").alias("vector_rank")).join(
        keyword_hits.select(*join_keys, F.col("rank").alias("keyword_rank")),
        join_keys,
        "full",
    )
    vector_score, keyword_score = (
        F.zeroifnull(1 / (RRF_K + F.col(rank_col)))
        for rank_col in ("vector_rank", "keyword_rank")
    )
    scored = joined.withColumn("score", F.round(vector_score + keyword_score, 9))
    return top_n_per_group(scored, ["query_id"], [F.desc("score"), "section_id"], top_k)


def threshold_counts(
    corpus: Corpus, requests: DataFrame, threshold_tenths: Sequence[int]
) -> DataFrame:
    """For each request, count the sections and notes scoring strictly above each threshold."""
    threshold_tenths = sorted(threshold_tenths)

    def count_block(pairs: pa.Table) -> pa.Table:
        buckets = np.searchsorted(np.divide(threshold_tenths, 10), pairs["score"])
        bucketed = pairs.append_column("levels", pa.array(buckets))
        return bucketed.group_by(["query_id", "note_id", "levels"]).aggregate(
            [([], "count_all")]
        )

    summary = Summary(
        count_block, "query_id long, note_id string, levels long, count_all long"
    )
    bucket_counts = exact.summarize_above(
        corpus, requests, F.lit(threshold_tenths[0] / 10), summary
    )
    counts_above = [
        F.sum(F.when(F.col("levels") > i, F.col("count_all")))
        for i in range(len(threshold_tenths))
    ]
    per_note = bucket_counts.groupBy("query_id", "note_id").agg(
        F.array(*counts_above).alias("passed")
    )
    # Add a null-filled row per request so that requests with no matches stay in the output.
    query_ids = exact.select_valid_queries(requests, corpus.dimension).select(
        "query_id"
    )
    totals = [
        F.struct(
            F.lit(threshold).alias("threshold_tenths"),
            F.zeroifnull(F.sum(F.col("passed")[i])).alias("section_count"),
            F.count_if(F.col("passed")[i] > 0).alias("note_count"),
        )
        for i, threshold in enumerate(threshold_tenths)
    ]
    return (
        per_note.unionByName(query_ids, allowMissingColumns=True)
        .groupBy("query_id")
        .agg(F.array(*totals).alias("totals"))
        .select("query_id", F.inline("totals"))
    )
