"""Exact (non-approximate) search jobs over the search requests table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.operators.search import adaptive, evaluation, exact, keywords, retrieval
from noteloom.operators.search.adaptive import (
    DEFAULT_THRESHOLD_SCHEDULE,
    ThresholdSchedule,
)
from noteloom.operators.search.exact import HIT_COLUMNS, POOL_SIZE, Corpus
from noteloom.operators.search.requests import (
    check_adaptive_requests,
    check_match_requests,
    embed_questions,
)
from noteloom.operators.sections import DEFAULT_EMBEDDING_CONFIG, EmbeddingConfig
from noteloom.operators.selection import filters_of_kind
from noteloom.plans.common import quarantine_rejects, write_rejects
from noteloom.scaling.scratch import materialize
from noteloom.schemas import (
    DIMENSION,
    NOTES,
    RELATIONSHIPS,
    SAVED_FILTERS,
    SCRATCH_SECTIONS,
    SEARCH_REQUESTS,
    SECTIONS,
)
from noteloom.sources.workspace import Workspace, read_table, read_tables

CALIBRATION_TENTHS = (3, 4, 5, 6, 7, 8)


def _load_search_inputs(
    workspace: Workspace, dimension: int
) -> tuple[Corpus, DataFrame]:
    corpus = Corpus(workspace.read(SECTIONS), workspace.read(NOTES), dimension)
    return corpus, workspace.read(SEARCH_REQUESTS)


def match_notes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each request's top sections above its threshold, optionally filtered by folder.

    To run a single request, use the SQL function `match_notes`, which is registered by
    `exact.register_match_function` and available in `noteloom sql`.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    corpus, requests = _load_search_inputs(workspace, dimension)
    write_rejects(
        workspace, check_match_requests(requests, dimension), "search", "query_id"
    )
    return exact.match(corpus, requests).select(*HIT_COLUMNS)


def search_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = POOL_SIZE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the `count` nearest sections for each request, with no similarity threshold."""
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    return exact.candidates(corpus, requests, count).select(*HIT_COLUMNS)


def score_sections(
    spark: SparkSession, data_dir: str, *, dimension: int = DIMENSION
) -> DataFrame:
    """Score every section against the requests for its folder to find frequently matched sections.

    Returns one row per section that exceeds any request's threshold, with its highest-scoring
    request and the number of requests it matches.
    """
    scored = exact.find_best_request_per_section(
        *_load_search_inputs(Workspace(spark, data_dir), dimension)
    )
    return scored.select("query_id", "section_id", "note_id", "similarity", "requests")


def adaptive_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Lower each request's threshold until enough sections match, or fall back to the top hits."""
    workspace = Workspace(spark, data_dir, store_dir)
    corpus, requests = _load_search_inputs(workspace, dimension)
    write_rejects(
        workspace, check_adaptive_requests(requests, dimension), "search", "query_id"
    )
    hits = adaptive.search(corpus, requests, ladder)
    return hits.select(*HIT_COLUMNS, "final_threshold", "fallback")


def adaptive_search_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scratch: bool = False,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Search sections without joining notes and return full candidate pools with distances.

    Set `scratch` to search the scratch sections table instead.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    corpus = Corpus(
        workspace.read(SCRATCH_SECTIONS if scratch else SECTIONS), None, dimension
    )
    requests = workspace.read(SEARCH_REQUESTS)
    write_rejects(
        workspace, check_adaptive_requests(requests, dimension), "search", "query_id"
    )
    return adaptive.get_detailed_candidate_pool(corpus, requests, ladder).select(
        *HIT_COLUMNS[: HIT_COLUMNS.index("note_title")],
        "distance",
        "similarity",
        "is_result",
        "final_threshold",
    )


def text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    recipe: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
) -> DataFrame:
    """Embed text queries and notes on the fly, run the search, and return hits with snippets."""
    workspace = Workspace(spark, data_dir, store_dir)
    embedded = embed_questions(workspace.read(SEARCH_REQUESTS), recipe.embedder)
    checked = check_adaptive_requests(embedded, recipe.embedder.dimension)
    valid_requests = quarantine_rejects(workspace, checked, "search", "query_id")
    hits = retrieval.search_unembedded_notes(
        workspace.read(NOTES), valid_requests, recipe, ladder
    )
    passage_columns = ["note_id", "section_order", "note_title", "note_path"]
    return hits.select(
        "query_id", "rank", *passage_columns, "similarity", "final_threshold", "snippet"
    )


def search_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Trace each adaptive search: thresholds tried, hits per threshold and candidate pool size."""
    return adaptive.trace(
        *_load_search_inputs(Workspace(spark, data_dir), dimension), ladder
    )


def similarity_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Build a histogram of similarity scores for each adaptive search, in buckets of 0.1."""
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    return adaptive.build_score_histogram(
        adaptive.get_candidate_pool(corpus, requests, ladder)
    )


def hit_snippets(
    spark: SparkSession,
    data_dir: str,
    *,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Format adaptive search hits with a match percentage, a type label and a snippet."""
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    return adaptive.format_hits(adaptive.search(corpus, requests, ladder))


def best_notes_search(
    spark: SparkSession, data_dir: str, *, count: int = 5, dimension: int = DIMENSION
) -> DataFrame:
    """Return each request's top notes rather than sections, so one long note cannot dominate."""
    top_notes = retrieval.find_top_notes(
        *_load_search_inputs(Workspace(spark, data_dir), dimension), count
    )
    return top_notes.select(
        "query_id", "rank", "note_id", "note_title", "section_id", "similarity"
    )


def property_filtered_search(
    spark: SparkSession, data_dir: str, *, count: int = 5, dimension: int = DIMENSION
) -> DataFrame:
    """Run each request once per saved 'property' filter, searching only the matching notes."""
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    filters = filters_of_kind(read_table(spark, data_dir, SAVED_FILTERS), "property")
    top_sections = retrieval.find_top_sections_per_filter(
        corpus, requests, filters, count
    )
    return top_sections.select(
        "query_id", "filter_id", "rank", "section_id", "note_id", "similarity"
    )


def linked_context_search(
    spark: SparkSession,
    data_dir: str,
    *,
    hits: int = 5,
    linked: int = 5,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Expand each request's top hits with the highest-scoring notes linked to or from them."""
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    edges = read_table(spark, data_dir, RELATIONSHIPS)
    results = retrieval.search_with_linked_notes(corpus, requests, edges, hits, linked)
    return results.select("query_id", "note_id", "origin", "section_id", "similarity")


def rag_context_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    token_budget: int = 2000,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Build each request's RAG context from its top passages and sources, within a token budget."""
    hits = exact.candidates(*_load_search_inputs(Workspace(spark, data_dir), dimension))
    return retrieval.pack_context(hits, token_budget)


def keyword_search(
    spark: SparkSession, data_dir: str, *, count: int = POOL_SIZE
) -> DataFrame:
    """Rank sections by BM25 for each query, to catch names and terms that vector search misses."""
    sections, requests = read_tables(spark, data_dir, SECTIONS, SEARCH_REQUESTS)
    ranked = keywords.keyword_search(sections, requests, count)
    return ranked.select("query_id", "rank", "section_id", "score")


def hybrid_search(
    spark: SparkSession, data_dir: str, *, count: int = 10, dimension: int = DIMENSION
) -> DataFrame:
    """Combine each request's vector and keyword rankings using reciprocal rank fusion."""
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    fused = retrieval.fuse_rankings(
        exact.candidates(corpus, requests, described=False),
        keywords.keyword_search(corpus.sections, requests, POOL_SIZE),
        count,
    )
    return fused.select(
        "query_id", "rank", "section_id", "vector_rank", "keyword_rank", "score"
    )


def search_evaluation(
    spark: SparkSession, data_dir: str, *, depth: int = 10, dimension: int = DIMENSION
) -> DataFrame:
    """Evaluate vector, keyword and hybrid search, using phrase matches as relevance labels.

    Each query with a phrase match in some note gets one row per method, with the relevant notes in
    the top `depth` hits, the reciprocal rank of the first relevant hit, and the normalised
    discounted cumulative gain (NDCG).
    """
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    pool_size = max(POOL_SIZE, depth)
    vector_hits = materialize(
        exact.candidates(corpus, requests, pool_size, described=False)
    )
    keyword_hits = materialize(
        keywords.keyword_search(corpus.sections, requests, pool_size)
    )
    rankings = {
        "vector": vector_hits.filter(F.col("rank") <= depth),
        "keyword": keyword_hits.filter(F.col("rank") <= depth),
        "hybrid": retrieval.fuse_rankings(vector_hits, keyword_hits, depth),
    }
    relevant_notes = evaluation.find_phrase_matches(
        requests, corpus.sections, corpus.notes
    )
    return evaluation.evaluate_rankings(
        relevant_notes, rankings, corpus.sections, depth
    )


def threshold_calibration(
    spark: SparkSession, data_dir: str, *, dimension: int = DIMENSION
) -> DataFrame:
    """Count the sections and notes above each candidate threshold, per request."""
    corpus, requests = _load_search_inputs(Workspace(spark, data_dir), dimension)
    return retrieval.threshold_counts(corpus, requests, CALIBRATION_TENTHS)
