"""Reference SQL for the outputs of the jobs in `searching`."""

from noteloom.plans.common_sql import in_folder, terms, usable
from noteloom.plans.embedding_sql import EMBEDDINGS_BUILD, QUESTION_VECTORS

_IN_FOLDER = in_folder("note_path", "folder_path")
_SECTION_COLUMNS = (
    "query_id, rank, section_id, note_id, raw_content, section_type, section_order"
)
_HIT_COLUMNS = f"{_SECTION_COLUMNS}, note_title, note_path, similarity"
_SNIPPET = (
    "if(length(raw_content) > 300, raw_content[:297] || '...', raw_content) AS snippet"
)

_THRESHOLDS = """
    WITH RECURSIVE ladder AS (
        SELECT 1 AS attempt, 0.8::DOUBLE AS threshold
        UNION ALL
        SELECT attempt + 1, threshold - 0.1::DOUBLE FROM ladder
        WHERE threshold - 0.1::DOUBLE >= 0.3::DOUBLE)
    FROM ladder"""


def _similarity_scores_sql(
    requests: str = "search_requests", sections: str = "note_embeddings"
) -> str:
    """Build SQL that scores all request-section pairs. `note_path` is null for orphan sections."""
    return f"""
        SELECT q.* EXCLUDE (query_text, query_embedding), s.id AS section_id, s.note_id,
            s.raw_content, s.type AS section_type, s.section_order, s.token_count,
            n.title AS note_title, n.file_path AS note_path,
            list_distance(s.embedding::DOUBLE[], q.query_embedding::DOUBLE[]) AS distance,
            round(1 - distance, 6) AS similarity
        FROM (FROM {requests} WHERE {usable("query_embedding")}) q,
            (FROM {sections} WHERE {usable("embedding")}) s LEFT JOIN notes n ON n.id = s.note_id"""


def _top_k_sql(
    subquery: str, k: str | int, order_by: str = "similarity DESC, section_id"
) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY {order_by})::INT AS rank
        FROM ({subquery}) QUALIFY rank <= {k}"""


def _adaptive_threshold_sql(candidates_sql: str) -> str:
    return f"""
        WITH pool AS (
            FROM ({candidates_sql}) WHERE coalesce(min_results, 1) >= 1 AND coalesce(max_results, 5) >= 1),
        passed AS (
            SELECT query_id, threshold FROM pool JOIN ({_THRESHOLDS}) ON similarity >= threshold
            GROUP BY query_id, threshold, min_results HAVING count(*) >= coalesce(min_results, 1))
        SELECT pool.*, coalesce(reached, 0.20000000000000015e0) AS final_threshold,
            reached IS NULL AS fallback,
            rank <= coalesce(max_results, 5) AND coalesce(similarity >= reached, true) AS is_result
        FROM pool
        LEFT JOIN (SELECT query_id, max(threshold) AS reached FROM passed GROUP BY ALL)
            USING (query_id)"""


def _best_per_note_sql(subquery: str) -> str:
    return f"""
        FROM ({subquery}) QUALIFY 1 = row_number()
            OVER (PARTITION BY query_id, note_id ORDER BY similarity DESC, section_id)"""


_GLOBAL_SCORES = f"FROM ({_similarity_scores_sql()}) WHERE note_path IS NOT NULL"
_FOLDER_SCORES = f"FROM ({_similarity_scores_sql()}) WHERE {_IN_FOLDER}"
_CANDIDATE_POOLS = _adaptive_threshold_sql(_top_k_sql(_FOLDER_SCORES, 50))
_ABOVE_THRESHOLD = f"FROM ({_FOLDER_SCORES}) WHERE similarity > match_threshold"

SCORE_SECTIONS = f"""
    SELECT query_id, section_id, note_id, similarity,
        count(*) OVER (PARTITION BY section_id) AS requests
    FROM ({_ABOVE_THRESHOLD})
    QUALIFY row_number() OVER (PARTITION BY section_id ORDER BY similarity DESC, query_id) = 1"""

MATCH_NOTES = f"SELECT {_HIT_COLUMNS} FROM ({_top_k_sql(_ABOVE_THRESHOLD, 'least(match_count, 200)')})"

SEARCH_CANDIDATES = f"SELECT {_HIT_COLUMNS} FROM ({_top_k_sql(_GLOBAL_SCORES, 50)})"

ADAPTIVE_SEARCH = f"SELECT {_HIT_COLUMNS}, final_threshold, fallback FROM ({_CANDIDATE_POOLS}) WHERE is_result"

ADAPTIVE_SEARCH_SECTIONS = f"""
    SELECT {_SECTION_COLUMNS}, round(distance, 6) AS distance, similarity, is_result, final_threshold
    FROM ({_adaptive_threshold_sql(_top_k_sql(_similarity_scores_sql(), 50))})"""

_TEXT_CANDIDATE_POOLS = _top_k_sql(
    f"FROM ({_similarity_scores_sql('questions', 'passages')}) WHERE {_IN_FOLDER}",
    50,
    "similarity DESC, note_id, section_order",
)

TEXT_SEARCH = f"""
    WITH passages AS MATERIALIZED (SELECT *, NULL AS id FROM ({EMBEDDINGS_BUILD})),
    questions AS MATERIALIZED (
        SELECT r.* REPLACE (e.embedding AS query_embedding)
        FROM search_requests r JOIN ({QUESTION_VECTORS}) e USING (query_id))
    SELECT query_id, rank, note_id, section_order, note_title, note_path, similarity,
        final_threshold, {_SNIPPET}
    FROM ({_adaptive_threshold_sql(_TEXT_CANDIDATE_POOLS)}) WHERE is_result"""

SEARCH_TRACE = f"""
    SELECT r.query_id, attempt, threshold, count(*) FILTER (similarity >= threshold)::INT AS hits,
        count(similarity)::INT AS pool_size,
        coalesce(max(p.final_threshold), 0.20000000000000015e0) AS final_threshold
    FROM search_requests r LEFT JOIN ({_CANDIDATE_POOLS}) p USING (query_id), ({_THRESHOLDS})
    WHERE {usable("query_embedding")}
        AND coalesce(r.min_results, 1) >= 1 AND coalesce(r.max_results, 5) >= 1
        AND threshold >= coalesce(p.final_threshold, 0.2)
    GROUP BY ALL"""

SIMILARITY_HISTOGRAM = f"""
    SELECT query_id, trunc(round(similarity::DECIMAL(18, 6), 2) * 10)::INT AS bucket_tenths,
        count(*) AS pool_count, count(*) FILTER (is_result) AS hit_count
    FROM ({_CANDIDATE_POOLS}) GROUP BY ALL"""

HIT_SNIPPETS = f"""
    SELECT query_id, rank, note_title, note_path,
        round(similarity::DECIMAL(18, 6) * 100, 1)::DOUBLE AS match_percent,
        upper(section_type[:1]) || lower(section_type[2:]) AS type_label, {_SNIPPET}
    FROM ({ADAPTIVE_SEARCH})"""

BEST_NOTES_SEARCH = f"""
    SELECT query_id, rank, note_id, note_title, section_id, similarity
    FROM ({_top_k_sql(_best_per_note_sql(_FOLDER_SCORES), 5, "similarity DESC, note_id")})"""

_TOP_LINKED_NOTES = _top_k_sql(
    "FROM per_note SEMI JOIN around USING (query_id, note_id)",
    5,
    "similarity DESC, note_id",
)

LINKED_CONTEXT_SEARCH = f"""
    WITH per_note AS ({_best_per_note_sql(_GLOBAL_SCORES)}),
    seeds AS (SELECT DISTINCT query_id, note_id FROM ({_top_k_sql(_GLOBAL_SCORES, 5)})),
    around AS (
        SELECT query_id, end_node_id AS note_id
        FROM seeds JOIN relationships ON start_node_id = seeds.note_id
        UNION
        SELECT query_id, start_node_id FROM seeds JOIN relationships ON end_node_id = seeds.note_id
        EXCEPT FROM seeds)
    SELECT query_id, note_id, 'hit' AS origin, section_id, similarity
    FROM per_note SEMI JOIN seeds USING (query_id, note_id)
    UNION ALL
    SELECT query_id, note_id, 'linked', section_id, similarity FROM ({_TOP_LINKED_NOTES})"""

RAG_CONTEXT_PACK = f"""
    WITH different AS (
        FROM ({_top_k_sql(_GLOBAL_SCORES, 50)}) WHERE section_type = 'content' AND token_count > 0
        QUALIFY rank = min(rank) OVER (PARTITION BY query_id, raw_content))
    SELECT query_id, count(*)::INT AS passages, sum(token_count)::BIGINT AS total_tokens,
        list(section_id ORDER BY rank) AS section_ids,
        string_agg('[' || note_path || ']' || chr(10) || raw_content, repeat(chr(10), 2)
            ORDER BY rank) AS context_text
    FROM (
        FROM different QUALIFY sum(token_count) OVER (PARTITION BY query_id ORDER BY rank) <= 2000)
    GROUP BY ALL"""

_KEYWORD_SCORES = f"""
    WITH documents AS (SELECT id, {terms("raw_content")} AS words FROM note_embeddings),
    postings AS (
        SELECT id, size, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
        FROM (SELECT id, len(words) AS size, unnest(words) AS term FROM documents)
        GROUP BY id, size, term),
    asked AS (SELECT DISTINCT query_id, unnest({terms("query_text")}) AS term FROM search_requests)
    SELECT query_id, id AS section_id,
        round(sum(ln(1 + (total - n + 0.5) / (n + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / average))), 6) AS score
    FROM asked JOIN postings USING (term),
        (SELECT count(*) AS total, avg(len(words)) AS average FROM documents)
    GROUP BY ALL"""

KEYWORD_SEARCH = f"""
    SELECT query_id, rank, section_id, score
    FROM ({_top_k_sql(_KEYWORD_SCORES, 50, "score DESC, section_id")})"""

_FUSED_SCORES = f"""
    WITH v AS ({SEARCH_CANDIDATES}), k AS ({KEYWORD_SEARCH})
    SELECT query_id, section_id, v.rank AS vector_rank, k.rank AS keyword_rank,
        round(coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0), 9) AS score
    FROM v FULL JOIN k USING (query_id, section_id)"""

HYBRID_SEARCH = f"""
    SELECT query_id, rank, section_id, vector_rank, keyword_rank, score
    FROM ({_top_k_sql(_FUSED_SCORES, 10, "score DESC, section_id")})"""

THRESHOLD_CALIBRATION = f"""
    SELECT query_id, tenths::INT AS threshold_tenths,
        count(*) FILTER (similarity > tenths / 10) AS section_count,
        count(DISTINCT note_id) FILTER (similarity > tenths / 10) AS note_count
    FROM search_requests LEFT JOIN ({_GLOBAL_SCORES}) USING (query_id), range(3, 9) t(tenths)
    WHERE {usable("query_embedding")}
    GROUP BY ALL"""
