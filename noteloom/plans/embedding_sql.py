"""SQL equivalents of the jobs in `embedding`, excluding those that use subword tokens."""

from noteloom.plans.common_sql import (
    DECODED_FILES,
    RUN_TIME,
    TOKEN,
    WORD,
    hashed_vectors,
    regex_matches,
    usable,
)


def _size_columns_sql(text_expr: str) -> str:
    return f"""len({regex_matches(text_expr, WORD)})::INT AS word_count,
        length({text_expr})::INT AS character_count, len({regex_matches(text_expr, TOKEN)})::INT AS token_count"""


def _chunks_sql(notes_table: str) -> str:
    return f"""
        SELECT id AS note_id, ((i - 1) // width + 1)::INT AS section_order,
            string_agg(token, '' ORDER BY i) AS raw_content, count(*)::INT AS token_count
        FROM (
            SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i,
                if(n > 1000 AND n % 1000 BETWEEN 1 AND 399, n // greatest(n // 1000, 1), 1000)
                    AS width
            FROM (SELECT id, {regex_matches("content", TOKEN)} AS tokens, len(tokens) AS n FROM {notes_table}))
        GROUP BY ALL"""


def _sections_sql(notes_table: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT id AS note_id, 0 AS section_order, 'title' AS type, title AS raw_content
            FROM {notes_table}
            UNION ALL
            SELECT note_id, section_order, 'content', raw_content FROM ({_chunks_sql(notes_table)}))
        WHERE regexp_matches(raw_content, '{WORD}')"""


def _embeddings_sql(notes_table: str) -> str:
    return f"""
        WITH cut AS ({_sections_sql(notes_table)})
        SELECT cut.*, {_size_columns_sql("raw_content")}, vector AS embedding
        FROM cut JOIN ({hashed_vectors("SELECT raw_content FROM cut")}) ON text = raw_content"""


TOKEN_CHUNKS = _chunks_sql("notes")

NOTE_SECTIONS = _sections_sql("notes")

EMBEDDINGS_BUILD = _embeddings_sql("notes")

TEXT_STATS = f"""
    SELECT id AS note_id, {_size_columns_sql("whole")}
    FROM (SELECT id, coalesce(content, '') AS whole FROM notes)"""

SCRATCH_EMBEDDINGS = f"""
    WITH loose AS (
        SELECT file_path AS id, split_part(file_path, '/', -1) AS title, content
        FROM ({DECODED_FILES}) ANTI JOIN notes USING (file_path)
        WHERE NOT contains(content, chr(0)))
    SELECT note_id AS file_path, * EXCLUDE (note_id) FROM ({_embeddings_sql("loose")})"""

EMBEDDINGS_REFRESH = f"""
    WITH due AS (
        SELECT n.id FROM notes n LEFT JOIN note_embeddings s ON s.note_id = n.id
        GROUP BY n.id, n.file_modified_at
        HAVING max(s.created_at) IS NULL OR n.file_modified_at > max(s.created_at))
    SELECT id AS kept_id, note_id, type, section_order, raw_content, token_count, created_at
    FROM note_embeddings WHERE note_id NOT IN (FROM due)
    UNION ALL
    SELECT NULL, note_id, type, section_order, raw_content, token_count, {RUN_TIME}
    FROM ({EMBEDDINGS_BUILD}) WHERE note_id IN (FROM due)"""

EMBEDDINGS_CLEAR = (
    "SELECT count(*) AS rows_deleted, 0::BIGINT AS rows_left FROM note_embeddings"
)

REEMBED_SECTIONS = f"""
    SELECT id AS section_id, note_id, vector AS embedding, created_at, {RUN_TIME} AS updated_at
    FROM note_embeddings
    LEFT JOIN ({hashed_vectors("SELECT raw_content FROM note_embeddings")}) ON text = raw_content"""

QUESTION_VECTORS = f"""
    SELECT query_id, vector AS embedding
    FROM search_requests
    LEFT JOIN ({hashed_vectors("SELECT query_text FROM search_requests")}) ON text = query_text"""

EMBED_TEXTS = f"""
    SELECT 'section' AS item_kind, section_id AS item_key, embedding FROM ({REEMBED_SECTIONS})
    UNION ALL
    SELECT 'question', query_id::VARCHAR, embedding FROM ({QUESTION_VECTORS})"""

NOTE_VECTORS = f"""
    WITH means AS (
        SELECT note_id, i, count(*) AS sections, avg(x::DOUBLE) AS x
        FROM (
            SELECT note_id, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS i
            FROM note_embeddings
            WHERE {usable("embedding")} AND note_id IN (SELECT id FROM notes))
        GROUP BY ALL)
    SELECT note_id, sections, list_transform(mean, lambda x: x / norm) AS embedding
    FROM (
        SELECT note_id, sections, list(x ORDER BY i) AS mean, sqrt(sum(x * x)) AS norm
        FROM means GROUP BY ALL)
    WHERE norm > 0"""
