"""Reference SQL for `browsing` jobs, except those with approximations or arbitrarily nested JSON."""

from noteloom.plans.common_sql import (
    NOTE_TITLE_LOOKUP,
    in_folder,
    top_folder,
    trim_whitespace,
    usable,
)

_PROPERTIES = """
    SELECT n.id, n.file_path, entry.key, entry.value, entry.type
    FROM (SELECT * FROM notes WHERE try(json_type(properties)) = 'OBJECT') n,
        json_each(n.properties) entry"""

NOTES_IN_FOLDER = f"""
    SELECT filter_id, id AS note_id, file_path FROM saved_filters, notes
    WHERE filter_kind = 'folder' AND {in_folder("file_path", "folder_path")}"""

NOTES_BY_PATH = """
    SELECT filter_id, id AS note_id, file_path, len(parts)::INT AS depth
    FROM saved_filters, (SELECT *, array_pop_back(split(file_path, '/')) AS parts FROM notes)
    WHERE filter_kind = 'path'
        AND coalesce(exact_path = file_path, true)
        AND coalesce(path_depth = len(parts), true)
        AND CASE WHEN dir_name IS NULL THEN true
            WHEN dir_level IS NULL THEN list_contains(parts, dir_name)
            ELSE dir_level >= 1 AND parts[dir_level] = dir_name END"""

NOTES_BY_TITLE = f"""
    SELECT DISTINCT request_id, o.id AS note_id, o.title, o.file_path, o.content
    FROM note_requests r LEFT JOIN ({NOTE_TITLE_LOOKUP}) o ON o.title_key = lower({trim_whitespace("r.title")})
    WHERE request_kind = 'lookup'"""

SECTIONS_BY_NOTE = """
    SELECT id AS section_id, s.note_id, type, section_order, raw_content, token_count
    FROM note_embeddings s SEMI JOIN note_requests r
        ON request_kind = 'inspect' AND r.note_id = s.note_id
            AND coalesce(section_type = type, true)"""

NOTE_NEIGHBORS = """
    SELECT * FROM (
        SELECT id AS relationship_id, 'out' AS direction, start_node_id AS note_id,
            end_node_id AS neighbor_id, end_node_title AS neighbor_title, context, section
        FROM relationships
        UNION ALL
        SELECT id, 'in', end_node_id, start_node_id, start_node_title, context, section
        FROM relationships)
    WHERE note_id IN (SELECT note_id FROM note_requests WHERE request_kind = 'inspect')"""

RANDOM_NOTES = """
    SELECT row_number() OVER (ORDER BY md5('42' || id), id)::INT AS draw,
        id AS note_id, file_path, title, content
    FROM notes QUALIFY draw <= 25"""

FOLDER_ROLLUP = """
    SELECT if(level = 0, '', array_to_string(parts[:level], '/') || '/') AS folder,
        level::INT AS depth, count(*) FILTER (level = len(parts) - 1) AS direct_notes,
        count(*) AS total_notes, coalesce(sum(characters), 0)::BIGINT AS total_characters,
        max(file_modified_at) AS last_modified
    FROM (
        SELECT split(file_path, '/') AS parts, unnest(range(len(parts))) AS level,
            length(content) AS characters, file_modified_at
        FROM notes)
    GROUP BY ALL"""

PROPERTY_PROFILE = f"""
    SELECT key AS property_key,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS value_type,
        count(*) AS note_count, count(*) / sum(count(*)) OVER (PARTITION BY key) AS key_share,
        min(file_path) AS example_path
    FROM ({_PROPERTIES}) GROUP BY key, value_type"""

TAG_PAIRS = f"""
    WITH tagged AS (
        SELECT DISTINCT id, lower(item ->> '$') AS tag
        FROM (
            SELECT id, unnest(if(type = 'ARRAY', json_extract(value, '$[*]'), [value])) AS item
            FROM ({_PROPERTIES}) WHERE key = 'tags')
        WHERE json_type(item) = 'VARCHAR'),
    counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM tagged)
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS note_count,
        count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.uses * b.uses) AS lift
    FROM counted a JOIN counted b ON a.id = b.id AND a.tag <= b.tag
    GROUP BY a.tag, b.tag, a.uses, b.uses"""

EMBEDDING_COVERAGE = f"""
    SELECT {top_folder("file_path")} AS top_folder, count(*) AS note_count,
        count(*) FILTER (good > 0) AS searchable_notes,
        count(*) FILTER (good > 0 AND chunks = 0) AS title_only_notes,
        count(*) FILTER (file_modified_at > embedded_at) AS stale_notes,
        sum(good)::BIGINT AS usable_sections, sum(bad)::BIGINT AS unusable_sections
    FROM (
        SELECT n.file_path, n.file_modified_at, count(*) FILTER (ok) AS good,
            count(*) FILTER (NOT ok) AS bad, count(*) FILTER (ok AND type = 'content') AS chunks,
            max(created_at) FILTER (ok) AS embedded_at
        FROM notes n
        LEFT JOIN (SELECT *, {usable("embedding")} AS ok FROM note_embeddings) s ON note_id = n.id
        GROUP BY ALL)
    GROUP BY ALL"""
