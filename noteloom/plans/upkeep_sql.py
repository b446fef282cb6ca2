"""Reference SQL for the outputs of the jobs in `upkeep`."""

from noteloom.plans.common_sql import RUN_TIME, usable


def _latest(column: str) -> str:
    return f"last({column} ORDER BY issued_at, update_id) FILTER ({column} IS NOT NULL) AS {column}"


_AUDIT_COLUMNS = f"""coalesce(u.applied, 0) AS updates_applied, t.created_at,
    if(u.applied IS NULL, t.updated_at, {RUN_TIME}) AS updated_at"""

APPLY_SECTION_UPDATES = f"""
    SELECT t.id AS section_id, coalesce(u.raw_content, t.raw_content) AS raw_content,
        u.embedding AS new_embedding, {_AUDIT_COLUMNS}
    FROM note_embeddings t LEFT JOIN (
        SELECT section_id, {_latest("raw_content")}, {_latest("embedding")},
            count(DISTINCT update_id) AS applied
        FROM section_updates s WHERE s.embedding IS NULL OR {usable("s.embedding")}
        GROUP BY ALL) u ON u.section_id = t.id"""

APPLY_LINK_UPDATES = f"""
    SELECT t.id AS relationship_id,
        coalesce(u.relationship_type, t.relationship_type) AS relationship_type,
        coalesce(u.end_node_id, t.end_node_id) AS end_node_id, {_AUDIT_COLUMNS}
    FROM relationships t LEFT JOIN (
        SELECT relationship_id, {_latest("relationship_type")}, {_latest("end_node_id")},
            count(DISTINCT update_id) AS applied
        FROM link_updates l WHERE l.end_node_id IS NULL OR l.end_node_id IN (SELECT id FROM notes)
        GROUP BY ALL) u ON u.relationship_id = t.id"""

CASCADE_DELETE = """
    WITH gone AS (
        SELECT id FROM notes
        WHERE id IN (SELECT note_id FROM note_requests WHERE request_kind = 'delete'))
    SELECT 'notes' AS table_name, id AS row_id FROM notes ANTI JOIN gone USING (id)
    UNION ALL
    SELECT 'note_embeddings', s.id FROM note_embeddings s ANTI JOIN gone ON gone.id = s.note_id
    UNION ALL
    SELECT 'relationships', r.id FROM relationships r
    ANTI JOIN gone a ON a.id = r.start_node_id ANTI JOIN gone b ON b.id = r.end_node_id"""

PRUNE_MISSING_NOTES = """
    WITH gone AS (SELECT id, file_path FROM notes ANTI JOIN vault_files USING (file_path))
    SELECT id AS note_id, file_path,
        (SELECT count(*) FROM note_embeddings s WHERE s.note_id = g.id) AS sections_removed,
        (SELECT count(*) FROM relationships WHERE start_node_id = g.id) AS links_removed,
        (SELECT count(*) FROM relationships
            WHERE end_node_id = g.id AND start_node_id NOT IN (SELECT id FROM gone)
        ) AS backlinks_removed
    FROM gone g"""

RELATIONSHIPS_COMPACT = """
    SELECT id AS relationship_id, start_node_id, end_node_id, end_node_title, created_at
    FROM relationships
    QUALIFY rank() OVER (PARTITION BY start_node_id ORDER BY created_at DESC NULLS LAST) = 1"""

EMBEDDINGS_COMPACT = """
    SELECT id AS section_id, note_id, type, section_order, created_at,
        count(*) OVER copies - 1 AS copies_removed
    FROM note_embeddings
    WINDOW copies AS (PARTITION BY note_id, type, section_order)
    QUALIFY row_number() OVER (copies ORDER BY created_at DESC NULLS LAST, id) = 1"""

CONSTRAINT_VIOLATIONS = f"""
    SELECT 'notes' AS table_name, id AS row_id, 'duplicate_id' AS rule FROM notes
    QUALIFY count(id) OVER (PARTITION BY id) > 1
    UNION SELECT 'notes', id, 'duplicate_path' FROM notes
    QUALIFY count(file_path) OVER (PARTITION BY file_path) > 1
    UNION SELECT 'notes', id, 'null_required' FROM notes WHERE id || file_path IS NULL
    UNION SELECT 'note_embeddings', id, 'duplicate_id' FROM note_embeddings
    QUALIFY count(id) OVER (PARTITION BY id) > 1
    UNION SELECT 'note_embeddings', id, 'null_required' FROM note_embeddings
    WHERE id || note_id || type || raw_content IS NULL
    UNION SELECT 'note_embeddings', s.id, 'orphan_note'
    FROM note_embeddings s ANTI JOIN notes n ON n.id = note_id WHERE note_id IS NOT NULL
    UNION SELECT 'note_embeddings', id, 'bad_vector' FROM note_embeddings
    WHERE embedding IS NOT NULL AND NOT {usable("embedding")}
    UNION SELECT 'relationships', id, 'duplicate_id' FROM relationships
    QUALIFY count(id) OVER (PARTITION BY id) > 1
    UNION SELECT 'relationships', id, 'null_required' FROM relationships
    WHERE id || start_node_id || start_node_title || end_node_title IS NULL
    UNION SELECT 'relationships', r.id, 'orphan_start'
    FROM relationships r ANTI JOIN notes n ON n.id = start_node_id WHERE start_node_id IS NOT NULL
    UNION SELECT 'relationships', r.id, 'orphan_end'
    FROM relationships r ANTI JOIN notes n ON n.id = end_node_id WHERE end_node_id IS NOT NULL"""
