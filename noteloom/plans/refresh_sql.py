"""SQL equivalents of the jobs in `refresh`, excluding those that parse YAML."""

from noteloom.plans.embedding_sql import NOTE_SECTIONS
from noteloom.plans.linking_sql import RELATIONSHIPS_BUILD

RUN_COUNTS = f"""
    WITH edges AS ({RELATIONSHIPS_BUILD}), sections AS ({NOTE_SECTIONS})
    SELECT 'notes_processed' AS metric, count(*) AS total FROM notes
    UNION ALL SELECT 'notes_empty', count(*) FROM notes WHERE coalesce(content, '') = ''
    UNION ALL SELECT 'edges', count(*) FROM edges
    UNION ALL SELECT 'edges_resolved', count(end_node_id) FROM edges
    UNION ALL SELECT 'edges_dangling', count(*) FROM edges WHERE end_node_id IS NULL
    UNION ALL SELECT 'title_sections', count(*) FROM sections WHERE type = 'title'
    UNION ALL SELECT 'content_chunks', count(*) FROM sections WHERE type = 'content'"""
