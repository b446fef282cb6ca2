"""SQL equivalents of the jobs in `graph`, excluding the iterative algorithms."""

from noteloom.plans.common_sql import GRAPH_EDGES, top_folder
from noteloom.plans.embedding_sql import NOTE_VECTORS

NOTE_DEGREES = f"""
    WITH edges AS ({GRAPH_EDGES})
    SELECT *, notes_out + notes_in = 0 AS isolated
    FROM (
        SELECT n.id AS note_id,
            (SELECT count(*) FROM relationships WHERE start_node_id = n.id) AS links_out,
            (SELECT count(*) FROM relationships WHERE start_node_id = n.id AND end_node_id IS NULL)
                AS links_dangling,
            (SELECT count(*) FROM relationships WHERE end_node_id = n.id) AS links_in,
            (SELECT count(*) FROM edges WHERE start_node_id = n.id) AS notes_out,
            (SELECT count(*) FROM edges WHERE end_node_id = n.id) AS notes_in
        FROM notes n)"""

FOLDER_LINK_MATRIX = f"""
    SELECT *, edges / sum(edges) OVER (PARTITION BY from_folder) AS share
    FROM (
        SELECT {top_folder("a.file_path")} AS from_folder, {top_folder("b.file_path")} AS to_folder,
            count(*) AS edges, count(DISTINCT a.id) AS source_notes
        FROM ({GRAPH_EDGES}) JOIN notes a ON a.id = start_node_id JOIN notes b ON b.id = end_node_id
        GROUP BY ALL)"""

LINK_SIMILARITY = f"""
    WITH vectors AS ({NOTE_VECTORS})
    SELECT start_node_id, end_node_id, link_count,
        round(list_dot_product(a.embedding, b.embedding), 6) AS cosine
    FROM ({GRAPH_EDGES})
    LEFT JOIN vectors a ON a.note_id = start_node_id
    LEFT JOIN vectors b ON b.note_id = end_node_id"""

CO_CITED_NOTES = f"""
    WITH edges AS (
        SELECT *, count(*) OVER (PARTITION BY end_node_id) AS citers FROM ({GRAPH_EDGES}))
    SELECT a.end_node_id AS note_a, b.end_node_id AS note_b, count(*) AS common_citers,
        count(*) / (a.citers + b.citers - count(*)) AS jaccard
    FROM edges a JOIN edges b ON a.start_node_id = b.start_node_id AND a.end_node_id < b.end_node_id
    GROUP BY note_a, note_b, a.citers, b.citers HAVING count(*) >= 2"""
