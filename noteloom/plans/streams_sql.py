"""Reference SQL for the final outputs of the jobs in `streams`, computed over the full input."""

from noteloom.plans.common_sql import top_folder
from noteloom.plans.searching_sql import ADAPTIVE_SEARCH, MATCH_NOTES

_SAVES = """
    SELECT DISTINCT version_id, file_path, file_modified_at, received_at
    FROM file_versions WHERE ends_with(file_path, '.md')"""

STREAM_EDIT_ACTIVITY = f"""
    SELECT make_timestamp(epoch_us(file_modified_at))::DATE AS edit_date,
        {top_folder("file_path")} AS top_folder,
        count(*) AS saves, count(DISTINCT file_path) AS notes_edited,
        count(*) FILTER (received_at > file_modified_at + INTERVAL 1 HOUR) AS late_saves
    FROM ({_SAVES}) GROUP BY ALL"""

STREAM_EDIT_SESSIONS = f"""
    WITH paused AS (
        SELECT *, file_modified_at > lag(file_modified_at) OVER saved + INTERVAL 30 MINUTE AS pause
        FROM ({_SAVES})
        WINDOW saved AS (PARTITION BY file_path ORDER BY file_modified_at, version_id)),
    numbered AS (
        SELECT *, count(*) FILTER (pause) OVER saved AS pauses FROM paused
        WINDOW saved AS (PARTITION BY file_path ORDER BY file_modified_at, version_id))
    SELECT file_path, min(file_modified_at) AS session_start, max(file_modified_at) AS session_end,
        count(*) AS saves, last(version_id ORDER BY file_modified_at, version_id) AS last_version_id
    FROM numbered GROUP BY file_path, pauses"""

STREAM_SEARCH = f"""
    SELECT query_id, rank, section_id, note_id, similarity, final_threshold, asked_at
    FROM ({ADAPTIVE_SEARCH}) JOIN search_requests USING (query_id)"""

STREAM_STANDING_SEARCHES = f"""
    SELECT query_id, rank, section_id, s.note_id, similarity, created_at
    FROM ({MATCH_NOTES}) JOIN note_embeddings s ON s.id = section_id"""
