"""SQL equivalents of the jobs in `linking`."""

from noteloom.plans.common_sql import (
    DECODED_FILES,
    RUN_TIME,
    SPACE,
    NOTE_TITLE_LOOKUP,
    regex_matches,
    terms,
    trim_whitespace,
)

_LINK_PATTERN = r"\[\[([^\]]+)\]\]"
_HEADING_PATTERN = f"(?m)^#{{1,6}}{SPACE}*(.+)$"
_TARGET = trim_whitespace("split_part(split_part(found[3:-3], '|', 1), '#', 1)")


def _matches_with_offsets_sql(pattern: str) -> str:
    """Build SQL returning the note `id`, text (`found`) and offset (`start`) of each match."""
    return f"""
        SELECT id, found,
            (sum(length(gap) + length(found)) OVER (PARTITION BY id ORDER BY i) - length(found))
                ::INT AS start
        FROM (
            SELECT id, unnest(hits) AS found, unnest(gaps) AS gap, generate_subscripts(hits, 1) AS i
            FROM (
                SELECT id, {regex_matches("content", pattern)} AS hits,
                    regexp_split_to_array(content, '{pattern}') AS gaps
                FROM notes))
        WHERE found IS NOT NULL"""


NOTE_HEADINGS = f"""
    SELECT id AS note_id, start AS heading_start,
        {trim_whitespace(f"regexp_extract(found, '{_HEADING_PATTERN}', 1)")} AS heading
    FROM ({_matches_with_offsets_sql(_HEADING_PATTERN)})"""

_LINK_CONTEXT = (
    "replace(content[greatest(start - 49, 1):start + length(found) + 50], chr(10), ' ')"
)

_LINKS = f"""
    SELECT l.*, coalesce(h.heading, 'No Section') AS section,
        o.id AS end_node_id, coalesce(o.title, l.target) AS end_node_title
    FROM (
        SELECT id AS start_node_id, title AS start_node_title, start AS match_start,
            {_TARGET} AS target, {trim_whitespace(_LINK_CONTEXT)} AS context
        FROM ({_matches_with_offsets_sql(_LINK_PATTERN)}) JOIN notes USING (id)
        WHERE target <> '') l
    ASOF LEFT JOIN ({NOTE_HEADINGS}) h
        ON h.note_id = l.start_node_id AND h.heading_start <= l.match_start
    LEFT JOIN ({NOTE_TITLE_LOOKUP}) o ON o.title_key = lower(l.target)"""

NOTE_LINKS = f"SELECT start_node_id, match_start, target FROM ({_LINKS})"

LINK_CONTEXTS = f"SELECT start_node_id, match_start, target, context FROM ({_LINKS})"

LINK_SECTIONS = f"SELECT start_node_id, match_start, target, section FROM ({_LINKS})"

RESOLVE_LINKS = f"""
    SELECT start_node_id, match_start, target, end_node_id, end_node_title FROM ({_LINKS})"""

RELATIONSHIPS_BUILD = f"""
    SELECT start_node_id, match_start, start_node_title, end_node_id, end_node_title,
        'default' AS relationship_type, context, section
    FROM ({_LINKS}) WHERE start_node_title IS NOT NULL"""

RELATIONSHIPS_FOR_TITLES = f"""
    WITH picked AS (
        SELECT o.id FROM note_requests r
        JOIN ({NOTE_TITLE_LOOKUP}) o ON o.title_key = lower({trim_whitespace("r.title")})
        WHERE r.request_kind = 'relink')
    SELECT id AS kept_id, * EXCLUDE (id) FROM relationships
    WHERE start_node_id NOT IN (FROM picked)
    UNION ALL
    SELECT NULL, * EXCLUDE (match_start), {RUN_TIME}, {RUN_TIME} FROM ({RELATIONSHIPS_BUILD})
    WHERE start_node_id IN (FROM picked)"""

RELINK_DANGLING = f"""
    SELECT r.id AS relationship_id, r.start_node_id, o.id AS end_node_id, o.title AS end_node_title,
        r.created_at, {RUN_TIME} AS updated_at
    FROM relationships r JOIN ({NOTE_TITLE_LOOKUP}) o ON o.title_key = lower(r.end_node_title)
    WHERE r.end_node_id IS NULL"""

RELATED_TITLES = f"""
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY target)::INT AS position
    FROM (
        SELECT DISTINCT file_path, {_TARGET} AS target
        FROM (SELECT file_path, unnest({regex_matches("content", _LINK_PATTERN)}) AS found FROM ({DECODED_FILES}))
        WHERE ends_with(file_path, '.md') AND target <> '')"""

RELATIONSHIPS_DRIFT = f"""
    WITH in_text AS (
        SELECT start_node_id AS note_id, lower(end_node_title) AS target, count(*) AS n
        FROM ({RELATIONSHIPS_BUILD}) GROUP BY ALL),
    in_store AS (
        SELECT start_node_id AS note_id, lower(end_node_title) AS target, count(*) AS n
        FROM relationships WHERE start_node_id IN (SELECT id FROM notes) GROUP BY ALL)
    SELECT note_id, target, if(s.n IS NULL, 'added', 'removed') AS change_kind,
        coalesce(t.n, s.n) AS occurrences
    FROM in_text t FULL JOIN in_store s USING (note_id, target)
    WHERE t.n IS NULL OR s.n IS NULL"""

DANGLING_TARGETS = """
    SELECT lower(end_node_title) AS target,
        first(end_node_title ORDER BY uses DESC, end_node_title) AS spelling,
        count(*) AS link_count, count(DISTINCT start_node_id) AS source_notes,
        min(created_at) AS first_seen
    FROM (
        SELECT *, count(*) OVER (PARTITION BY end_node_title) AS uses
        FROM relationships WHERE end_node_id IS NULL) r
    ANTI JOIN notes n ON lower(n.title) = lower(r.end_node_title)
    GROUP BY ALL"""

AMBIGUOUS_TITLES = """
    SELECT id AS note_id, file_path, lower(title) AS title_key, count(*) OVER same AS group_size,
        arg_min(id, file_path) OVER same AS winner_id
    FROM notes WHERE title IS NOT NULL
    WINDOW same AS (PARTITION BY lower(title))
    QUALIFY group_size > 1"""

UNLINKED_MENTIONS = f"""
    WITH phrases AS (
        SELECT {terms("title")} AS phrase, arg_min(id, file_path) AS mentioned_id
        FROM notes WHERE len(phrase) > 1 GROUP BY ALL),
    phrase_terms AS (
        SELECT *, unnest(phrase) AS term, generate_subscripts(phrase, 1) AS i FROM phrases),
    pieces AS (
        SELECT id, {terms("unnest(parts)")} AS words, generate_subscripts(parts, 1) AS piece
        FROM (SELECT id, regexp_split_to_array(content, '{_LINK_PATTERN}') AS parts FROM notes)),
    complete AS (
        SELECT id, phrase, mentioned_id
        FROM (
            SELECT id, piece, unnest(words) AS term, generate_subscripts(words, 1) AS j FROM pieces)
        JOIN phrase_terms USING (term)
        GROUP BY id, piece, j - i, phrase, mentioned_id HAVING count(*) = len(phrase)),
    ignored AS (
        SELECT id, {terms("title")} AS phrase FROM notes
        UNION
        SELECT id, {terms(_TARGET)}
        FROM (SELECT id, unnest({regex_matches("content", _LINK_PATTERN)}) AS found FROM notes))
    SELECT id AS note_id, mentioned_id, count(*) AS mentions
    FROM complete ANTI JOIN ignored USING (id, phrase)
    GROUP BY ALL"""
