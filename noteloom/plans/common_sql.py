"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries express each job's result as simply as possible, even if that takes a cross join, so
tests can compare the two on small tables. The jobs themselves never run them.
"""

RUN_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

_SPACES = r"\t-\r\x1c-\x1f\x85\pZ"
SPACE = f"[{_SPACES}]"
WORD = f"[^{_SPACES}]+"
TOKEN = f"{SPACE}*{WORD}|{SPACE}+"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def regex_matches(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, '{pattern}')"


def terms(text: str) -> str:
    return regex_matches(f"lower({text})", r"[\pL\pM\pN]+")


def usable(vector: str) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = 64 AND {finite_count} = 64, false)"


def top_folder(path: str) -> str:
    return f"if(contains({path}, '/'), split_part({path}, '/', 1), '(root)')"


def in_folder(path: str, folder: str) -> str:
    return rf"{path} LIKE coalesce({folder}, '') || '%' ESCAPE '\'"


def hashed_vectors(texts_query: str) -> str:
    """Return SQL for the feature-hashed `vector` of each distinct non-blank `text` in the query."""
    return f"""
        SELECT text, list_transform(counts, lambda n: n / sqrt(list_dot_product(counts, counts)))
            ::FLOAT[] AS vector
        FROM (
            SELECT text,
                list_transform(range(64), lambda i: coalesce(buckets[i], 0)::DOUBLE) AS counts
            FROM (
                SELECT text, histogram(('0x' || md5(word)[:8])::BIGINT % 64) AS buckets
                FROM (SELECT DISTINCT * FROM ({texts_query})) t(text),
                    unnest({regex_matches("lower(text)", WORD)}) w(word)
                GROUP BY text))"""


DECODED_FILES = r"""
    SELECT file_path, regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS content
    FROM vault_files"""

NOTE_TITLE_LOOKUP = """
    SELECT DISTINCT ON (lower(title)) lower(title) AS title_key, *
    FROM notes WHERE title IS NOT NULL ORDER BY file_path"""

GRAPH_EDGES = """
    SELECT start_node_id, end_node_id, count(*) AS link_count
    FROM relationships
    WHERE start_node_id <> end_node_id
        AND start_node_id IN (SELECT id FROM notes) AND end_node_id IN (SELECT id FROM notes)
    GROUP BY ALL"""
