"""Parse titles, headings, front matter and wiki links from Markdown notes.

Most functions use built-in expressions. Spark has no function that returns the offsets of all
regex matches, so those that need offsets use small Arrow UDFs.
"""

import re
from bisect import bisect
from collections.abc import Callable
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noteloom.functions.text import SPACE, trim

# Supported Markdown syntax. With Java's (?d) flag, LF is the only line terminator.
TITLE = rf"(?mdU)^#{SPACE}+(.+)$"
HEADING_PATTERN = re.compile(r"(?m)^#{1,6}\s*(.+)$")
# The lookahead is only an optimization: an unclosed block fails fast, even with many blank lines.
FRONT_MATTER_PATTERN = rf"(?msdU)^---(?=.*?\n---){SPACE}*\n(.*?)\n---"
# The groups capture the title before any alias or anchor, and the closing brackets. Unclosed
# links also match, so that the text after them is scanned only once.
LINK = re.compile(r"\[\[(?!\])([^\]|#]*)[^\]]*(\]\])?")

CONTEXT_WIDTH = 50
NO_SECTION = "No Section"

_HEADING_FIELDS = pa.struct({"heading_start": pa.int32(), "heading": pa.string()})
_LINK_FIELDS = pa.struct(
    {
        "match_start": pa.int32(),
        **dict.fromkeys(["target", "context", "section"], pa.string()),
    }
)


def _extract_first_group(content: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null if it is empty or nothing matches."""
    return F.nullif(F.regexp_extract(content, pattern, 1), F.lit(""))


def title(content: Column) -> Column:
    """Return the text of the first level-1 heading, or null if there is none."""
    return trim(_extract_first_group(content, TITLE))


def front_matter(content: Column) -> Column:
    """Return the text between the first two '---' lines, or null if there is none."""
    return _extract_first_group(content, FRONT_MATTER_PATTERN)


def _extract_link_prefixes(content: Column) -> Column:
    return F.regexp_extract_all(content, F.lit(LINK.pattern), 0)


def extract_link_targets(content: Column) -> Column:
    """Return the linked titles in document order, including duplicates."""
    closed_links = F.filter(
        _extract_link_prefixes(content), lambda link: link.endswith("]]")
    )
    targets = F.transform(
        closed_links, lambda link: trim(F.regexp_extract(link, LINK.pattern, 1))
    )
    return F.array_remove(targets, "")


def replace_links(content: Column, replacement: str) -> Column:
    """Replace each link in the content with `replacement`."""
    segments = F.zip_with(
        F.split(content, LINK.pattern),
        _extract_link_prefixes(content),
        lambda preceding_text, link: F.concat_ws(
            "", preceding_text, F.when(link.endswith("]]"), replacement).otherwise(link)
        ),
    )
    return F.array_join(segments, "")


def retarget_links(content: Column, edits: Column) -> Column:
    """Set the target of the link at each edit's `match_start` to that edit's `title`.

    Edits must be sorted by offset. Anchors, aliases and whitespace around targets are preserved.
    """

    def rewrite(text: str, row_edits: list[dict]) -> str:
        segments, cursor = [], 0
        for edit in row_edits:
            link = LINK.match(text, edit["match_start"])
            start = link.end(1) - len(link[1].lstrip())
            segments += text[cursor:start], edit["title"]
            cursor = start + len(link[1].strip())
        return "".join([*segments, text[cursor:]])

    def rewrite_batch(texts: pa.Array, batch_edits: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_edits.to_pylist())
        return pa.array(
            [text and rewrite(text, row_edits) for text, row_edits in rows], pa.string()
        )

    content_to_edit = F.when(F.size(edits) > 0, content)
    return F.coalesce(
        F.arrow_udf(rewrite_batch, "string")(content_to_edit, edits), content
    )


def extract_headings(content: Column) -> Column:
    """Return an array of (`heading_start`, `heading`) structs. '#todo' counts as a heading."""
    return _extract_records(content, _find_headings, _HEADING_FIELDS)


def links(content: Column, width: int = CONTEXT_WIDTH) -> Column:
    """Return an array with each link's `match_start`, `target`, `context` and `section`.

    The context is the link with up to `width` code points on either side, on one line. The
    section is the last heading that starts at or before it. Embeds, duplicates and links in code
    or front matter are all included.
    """

    def find_links(text: str) -> list[tuple]:
        offsets, sections = zip((-1, NO_SECTION), *_find_headings(text))
        # Left-pad so that each context window starts at its link's offset and needs no clamping.
        padded = " " * width + text.replace("\n", " ")
        closed_links = (
            (*link.span(), link[1].strip()) for link in LINK.finditer(text) if link[2]
        )
        return [
            (
                start,
                target,
                padded[start : end + 2 * width].strip(),
                sections[bisect(offsets, start) - 1],
            )
            for start, end, target in closed_links
            if target
        ]

    return _extract_records(content, find_links, _LINK_FIELDS)


def _find_headings(text: str) -> list[tuple[int, str]]:
    return [
        (heading.start(), heading[1].strip())
        for heading in HEADING_PATTERN.finditer(text)
    ]


def _extract_records(
    content: Column, extract: Callable[[str], list[tuple]], schema: pa.StructType
) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        records = [extract(text or "") for text in texts.to_pylist()]
        offsets = pa.array(accumulate(map(len, records), initial=0), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(chain.from_iterable(records), schema)
        )

    return F.arrow_udf(extract_batch, from_arrow_type(pa.list_(schema)))(content)
