"""Row-by-row Python reference implementations for expected results that SQL can't express."""

import datetime
import hashlib
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import yaml

from noteloom.schemas import (
    DIMENSION,
    FILE_VERSIONS,
    NOTES,
    RELATIONSHIPS,
    SECTIONS,
    VAULT_FILES,
)
from tests.support import load

RUN_TIME = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)


def to_compact_json(value: object) -> str:
    text = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
    string_or_integer_mantissa = r'"(?:[^"\\]|\\.)*"|(?<![\d.])(\d)(?=e[+-])'
    return re.sub(
        string_or_integer_mantissa, lambda m: f"{m[1]}.0" if m[1] else m[0], text
    )


def parse_file(file: dict) -> dict:
    """Parse a file into a note, or return it with a rejection `reason`."""
    if file["content"] is None:
        return {**file, "reason": "unreadable"}
    try:
        content = re.sub(r"\r\n?", "\n", file["content"].decode())
    except UnicodeDecodeError:
        return {**file, "reason": "bad_utf8"}
    if "\0" in content:
        return {**file, "reason": "nul"}
    try:
        properties = _parse_properties(content)
    except (AttributeError, ValueError):
        return {**file, "content": content, "reason": "bad_properties"}
    *directories, name = file["file_path"].split("/")
    filename = name.removesuffix(".md") or name
    titles = [heading.strip() for heading in re.findall(r"(?m)^#\s+(.+)$", content)]
    return {
        **file,
        "reason": None,
        "content": content,
        "title": [*titles, filename][0],
        "properties": properties,
        "directories": directories,
        "filename": filename,
        "depth": len(directories),
        "sync_modified_at": RUN_TIME,
    }


def _parse_properties(content: str) -> str | None:
    try:
        mapping = yaml.safe_load(
            [*re.findall(r"(?ms)^---\s*\n(.*?)\n---", content), ""][0]
        )
    except yaml.YAMLError:
        return None
    if not (mapping and isinstance(mapping, dict)):
        return None
    text = json.dumps(mapping, allow_nan=False, default=lambda date: date.isoformat())
    return to_compact_json(json.loads(text))


def load_parsed_files(data_dir: str, spec=VAULT_FILES) -> list[dict]:
    return [
        parse_file(file)
        for file in load(data_dir, spec)
        if file["file_path"].endswith(".md")
    ]


def load_accepted_files(data_dir: str) -> dict[str, dict]:
    return {
        file["file_path"]: file
        for file in load_parsed_files(data_dir)
        if not file["reason"]
    }


def load_stored_notes(data_dir: str) -> dict[str, dict]:
    return {note["file_path"]: note for note in load(data_dir, NOTES)}


def load_saves_by_path(data_dir: str) -> dict[str, list[dict]]:
    """Return each path's accepted saves, deduplicated and sorted by modification time and version."""
    unique_saves = {
        s["version_id"]: s
        for s in load_parsed_files(data_dir, FILE_VERSIONS)
        if not s["reason"]
    }
    grouped = defaultdict(list)
    for save in sorted(
        unique_saves.values(), key=lambda s: (s["file_modified_at"], s["version_id"])
    ):
        grouped[save["file_path"]].append(save)
    return grouped


def index_notes_by_title(notes: Iterable[dict]) -> dict[str, dict]:
    sorted_notes = sorted(notes, key=lambda note: note["file_path"], reverse=True)
    return {
        note["title"].lower(): note
        for note in sorted_notes
        if note["title"] is not None
    }


def links(content: str) -> Iterator[dict]:
    headings = {
        m.start(): m[1].strip() for m in re.finditer(r"(?m)^#{1,6}\s*(.+)$", content)
    }
    for link in re.finditer(r"\[\[([^\]]+)\]\]", content):
        start, end = link.span()
        if target := re.split("[|#]", link[1])[0].strip():
            context = content[:start][-50:] + content[start : end + 50]
            heading_offset = max(
                (offset for offset in headings if offset <= start), default=None
            )
            yield {
                "match_start": start,
                "target": target,
                "context": context.replace("\n", " ").strip(),
                "section": headings.get(heading_offset, "No Section"),
            }


def window_sizes(token_count: int, target_size: int = 1000) -> list[int]:
    has_small_remainder = (
        token_count > target_size and 0 < token_count % target_size < 0.4 * target_size
    )
    width = (
        token_count // (token_count // target_size)
        if has_small_remainder
        else target_size
    )
    return [min(width, token_count - start) for start in range(0, token_count, width)]


def cut(tokens: list, target_size: int = 1000) -> list[list]:
    remaining = iter(tokens)
    return [
        [next(remaining) for _ in range(size)]
        for size in window_sizes(len(tokens), target_size)
    ]


def hash_embed(text: str, dimension: int = DIMENSION) -> list[float]:
    counts = np.zeros(dimension)
    for word in text.lower().split():
        counts[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % dimension] += 1
    return (counts / np.linalg.norm(counts)).astype(np.float32).tolist()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"\s*\S+|\s+", text or "")


def split_into_sections(note: dict) -> list[str | None]:
    return [note["title"], *map("".join, cut(tokenize_words(note["content"])))]


def sections(note: dict) -> Iterator[dict]:
    for order, text in enumerate(split_into_sections(note)):
        if text and text.split():
            yield {
                "section_order": order,
                "type": "content" if order else "title",
                "raw_content": text,
                "token_count": len(tokenize_words(text)),
                "embedding": hash_embed(text),
            }


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_int=Decimal, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def contains(value: object, expected: object) -> bool:
    match value, expected:
        case dict(), dict():
            return all(
                key in value and contains(value[key], expected[key]) for key in expected
            )
        case list(), list():
            return all(any(contains(item, part) for item in value) for part in expected)
    return type(value) is type(expected) and value == expected


def matches_filter(note: dict, saved_filter: dict) -> bool:
    properties = parse_json_object(note["properties"])
    return (
        saved_filter["filter_kind"] == "property"
        and properties is not None
        and saved_filter["property_key"] in (None, *properties)
        and contains(
            properties, parse_json_object(saved_filter["property_json"] or "{}")
        )
    )


def usable(vector: list | None) -> bool:
    is_finite = all(x is not None and math.isfinite(x) for x in vector or ())
    return is_finite and len(vector or ()) == DIMENSION


def unit(vector: list | np.ndarray) -> np.ndarray:
    return np.asarray(vector) / np.linalg.norm(vector)


def note_vectors(data_dir: str) -> dict[str, np.ndarray]:
    sums = {note["id"]: np.zeros(DIMENSION) for note in load(data_dir, NOTES)}
    for section in load(data_dir, SECTIONS):
        if section["note_id"] in sums and usable(section["embedding"]):
            sums[section["note_id"]] += section["embedding"]
    return {note_id: unit(total) for note_id, total in sums.items() if total.any()}


def build_link_graph(data_dir: str) -> dict[str, set[str]]:
    """Map each note id to the ids of the other notes it links to."""
    graph = {note["id"]: set() for note in load(data_dir, NOTES)}
    for edge in load(data_dir, RELATIONSHIPS):
        start = edge["start_node_id"]
        end = edge["end_node_id"]
        if start != end and start in graph and end in graph:
            graph[start].add(end)
    return graph


def bfs_distances(
    graph: dict[str, set[str]], source: str, limit: float = math.inf
) -> dict[str, int]:
    distances, frontier, depth = {source: 0}, {source}, 0
    while frontier and depth < limit:
        depth += 1
        frontier = {
            end for start in frontier for end in graph[start]
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def round_score(score: float) -> float:
    return float(Decimal(score).quantize(Decimal("0.000001"), ROUND_HALF_UP))
