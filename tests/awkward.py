"""Small, skewed tables in which nearly every row is an edge case and a third share one key.

All data is synthetic, including the deliberately corrupted files.
"""

import json
import math
import random
from tests.support import timestamp_at_minute, vector

TITLES = ["Home", "home", "Daily log", "daily  LOG!", "Daily log two", "Ünï 🧭", "a a"]
TITLES += ["", " ", None]
FOLDERS = [
    "",
    "Work/",
    "Work/Work/",
    "Workshop/",
    "a_b/",
    "a-b/",
    "100%/",
    ".x/_y/",
    "É/a\\b/",
]
FOLDER_FILTERS = [None, "", "Work", "Work/", "work"]
FOLDER_FILTERS += ["a_b", "a\\_b", "%/_y", "100\\", "_/a\\\\", "\\W"]
FRAGMENTS = [
    *[
        "[[Home]]",
        "[[ HOME |x]]",
        "![[daily log#top]]",
        "[[Ünï 🧭]]",
        "[[#a]]",
        "[[Nowhere]]",
    ],
    *[
        "[[",
        "]]",
        "]",
        "[",
        "|",
        "#",
        "\n# ",
        "\n#",
        "\n####### ",
        "\n",
        "\n\n",
        "\n---\n",
    ],
    *[
        " ",
        "\t",
        "\xa0",
        "\x1f",
        "\u2028",
        "\x85",
        "\u200b",
        "\ufeff",
        "🧭",
        "e\u0301",
        "Été",
    ],
    *["daily log ", "Daily, log two ", "a a a ", "word " * 12, "x" * 49],
]
FRONT_MATTER = [
    "tags: [a, B]\ndone: yes\nrank: 1.0",
    "day: 2024-01-02\nseen: 2024-11-05T09:30:00\n2024: é\nlength: 10:30\nempty:",
    "a: 1\na: {z: [1, ~], y: 'q\"'}",
    "- not a mapping",
    "k: [",
    "{}",
    "x: .nan",
    "x: !!set {a}",
    "x: !!binary AAEC",
    "a:\tb",
]
PROPERTIES = [
    *[
        None,
        "null",
        "{}",
        "[1]",
        '{"a": ',
        '{"tags": "A"} x',
        '{"tags": "A", "rank": 3.0}',
    ],
    '{"tags": ["a", "A", "b", 1, null, ["c"]], "rank": 3, "done": null}',
    '{"tags": [], "rank": "3", "done": true, "a.b": 1.50, "é": {"z": 1e2, "y": "é\\n"}}',
    '{"items": [{"k": 1, "v": 2}, {"k": 3, "v": 4}], "done": 1, "Tags": ["b"]}',
    '{"items": [{"k": 1, "v": 4}], "tags": ["b", "c"], "source": {"kind": "book"}}',
]
PROPERTY_FILTERS = [
    *[None, "{}", "[]", '{"a": ', '{"rank": 3}', '{"rank": "3"}', '{"done": null}'],
    *[
        '{"done": true}',
        '{"tags": []}',
        '{"tags": "a"}',
        '{"tags": ["b", "b"]}',
        '{"tags": ["c"]}',
    ],
    *[
        '{"items": [{"k": 1, "v": 4}]}',
        '{"kind": "book"}',
        '{"source": {}}',
        '{"é": {"z": 100}}',
    ],
]
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    vector(None),
    vector(math.nan),
    vector(math.inf),
    vector(-math.inf),
]


class _RandomDataGenerator(random.Random):
    def text(self) -> str:
        return "".join(
            self.choices(FRAGMENTS, k=self.choice([0, 1, 5, 20, 40, 40, 1500]))
        )

    def file(self) -> bytes | None:
        header = self.choice(
            ["", f"---\n{self.choice(FRONT_MATTER)}\n---\n", "# Home\n"]
        )
        body = (
            (header + self.text())
            .replace("\n", self.choice(["\n", "\n", "\r\n", "\r"]))
            .encode()
        )
        return self.choice(
            [body] * 12 + [None, body + b"\xff", body + b"\0", b"\xed\xa0\x80"]
        )

    def time(self, nullable: bool = True):
        return self.choice(
            [None] * nullable + [timestamp_at_minute(30 * step) for step in range(5)]
        )

    def vector(self) -> list | None:
        """Return a random, sometimes invalid vector. Values are quantized to produce tied scores."""
        quantized = vector(*self.choices([0.0, 0.25, 0.5, 1.0, -1.0, 2**-7], k=3))
        return self.choice(
            [quantized] * 5 + [vector(0.5, 0.5)] * 3 + [self.choice(INVALID_VECTORS)]
        )

    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)


def _make_relationship(rng: _RandomDataGenerator, index: int, note_ids: list) -> dict:
    return {
        "id": f"row-{index}",
        "start_node_id": rng.skewed(note_ids[1:]),
        "start_node_title": "From",
        "end_node_id": rng.skewed(note_ids + [None] * 15),
        "end_node_title": rng.choice([*TITLES[:-1], "Nowhere", "NOWHERE", "nowhere "]),
        "relationship_type": rng.choice(["default", None]),
        "context": rng.choice(["near", None]),
        "created_at": rng.time(),
        "updated_at": rng.time(),
    }


def _make_section(
    rng: _RandomDataGenerator, index: int, note_ids: list, paths: list
) -> dict:
    note_id = rng.skewed(note_ids[5:])
    correct_path = paths[note_ids.index(note_id)]
    return {
        "id": f"row-{index}",
        "note_id": note_id,
        "note_path": {7: None, 8: "Work/outdated.md"}.get(index % 20, correct_path),
        "type": rng.choice(["content", "content", "title", "TITLE", "key points", ""]),
        "raw_content": rng.text()[: rng.choice([5, 300, 301, 2000])],
        "embedding": rng.vector(),
        "section_order": rng.choice([None, 0, 1]),
        "token_count": rng.choice([None, 0, -1, 3, 500, 2001]),
        "created_at": rng.time(),
        "updated_at": rng.time(),
    }


def _make_search_request(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "query_id": index,
        "query_text": rng.choice([rng.text(), rng.text(), None]),
        "query_embedding": rng.vector(),
        "match_threshold": rng.choice(
            [None, math.nan, -math.inf, -1.0, 0.0, 0.5, 0.75, 1.0]
        ),
        "match_count": rng.choice([None, -1, 0, 1, 7, 7, 7, 500]),
        "folder_path": rng.skewed(FOLDER_FILTERS),
        "min_results": rng.choice([None, None, 0, 1, 3, 8, 20, 60]),
        "max_results": rng.choice([None, None, -1, 1, 3, 8, 20, 60]),
        "asked_at": rng.time(False),
    }


def _make_saved_filter(rng: _RandomDataGenerator, index: int, paths: list) -> dict:
    return {
        "filter_id": index,
        "filter_kind": ("folder", "path", "property")[index % 3],
        "folder_path": FOLDER_FILTERS[index % len(FOLDER_FILTERS)],
        "exact_path": rng.choice([None, None, None, rng.choice(paths)]),
        "dir_name": rng.choice([None, "Work", "Work", "_y", "work"]),
        "dir_level": rng.choice([None, -1, 0, 1, 2, 9]),
        "path_depth": rng.choice([None, None, 0, 2]),
        "property_key": (
            rng.choice([None, "done", "a.b", "kind"]) if index >= 48 else None
        ),
        "property_json": PROPERTY_FILTERS[index % len(PROPERTY_FILTERS)],
    }


def _make_file_version(
    rng: _RandomDataGenerator, index: int, paths: list, contents: list
) -> dict:
    modified_minute = 30 * rng.randrange(-30, 30)
    return {
        "version_id": index,
        "file_path": rng.skewed(paths[1:] + paths[:1]),
        "content": rng.choice([b"same\n", b"same\r\n", *rng.choices(contents, k=3)]),
        "file_created_at": timestamp_at_minute(rng.randrange(1000)),
        "file_modified_at": timestamp_at_minute(modified_minute),
        "received_at": timestamp_at_minute(
            modified_minute + rng.choice([-5, 60, 60.001, 9000])
        ),
    }


def _request(rng: _RandomDataGenerator, index: int, note_ids: list) -> dict:
    return {
        "request_id": index,
        "request_kind": rng.choice(["lookup", "relink", "inspect", "delete", "other"]),
        "title": rng.choice([*TITLES, "\xa0HOME\n", "Unknown"]),
        "note_id": rng.skewed(note_ids),
        "section_type": rng.choice([None, "title", "content"]),
        "requested_at": rng.time(False),
    }


def _make_update(rng: _RandomDataGenerator, index: int, note_ids: list) -> dict:
    row_id = rng.skewed([f"row-{i}" for i in range(380, 410)])
    return {
        "update_id": index,
        "section_id": row_id,
        "relationship_id": row_id,
        "raw_content": rng.choice([None, "", f"text {index}"]),
        "embedding": rng.choice([None, rng.vector()]),
        "relationship_type": rng.choice([None, f"type {index}"]),
        "end_node_id": rng.choice([None, *note_ids[-5:]]),
        "issued_at": rng.time(False),
    }
