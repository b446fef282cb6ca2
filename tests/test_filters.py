"""Tests for evaluating saved filters by table scan and by index lookup."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from noteloom.operators import selection
from noteloom.operators.filter_index import FILTER_POSTINGS, FilterIndex
from noteloom.plans import browsing
from noteloom.schemas import NOTE_REQUESTS, NOTES, SAVED_FILTERS, VAULT_FILES
from noteloom.sources.layouts import BUCKET_BYTES
from noteloom.sources.workspace import Workspace, read_tables
from tests import by_hand
from tests.support import (
    count_files_read,
    load,
    plan_of,
    recorded_writes,
    settings,
    collect_sorted_tuples,
)


def filter_selects_note(saved_filter: dict, note: dict) -> bool:
    path = note["file_path"]
    directories = note["file_path"].split("/")[:-1]
    if saved_filter["filter_kind"] == "folder":
        tokens = re.findall(r"(?s)\\?.", f"{saved_filter['folder_path'] or ''}%")
        pattern = "".join(
            {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
        )
        return bool(re.fullmatch(pattern, path, re.DOTALL))
    if saved_filter["filter_kind"] == "path":
        levels = [
            n
            for n, name in enumerate(directories, 1)
            if name == saved_filter["dir_name"]
        ]
        in_directory = bool(levels) and saved_filter["dir_level"] in (None, *levels)
        return (
            saved_filter["exact_path"] in (None, path)
            and saved_filter["path_depth"] in (None, len(directories))
            and (saved_filter["dir_name"] is None or in_directory)
        )
    return by_hand.matches_filter(note, saved_filter)


def members(data_dir: str, notes: list[dict]) -> set[tuple]:
    filters = load(data_dir, SAVED_FILTERS)
    return {
        (f["filter_id"], n["file_path"])
        for f in filters
        for n in notes
        if filter_selects_note(f, n)
    }


def put_properties(tables, documents: list[str], filter_criteria: list[tuple]) -> None:
    notes = [
        {"id": str(n), "file_path": f"{n}.md", "properties": p}
        for n, p in enumerate(documents)
    ]
    columns = ("filter_id", "filter_kind", "property_key", "property_json")
    tables.put(NOTES, notes)
    rows = [
        (filter_id, "property", *criteria)
        for filter_id, criteria in enumerate(filter_criteria)
    ]
    tables.put(SAVED_FILTERS, [dict(zip(columns, row)) for row in rows])


def test_key_scalar_and_flat_array_filters_avoid_python_udfs(spark, tables):
    numbers = [
        "3",
        "3.00",
        "30e-1",
        "0.3E+1",
        '"3"',
        "-3",
        "0",
        "-0.0",
        "0.003",
        "3e-3",
        "300",
    ]
    numbers += [
        "9007199254740993",
        "9007199254740992",
        "1e25",
        "1" + "0" * 25,
        "0.0000001",
        "1e-7",
    ]
    values = [
        *numbers,
        "null",
        '"null"',
        "true",
        '"true"',
        "[]",
        "[3, null]",
        "{}",
        '{"k": [1]}',
    ]
    values += [json.dumps(text) for text in ("é\n", "", "x" * 300, "x" * 301)]
    documents = [f'{{"k": {value}}}' for value in values] + [
        '{"": 1}',
        '{"k*": 3}',
        '{"1:k": 3}',
    ]
    invalid_documents = ['{"k": 3}]', '{"k": 3}, 1', "[]", '"text"', "3", ""]
    key_criteria = [(key, None) for key in ("k", "", "K", None)]
    put_properties(
        tables,
        documents + invalid_documents,
        [(None, d) for d in documents + invalid_documents[:-1]] + key_criteria,
    )
    with recorded_writes() as steps:
        result_df = browsing.notes_by_property(spark, tables.dir)
    assert not any(
        re.search("Python|Arrow", plan_of(step)) for step in [*steps, result_df]
    )
    expected = members(tables.dir, load(tables.dir, NOTES))
    assert collect_sorted_tuples(result_df, "filter_id", "file_path") == sorted(
        expected
    )


@pytest.mark.parametrize("indexed", [False, True])
def test_deep_values_nested_arrays_and_duplicate_keys_are_rechecked(
    spark, tables, indexed
):
    deep_documents = [
        '{"a": ' * depth + leaf + "}" * depth for depth in (6, 8) for leaf in "12"
    ]
    array_documents = [
        '{"a": [[1], [2]]}',
        '{"a": [[1, 2]]}',
        '{"a": [{"x": 1}, {"y": 2}]}',
    ]
    documents = [
        *deep_documents,
        *array_documents,
        '{"a": [{"x": 1, "y": 2}]}',
        '{"a": 1, "a": 2}',
        '{"a": 2}',
    ]
    filter_criteria = [(None, document) for document in documents] + [
        ("a", None),
        ("b", '{"a": 2}'),
    ]
    put_properties(tables, [*documents, "{'a': 2}"], filter_criteria)
    store_dir = tables.store if indexed else None
    result_df = browsing.notes_by_property(spark, tables.dir, store_dir=store_dir)
    expected = members(tables.dir, load(tables.dir, NOTES))
    assert collect_sorted_tuples(result_df, "filter_id", "file_path") == sorted(
        expected
    )


def test_leading_wildcard_filter_prunes_candidates_by_rarest_trigram(spark, tables):
    paths = [f"Archive{n}/Arch/live/{n}.md" for n in range(3)] + ["a/Archive/x.md"]
    paths += [f"x/Art/Arc/birch/chip/dive/{n}.md" for n in range(500)]
    tables.put(NOTES, [{"id": path, "file_path": path} for path in paths])
    folder_filter = {
        "filter_id": 1,
        "filter_kind": "folder",
        "folder_path": "%/Archive/",
    }
    tables.put(SAVED_FILTERS, [folder_filter])
    notes_df, filters_df = read_tables(spark, tables.dir, NOTES, SAVED_FILTERS)
    assert (
        selection.folder_candidates(notes_df, filters_df, F.col("file_path")).count()
        == 4
    )
    with settings(spark, {BUCKET_BYTES.name: 1500}):
        index = FilterIndex(Workspace(spark, tables.dir, tables.store)).refresh()
    candidates_df = index.candidates(filters_df).select("file_path")
    assert (
        len(collect_sorted_tuples(candidates_df)) == 4
        and count_files_read(candidates_df, FILTER_POSTINGS.name) == 1
    )
    assert len(list(Path(tables.store, FILTER_POSTINGS.name).rglob("*.parquet"))) >= 8
    assert collect_sorted_tuples(index.by_place(filters_df), "file_path") == [
        ("a/Archive/x.md",)
    ]


def test_path_postings_do_not_duplicate_note_id_or_origin(spark, tables):
    tables.put(NOTES, [{"id": "n", "file_path": "Work/Meetings/Budget.md"}])
    tables.put(
        SAVED_FILTERS,
        [{"filter_id": 1, "filter_kind": "folder", "folder_path": "Work/"}],
    )
    workspace = Workspace(spark, tables.dir, tables.store)
    index = FilterIndex(workspace).refresh()
    postings = collect_sorted_tuples(
        workspace.read(FILTER_POSTINGS.spec), "note_id", "origin"
    )
    assert len(postings) > 10 and not any(note_id for note_id, _ in postings)
    assert sum(origin is not None for _, origin in postings) == 1
    assert collect_sorted_tuples(
        index.by_place(workspace.read(SAVED_FILTERS)), "note_id"
    ) == [("n",)]
