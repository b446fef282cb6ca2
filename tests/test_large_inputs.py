"""Tests that results are independent of input size and that jobs avoid redundant expensive work."""

from collections import Counter

import pyarrow as pa
import pytest

from noteloom.functions import front_matter
from noteloom.operators.graph import cocitation
from noteloom.operators.learning.topics import train_topic_embedder
from noteloom.operators.sections import EmbeddingConfig
from noteloom.plans import browsing, searching
from noteloom.scaling import sizes
from noteloom.schemas import NOTES, SAVED_FILTERS, SEARCH_REQUESTS, VAULT_FILES
from noteloom.sources.workspace import read_table
from tests import fakes
from tests.support import evaluate_expression, settings, collect_sorted_tuples


def test_front_matter_parsing_is_independent_of_length_and_depth(spark):
    nested_arrays = [f"{'[' * depth}1.0e-05{']' * depth}" for depth in (1, 210, 1500)]
    texts = [
        f"---\na: {value}\n#{padding}\n---"
        for padding in ("", "x" * 5000)
        for value in nested_arrays
    ]
    parsed = evaluate_expression(spark, front_matter.properties, texts)
    assert [row["properties"] for row in parsed] == [
        f'{{"a":{value}}}' for value in nested_arrays
    ] * 2


def test_out_of_vocabulary_query_returns_no_hits(spark, tables):
    tables.put(
        NOTES, [{"id": "a", "file_path": "a.md", "title": "?!", "content": "red fox"}]
    )
    texts = ["zzzz qqqq", "fox"]
    tables.put(
        SEARCH_REQUESTS, [{"query_id": i, "query_text": t} for i, t in enumerate(texts)]
    )
    config = EmbeddingConfig(
        embedder=train_topic_embedder(read_table(spark, tables.dir, NOTES), 64)
    )
    hits_df = searching.text_search(spark, tables.dir, recipe=config)
    assert collect_sorted_tuples(hits_df, "query_id", "snippet") == [(1, "red fox")]


def test_tiled_search_embeds_each_text_once(spark, tables, tmp_path):
    tables.put(
        NOTES, [{"id": "a", "file_path": "a.md", "title": "title", "content": "body"}]
    )
    tables.put(
        SEARCH_REQUESTS, [{"query_id": i, "query_text": f"q{i}"} for i in range(5)]
    )
    config = EmbeddingConfig(
        embedder=fakes.make_hosted_embedder(log=tmp_path / "calls")
    )
    with settings(spark, {sizes.QUERY_BATCH_BYTES.name: 1000}):
        assert searching.text_search(spark, tables.dir, recipe=config).count() == 10
    assert list(Counter((tmp_path / "calls").read_text().split()).values()) == [1] * 7


@pytest.mark.parametrize("index_notes, wide_edges", [(20, 0), (1, 400)])
def test_index_notes_with_the_same_targets_are_paired_directly(
    spark, index_notes, wide_edges
):
    edges_df = spark.range(400 * index_notes).selectExpr(
        "id DIV 400 AS src",
        "100 + id % 400 AS dst",
        "400 AS targets",
        f"{index_notes} AS citers",
    )
    assert cocitation._flag_wide_edges(edges_df).filter("wide").count() == wide_edges


def test_path_filters_are_pushed_down(spark, tables, capsys):
    tables.put(NOTES, [{"id": "a", "file_path": "Work/a.md"}])
    folder_filter = {"filter_id": 1, "filter_kind": "folder", "folder_path": "Work"}
    tables.put(
        SAVED_FILTERS,
        [folder_filter, {"filter_id": 2, "filter_kind": "path", "exact_path": "x"}],
    )
    browsing.notes_in_folder(spark, tables.dir).explain("formatted")
    browsing.notes_by_path(spark, tables.dir).explain("formatted")
    plans = capsys.readouterr().out
    assert (
        "StringStartsWith(file_path,Work)" in plans and "EqualTo(file_path,x)" in plans
    )
