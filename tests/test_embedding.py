import json
import os
from dataclasses import replace
from unittest.mock import Mock
from urllib.error import HTTPError

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from noteloom.functions.embedders import HashingEmbedder
from noteloom.functions.hosted_embedder import HostedEmbedder
from noteloom.functions.tokenizers import BytePairTokenizer
from noteloom.operators.sections import EmbeddingConfig
from noteloom.plans import embedding
from noteloom.schemas import (
    MODEL_TOKENS,
    NOTES,
    SCRATCH_SECTIONS,
    SEARCH_REQUESTS,
    SECTIONS,
    VAULT_FILES,
)
from noteloom.sources.workspace import Workspace
from tests import by_hand, fakes
from tests.support import (
    load,
    timestamp_at_minute,
    collect_dicts,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def subwords() -> Tokenizer:
    """Load the default vocabulary into an independent reference tokenizer."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return tokenizer


def note(
    note_id: str, title: str | None, content: str | None, modified: int = 0
) -> dict:
    text_fields = {"title": title, "content": content}
    return {
        "id": note_id,
        "file_path": f"{note_id}.md",
        "file_modified_at": timestamp_at_minute(modified),
        **text_fields,
    }


def test_vocabulary_is_configurable_and_has_no_special_tokens(spark, tables):
    tables.put(NOTES, [note("a", "<|endoftext|>", "Здравствуйте, как дела")])
    (default_summary,) = collect_dicts(embedding.note_token_summary(spark, tables.dir))
    (multilingual_summary,) = collect_dicts(
        embedding.note_token_summary(spark, tables.dir, vocabulary="byte_bpe_multi_50k")
    )
    assert default_summary["title_tokens"] > 1
    assert multilingual_summary["content_tokens"] < default_summary["content_tokens"]


def test_build_uses_custom_config_and_reports_rejected_sections(spark, tables):
    tables.put(NOTES, [note("a", " ", "one two three refuse five six")])
    embedder = fakes.make_hosted_embedder(dimension=8)
    config = EmbeddingConfig(
        BytePairTokenizer(spark), chunk_tokens=2, embedder=embedder
    )
    sections_df = embedding.embeddings_build(
        spark, tables.dir, store_dir=tables.store, recipe=config
    )

    assert collect_sorted_tuples(
        sections_df, "section_order", "raw_content", "embedding"
    ) == [
        (1, "one two", [7.0] * 8),
        (3, " five six", [9.0] * 8),
    ]
    rejects_df = Workspace(spark, tables.dir, tables.store).rejects("embed").read()
    assert collect_sorted_tuples(rejects_df, "item_key", "reason") == [
        ("a/0", "no_words"),
        ("a/2", "no_vector"),
    ]


def test_refresh_embeds_only_stale_notes(spark, tables, tmp_path):
    tables.put(NOTES, [note("a", "A", "old"), note("b", "B", "same")])
    embedding.embeddings_refresh(
        spark, tables.dir, store_dir=tables.store, run_time=timestamp_at_minute(1)
    )
    tables.put(NOTES, [note("a", "A", None, modified=2), note("b", "B", "same")])
    config = EmbeddingConfig(
        embedder=fakes.make_hosted_embedder(log=tmp_path / "calls")
    )
    for _ in range(2):
        result_df = embedding.embeddings_refresh(
            spark,
            tables.dir,
            store_dir=tables.store,
            run_time=timestamp_at_minute(3),
            recipe=config,
        )
    assert collect_sorted_tuples(result_df, "raw_content") == [
        ("A",),
        ("B",),
        ("same",),
    ]
    assert (tmp_path / "calls").read_text().split() == ["A"]


def test_scratch_table_is_overwritten_without_writing_sections_table(spark, tables):
    workspace = Workspace(spark, tables.dir, tables.store)
    for file_name in ("first.txt", "second.md"):
        tables.put(
            VAULT_FILES,
            [{"file_path": f"d/{file_name}", "content": b""}, {"file_path": "x"}],
        )
        embedding.scratch_embeddings(spark, tables.dir, store_dir=tables.store)
    assert collect_sorted_tuples(workspace.read(SCRATCH_SECTIONS), "raw_content") == [
        ("second.md",)
    ]
    assert collect_sorted_tuples(
        workspace.rejects("scratch_read").read(), "item_key"
    ) == [("x",)]
    assert not workspace.table(SECTIONS).exists()


def test_clearing_embeddings_requires_confirmation(spark, tables):
    tables.put(NOTES, [note("a", "A", "text")])
    embedding.embeddings_build(spark, tables.dir, store_dir=tables.store)
    with pytest.raises(PermissionError):
        embedding.embeddings_clear(spark, tables.dir, store_dir=tables.store)
    for expected_deleted in (2, 0):
        summary_df = embedding.embeddings_clear(
            spark, tables.dir, store_dir=tables.store, confirm=True
        )
        assert collect_sorted_tuples(summary_df) == [(expected_deleted, 0)]
    assert (
        embedding.embeddings_refresh(spark, tables.dir, store_dir=tables.store).count()
        == 2
    )


def test_hosted_model_embeds_each_distinct_text_once_across_runs(
    spark, tables, tmp_path
):
    def run_job() -> list[tuple]:
        embedder = fakes.make_hosted_embedder(dimension=1536, log=tmp_path / "calls")
        result_df = embedding.hosted_model_embeddings(
            spark,
            tables.dir,
            store_dir=tables.store,
            embedder=embedder,
            texts_per_commit=4,
        )
        return collect_sorted_tuples(
            result_df.selectExpr("item_kind", "item_key", "size(embedding)")
        )

    notes = [note("a", "shared", "refuse"), note("b", "shared", "body")]
    tables.put(NOTES, notes)
    tables.put(
        SEARCH_REQUESTS, [{"query_id": 1, "query_text": "body"}, {"query_id": 2}]
    )
    expected_keys = [
        ("question", "1"),
        ("section", "a/0"),
        ("section", "b/0"),
        ("section", "b/1"),
    ]
    assert run_job() == [(*key, 1536) for key in expected_keys]
    tables.put(NOTES, [*notes, note("c", "later", None)])
    assert len(run_job()) == 5
    assert sorted((tmp_path / "calls").read_text().split()) == [
        "body",
        "later",
        "shared",
    ]


def test_missing_model_raises_before_writing(spark, tables):
    tables.put(NOTES, [note("a", "A b", None)])
    with pytest.raises(FileNotFoundError, match="model_tokens"):
        embedding.hosted_model_embeddings(spark, tables.dir, store_dir=tables.store)
    assert not os.path.exists(tables.store)


def test_token_table_embedding_uses_longest_match(spark, tables):
    basis = np.eye(4, 1536).tolist()
    pieces = [
        ("a", basis[0]),
        ("abc", basis[1]),
        ("abc", basis[2]),
        (".", [1.0]),
        (None, basis[3]),
    ]
    rows = [
        {"token_id": i, "piece": piece, "embedding": v}
        for i, (piece, v) in enumerate(pieces)
    ]
    tables.put(MODEL_TOKENS, rows)
    tables.put(NOTES, [note("a", "ab.a🦦a" + "abc" * 4, None)])
    ((vector,),) = collect_sorted_tuples(
        embedding.hosted_model_embeddings(spark, tables.dir), "embedding"
    )
    assert vector == pytest.approx([0.6, 0.8] + [0] * 1534)


def test_split_pattern_is_configurable(spark, tables):
    tables.put(NOTES, [note("a", "hello", None)])
    summary_df = embedding.note_token_summary(spark, tables.dir, split_pattern=".")
    assert collect_sorted_tuples(summary_df, "title_tokens") == [(5,)]


def test_malformed_response_is_retried():
    responses = [
        b"<html>",
        b'{"error": 1}',
        b'{"data": [{"index": 0, "embedding": [3]}]}',
    ]
    embedder = replace(fakes.make_hosted_embedder(1), send=Mock(side_effect=responses))
    assert embedder.embed(pa.array(["text"])).tolist() == [[3]]


def test_transient_http_errors_are_retried_then_skipped():
    texts = pa.array(["ab", "c"])
    assert fakes.make_hosted_embedder(1, errors=[429, 503]).embed(texts).tolist() == [
        [2],
        [1],
    ]
    assert np.isnan(fakes.make_hosted_embedder(1, errors=[500] * 6).embed(texts)).all()


def test_reads_endpoint_from_spark_conf_and_api_key_from_environment(
    spark, monkeypatch
):
    assert HostedEmbedder.from_settings(spark) is None
    options = {"url": "https://example.invalid/embeddings", "model": "small"}
    with settings(
        spark, {f"spark.noteloom.embedding.{key}": options[key] for key in options}
    ):
        embedder = HostedEmbedder.from_settings(spark)
    # Dummy API key, not a real credential.
    monkeypatch.setenv("EMBEDDING_API_KEY", "made-up")
    mock_send = Mock(return_value=b'{"data": []}')
    replace(embedder, send=mock_send).embed(pa.array(["text"]))

    (request,) = mock_send.call_args.args
    assert (request.full_url, embedder.dimension) == (options["url"], 1536)
    assert request.get_header("Authorization") == "Bearer made-up"
    assert json.loads(request.data) == {"model": "small", "input": ["text"]}


def test_invalid_api_key_raises():
    with pytest.raises(HTTPError):
        fakes.make_hosted_embedder(errors=[401]).embed(pa.array(["text"]))


def test_reembedding_can_change_the_dimension(spark, tables):
    tables.put(
        SECTIONS,
        [{"id": "s", "note_id": "a", "type": "title", "raw_content": "Hi there"}],
    )
    reembedded_df = embedding.reembed_sections(
        spark, tables.dir, embedder=HashingEmbedder(5)
    )
    assert collect_sorted_tuples(reembedded_df, "embedding") == [
        (by_hand.hash_embed("Hi there", 5),)
    ]
