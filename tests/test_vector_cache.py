"""Tests for an expensive model's embedding cache when it is too large to broadcast."""

import pyarrow as pa

from noteloom.functions.embedders import HashingEmbedder, embed
from noteloom.operators.vector_cache import EmbeddingCache
from tests.costs import NO_BROADCAST, count_shuffled_rows
from tests.support import settings, collect_sorted_tuples


def test_shuffles_embeddings_only_for_shared_texts(spark, tmp_path):
    texts = [*(f"text {i}" for i in range(200)), *["text 0"] * 4, None, " "]
    note_ids = [f"note {i // 2}" for i in range(len(texts))]
    texts_df = spark.createDataFrame(pa.table({"text": texts, "note": note_ids}))
    cache = EmbeddingCache(spark, str(tmp_path), HashingEmbedder())
    with settings(spark, NO_BROADCAST):
        cache.fill(texts_df, texts_per_commit=150)
        embedded_df = cache.attach(texts_df, "text", "embedding", "note", buckets=2)
        actual = collect_sorted_tuples(embedded_df)
    assert actual == collect_sorted_tuples(
        texts_df.withColumn("embedding", embed(texts_df.text, HashingEmbedder()))
    )
    assert count_shuffled_rows(embedded_df, "embedding") < 10
