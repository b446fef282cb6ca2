"""Tests for the trained embedder's peak memory usage on a large batch of synthetic texts."""

import numpy as np
import pyarrow as pa

from noteloom.operators.learning.topics import TopicEmbedder
from tests.costs import measure_peak_memory


def test_embeds_batch_without_copying_model_or_materializing_all_terms():
    rng = np.random.default_rng(0)
    slots = np.arange(1 << 17)
    vectors = rng.standard_normal((len(slots), 64))
    model = TopicEmbedder(
        slots, np.full((len(slots), 16), -1), np.ones(len(slots)), vectors
    )
    samples = [
        " ".join(f"w{word}" for word in line)
        for line in rng.integers(0, 2000, (100, 200))
    ]
    texts = pa.array(samples * 60)
    embeddings, peak_bytes = measure_peak_memory(lambda: model.embed(texts))
    assert peak_bytes < vectors.nbytes / 2
    assert embeddings.any() and np.array_equal(
        embeddings[-100:], model.embed(pa.array(samples))
    )
