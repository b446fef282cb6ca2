"""Clusters near-duplicate texts by their SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.llm.components import connected_components
from noteloom.llm.groups import attach, with_group_values
from noteloom.llm.rows import (
    document_key,
    deduplicate_documents,
    pack_rows,
    unpack_rows,
)
from noteloom.llm.vantage_trees import find_near_duplicate_edges
from noteloom.scaling.scratch import materialize

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: a bit is set if over half the shingles' XXH64 hashes set it.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts. Text shorter than one shingle is hashed whole, and null or blank text returns zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(values, pa.int64())

    return fingerprint_udf(text.cast("binary"))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id` (the smallest id in its cluster).

    A cluster is a connected component of fingerprints linked by a Hamming distance of at most
    `max_distance`. Null and blank texts have fingerprint zero and are clustered like any other.
    Long texts are not truncated. Duplicate rows are preserved, and `component_id` is null only if
    every id in the cluster is null. Other columns are ignored. Empty input returns an empty result.
    """
    return _assign_groups(docs, shingle_words, max_distance, id_col, text_col).select(
        F.col("doc.id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    clustered = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    representatives = clustered.filter(F.col("doc") == F.col("first"))
    unique_docs = deduplicate_documents(pack_rows(docs, document_key(id_col, text_col)))
    return unpack_rows(
        unique_docs.join(representatives.select("doc").distinct(), "doc")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint = simhash(F.col(text_col), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key(id_col, text_col), fingerprint))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    clustered = attach(fingerprints, components, "fingerprint", spread_by="doc")
    clustered = materialize(
        clustered.withColumn("group", F.coalesce("group", "fingerprint"))
    )
    return with_group_values(clustered, "group", spread_by="doc", first=F.min("doc"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
