"""Finds terms with a high document frequency by refining byte prefixes (an iceberg query).

A term's document frequency never exceeds that of its prefixes. Prefixes are therefore counted level
by level at doubling lengths, and only those that reach the threshold are extended. The many rare
terms are pruned at a short prefix and never counted individually.

The texts are read once. For each level, a task counts the documents in which a term is the first, in
byte order, with its prefix. These partial counts sum to exact distinct document counts across
terms and tasks, so no document id is ever stored or shuffled.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.matrices import find_run_starts
from noteloom.llm.batches import rebatch_by_bytes, byte_view
from noteloom.llm.rows import union_all
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import semi_join

_INITIAL_PREFIX_WIDTH = 2
_BLOCK_BYTES = 24 << 20
_TERM_COUNTS_SCHEMA = (
    "lang string, term binary, bytes int, total long, firsts array<int>,"
    " sources array<string>, counts array<int>"
)
# Lower-cases ASCII letters, preserves non-ASCII bytes and maps the rest to zero, the term delimiter.
_TERM_TRANSLATION_TABLE = bytes(
    bytes([byte]).lower()[0] if byte > 0x7F or chr(byte).isalpha() else 0
    for byte in range(256)
)


class PrefixLevel(NamedTuple):
    """The prefixes of `width` bytes, and the shorter complete terms, that reach the threshold."""

    width: int
    prefixes: DataFrame
    """`lang`, `prefix`, its distinct `documents` count and the `total` occurrences of its terms."""


def count_terms(texts: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Materialize counts per language and term for each block of `texts`, without a shuffle.

    `texts` must have non-null `lang`, `source` and binary `text` columns. Each output row has the
    term's length in `bytes`, its `total` occurrences, their `counts` by `sources`, and `firsts`
    (see `_count_first_prefix_occurrences`).
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "text", block_bytes):
            order = pc.sort_indices(block["lang"])
            for start, end in pairwise(
                [*find_run_starts(block["lang"].take(order)), len(block)]
            ):
                yield from _count_language_terms(block.take(order[start:end]))

    return materialize(
        texts.select("lang", "source", "text").mapInArrow(
            count_partition, _TERM_COUNTS_SCHEMA
        )
    )


def refine_prefixes(
    term_counts: DataFrame, min_documents: int
) -> Iterator[PrefixLevel]:
    """Yield the frequent prefixes of each level until only complete terms remain."""
    candidates = term_counts
    for depth in count():
        width = _INITIAL_PREFIX_WIDTH << depth
        checkpoint = IterationCheckpoint()
        prefix = F.substring("term", 1, width)
        is_extendable = F.octet_length("prefix") == width
        prefix_counts = candidates.groupBy("lang", prefix.alias("prefix")).agg(
            F.sum(F.col("firsts")[depth]).alias("documents"),
            F.sum("total").alias("total"),
        )
        frequent_prefixes = checkpoint.advance(
            prefix_counts.filter(F.col("documents") >= min_documents),
            unfinished=F.count_if(is_extendable),
        )
        yield PrefixLevel(width, frequent_prefixes)
        if not checkpoint.measures["unfinished"]:
            return
        # Hash collisions are harmless: false positives still fail the threshold at the next level.
        parent_hashes = frequent_prefixes.filter(is_extendable).select(
            F.xxhash64("lang", "prefix")
        )
        remaining_terms = term_counts.filter(F.col("bytes") >= width)
        candidates = semi_join(
            remaining_terms.withColumn("parent", F.xxhash64("lang", prefix)),
            "parent",
            parent_hashes,
        )


def find_frequent_terms(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return `lang`, binary `term`, `documents` and `total` for terms in at least `min_documents`."""
    return union_all(
        level.prefixes.filter(F.octet_length("prefix") < level.width)
        for level in refine_prefixes(term_counts, min_documents)
    ).withColumnRenamed("prefix", "term")


def _count_language_terms(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, term_ids, doc_lengths = _dictionary_encode_terms(docs["text"])
    if not len(terms):
        return
    sources = docs["source"].dictionary_encode()
    keys = term_ids.astype(np.int64) << 32 | np.repeat(
        np.asarray(sources.indices), doc_lengths
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.append(find_run_starts(pa.array(keys >> 32)), len(keys)).astype(
        np.int32
    )
    source_names = sources.dictionary.take(keys & 0xFFFFFFFF)
    yield pa.record_batch(
        {
            "lang": pa.repeat(docs["lang"][0], len(terms)),
            "term": terms,
            "bytes": pc.binary_length(terms),
            "total": np.add.reduceat(counts, offsets[:-1]),
            "firsts": _count_first_prefix_occurrences(terms, term_ids, doc_lengths),
            "sources": pa.ListArray.from_arrays(offsets, source_names),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _dictionary_encode_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms in byte order, each token's term id, and the token count per text."""
    data, offsets = byte_view(texts)
    normalized = data.tobytes().translate(_TERM_TRANSLATION_TABLE)
    is_term_byte = np.frombuffer(normalized, np.uint8) != 0
    follows_boundary = np.append(True, ~is_term_byte)
    follows_boundary[offsets] = True
    is_term_start = is_term_byte & follows_boundary[:-1]
    term_bytes = normalized.translate(None, b"\0")
    term_offsets = np.append(
        np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(term_bytes)]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(term_offsets) - 1, buffers
    ).dictionary_encode()
    order = np.asarray(pc.sort_indices(encoded.dictionary))
    term_ids = np.argsort(order).astype(np.int32)[np.asarray(encoded.indices)]
    doc_lengths = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    return encoded.dictionary.take(order), term_ids, doc_lengths


def _count_first_prefix_occurrences(
    terms: pa.Array, term_ids: np.ndarray, doc_lengths: np.ndarray
) -> pa.Array:
    """Count, per term and level, the documents in which it is the smallest term with its prefix.

    A term is counted up to and including the first level whose width exceeds its length.
    """
    pairs = np.sort(
        np.repeat(np.arange(len(doc_lengths)) << 32, doc_lengths) | term_ids
    )
    pairs = pairs[find_run_starts(pa.array(pairs))]
    doc_ids = (pairs >> 32).astype(np.int32)
    term_ids = pairs.astype(np.int32)
    num_levels = (
        np.frexp(np.asarray(pc.binary_length(terms)) // _INITIAL_PREFIX_WIDTH)[1] + 1
    )
    offsets = np.append(0, np.cumsum(num_levels)).astype(np.int32)
    first_counts = np.zeros(offsets[-1], np.int32)
    for depth in range(num_levels.max()):
        prefix_ids = np.zeros(len(terms), np.int32)
        prefix_ids[
            find_run_starts(pc.binary_slice(terms, 0, _INITIAL_PREFIX_WIDTH << depth))
        ] = 1
        prefix_ids = prefix_ids.cumsum(dtype=np.int32)[term_ids]
        is_first = np.append(True, (np.diff(prefix_ids) | np.diff(doc_ids)) != 0)
        level_counts = np.bincount(term_ids[is_first], minlength=len(terms))
        first_counts[offsets[:-1][num_levels > depth] + depth] = level_counts[
            num_levels > depth
        ]
        has_next_level = (num_levels > depth + 1)[term_ids]
        doc_ids = doc_ids[has_next_level]
        term_ids = term_ids[has_next_level]
    return pa.ListArray.from_arrays(offsets, first_counts)
