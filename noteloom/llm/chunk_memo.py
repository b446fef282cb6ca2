"""Content-defined chunking, with a cache of each chunk's line, word or character boundary count.

A rolling gear hash (Xia et al., 2016) marks a cut point wherever its top bits are zero. A repeated
passage therefore produces the same chunks in every text that contains it, so each chunk's summary
can be computed once and reused.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.llm.batches import byte_view, to_utf8_bytes
from noteloom.scaling.scratch import materialize

# Each pattern matches the last byte of a unit that is followed by another. Lookahead is limited to
# one byte, so a boundary between two chunks can be detected from their adjacent bytes alone.
UNIT_BOUNDARY_PATTERNS = {
    "line": re.compile(rb"\n(?=.)", re.DOTALL),
    "word": re.compile(rb"[ \t-\r](?=[^ \t-\r])"),
    "char": re.compile(rb".(?=[^\x80-\xbf])", re.DOTALL),
}

CACHE_BYTES = 16 << 20

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_WINDOW = 32
_HASH_BATCH_SIZE = 1 << 16
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ENTRY_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class Chunker:
    """Splits data into chunks of `min_bytes` to `max_bytes`, averaging `min_bytes + 2 ** bits`."""

    min_bytes: int = 128
    bits: int = 8
    max_bytes: int = 2048

    def __post_init__(self) -> None:
        # A smaller minimum would let the hash window overlap the previous text.
        if not _WINDOW <= self.min_bytes <= self.max_bytes:
            raise ValueError(f"min_bytes must lie between {_WINDOW} and max_bytes")

    def split(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield a list of chunks for each binary value. An empty value yields an empty list."""
        data, offsets = byte_view(texts)
        cut_points = self._marks(data).data
        view = data.data
        for start, stop in pairwise(offsets.tolist()):
            chunks = []
            while start < stop:
                cut_point = cut_points[
                    bisect_left(cut_points, min(start + self.min_bytes, stop))
                ]
                end = min(cut_point, start + self.max_bytes, stop)
                chunks.append(bytes(view[start:end]))
                start = end
            yield chunks

    def chunks(self, text: Column) -> Column:
        """Split a non-null binary column into an array of chunks."""

        def split_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.split(texts), pa.list_(pa.binary()))

        return F.arrow_udf(split_batch, "array<binary>")(text)

    def _marks(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets of candidate cut points, followed by the end offset of the data."""
        cut_points = []
        for start in range(0, len(data), _HASH_BATCH_SIZE):
            overlap = min(start, _WINDOW)
            hashes = _GEAR_TABLE.take(data[start - overlap : start + _HASH_BATCH_SIZE])
            for shift in (1, 2, 4, 8, 16):
                hashes[shift:] += hashes[:-shift] << shift
            cut_points.append(
                start
                + 1
                + np.flatnonzero(hashes[overlap:] >> (_WINDOW - self.bits) == 0)
            )
        return np.concatenate([*cut_points, [len(data)]])


class Summary(NamedTuple):
    """A chunk's content with its counts of interior unit boundaries and code points."""

    content: bytes
    boundaries: int
    chars: int

    @classmethod
    def of(cls, chunk: bytes, unit: str) -> "Summary":
        return cls(
            chunk,
            len(UNIT_BOUNDARY_PATTERNS[unit].findall(chunk)),
            _count_code_points(chunk),
        )


def summarize_shared_chunks(
    texts: DataFrame, unit: str, chunker: Chunker, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Return `Summary` rows for the repeated chunks that benefit most from caching.

    `texts` must have a single column. All chunks are counted by shuffling only their digests. The
    returned content totals at most `cache_bytes`; tasks summarize any other chunk on demand.
    """
    max_entries = cache_bytes // chunker.max_bytes
    docs = texts.toDF("text").select(to_utf8_bytes(F.col("text")).alias("text"))
    docs = docs.withColumn("holder", F.xxhash64("text"))

    def explode_chunks(df: DataFrame) -> DataFrame:
        chunks = df.select(
            "holder", F.explode(chunker.chunks(F.col("text"))).alias("content")
        )
        return chunks.withColumn("digest", F.xxhash64("content"))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                Summary.of(chunk, unit)._asdict()
                for chunk in batch["content"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries)

    size = F.octet_length("content")
    top_chunks = materialize(
        explode_chunks(docs)
        .groupBy("digest")
        .agg(
            (F.sum(size) - F.max(size)).alias("saved"), F.min("holder").alias("holder")
        )
        .filter(F.col("saved") > 0)
        .orderBy(F.desc("saved"), "digest")
        .limit(max_entries)
    )
    source_docs = docs.join(F.broadcast(top_chunks), "holder", "left_semi")
    contents = explode_chunks(source_docs).join(
        F.broadcast(top_chunks), "digest", "left_semi"
    )
    unique_chunks = contents.groupBy("digest").agg(F.min("content").alias("content"))
    return unique_chunks.mapInArrow(
        summarize_batches, "content binary, boundaries long, chars long"
    )


class SummaryCache:
    """Per-task cache of the `shared` summaries plus up to `max_local_bytes` computed locally.

    Entries are keyed by chunk digest. A hit also requires equal content, to guard against hash
    collisions.
    """

    def __init__(
        self,
        unit: str,
        shared: list[Summary],
        max_local_bytes: int = CACHE_BYTES,
        digest: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
    ) -> None:
        self.unit, self.hits = unit, 0
        self._digest = digest
        self._own_bytes = max_local_bytes
        self._shared = {digest(summary.content): summary for summary in shared}
        self._own, self._room = {}, max_local_bytes

    def summary(self, chunk: bytes) -> Summary:
        digest = self._digest(chunk)
        cached = self._shared.get(digest) or self._own.get(digest)
        if cached and cached.content == chunk:
            self.hits += 1
            return cached
        if self._room <= 0:
            self._own, self._room = {}, self._own_bytes
        self._room -= len(chunk) + _ENTRY_OVERHEAD_BYTES
        self._own[digest] = computed = Summary.of(chunk, self.unit)
        return computed


class TextSummary:
    """Unit and code point counts for one text, aggregated from its chunk summaries."""

    def __init__(self, summaries: list[Summary], unit: str) -> None:
        self._summaries = summaries
        self._ends = UNIT_BOUNDARY_PATTERNS[unit]
        adjacent_bytes = (
            left.content[-1:] + right.content[:1] for left, right in pairwise(summaries)
        )
        ends_unit = [*(bool(self._ends.match(pair)) for pair in adjacent_bytes), True]
        unit_counts = (
            summary.boundaries + at_end for summary, at_end in zip(summaries, ends_unit)
        )
        self._units_before = list(accumulate(unit_counts, initial=0))
        self._chars_before = list(
            accumulate((summary.chars for summary in summaries), initial=0)
        )
        self.units = self._units_before[-1]

    def chars_in(self, num_units: int) -> int:
        """Count code points in the first `num_units` units, scanning only the chunk they end in."""
        if not num_units:
            return 0
        index = bisect_left(self._units_before, num_units) - 1
        chunk = self._summaries[index].content
        to_skip = num_units - self._units_before[index] - 1
        boundary = next(islice(self._ends.finditer(chunk), to_skip, None), None)
        prefix = chunk[: boundary.end()] if boundary else chunk
        return self._chars_before[index] + _count_code_points(prefix)


def _count_code_points(data: bytes) -> int:
    return (
        len(data) if data.isascii() else len(data.translate(None, _CONTINUATION_BYTES))
    )
