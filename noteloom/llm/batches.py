"""Cuts the Arrow batches of a task into pieces of a size that suits the work."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from noteloom.functions.matrices import find_run_starts

# What a row costs beside its text, so that a block of empty texts has an end too.
_ROW_BYTES = 64


def to_utf8_bytes(text: Column) -> Column:
    """A text as bytes that Arrow can carry: null as empty, and what isn't UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit("")).cast("binary")


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary values without nulls, uncopied, and the offsets that bound each value."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches into blocks of whole rows with about `block_bytes` of a binary `column`."""
    held, room = [], block_bytes
    for batch in batches:
        while len(batch):
            ends = np.cumsum(
                np.asarray(pc.binary_length(batch[column]), np.int64) + _ROW_BYTES
            )
            rows = min(int(np.searchsorted(ends, room)) + 1, len(batch))
            held = [*held, batch[:rows]]
            batch = batch[rows:]
            room = room - ends[rows - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], block_bytes
    if held:
        yield pa.concat_batches(held)


def decode_in_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[str]]:
    """UTF-8 values as lists of whole strings with about `chunk_bytes` in each.

    Null reads as empty, and bytes that aren't UTF-8 as U+FFFD.
    """
    texts = texts.fill_null(b"")
    sizes = np.asarray(pc.binary_length(texts), np.int64)
    starts = find_run_starts(pa.array((np.cumsum(sizes) - sizes) // chunk_bytes))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield [text.decode(errors="replace") for text in texts[start:end].to_pylist()]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches until they have `rows` rows or run out."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by `key` so that no key is split. Keys must have few rows each."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        last = find_run_starts(batch[key])[-1]
        held = [batch[last:]]
        if last:
            yield batch[:last]
    yield from held
