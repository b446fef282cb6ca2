"""Block nested loop join that pairs all rows of two tables while writing each row only once.

A shuffle would write a copy of a row for every task that needs it. Instead, rows are serialized
into blocks, each one binary value, and every task reads only the blocks it joins from each side.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from noteloom.functions.matrices import find_run_starts
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import QUERY_BATCH_BYTES


def pack_blocks(df: DataFrame, key: str, block_col: str) -> DataFrame:
    """Serialize rows sharing a string `key` into blocks in `block_col`, without a shuffle."""
    target_bytes = QUERY_BATCH_BYTES.get(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, target_bytes):
            table = table.sort_by(key)
            for start, end in pairwise([*find_run_starts(table[key]), len(table)]):
                num_blocks = min(
                    end - start, max(1, round(table[start:end].nbytes / target_bytes))
                )
                for lower, upper in pairwise(
                    np.linspace(start, end, num_blocks + 1, dtype=int)
                ):
                    block = _serialize_rows(table[lower:upper].drop_columns(key))
                    yield pa.record_batch(
                        {key: [table[key][lower].as_py()], block_col: [block]}
                    )

    return df.mapInArrow(pack_partition, f"{key} string, {block_col} binary")


def join_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return all pairs of blocks with the same `key`. Callers should not shuffle the result."""
    # Parquet buffers by row count, so write each block to its own file.
    left, right = (
        materialize(side, maxRecordsPerFile="1", compression="none")
        for side in (left, right)
    )
    return left.join(right.hint("shuffle_replicate_nl"), key)


def unpack_block(block: pa.BinaryScalar) -> pa.Table:
    """Deserialize a block into an Arrow table, which excludes the key column."""
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def _serialize_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_bytes`. The last table may be smaller."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
