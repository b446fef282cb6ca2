"""Tests that block joins pair all rows of a key in size-bounded blocks, without a shuffle."""

from itertools import product

from noteloom.scaling.parcels import pack_blocks, join_blocks, unpack_block
from noteloom.scaling.sizes import QUERY_BATCH_BYTES
from tests.support import settings, find_shuffles


def numbers(spark, num_rows: int, num_keys: int, block_column: str):
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id", f"string(id % {num_keys}) AS key"
    )
    return pack_blocks(df, "key", block_column)


def test_join_blocks_pairs_matching_rows_exactly_once(spark):
    with settings(spark, {QUERY_BATCH_BYTES.name: 100}):
        pairs = join_blocks(
            numbers(spark, 100, 2, "left"), numbers(spark, 90, 3, "right"), "key"
        )
    assert not find_shuffles(pairs)
    joined_ids = []
    for pair in pairs.toArrow().to_struct_array():
        blocks = [unpack_block(pair[name]) for name in ("left", "right")]
        assert all(block.nbytes <= 150 for block in blocks)
        joined_ids += product(*(block["id"].to_pylist() for block in blocks))
    assert sorted(joined_ids) == [
        (a, b) for a in range(100) for b in range(90) if a % 2 == b % 3
    ]


def test_join_blocks_returns_no_pairs_when_one_side_is_empty(spark):
    assert join_blocks(
        numbers(spark, 0, 1, "left"), numbers(spark, 5, 1, "right"), "key"
    ).isEmpty()
