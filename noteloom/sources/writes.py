"""Stages and reads a single table write: a Parquet folder with an optional layout and rejects.

Files are stored under `[buckets=N/][outcome=REASON/][partitions/]`, where valid rows have the
outcome 'accepted'. This lets an expensive plan run once for both valid and rejected rows, and
each output can be read without scanning the other.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.scaling.sizes import estimate_input_bytes, estimate_task_count
from noteloom.sources.folders import Folder
from noteloom.sources.layouts import PLAIN_LAYOUT, Layout, bucket_count_for_bytes

SUCCESS_MARKER = "_SUCCESS"

_BUCKETS = "buckets"
_OUTCOME = "outcome"
_ACCEPTED = "accepted"


class StagedWrite(NamedTuple):
    """The written `rows`, including rejects. Not visible to table readers until `publish`."""

    rows: DataFrame
    folder: Folder

    def publish(self) -> DataFrame:
        self.folder.create(SUCCESS_MARKER)
        return self.rows


def write_draft(
    df: DataFrame,
    path: str,
    layout: Layout,
    input_buckets: int | None,
    reason_col: str | None,
) -> StagedWrite:
    """Write `df` to `path` without publishing it.

    `input_buckets` is the bucket count if `df` is already bucketed. `reason_col` names the column
    holding the rejection reason, if there is one.
    """
    spark = df.sparkSession
    columns = [f"`{name}`" for name in df.columns]
    outer_partition_cols = []
    num_buckets = input_buckets or (
        1
        if layout is PLAIN_LAYOUT
        else bucket_count_for_bytes(spark, estimate_input_bytes(df))
    )
    df = df.withColumns(layout.partitions(num_buckets))
    if num_buckets > 1 and not input_buckets:
        # With fewer buckets than cores, several tasks write each one. Both counts are powers of two.
        df = layout.deal(
            df,
            bucket_count_for_bytes(
                spark, estimate_input_bytes(df), estimate_task_count(df)
            ),
        )
    if reason_col:
        outcome = F.coalesce(reason_col, F.lit(_ACCEPTED))
        outer_partition_cols = [_OUTCOME]
        df = df.withColumn(_OUTCOME, outcome).drop(reason_col)
    output_path = path if layout is PLAIN_LAYOUT else f"{path}/{_BUCKETS}={num_buckets}"
    layout.write(df, output_path, num_buckets, outer_partition_cols)
    written_df = spark.read.schema(df.schema).parquet(output_path)
    if reason_col:
        written_df = written_df.withColumn(
            reason_col, F.nullif(_OUTCOME, F.lit(_ACCEPTED))
        )
    return StagedWrite(written_df.selectExpr(*columns), Folder(spark, path))


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of the write at `path`, or None if it has no layout."""
    bucket_dirs = Folder(spark, path).matching(f"{_BUCKETS}=*")
    return int(bucket_dirs[0].partition("=")[2]) if bucket_dirs else None


def read_valid_rows(
    spark: SparkSession, paths: Sequence[str], ddl: str, layout: Layout
) -> DataFrame:
    """Union the valid rows of the writes at `paths`.

    Writes without a layout get the same partition columns as the first write.
    """
    bucket_counts = [
        None if layout is PLAIN_LAYOUT else read_bucket_count(spark, path)
        for path in paths
    ]
    dfs, plain_paths = [], []
    for path, num_buckets in zip(paths, bucket_counts):
        if num_buckets:
            bucketed_paths = _valid_partition_paths(
                spark, f"{path}/{_BUCKETS}={num_buckets}"
            )
            dfs += [
                layout.read(spark, bucketed_path, num_buckets, ddl)
                for bucketed_path in bucketed_paths
            ]
        else:
            plain_paths += _valid_partition_paths(spark, path)
    if plain_paths or not dfs:
        partition_cols = layout.partitions(next(iter(bucket_counts), None) or 1)
        dfs.append(
            spark.read.schema(ddl).parquet(*plain_paths).withColumns(partition_cols)
        )
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _valid_partition_paths(spark: SparkSession, path: str) -> list[str]:
    outcome_dirs = Folder(spark, path).matching(f"{_OUTCOME}=*")
    valid_paths = [
        f"{path}/{name}" for name in outcome_dirs if name == f"{_OUTCOME}={_ACCEPTED}"
    ]
    return valid_paths if outcome_dirs else [path]
