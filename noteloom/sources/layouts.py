"""Table storage layouts built on Spark's native bucketing and partitioning.

Each snapshot's bucket count is derived from its size, so a small table has one bucket and no
overhead. A layout determines which files are scanned and which joins avoid a shuffle, but never
affects results.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from noteloom.scaling import sizes
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import semi_join
from noteloom.sources.folders import Folder

BUCKET_BYTES = sizes.ConfigurableLimit("spark.noteloom.bucketBytes", 128 << 20)
"""Target size of one bucket."""

# Spark allows 100,000 buckets. Partition directories cost more, since every reader lists them.
# Past their limit, each holds several sorted files that can be skipped using Parquet statistics.
_MAX_BUCKETS, _MAX_FOLDERS = 1 << 16, 1 << 12
_UNKNOWN_SIZE_BYTES = 1 << 62
_MAX_LITERAL_KEYS = 1000


def bucket_count_for_bytes(
    spark: SparkSession, num_bytes: int, min_buckets: int = 1
) -> int:
    """Return the bucket count as a power of two, so it changes only when the table doubles."""
    is_size_known = num_bytes < _UNKNOWN_SIZE_BYTES
    target_buckets = (
        -(-num_bytes // BUCKET_BYTES.get(spark))
        if is_size_known
        else sizes.shuffle_partitions(spark)
    )
    return min(1 << (max(target_buckets, min_buckets) - 1).bit_length(), _MAX_BUCKETS)


def hash_partitioner(key: str) -> Callable[[int], Column]:
    """Return a hash partitioner. Each `repartition(num_buckets, key)` task writes one partition."""
    return lambda num_buckets: F.pmod(
        F.hash(key), F.lit(min(num_buckets, _MAX_FOLDERS))
    )


class Layout:
    """Base layout that writes each task's rows without redistributing them."""

    def partitions(self, num_buckets: int) -> dict[str, Column]:
        """Return the partition column expressions, derived from the table's columns."""
        return {}

    def deal(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Colocate the rows of each bucket to reduce the number of output files."""
        return df

    def align(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Partition a small DataFrame like the snapshot, so their union preserves the layout."""
        return df

    def write(
        self, df: DataFrame, path: str, num_buckets: int, outer_cols: Sequence[str]
    ) -> None:
        """Write rows already distributed by `deal`, partitioned by `outer_cols`."""
        _writer_without_success_marker(df).partitionBy(*outer_cols).parquet(path)

    def read(
        self, spark: SparkSession, path: str, num_buckets: int, ddl: str
    ) -> DataFrame:
        return spark.read.schema(ddl).parquet(path)

    def fetch(self, df: DataFrame, num_buckets: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match `keys_df`, whose first column is the join key."""
        key = keys_df.columns[0]
        return semi_join(df, key, keys_df.select(key).distinct())


PLAIN_LAYOUT = Layout()


@dataclass(frozen=True)
class BucketedLayout(Layout):
    """Hash-buckets a table by a unique `key`, so joins on that key avoid shuffling it.

    Spark supports bucketing only for named tables, so the directory is temporarily registered in
    the session catalog. No persistent metastore entry is needed.
    """

    key: str

    def deal(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.repartition(num_buckets, self.key)

    def align(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return self.deal(df, num_buckets)

    def write(
        self, df: DataFrame, path: str, num_buckets: int, outer_cols: Sequence[str]
    ) -> None:
        if num_buckets == 1:
            return super().write(df, path, num_buckets, outer_cols)
        writer = (
            _writer_without_success_marker(df)
            .partitionBy(*outer_cols)
            .bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", path=Folder(df.sparkSession, path).uri()
            )

    def read(
        self, spark: SparkSession, path: str, num_buckets: int, ddl: str
    ) -> DataFrame:
        if num_buckets == 1:
            return super().read(spark, path, num_buckets, ddl)
        location = Folder(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({ddl}) USING parquet CLUSTERED BY (`{self.key}`)"
                f" SORTED BY (`{self.key}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)

    def fetch(self, df: DataFrame, num_buckets: int, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key. Bucket pruning needs literals, so small key sets are collected."""
        if keys_df.columns[0] == self.key and not sizes.is_small(df):
            key_rows = keys_df.select(self.key).distinct().take(_MAX_LITERAL_KEYS + 1)
            if len(key_rows) <= _MAX_LITERAL_KEYS:
                return df.filter(F.col(self.key).isin([row[0] for row in key_rows]))
        return super().fetch(df, num_buckets, keys_df)


@dataclass(frozen=True)
class PartitionedLayout(Layout):
    """Partitions a table by the columns in `parts`, each computed from the bucket count.

    Files are sorted by `key`. The last partition column must be derived from `key`.
    """

    key: str
    parts: Mapping[str, Callable[[int], Column]]

    def partitions(self, num_buckets: int) -> dict[str, Column]:
        return {
            name: partitioner(num_buckets).cast("string")
            for name, partitioner in self.parts.items()
        }

    def deal(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Rebalance rather than repartition, so a skewed partition is split across tasks."""
        return df.hint("rebalance", *self.parts)

    def write(
        self, df: DataFrame, path: str, num_buckets: int, outer_cols: Sequence[str]
    ) -> None:
        partition_cols = [*outer_cols, *self.parts]
        super().write(
            df.sortWithinPartitions(*partition_cols, self.key),
            path,
            num_buckets,
            partition_cols,
        )

    def read(
        self, spark: SparkSession, path: str, num_buckets: int, ddl: str
    ) -> DataFrame:
        columns = [ddl, *(f"{name} string" for name in self.parts)]
        return super().read(spark, path, num_buckets, ", ".join(columns))

    def fetch(self, df: DataFrame, num_buckets: int, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key. Extra columns in `keys_df` may specify the other partition values.

        Small key sets are broadcast, which enables dynamic partition pruning. Larger key sets
        would touch nearly all partitions anyway.
        """
        if keys_df.columns[0] != self.key:
            return super().fetch(df, num_buckets, keys_df)
        name, partition_expr = self.partitions(num_buckets).popitem()
        keys_df = keys_df.distinct().withColumn(name, partition_expr)
        if not sizes.is_small(df):
            keys_df = materialize(keys_df)
        if not sizes.fits_broadcast(keys_df):
            return super().fetch(df, num_buckets, keys_df)
        # Dynamic partition pruning applies only if the broadcast side has a filter.
        return df.join(
            F.broadcast(keys_df.filter(F.col(name) > "")), keys_df.columns, "left_semi"
        )


def _writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. It is external, so its files remain."""
    name = f"noteloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
