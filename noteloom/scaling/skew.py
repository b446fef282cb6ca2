"""Skew-aware joins and rankings for data where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.scaling import sizes

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALT_BUCKETS = 256


@dataclass(frozen=True)
class HotKeys:
    """The values of a join key that are too frequent for one task."""

    key: str
    values: tuple = ()

    @classmethod
    def find(
        cls,
        source_df: DataFrame,
        key: str,
        derive: Callable[[DataFrame], DataFrame] = lambda sample: sample,
    ) -> "HotKeys":
        """Estimate the hot values of `key` in `derive(source_df)` by sampling `source_df`."""
        if sizes.is_small(source_df):
            return cls(key)
        row_threshold = sizes.HOT_KEY_ROWS.get(source_df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
        hot_keys_df = (
            derive(source_df.sample(fraction, seed=0))
            .groupBy(key)
            .count()
            .filter(F.col("count") >= row_threshold * fraction)
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        return cls(key, tuple(row[key] for row in hot_keys_df.collect()))

    def join(
        self, fact_df: DataFrame, dim_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting only the hot keys.

        The salt comes from the input partition ID, so even identical rows are distributed, and a
        retried task sends its rows to the same shuffle partitions.
        """
        if not self.values:
            return fact_df.join(dim_df, self.key, how)
        num_salts = sizes.shuffle_partitions(fact_df.sparkSession)
        key = F.col(self.key)
        is_hot = key.isin(*self.values) | key.isNull()
        fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        dim_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        )
        return (
            fact_df.withColumn("_salt", fact_salt)
            .join(dim_df.withColumn("_salt", dim_salts), [self.key, "_salt"], how)
            .drop("_salt")
        )


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df`, which may be skewed on `key`, to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough; otherwise hot keys are salted. If
    `fact_df` is expensive to compute, pass a cheaper DataFrame with the same hot keys as `like`.
    """
    source_df = fact_df if like is None else like
    if sizes.is_small(source_df) or sizes.fits_broadcast(dim_df):
        return fact_df.join(dim_df, key, how)
    return HotKeys.find(source_df, key).join(fact_df, dim_df, how)


def semi_join(fact_df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return rows of `fact_df` whose `key` is in `keys_df`, a single column of distinct values."""
    return lookup(fact_df, keys_df.toDF(key), key, "left_semi").select(*fact_df.columns)


def anti_join(
    fact_df: DataFrame, key: str, keys_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return rows of `fact_df` whose `key` is null or not in `keys_df`."""
    return lookup(fact_df, keys_df.toDF(key), key, "left_anti", like).select(
        *fact_df.columns
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based `rank` column.

    Spark applies the limit within each task before the shuffle. With very many tasks, the partial
    results can still overload a group's final task, so they are first reduced in salted buckets.
    """

    def rank_and_limit(input_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    if sizes.estimate_input_bytes(df) > sizes.WIDE_INPUT_BYTES.get(df.sparkSession):
        salted_df = df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
        df = rank_and_limit(salted_df, *keys, "_lane").drop("_lane", "rank")
    return rank_and_limit(df, *keys)
