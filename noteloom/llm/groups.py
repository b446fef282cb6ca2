"""Group aggregates, lookup joins and running totals for heavily skewed keys.

Rows are salted by a column that varies within a group. A group's values are replicated only to the
salts present in its rows, so rare keys avoid replication while hot keys spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.scaling.sizes import shuffle_partitions


def with_group_values(
    input_df: DataFrame,
    key: str,
    spread_by: str,
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add `aggregates` computed per `key` to each row. The key must not be null.

    If given, `having` is a condition on the aggregates, and only rows of matching groups are kept.
    """
    salted = _add_salt(input_df, spread_by)
    groups = _aggregate_with_salts(
        salted, key, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return _join_on_salted_key(
        salted, groups if having is None else groups.filter(having), key, "inner"
    )


def attach(
    input_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `input_df` to `lookup_df`, which must have one row per `key`, using a salted join."""
    salted = _add_salt(input_df, spread_by)
    return _join_on_salted_key(
        salted, _aggregate_with_salts(salted, key).join(lookup_df, key), key, "left"
    )


def with_running_total(
    input_df: DataFrame,
    output_col: str,
    amount: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total of `amount`, partitioned by the `within` columns.

    `input_df` needs a `range` column that splits the `order` into a bounded number of contiguous
    buckets. Buckets are sorted independently, and only their totals are summed in one partition.
    """
    bucket_keys = [*within, "range"]
    offset_window = Window.partitionBy(*within).orderBy("range")
    offsets = (
        input_df.groupBy(*bucket_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *bucket_keys,
            (F.sum("_total").over(offset_window) - F.col("_total")).alias("_offset")
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(amount).over(running_window)
    return (
        input_df.join(offsets, bucket_keys)
        .withColumn(output_col, total)
        .drop("_offset", "range")
    )


def _add_salt(input_df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = shuffle_partitions(input_df.sparkSession)
    return input_df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("int")
    )


def _aggregate_with_salts(
    salted: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    return salted.groupBy(key).agg(F.collect_set("_salt").alias("_salt"), *aggregates)


def _join_on_salted_key(
    salted: DataFrame, groups: DataFrame, key: str, how: str
) -> DataFrame:
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
