"""Skew-aware running totals and as-of joins over keyed events.

Events are ordered by the integer column `moment`, which should have few ties. Each key's events are
split into `moment` ranges. Ranges are sorted independently, and only their aggregates are combined.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.scaling.sizes import HOT_KEY_ROWS


def running_totals(
    events_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each of `value_cols` with its cumulative sum per key, ordered by `moment`."""
    return _running_aggregate(
        events_df,
        key,
        value_cols,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def asof_join_forward(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Add a `next` struct: the first `right` row with the same key at or after each `moment`."""
    value_cols = [name for name in right.columns if name not in (key, "moment")]
    next_df = right.select(key, "moment", F.struct("moment", *value_cols).alias("next"))
    events_df = left.withColumn("_asks", F.lit(True)).unionByName(
        next_df, allowMissingColumns=True
    )
    negated_moment = {"moment": -F.col("moment")}
    filled_df = _running_aggregate(
        events_df.withColumns(negated_moment), key, ["next"], F.min, F.least
    )
    return filled_df.filter("_asks").drop("_asks").withColumns(negated_moment)


def _running_aggregate(
    events_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    range_size = HOT_KEY_ROWS.get(events_df.sparkSession)
    group_cols = [key, "_stretch"]
    events_df = events_df.withColumn("_stretch", F.expr(f"moment DIV {range_size}"))
    prefix_window = (
        Window.partitionBy(key)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = Window.partitionBy(*group_cols).orderBy("moment")
    totals_df = events_df.groupBy(*group_cols).agg(
        *[aggregate(name).alias(name) for name in value_cols]
    )
    prefix_aggs = F.struct(
        *[aggregate(name).over(prefix_window).alias(name) for name in value_cols]
    )
    running_aggs = {
        name: combine(F.col("_before")[name], aggregate(name).over(local_window))
        for name in value_cols
    }
    joined_df = events_df.join(
        totals_df.select(*group_cols, prefix_aggs.alias("_before")), group_cols
    )
    return joined_df.withColumns(running_aggs).drop("_stretch", "_before")
