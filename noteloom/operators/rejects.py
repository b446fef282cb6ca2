"""Reject handling: operators tag invalid rows with a reason and continue with the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_COLUMN = "reject_reason"
"""The column that holds the rejection reason, or null for valid rows."""


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def rejected(df: DataFrame, stage: str, key: Column | str) -> DataFrame:
    """Return the rejected rows as `stage`, `item_key` and `reason`."""
    key = F.col(key) if isinstance(key, str) else key
    return df.filter(F.col(REASON_COLUMN).isNotNull()).select(
        F.lit(stage).alias("stage"),
        key.cast("string").alias("item_key"),
        F.col(REASON_COLUMN).alias("reason"),
    )
