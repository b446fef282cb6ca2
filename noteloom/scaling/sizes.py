"""Size thresholds and estimates used to choose execution plans. They never affect results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ConfigurableLimit(NamedTuple):
    """An integer limit that can be overridden by the Spark config key `name`."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SMALL_INPUT_BYTES = ConfigurableLimit("spark.noteloom.smallInputBytes", 8 << 20)
"""Inputs below this size fit in a single task, so hot key detection is skipped."""

HOT_KEY_ROWS = ConfigurableLimit("spark.noteloom.hotKeyRows", 100_000)
"""Approximate row count at which a join key is salted across all tasks."""

WIDE_INPUT_BYTES = ConfigurableLimit("spark.noteloom.wideInputBytes", 64 << 30)
"""Above this input size, per-task top-N results are merged in two stages."""

QUERY_BATCH_BYTES = ConfigurableLimit("spark.noteloom.queryBatchBytes", 16 << 20)
"""Maximum bytes of query vectors to broadcast, or to hold in one task at a time."""

_REPARTITION_TASK_BYTES = 256 << 10
_SCAN_TASK_BYTES = 128 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df`. Spark reports unknown sizes as a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    return estimate_input_bytes(df) < SMALL_INPUT_BYTES.get(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count_for_bytes(spark: SparkSession, num_bytes: int) -> int:
    """Return the task count for per-row work on `num_bytes`, capped at the default parallelism."""
    return max(
        1,
        min(
            spark.sparkContext.defaultParallelism, num_bytes // _REPARTITION_TASK_BYTES
        ),
    )


def estimate_task_count(df: DataFrame) -> int:
    return task_count_for_bytes(df.sparkSession, estimate_input_bytes(df))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files before expensive per-row work.

    Large inputs already have a task per core and are returned unchanged, as are inputs that the
    caller has already repartitioned.
    """
    num_tasks = estimate_task_count(df)
    if (
        estimate_input_bytes(df) < num_tasks * _SCAN_TASK_BYTES
        and 0 < len(df.inputFiles()) <= num_tasks // 2
    ):
        return df if _is_repartitioned(df) else df.repartition(num_tasks)
    return df


def _is_repartitioned(df: DataFrame) -> bool:
    patterns = df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    return (
        df._jdf.queryExecution()
        .analyzed()
        .containsPattern(patterns.REPARTITION_OPERATION())
    )
