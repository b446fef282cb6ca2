"""Checkpoints for intermediate results that survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from noteloom.session import is_local
from noteloom.sources.folders import Folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory set by `spark.checkpoint.dir`."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(context.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="noteloom-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to the checkpoint directory with the given writer `options` and read it back.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    return IterationCheckpoint(**options).advance(df)


class IterationCheckpoint:
    """Checkpoints a DataFrame between loop iterations, keeping only the latest checkpoint.

    The final checkpoint is deleted when the application exits.
    """

    def __init__(self, **options: str) -> None:
        self._options = options
        self._path: str | None = None
        self.measures: dict = {}

    def advance(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Replace the previous checkpoint with `df`, collecting `metrics` during the write."""
        spark = df.sparkSession
        previous_path, self._path = self._path, scratch_path(spark, "step")
        if metrics:
            observation = Observation()
            metric_cols = [metric.alias(name) for name, metric in metrics.items()]
            df.observe(observation, *metric_cols).write.options(
                **self._options
            ).parquet(self._path)
            self.measures = observation.get
        else:
            df.write.options(**self._options).parquet(self._path)
        current_dir = Folder(spark, self._path)
        current_dir.file_system.deleteOnExit(current_dir.location)
        if previous_path:
            previous_dir = Folder(spark, previous_path)
            previous_dir.file_system.delete(previous_dir.location, True)
        return spark.read.schema(df.schema).parquet(self._path)
