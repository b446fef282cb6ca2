"""Reads tables as streams and writes streams to stored tables."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from noteloom.scaling.sizes import estimate_input_bytes
from noteloom.schemas import TableSpec
from noteloom.sources.folders import Folder
from noteloom.sources.tables import Table
from noteloom.sources.workspace import Workspace, input_path

_REPLAY_FILE_BYTES = 2 << 20
_MAX_FILES_PER_CORE = 8


def read_input_stream(
    workspace: Workspace, spec: TableSpec, min_batches: int
) -> DataFrame:
    """Stream an input table, splitting its backlog into at least `min_batches` batches if possible.

    A folder is streamed in place, so files that are added later are picked up. Spark can't split a
    single file across micro-batches, so it is first repartitioned into several, once per store.
    """
    spark = workspace.spark
    path = input_path(workspace.data_dir, spec)
    backlog_df = spark.read.schema(spec.ddl).parquet(path)
    max_files = _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    if Folder(spark, path).is_file():
        replay_table = workspace.table(spec._replace(name=f"{spec.name}_replay"))
        if not replay_table.exists():
            files_per_batch = math.ceil(
                estimate_input_bytes(backlog_df) / min_batches / _REPLAY_FILE_BYTES
            )
            replay_table.replace(
                backlog_df.repartition(min_batches * min(files_per_batch, max_files))
            )
        backlog_df = replay_table.read()
        path = replay_table.snapshot_path()
    files_per_batch = min(
        max_files, max(1, len(backlog_df.inputFiles()) // min_batches)
    )
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def build_stream_writer(
    table: Table, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that checkpoints in the table's folder, keeping data and checkpoint together."""
    writer = stream_df.writeStream.foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{table.path}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
