"""Aggregates editing activity from a stream of file saves with at-least-once delivery.

Saves are counted however late they arrive, so no watermark could ever evict them from a state
store. Deduplication state is kept in Parquet instead, partitioned by day, and each micro-batch
reads only the partitions it affects.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from noteloom.functions.paths import top_folder
from noteloom.functions.times import to_utc_ntz
from noteloom.operators.history import as_sessions, merge_sessions
from noteloom.operators.notes import filter_note_files
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.schemas import TableSpec
from noteloom.sources.folders import Folder
from noteloom.sources.tables import Table
from noteloom.streaming.feeds import build_stream_writer

LATE_AFTER = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

EDIT_ACTIVITY = TableSpec(
    "edit_activity",
    {
        "edit_date": "date",
        "top_folder": "string",
        "saves": "bigint",
        "notes_edited": "bigint",
        "late_saves": "bigint",
    },
    key=("edit_date", "top_folder"),
)

EDIT_SESSIONS = TableSpec(
    "edit_sessions",
    {
        "file_path": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "saves": "bigint",
        "last_version_id": "bigint",
    },
    key=("file_path",),
)

_SEEN_DDL = "version_id bigint, file_path string, edit_date date, batch_id bigint"


def count_activity(
    stream_df: DataFrame, table: Table, late_after: timedelta = LATE_AFTER
) -> DataStreamWriter:
    """Maintain exact counts of saves, edited notes and late saves per UTC day and top folder."""
    key_cols = list(EDIT_ACTIVITY.key)
    note_day_cols = ["edit_date", "file_path"]
    delay_micros = F.unix_micros("received_at") - F.unix_micros("file_modified_at")
    late_flag = (delay_micros > late_after // timedelta.resolution).cast("long")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in EDIT_ACTIVITY.columns
        if name not in key_cols
    ]

    def update_counts(new_saves_df: DataFrame, prior_saves_df: DataFrame) -> DataFrame:
        saves_df = new_saves_df.select(
            *note_day_cols, F.lit(1).alias("saves"), late_flag.alias("late_saves")
        )
        newly_edited_df = (
            new_saves_df.select(note_day_cols)
            .distinct()
            .subtract(prior_saves_df.select(note_day_cols).distinct())
        )
        increments_df = saves_df.unionByName(
            newly_edited_df.withColumn("notes_edited", F.lit(1)),
            allowMissingColumns=True,
        ).withColumn("top_folder", top_folder(F.col("file_path")))
        affected_keys_df = new_saves_df.select(
            "edit_date", top_folder(F.col("file_path")).alias("top_folder")
        )
        existing_df = table.read().join(
            affected_keys_df.distinct(), key_cols, "left_semi"
        )
        counts_df = existing_df.unionByName(increments_df, allowMissingColumns=True)
        return counts_df.fillna(0).groupBy(key_cols).agg(*sum_exprs)

    return _upsert_deduplicated(stream_df, table, update_counts)


def track_sessions(
    stream_df: DataFrame, table: Table, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Maintain editing sessions per file path. A late save can extend a session or merge two."""

    def update_sessions(new_saves_df: DataFrame, _: DataFrame) -> DataFrame:
        existing_df = table.read().join(
            new_saves_df.select("file_path").distinct(), "file_path", "left_semi"
        )
        return merge_sessions(existing_df.unionByName(as_sessions(new_saves_df)), gap)

    return _upsert_deduplicated(stream_df, table, update_sessions)


def _upsert_deduplicated(
    stream_df: DataFrame,
    table: Table,
    compute_updates: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Deduplicate each micro-batch and upsert the result of `compute_updates`.

    The callback receives the batch's new saves and the prior saves from the same days. Each save
    is recorded with its batch id, so a retried batch still treats its own saves as new.
    """
    seen_path = f"{table.path}/seen"
    checkpoint = IterationCheckpoint()
    epoch_day = F.unix_date("edit_date")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        saves_df = checkpoint.advance(
            batch_df.distinct(), days=F.collect_set(epoch_day)
        )
        affected_partitions = {f"day={day}" for day in checkpoint.measures["days"]}
        partition_paths = [
            f"{seen_path}/{name}"
            for name in Folder(table.spark, seen_path).names()
            if name in affected_partitions
        ]
        seen_df = table.spark.read.schema(_SEEN_DDL).parquet(*partition_paths)
        prior_saves_df = seen_df.filter(F.col("batch_id") < batch_id)
        new_saves_df = checkpoint.advance(
            saves_df.join(prior_saves_df, "version_id", "left_anti")
        )
        (
            new_saves_df.select(
                "version_id", "file_path", "edit_date", epoch_day.alias("day")
            )
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .hint("rebalance", "day")
            .write.parquet(seen_path, mode="append", partitionBy="day")
        )
        table.upsert(compute_updates(new_saves_df, prior_saves_df), batch_id)

    saves_df = filter_note_files(stream_df).select(
        "version_id", "file_path", "file_modified_at", "received_at"
    )
    edit_date = to_utc_ntz(F.col("file_modified_at")).cast("date")
    return build_stream_writer(
        table, saves_df.withColumn("edit_date", edit_date), write_batch
    )
