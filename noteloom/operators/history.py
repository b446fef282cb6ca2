"""Derives each note's revision history and editing sessions from a feed of save events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions.keys import fingerprint
from noteloom.operators.notes import decode_files, parse_files, with_titles
from noteloom.operators.rejects import accepted
from noteloom.scaling.scratch import materialize

SAVE_ORDER = ("file_modified_at", "version_id")
"""Sort columns that order a file's saves from oldest to newest."""


def build_revisions(versions: DataFrame) -> DataFrame:
    """Collapse consecutive saves with identical text into revisions with validity intervals.

    Saves can be heavily skewed towards one note, so a note's saves are never sorted in one task.
    The feed is range-partitioned into even slices, each slice is numbered independently, and the
    results are combined using just one summary row per slice.
    """
    saves = materialize(
        accepted(parse_files(versions))
        .select("file_path", *SAVE_ORDER, fingerprint(F.col("content")).alias("text"))
        .distinct()
        .repartitionByRange("file_path", *SAVE_ORDER)
        .withColumn("slice", F.spark_partition_id())
    )
    slice_window = Window.partitionBy("file_path", "slice").orderBy(*SAVE_ORDER)
    numbered = saves.withColumns(
        {
            "position": F.row_number().over(slice_window),
            "changed": F.coalesce(
                F.col("text") != F.lag("text").over(slice_window), F.lit(False)
            ),
        }
    )
    current = _position_time_struct(
        F.col("saves_before") + F.col("position"), F.col("file_modified_at")
    )
    revision_starts = (
        numbered.filter(F.col("changed") | (F.col("position") == 1))
        .join(_compute_slice_boundaries(numbered), ["file_path", "slice"])
        .filter(F.col("changed") | F.col("opens_revision"))
        .withColumn(
            "revision", F.col("revisions_before") + F.row_number().over(slice_window)
        )
        .withColumn(
            "next", F.coalesce(F.lead(current).over(slice_window), "start_after_slice")
        )
    )
    texts = with_titles(decode_files(versions)).select("version_id", "title", "content")
    return revision_starts.join(
        texts.dropDuplicates(["version_id"]), "version_id"
    ).select(
        "file_path",
        F.col("revision").cast("int"),
        "version_id",
        "title",
        "content",
        F.col("file_modified_at").alias("valid_from"),
        F.col("next.time").alias("valid_to"),
        (F.col("next.position") - current["position"]).alias("saves"),
    )


def _position_time_struct(position: Column, time: Column) -> Column:
    return F.struct(
        position.cast("long").alias("position"), time.cast("timestamp").alias("time")
    )


def _compute_slice_boundaries(numbered: DataFrame) -> DataFrame:
    """Compute the save and revision offsets and the revision boundaries for each path and slice."""
    changed = F.col("changed")
    slices = numbered.groupBy("file_path", "slice").agg(
        F.count("*").alias("size"),
        F.count_if(changed).alias("changes"),
        F.min_by("text", "position").alias("first_text"),
        F.max_by("text", "position").alias("last_text"),
        F.min("file_modified_at").alias("first_time"),
        F.min(F.when(changed, F.col("position"))).alias("change_position"),
        F.min(F.when(changed, F.col("file_modified_at"))).alias("change_time"),
    )
    path_window = Window.partitionBy("file_path")
    asc_window = path_window.orderBy("slice")
    preceding = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    following = path_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    opens_revision = F.col("opens_revision")
    offset = F.col("saves_before")
    first_start = F.when(
        opens_revision, _position_time_struct(offset + 1, F.col("first_time"))
    ).when(
        F.col("changes") > 0,
        _position_time_struct(offset + F.col("change_position"), F.col("change_time")),
    )
    end_sentinel = _position_time_struct(
        F.sum("size").over(path_window) + 1, F.lit(None)
    )
    return slices.withColumns(
        {
            "opens_revision": ~F.col("first_text").eqNullSafe(
                F.lag("last_text").over(asc_window)
            ),
            "saves_before": F.zeroifnull(F.sum("size").over(preceding)),
        }
    ).select(
        "file_path",
        "slice",
        opens_revision,
        offset,
        F.zeroifnull(
            F.sum(F.col("changes") + opens_revision.cast("int")).over(preceding)
        ).alias("revisions_before"),
        F.coalesce(F.min(first_start).over(following), end_sentinel).alias(
            "start_after_slice"
        ),
    )


def as_sessions(saves: DataFrame) -> DataFrame:
    """Convert each save to a single-event session."""
    return saves.select(
        "file_path",
        F.col("file_modified_at").alias("session_start"),
        F.col("file_modified_at").alias("session_end"),
        F.lit(1).cast("long").alias("saves"),
        F.col("version_id").alias("last_version_id"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each path's sessions that overlap or are at most `gap` apart.

    Sessions that start in the same time bucket of length `gap` always belong together, so they are
    pre-aggregated first. This bounds the rows per path by the number of buckets, regardless of how
    often the file was saved.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros < 1:
        raise ValueError("the gap between sessions must be positive")

    def merge_by(df: DataFrame, group_key: Column) -> DataFrame:
        latest = F.max(F.struct("session_end", "last_version_id"))
        return (
            df.withColumn("group", group_key)
            .groupBy("file_path", "group")
            .agg(
                F.min("session_start").alias("session_start"),
                latest["session_end"].alias("session_end"),
                F.sum("saves").alias("saves"),
                latest["last_version_id"].alias("last_version_id"),
            )
            .drop("group")
        )

    start = F.unix_micros("session_start")
    end = F.unix_micros("session_end")
    window = Window.partitionBy("file_path").orderBy("session_start")
    idle_time = start - F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed = merge_by(sessions, start - F.pmod(start, gap_micros)).withColumn(
        "pause", idle_time
    )
    return merge_by(bucketed, F.count_if(F.col("pause") > gap_micros).over(window))
