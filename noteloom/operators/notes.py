"""Parses vault files into notes and upserts them into the notes table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions import front_matter, json_values, markdown, paths, text
from noteloom.functions.keys import derive_id, fingerprint
from noteloom.operators.rejects import REASON_COLUMN
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import lookup
from noteloom.schemas import NOTES

IDENTITY_COLUMNS = ("id", "file_created_at")
"""Columns preserved when a note's file is synced again."""


def filter_note_files(files: DataFrame) -> DataFrame:
    """Keep files whose name ends in '.md' (case-sensitive)."""
    return files.filter(paths.is_note(F.col("file_path")))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode `content` from bytes, setting a reject reason if it can't be stored as text."""
    content = F.col("content")
    decoded = {
        "content": text.decode(content),
        REASON_COLUMN: text.detect_decode_error(content),
    }
    return spread(files).withColumns(decoded)


def with_titles(decoded: DataFrame) -> DataFrame:
    """Add a `title` from each note's first level-1 heading, falling back to its file name."""
    heading = markdown.title(F.col("content"))
    return decoded.withColumn(
        "title", F.coalesce(heading, paths.note_name(F.col("file_path")))
    )


def filter_syncable_files(files: DataFrame) -> DataFrame:
    """Keep Markdown files, plus folders that the scan could not list (paths ending in '/')."""
    path = F.col("file_path")
    return files.filter(paths.is_note(path) | path.endswith("/"))


def parse_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse Markdown files into decoded `content`, `title` and `properties`, or a reject reason.

    A folder that the scan could not list is rejected like an unreadable file. With `strict`, an
    unquoted date in the front matter rejects the file instead of being converted to a string.
    """
    is_file = ~F.col("file_path").endswith("/")
    return parse_contents(
        filter_syncable_files(files).filter(is_file | F.isnull("content")), strict
    )


def parse_contents(files: DataFrame, strict: bool) -> DataFrame:
    """Like `parse_files`, but parse every row without filtering."""
    decoded = decode_files(files)
    properties_error = F.when(
        F.col("front_matter.excessive"), "excessive_properties"
    ).when(F.col("front_matter.unstorable"), "bad_properties")
    return (
        with_titles(decoded)
        .withColumn("front_matter", front_matter.properties(F.col("content"), strict))
        .withColumn("properties", F.col("front_matter.properties"))
        .withColumn(REASON_COLUMN, F.coalesce(REASON_COLUMN, properties_error))
        .drop("front_matter")
    )


def as_notes(parsed: DataFrame, run_time: datetime) -> DataFrame:
    """Convert accepted files to notes table rows by adding an id, path metadata and sync time."""
    return parsed.withColumns(
        {
            "id": derive_id("file_path"),
            "path_metadata": F.to_json(paths.parse_path(F.col("file_path"))),
            "sync_modified_at": F.lit(run_time),
        }
    )


def join_by_path(files: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Join `files` (flagged as `listed`) to stored notes (as the `old` struct) on file path.

    If both sides are bucketed identically by path, the join avoids a shuffle and preserves the
    bucketing. Spark loses bucketing after a Python function, so files are read and parsed later.
    """
    # The key must be renamed for Spark to see that a snapshot and its changes are co-bucketed.
    existing = stored.select(
        "file_path", F.struct(*stored.drop("file_path").columns)
    ).toDF("key", "old")
    joined = files.withColumn("listed", F.lit(True)).join(
        existing, F.expr("file_path = key"), how
    )
    return joined.withColumn("file_path", F.coalesce("file_path", "key")).drop("key")


def resolve_upserts(joined: DataFrame) -> DataFrame:
    """Set `status` to 'inserted' or 'updated', preserving existing notes' `IDENTITY_COLUMNS`."""
    exists = F.col("old").isNotNull()
    preserved = {
        name: F.when(exists, F.col("old")[name]).otherwise(F.col(name))
        for name in IDENTITY_COLUMNS
    }
    return joined.withColumns(
        {**preserved, "status": F.when(exists, "updated").otherwise("inserted")}
    )


def merged(joined: DataFrame) -> DataFrame:
    """Build the merged table from a parsed full join, marking notes with no valid file as 'kept'.

    An existing path keeps its id and creation time. All other values are overwritten, even by nulls
    or by an older file. A rejected file leaves its note unchanged and is emitted as an extra row.
    """
    value_columns = [name for name in NOTES.columns if name != "file_path"]
    is_retained = F.col("old").isNotNull() & (
        F.isnull("listed") | F.col(REASON_COLUMN).isNotNull()
    )
    status_columns = F.lit("kept").alias("status"), F.lit(None).cast("string").alias(
        REASON_COLUMN
    )
    retained = F.when(
        is_retained,
        F.struct(
            *(F.col("old")[name].alias(name) for name in value_columns), *status_columns
        ),
    )
    incoming = F.when(
        F.col("listed"), F.struct(*value_columns, "status", REASON_COLUMN)
    )
    rows = resolve_upserts(joined).select(
        "file_path", F.inline(F.array(retained, incoming))
    )
    return rows.filter(F.col("status").isNotNull())


def with_identities(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Apply `resolve_upserts` to the `incoming` notes without reading stored content."""
    joined = join_by_path(
        incoming, stored.select("file_path", *IDENTITY_COLUMNS), "left"
    )
    return resolve_upserts(joined).drop("listed", "old")


def upsert_notes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Like `merged`, but for accepted notes that are unbucketed and cheap to read twice."""
    upserted = with_identities(incoming, stored).select(*NOTES.columns, "status")
    return upserted.unionByName(get_retained_notes(stored, incoming))


def get_retained_notes(stored: DataFrame, upserted: DataFrame) -> DataFrame:
    retained = stored.join(upserted.select("file_path"), "file_path", "left_anti")
    return retained.withColumn("status", F.lit("kept"))


def changed_note_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids of notes that are new or whose title or content changed.

    Content is shuffled only as fingerprints.
    """
    state = F.struct(
        "id", "title", fingerprint(F.col("content")).alias("content")
    ).alias("state")
    return (
        after.select(state)
        .join(before.select(state), "state", "left_anti")
        .select("state.id")
    )


def build_change_report(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Report the sync status of each path. Content is shuffled only as fingerprints."""
    files = parsed.select(
        "file_path",
        F.col(REASON_COLUMN).isNull().alias("accepted"),
        F.when(F.col(REASON_COLUMN).isNull(), F.col("title")).alias("new_title"),
        fingerprint(F.col("content")).alias("new_text"),
    )
    notes = stored.select(
        "file_path",
        F.col("id").alias("note_id"),
        F.col("title").alias("old_title"),
        fingerprint(F.col("content")).alias("old_text"),
    )
    status = (
        F.when(F.col("accepted").isNull(), "missing")
        .when(~F.col("accepted"), "rejected")
        .when(F.col("note_id").isNull(), "new")
        .when(F.col("new_text") == F.col("old_text"), "unchanged")
        .otherwise("changed")
    )
    return files.join(notes, "file_path", "full").withColumn("status", status)


def find_renames(changes: DataFrame) -> DataFrame:
    """Find missing notes in `build_change_report` output with the same content as a new file."""
    new_files = (
        changes.filter(F.col("status") == "new")
        .groupBy(F.col("new_text").alias("old_text"))
        .agg(F.min("file_path").alias("new_path"), F.count("*").alias("candidates"))
    )
    has_content = F.col("old_text") != fingerprint(F.lit(""))
    missing_notes = changes.filter((F.col("status") == "missing") & has_content).select(
        "note_id", F.col("file_path").alias("old_path"), "old_text"
    )
    return lookup(missing_notes, new_files, "old_text").drop("old_text")


def describe_paths(files: DataFrame) -> DataFrame:
    """Return each path's `directories`, `filename`, `depth` and JSON-encoded `directory_levels`."""
    parsed_paths = files.select(
        "file_path", paths.parse_path(F.col("file_path")).alias("facts")
    )
    return parsed_paths.select("file_path", "facts.*").withColumn(
        "directory_levels", F.to_json("directory_levels")
    )


def explode_properties(notes: DataFrame) -> DataFrame:
    """Return one row per note and top-level property, with its JSON type and value."""
    entries = notes.select(
        "file_path", json_values.entries(F.col("properties")).alias("entries")
    )
    return entries.select("file_path", F.inline("entries")).select(
        "file_path", F.col("key").alias("property_key"), "value_type", "value_json"
    )
