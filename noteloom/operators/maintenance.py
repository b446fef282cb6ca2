"""Updates, deletes, compaction and audits of the three stored tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.vectors import is_valid_vector
from noteloom.operators.rejects import REASON_COLUMN
from noteloom.scaling.skew import semi_join, lookup, anti_join


def _flag_known(updates: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add `known_<column>` per foreign key: true if the referenced table has the id, else null."""
    flagged = updates
    for column, table in tables.items():
        ids = table.select("id", F.lit(True)).toDF(column, f"known_{column}")
        flagged = lookup(flagged, ids, column, "left", like=updates)
    return flagged


def check_section_updates(
    updates: DataFrame, sections: DataFrame, dimension: int
) -> DataFrame:
    """Deduplicate updates and set a reject reason for unknown sections or invalid vectors."""
    vector = F.col("embedding")
    reason = F.when(F.col("known_section_id").isNull(), "unknown_section").when(
        vector.isNotNull() & ~is_valid_vector(vector, dimension), "bad_vector"
    )
    flagged = _flag_known(updates, section_id=sections)
    return flagged.select(*updates.columns, reason.alias(REASON_COLUMN)).dropDuplicates(
        ["update_id"]
    )


def check_link_updates(
    updates: DataFrame, relationships: DataFrame, notes: DataFrame
) -> DataFrame:
    """Deduplicate updates and set a reject reason for unknown edges or unknown target notes."""
    reason = F.when(
        F.col("known_relationship_id").isNull(), "unknown_relationship"
    ).when(
        F.col("end_node_id").isNotNull() & F.col("known_end_node_id").isNull(),
        "unknown_end_note",
    )
    flagged = _flag_known(updates, end_node_id=notes, relationship_id=relationships)
    return flagged.select(*updates.columns, reason.alias(REASON_COLUMN)).dropDuplicates(
        ["update_id"]
    )


def compact_updates(updates: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each column's latest non-null value (`new_<column>`) and `updates_applied` per `id`.

    Updates are ordered by `issued_at`, then `update_id`.
    """
    sort_key = F.struct("issued_at", "update_id")
    latest_values = [
        F.max_by(column, F.when(F.col(column).isNotNull(), sort_key)).alias(
            f"new_{column}"
        )
        for column in columns
    ]
    update_count = F.count("*").alias("updates_applied")
    return updates.groupBy(F.col(key).alias("id")).agg(*latest_values, update_count)


def apply_updates(
    table: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Apply updates to the table, keeping the extra columns from `compact_updates`.

    Every row with an update gets a new `updated_at`, even if no value changes.
    """
    has_updates = F.col("updates_applied").isNotNull()
    return table.join(compact_updates(updates, key, columns), "id", "left").withColumns(
        {
            **{column: F.coalesce(f"new_{column}", column) for column in columns},
            "updated_at": F.when(has_updates, F.lit(run_time)).otherwise(
                F.col("updated_at")
            ),
            "updates_applied": F.zeroifnull("updates_applied"),
        }
    )


def exclude_incident_edges(relationships: DataFrame, note_ids: DataFrame) -> DataFrame:
    """Return the edges that neither start nor end at any of the given notes."""
    without_incoming = anti_join(relationships, "end_node_id", note_ids)
    return anti_join(without_incoming, "start_node_id", note_ids, like=relationships)


def get_incident_edges(relationships: DataFrame, note_ids: DataFrame) -> DataFrame:
    """Return the edges that start or end at the given notes, once per matching endpoint."""
    incoming = semi_join(relationships, "end_node_id", note_ids)
    return incoming.union(semi_join(relationships, "start_node_id", note_ids))


def count_cascading_deletes(
    removed: DataFrame, sections: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Add counts of the sections, links and backlinks deleted with each `removed` note.

    An edge between two removed notes counts only toward its source note.
    """
    ids = removed.select("id")
    endpoints = relationships.select("start_node_id", "end_node_id")
    dependents = {
        "sections_removed": sections.select("note_id"),
        "links_removed": endpoints.select("start_node_id"),
        "backlinks_removed": anti_join(endpoints, "start_node_id", ids).select(
            "end_node_id"
        ),
    }
    for name, parent_ids in dependents.items():
        counts = parent_ids.toDF("id").groupBy("id").agg(F.count("*").alias(name))
        removed = removed.join(counts, "id", "left")
    return removed.fillna(0, list(dependents))


def get_latest_run_edges(relationships: DataFrame) -> DataFrame:
    """Return the edges with the latest `created_at` per source note, treating null as oldest."""
    latest = relationships.groupBy("start_node_id").agg(
        F.max("created_at").alias("latest")
    )
    return (
        lookup(relationships, latest, "start_node_id")
        .filter(F.col("created_at").eqNullSafe(F.col("latest")))
        .select(*relationships.columns)
    )


def deduplicate_sections(sections: DataFrame) -> DataFrame:
    """Keep the latest row per note, type and order, counting duplicates in `copies_removed`."""
    newest_first = F.struct(
        F.col("created_at").isNull(), -F.unix_micros("created_at"), "id"
    )
    latest = sections.groupBy("note_id", "type", "section_order").agg(
        F.min(newest_first)["id"].alias("id"),
        (F.count("*") - 1).alias("copies_removed"),
    )
    return sections.join(latest.select("id", "copies_removed"), "id")


def find_constraint_violations(
    notes: DataFrame, sections: DataFrame, relationships: DataFrame, dimension: int
) -> DataFrame:
    """Return the `table_name`, `row_id` and `rule` of each integrity constraint violation."""
    note_ids = notes.select("id").distinct()

    def find_nulls(table: DataFrame, *columns: str) -> DataFrame:
        return table.filter(reduce(or_, [F.col(name).isNull() for name in columns]))

    def find_duplicates(table: DataFrame, column: str) -> DataFrame:
        counts = table.filter(F.col(column).isNotNull()).groupBy(column).count()
        return counts.filter(F.col("count") > 1).select(column)

    def find_orphans(table: DataFrame, column: str) -> DataFrame:
        foreign_keys = table.filter(F.col(column).isNotNull()).select("id", column)
        return anti_join(foreign_keys, column, note_ids)

    vector = F.col("embedding")
    violations_by_table = {
        "notes": {
            "duplicate_id": find_duplicates(notes, "id"),
            "duplicate_path": semi_join(
                notes, "file_path", find_duplicates(notes, "file_path")
            ),
            "null_required": find_nulls(notes, "id", "file_path"),
        },
        "note_embeddings": {
            "duplicate_id": find_duplicates(sections, "id"),
            "null_required": find_nulls(
                sections, "id", "note_id", "type", "raw_content"
            ),
            "orphan_note": find_orphans(sections, "note_id"),
            "bad_vector": sections.filter(
                vector.isNotNull() & ~is_valid_vector(vector, dimension)
            ),
        },
        "relationships": {
            "duplicate_id": find_duplicates(relationships, "id"),
            "null_required": find_nulls(
                relationships,
                "id",
                "start_node_id",
                "start_node_title",
                "end_node_title",
            ),
            "orphan_start": find_orphans(relationships, "start_node_id"),
            "orphan_end": find_orphans(relationships, "end_node_id"),
        },
    }
    violations = [
        rows.select(F.lit(table), "id", F.lit(rule)).toDF(
            "table_name", "row_id", "rule"
        )
        for table, rules in violations_by_table.items()
        for rule, rows in rules.items()
    ]
    return reduce(lambda a, b: a.union(b), violations).distinct()
