"""Export stored tables in PostgreSQL COPY text format and generate the script that loads them."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions import json_values
from noteloom.functions.times import to_utc_ntz
from noteloom.operators import maintenance
from noteloom.operators.frames import union_by_name
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import semi_join
from noteloom.schemas import NOTES, RELATIONSHIPS, SECTIONS, TableSpec

EXPORTED_TABLES = (NOTES, SECTIONS, RELATIONSHIPS)
"""Tables in load order. Notes come first so that foreign keys resolve."""

# COPY's null marker and escape sequences. The backslash must be escaped first.
NULL = r"\N"
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

_SQL_TYPES = {"string": "text", "int": "integer", "timestamp": "timestamptz"}
_JSON_COLUMNS = ("properties", "path_metadata")
_NOTE_FOREIGN_KEYS = ("note_id", "start_node_id", "end_node_id")
_REQUIRED_COLUMNS = (
    *("file_path", "note_id", "type", "raw_content"),
    *("start_node_id", "start_node_title", "end_node_title"),
)


def get_export_columns(spec: TableSpec) -> list[str]:
    """Return the columns of a COPY line, excluding `embedding` (appended later) and `note_path`."""
    return [name for name in spec.columns if name not in ("embedding", "note_path")]


def find_unloadable_rows(
    notes: DataFrame, sections: DataFrame, relationships: DataFrame, dimension: int
) -> DataFrame:
    """Return `table_name`, `row_id` and one `reason` for each row that would fail the load.

    Includes the sections and edges of unloadable notes, since they would violate foreign keys.
    """

    def tag_rows(spec: TableSpec, df: DataFrame, rule: str) -> DataFrame:
        return df.select(F.lit(spec.name), "id", F.lit(rule)).toDF(
            "table_name", "row_id", "rule"
        )

    def find_nul_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
        cols = [
            F.col(name)
            for name in get_export_columns(spec)
            if spec.columns[name] == "string"
        ]
        return tag_rows(
            spec, df.filter(reduce(or_, [col.contains("\0") for col in cols])), "nul"
        )

    tables = notes, sections, relationships
    has_invalid_json = reduce(
        or_, [json_values.is_invalid_json(F.col(name)) for name in _JSON_COLUMNS]
    )
    violations = [
        maintenance.find_constraint_violations(*tables, dimension),
        *map(find_nul_rows, EXPORTED_TABLES, tables),
    ]
    direct_violations = materialize(
        union_by_name(
            [*violations, tag_rows(NOTES, notes.filter(has_invalid_json), "bad_json")]
        )
    )
    invalid_note_ids = (
        direct_violations.filter(F.col("table_name") == NOTES.name)
        .select("row_id")
        .distinct()
    )
    cascaded_violations = [
        tag_rows(
            SECTIONS,
            semi_join(sections, "note_id", invalid_note_ids),
            "unloadable_note",
        ),
        tag_rows(
            RELATIONSHIPS,
            maintenance.get_incident_edges(relationships, invalid_note_ids),
            "unloadable_note",
        ),
    ]
    by_row = union_by_name([direct_violations, *cascaded_violations]).groupBy(
        "table_name", "row_id"
    )
    return by_row.agg(F.min("rule").alias("reason"))


def format_copy_lines(spec: TableSpec, df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return `table_name`, `row_id`, `line` and `vector_text` for each row not in `excluded`."""
    excluded_ids = excluded.filter(F.col("table_name") == spec.name).selectExpr(
        "row_id AS id"
    )
    fields = [
        _format_copy_field(F.col(name), spec.columns[name])
        for name in get_export_columns(spec)
    ]
    vector = F.lit(None).cast("string")
    if "embedding" in spec.columns:
        values = F.array_join(F.col("embedding").cast("array<string>"), ",")
        vector = F.coalesce(F.concat(F.lit("["), values, F.lit("]")), F.lit(NULL))
    loadable = df.dropna(subset="id").join(excluded_ids, "id", "left_anti")
    lines = loadable.select(F.lit(spec.name), "id", F.concat_ws("\t", *fields), vector)
    return lines.toDF("table_name", "row_id", "line", "vector_text")


def check_schema_name(schema: str) -> None:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", schema):
        raise ValueError(f"{schema!r} is not a plain lower-case schema name")


def build_load_script(
    files: Mapping[str, Sequence[str]], schema: str, dimension: int
) -> str:
    """Build a psql script that creates the tables in `schema`, truncates them and loads `files`.

    The script runs in a single transaction, so a failed load is rolled back. Ids use `text` and
    JSON is stored verbatim, since `uuid` and `jsonb` would reject some rows that are valid here.
    """
    check_schema_name(schema)
    table_names = {spec.name: f'"{schema}".{spec.name}' for spec in EXPORTED_TABLES}
    create_statements, copy_commands = [], []
    for spec in EXPORTED_TABLES:
        columns = {
            name: _column_definition(spec, name, table_names[NOTES.name])
            for name in get_export_columns(spec)
        }
        if "embedding" in spec.columns:
            columns["embedding"] = f"vector({dimension:d})"
        body = ",\n".join(
            f"    {name} {definition}" for name, definition in columns.items()
        )
        create_statements.append(
            f"CREATE TABLE IF NOT EXISTS {table_names[spec.name]} (\n{body}\n);"
        )
        target = f"{table_names[spec.name]} ({', '.join(columns)})"
        copy_commands += [
            rf"\copy {target} FROM '{spec.name}/{file}'" for file in files[spec.name]
        ]
    statements = [
        "-- Run in this folder: psql -f load.sql. It replaces all rows of the three tables.",
        r"\set ON_ERROR_STOP on",
        r"\encoding UTF8",
        "BEGIN;",
        "CREATE EXTENSION IF NOT EXISTS vector;",
        f'CREATE SCHEMA IF NOT EXISTS "{schema}";',
        *create_statements,
        f"TRUNCATE {', '.join(table_names.values())};",
        *copy_commands,
        "COMMIT;",
    ]
    return "\n".join(statements) + "\n"


def _column_definition(spec: TableSpec, name: str, notes_table: str) -> str:
    constraints = {
        "PRIMARY KEY": name == "id",
        "NOT NULL": name in _REQUIRED_COLUMNS,
        "UNIQUE": name == "file_path",
        f"REFERENCES {notes_table} ON DELETE CASCADE": name in _NOTE_FOREIGN_KEYS,
    }
    sql_type = "json" if name in _JSON_COLUMNS else _SQL_TYPES[spec.columns[name]]
    return " ".join(
        [sql_type, *(clause for clause, applies in constraints.items() if applies)]
    )


def _format_copy_field(value: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        seconds = F.substring_index(to_utc_ntz(value).cast("string"), ".", 1)
        micros = F.pmod(F.unix_micros(value), F.lit(1_000_000)).cast("string")
        value = F.concat(seconds, F.lit("."), F.lpad(micros, 6, "0"), F.lit("+00"))
    for character, escaped in ESCAPES.items() if data_type == "string" else ():
        value = F.replace(value, F.lit(character), F.lit(escaped))
    return F.coalesce(value.cast("string"), F.lit(NULL))
