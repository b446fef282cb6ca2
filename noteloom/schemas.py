"""Names, schemas, keys and storage layouts of the tables shared across jobs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from noteloom.sources.layouts import (
    PLAIN_LAYOUT,
    BucketedLayout,
    Layout,
    PartitionedLayout,
    hash_partitioner,
)

DIMENSION = 64
"""Default dimension of stored embedding vectors."""

SECTION_KINDS = ("title", "content", "other")


class TableSpec(NamedTuple):
    """A table's name, columns and their SQL types, upsert key, and storage layout."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    layout: Layout = PLAIN_LAYOUT

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.columns.items()
        )


def section_kind(section_type: Column) -> Column:
    """Map a section type to its partition value. Nonstandard, free-text types map to `other`."""
    return F.when(section_type.isin(*SECTION_KINDS), section_type).otherwise(
        SECTION_KINDS[-1]
    )


VAULT_FILES = TableSpec(
    "vault_files",
    {
        "file_path": "string",
        "content": "binary",
        "file_created_at": "timestamp",
        "file_modified_at": "timestamp",
    },
    layout=BucketedLayout("file_path"),
)

FILE_VERSIONS = TableSpec(
    "file_versions",
    {"version_id": "bigint", **VAULT_FILES.columns, "received_at": "timestamp"},
)

NOTES = TableSpec(
    "notes",
    {
        "id": "string",
        "file_path": "string",
        "title": "string",
        "content": "string",
        "properties": "string",
        "path_metadata": "string",
        "file_created_at": "timestamp",
        "file_modified_at": "timestamp",
        "sync_modified_at": "timestamp",
    },
    key=("file_path",),
    layout=BucketedLayout("file_path"),
)

RELATIONSHIPS = TableSpec(
    "relationships",
    {
        "id": "string",
        "start_node_id": "string",
        "start_node_title": "string",
        "end_node_id": "string",
        "end_node_title": "string",
        "relationship_type": "string",
        "context": "string",
        "section": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("id",),
    layout=PartitionedLayout(
        "start_node_id", {"note_bucket": hash_partitioner("start_node_id")}
    ),
)

SECTIONS = TableSpec(
    "note_embeddings",
    {
        "id": "string",
        "note_id": "string",
        "type": "string",
        "raw_content": "string",
        "embedding": "array<float>",
        "section_order": "int",
        "word_count": "int",
        "character_count": "int",
        "token_count": "int",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        # The note's path at embedding time. Optional; denormalized so searches avoid a shuffle.
        "note_path": "string",
    },
    key=("id",),
    layout=PartitionedLayout(
        "note_id",
        {
            "kind": lambda _: section_kind(F.col("type")),
            "note_bucket": hash_partitioner("note_id"),
        },
    ),
)

SCRATCH_SECTIONS = SECTIONS._replace(name="scratch_embeddings", layout=PLAIN_LAYOUT)

MODEL_TOKENS = TableSpec(
    "model_tokens",
    {"token_id": "bigint", "piece": "string", "embedding": "array<float>"},
)

SEARCH_REQUESTS = TableSpec(
    "search_requests",
    {
        "query_id": "bigint",
        "query_text": "string",
        "query_embedding": "array<float>",
        "match_threshold": "double",
        "match_count": "int",
        "folder_path": "string",
        "min_results": "int",
        "max_results": "int",
        "asked_at": "timestamp",
    },
)

SAVED_FILTERS = TableSpec(
    "saved_filters",
    {
        "filter_id": "bigint",
        "filter_kind": "string",
        "folder_path": "string",
        "exact_path": "string",
        "dir_name": "string",
        "dir_level": "int",
        "path_depth": "int",
        "property_key": "string",
        "property_json": "string",
    },
)

NOTE_REQUESTS = TableSpec(
    "note_requests",
    {
        "request_id": "bigint",
        "request_kind": "string",
        "title": "string",
        "note_id": "string",
        "section_type": "string",
        "requested_at": "timestamp",
    },
)

SECTION_UPDATES = TableSpec(
    "section_updates",
    {
        "update_id": "bigint",
        "section_id": "string",
        "raw_content": "string",
        "embedding": "array<float>",
        "issued_at": "timestamp",
    },
)

LINK_UPDATES = TableSpec(
    "link_updates",
    {
        "update_id": "bigint",
        "relationship_id": "string",
        "relationship_type": "string",
        "end_node_id": "string",
        "issued_at": "timestamp",
    },
)

REJECTS = TableSpec(
    "rejects",
    {"stage": "string", "item_key": "string", "reason": "string"},
    key=("stage", "item_key"),
)

RUN_METRICS = TableSpec(
    "run_metrics", {"stage": "string", "metric": "string", "total": "bigint"}
)
