"""Test data builders and brute-force reference helpers for the corpus operators."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their internal columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc",
        "lines",
        "copy",
        "range",
        "size",
        "offset",
        "group",
        "node",
        "_salt",
    ),
    *("count", "kind", "point", "payload", "tokens", "key", "id", "a.b c"),
)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def words(rng: random.Random, count: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate `count` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)
    )


def find_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
