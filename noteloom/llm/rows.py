"""Row-level helpers, mainly for passing a caller's columns through an operator unchanged."""

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null key named `doc` that sorts by id, with null ids last.

    Rows with the same id but different content get different keys; duplicate rows share a key.
    """
    content = [F.col(name).cast("string") for name in content_cols]
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(*content, *map(F.isnull, content)).alias("content"),
    ).alias("doc")


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with `extra_cols`."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct and append `results`, replacing any columns of the same name."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return packed.select(*columns.values())


def deduplicate_documents(packed: DataFrame) -> DataFrame:
    """Deterministically keep one packed row per `doc`, pruning duplicates before the shuffle."""
    # A stored key has nullable fields. Matching its type avoids a second shuffle in joins to it.
    stored_type = packed.schema["doc"].dataType.simpleString()
    packed = packed.withColumn("doc", F.col("doc").cast(stored_type))
    window = Window.partitionBy("doc").orderBy(F.xxhash64(F.col("row").cast("string")))
    return (
        packed.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def write_order_key(df: DataFrame) -> Column:
    """Build a sort key for the order in which Spark wrote the rows.

    Spark reads a directory's files in size order, so write order is recovered from the numbered
    file names. Falls back to the current row order if file metadata is unavailable.
    """
    try:
        df.select(metadata := df.metadataColumn("_metadata"))
    except AnalysisException:
        return F.monotonically_increasing_id()
    task_id, file_index = (
        F.zeroifnull(
            F.regexp_extract(metadata["file_name"], pattern, 1).try_cast("long")
        )
        for pattern in (r"^part-(\d+)", r"c(\d+)\.[a-z0-9.]*$")
    )
    return (
        F.shiftleft(task_id, 42) + F.shiftleft(file_index, 32) + metadata["row_index"]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the inner product of two arrays in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
