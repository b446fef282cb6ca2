"""Scores query vectors against a table of rows without materializing their cross join.

Tasks score blocks of both sides by matrix multiplication and emit only the selected rows. A query
batch that passes the size check is broadcast, and the rows are scanned without a shuffle. A
larger batch is split into blocks and the rows into shards, and each block-shard pair (a tile) is
one cogroup. If both sides have a `branch`, tiles are formed only within each branch.
"""

import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from noteloom.functions.matrices import round_scores
from noteloom.functions.paths import FOLDER_LITERAL_PATTERN
from noteloom.operators.search import kernels
from noteloom.operators.search.kernels import Picks, Ranking
from noteloom.scaling import sizes
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import lookup, top_n_per_group

BY_SIMILARITY = Ranking()
NODE_NAME_BYTES = 16

Kernel = Callable[[pa.Table, pa.Table, Ranking], Iterator[Picks]]
# The columns consumed by scoring. All others are passed through to the output.
_QUERY_INPUTS = (
    "vector",
    "terms",
    "folder_path",
    "cells",
    "branch",
    "threshold",
    "skipped",
)
_QUERY_INPUTS += ("balls",)
_ROW_INPUTS = ("embedding", "text", "note_path", "cell", "branch")
_ROW_OVERHEAD_BYTES = 128
_MAX_FOLDER_FILTERS = 32
_MAX_LISTED_NODES = 10_000


def estimate_row_bytes(dimension: int) -> int:
    """Estimate the in-memory size, in bytes, of a row with one vector."""
    return 4 * dimension + _ROW_OVERHEAD_BYTES


class Summary(NamedTuple):
    """A partial aggregation of a block of scored pairs within a task, with output schema `ddl`."""

    reduce: Callable[[pa.Table], pa.Table]
    ddl: str


class PairBuilder:
    """Builds query-row pairs from `Picks`, with scores and both sides' pass-through columns."""

    def __init__(self, queries: DataFrame, rows: DataFrame) -> None:
        self._from_query = [
            field for field in queries.schema if field.name not in _QUERY_INPUTS
        ]
        self._from_row = [
            field for field in rows.schema if field.name not in _ROW_INPUTS
        ]
        score_fields = [
            StructField(name, DoubleType()) for name in ("score", "exact_score")
        ]
        self.schema = StructType(
            [*self._from_query, *self._from_row, *score_fields]
        ).toNullable()
        self._arrow_schema = to_arrow_schema(self.schema)

    def pairs(self, queries: pa.Table, rows: pa.Table, picks: Picks) -> pa.Table:
        columns = [
            queries[field.name].take(picks.queries) for field in self._from_query
        ]
        columns += [rows[field.name].take(picks.rows) for field in self._from_row]
        return pa.table(
            [*columns, round_scores(picks.scores), picks.scores], self._arrow_schema
        )


class QueryBatch:
    """Queries with a unique `query_id` and a valid `vector`. Other columns are passed through.

    `kernels` describes the optional columns that filter the rows for a query; they may take up to
    `extra_bytes`. A query with a `branch` may appear once per branch.
    """

    def __init__(
        self,
        queries: DataFrame,
        dimension: int,
        broadcast: bool = True,
        extra_bytes: int = 0,
    ) -> None:
        self.queries = queries
        self._max_bytes = sizes.QUERY_BATCH_BYTES.get(queries.sparkSession)
        self._block_rows = max(1, self._max_bytes // estimate_row_bytes(dimension))
        self._block_queries = max(
            1, self._max_bytes // (estimate_row_bytes(dimension) + extra_bytes)
        )
        self._local = None
        if broadcast:
            head = queries.limit(self._block_queries + 1).toArrow()
            if len(head) <= self._block_queries and head.nbytes <= self._max_bytes:
                self._local = head

    def nearest(
        self, rows: DataFrame, most: int, ranking: Ranking = BY_SIMILARITY
    ) -> DataFrame:
        """Return each query's top rows with their `exact_score`, rounded `score` and `rank`.

        The query's `limit` column sets the number of rows and must be between 1 and `most`.
        """
        return ranked(self.pick(rows, kernels.best_rows, ranking), most, ranking)

    @property
    def is_tiled(self) -> bool:
        """Whether the batch is too large to broadcast, in which case it reads the rows twice."""
        return self._local is None

    def above(
        self, rows: DataFrame, summary: Summary | None, ranking: Ranking = BY_SIMILARITY
    ) -> DataFrame:
        """Return all pairs whose `score` exceeds the query's `threshold`, or their `summary`."""
        return self.pick(rows, kernels.rows_above, ranking, summary)

    def in_probed_cells(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` by `branch` and `cell`, so that the scan skips data no query probes."""
        if self._local is None:
            return rows
        probed = {
            "branch": self._local["branch"],
            "cell": pc.list_flatten(self._local["cells"]),
        }
        for column, nodes in probed.items():
            if len(nodes := pc.unique(nodes)) <= _MAX_LISTED_NODES:
                in_list = ", ".join(map(repr, nodes.to_pylist()))
                rows = rows.where(f"{column} IN ({in_list or 'NULL'})")
        return rows

    def attach(self, hits: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Join the results of `nearest` back to their large source table to add its other columns.

        If the measured size of the hits is small, they are broadcast to avoid shuffling the table.
        Otherwise hot join keys are salted.
        """
        if sizes.fits_broadcast(table):
            return hits.join(table, key)
        checkpoint = IterationCheckpoint()
        hits = checkpoint.advance(
            hits, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
        )
        if (checkpoint.measures["size"] or 0) <= self._max_bytes:
            return table.join(F.broadcast(hits), key)
        return lookup(hits, table, key)

    def pick(
        self,
        rows: DataFrame,
        kernel: Kernel,
        ranking: Ranking,
        summary: Summary | None = None,
    ) -> DataFrame:
        """Return the unranked pairs that `kernel` selects from each block of queries and rows."""
        builder = PairBuilder(self.queries, rows)
        schema = StructType.fromDDL(summary.ddl) if summary else builder.schema
        arrow_schema = to_arrow_schema(schema)

        def score_block(queries: pa.Table, block: pa.Table) -> Iterator[pa.Table]:
            for picks in (
                kernel(queries, block, ranking) if len(queries) and len(block) else ()
            ):
                pairs = builder.pairs(queries, block, picks)
                yield (
                    summary.reduce(pairs).select(arrow_schema.names)
                    if summary
                    else pairs
                )

        if "folder_path" not in self.queries.columns:
            rows = rows.drop("note_path")
        elif self._local is not None:
            rows = self._in_asked_folders(rows)
        if self._local is not None:
            return self._scan(rows, score_block, schema)

        def score_tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [arrow_schema.empty_table(), *score_block(queries, shard)]
            )

        # The result is small but expensive, so materialize it to avoid recomputation.
        return materialize(self._tiles(rows).applyInArrow(score_tile, schema))

    def _scan(
        self, rows: DataFrame, score_block: Callable, schema: StructType
    ) -> DataFrame:
        broadcast_queries = rows.sparkSession.sparkContext.broadcast(self._local)
        block_rows = self._block_rows

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(batches, block_rows):
                for result in score_block(broadcast_queries.value, block):
                    yield from result.to_batches()

        return rows.mapInArrow(scan_partition, schema)

    def _in_asked_folders(self, rows: DataFrame) -> DataFrame:
        """Push a path prefix filter down to the scan if all queries target only a few folders."""
        folders = pc.unique(self._local["folder_path"]).to_pylist()
        prefixes = {
            re.match(FOLDER_LITERAL_PATTERN, folder or "")[0] for folder in folders
        }
        if "" in prefixes or len(prefixes) > _MAX_FOLDER_FILTERS:
            return rows
        predicates = [
            F.col("note_path").startswith(prefix) for prefix in sorted(prefixes)
        ]
        return rows.where(reduce(or_, predicates, F.lit(False)))

    def _tiles(self, rows: DataFrame) -> PandasCogroupedOps:
        """Cogroup both sides by tile, pairing each query exactly once with each row of its cells."""

        def group_by_tile(
            df: DataFrame, keys: list[str], hashed: str, replicated: str
        ) -> GroupedData:
            hash_bucket = F.pmod(F.xxhash64(*keys), F.col(f"{hashed}s"))
            all_buckets = F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{replicated}s") - 1)
            )
            tiled = df.withColumn(hashed, hash_bucket).withColumn(
                replicated, all_buckets
            )
            return tiled.drop("blocks", "shards").groupBy("branch", "block", "shard")

        row_keys = [column for column in rows.columns if column not in _ROW_INPUTS]
        queries, rows = self._with_grid(rows)
        blocks = group_by_tile(
            queries, ["query_id"], hashed="block", replicated="shard"
        )
        return blocks.cogroup(
            group_by_tile(rows, row_keys, hashed="shard", replicated="block")
        )

    def _with_grid(self, rows: DataFrame) -> list[DataFrame]:
        """Return the queries and rows with their `branch` and its `blocks` and `shards` counts.

        The counts depend on each branch's size, so hot branches are split. Without branches, each
        cell is treated as a branch; without cells, the whole table is.
        """
        if "cells" not in self.queries.columns:
            sides = [self.queries, rows]
            blocks = F.lit(1 + self.queries.count() // self._block_queries)
            shards = F.lit(1 + rows.count() // self._block_rows)
            grid_columns = {"branch": F.lit(0), "blocks": blocks, "shards": shards}
            return [side.withColumns(grid_columns) for side in sides]
        probes = materialize(self.queries)
        if "branch" in probes.columns:
            extra_blocks = F.sum(F.size("cells")) * NODE_NAME_BYTES / self._max_bytes
        else:
            probes, extra_blocks = (
                probes.withColumn("branch", F.explode("cells")).drop("cells"),
                0,
            )
            rows = rows.withColumnRenamed("cell", "branch")
        splits = F.count("*") / self._block_rows
        blocks = probes.groupBy("branch").agg(
            F.ceil(splits + extra_blocks).alias("blocks")
        )
        shards = rows.groupBy("branch").agg(F.ceil(splits).alias("shards"))
        grid = materialize(blocks.join(shards, "branch"))
        return [lookup(side, grid, "branch") for side in (probes, rows)]


def ranked(candidates: DataFrame, most: int, ranking: Ranking) -> DataFrame:
    """Rank the `candidates` from all tasks and keep the top `limit` rows for each query."""
    order = [F.desc("score"), *ranking.ties]
    if ranking.distinct:
        dedup_keys = ["query_id", *ranking.per, ranking.ties[0]]
        candidates = top_n_per_group(candidates, dedup_keys, order, 1).drop("rank")
    top_rows = top_n_per_group(candidates, ["query_id", *ranking.per], order, most)
    return top_rows.where(F.col("rank") <= F.col("limit")).drop("limit")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Coalesce small batches into larger blocks, since every block emits its own top rows."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += len(batch)
        if pending_rows >= rows:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending, pending_rows = [], 0
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
