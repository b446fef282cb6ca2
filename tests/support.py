"""Helpers to build small tables and to compare results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from noteloom import schemas
from noteloom.scaling import sizes
from noteloom.schemas import DIMENSION, TableSpec
from noteloom.sources.layouts import BUCKET_BYTES
from noteloom.sources.writes import StagedWrite, write_draft

INPUT_SPECS = (
    schemas.VAULT_FILES,
    schemas.FILE_VERSIONS,
    schemas.NOTES,
    schemas.RELATIONSHIPS,
    schemas.SECTIONS,
    schemas.SEARCH_REQUESTS,
    schemas.SAVED_FILTERS,
    schemas.NOTE_REQUESTS,
    schemas.SECTION_UPDATES,
    schemas.LINK_UPDATES,
    schemas.MODEL_TOKENS,
)

# Lower the thresholds so that small test tables use the large-table query plans.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 64,
    "spark.sql.session.timeZone": "Pacific/Auckland",
    sizes.SMALL_INPUT_BYTES.name: 0,
    sizes.HOT_KEY_ROWS.name: 5,
    sizes.WIDE_INPUT_BYTES.name: 0,
    sizes.QUERY_BATCH_BYTES.name: 30_000,
    BUCKET_BYTES.name: 30_000,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def timestamp_at_minute(minutes: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def vector(*leading_values: float | None) -> list:
    return [*leading_values, *[0.0] * (DIMENSION - len(leading_values))]


def to_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


class InputTables:
    """An input table directory for a test to populate, with a sibling store directory."""

    def __init__(self, root: Path) -> None:
        (root / "input").mkdir()
        self.dir = str(root / "input")
        self.store = str(root / "store")

    def put(self, spec: TableSpec, rows: Iterable[dict]) -> None:
        pq.write_table(to_arrow_table(spec, rows), f"{self.dir}/{spec.name}.parquet")

    def deliver(self, spec: TableSpec, rows: Iterable[dict]) -> None:
        """Append the rows to a feed as a new Parquet file."""
        feed_dir = Path(self.dir, f"{spec.name}.parquet")
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(spec, rows),
            feed_dir / f"{len(list(feed_dir.iterdir())):04d}.parquet",
        )


def load(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], values: list
) -> list:
    """Evaluate a column expression for each input value."""
    df = spark.createDataFrame(pa.table({"value": values})).coalesce(1)
    return (
        df.select(expression(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def run_selected_concurrently(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run` concurrently with the `name` parameter of each selected test in the module.

    Jobs on small tables spend most of their time waiting, so this is much faster than running them sequentially.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in names}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_write(spec: TableSpec) -> Iterator[None]:
    """Inject a failure just before a write to the given table and assert that the job raises it."""

    def failing_write(df: DataFrame, path: str, *options: object) -> StagedWrite:
        if Path(path).parent.name == spec.name:
            raise InterruptedError
        return write_draft(df, path, *options)

    with patch("noteloom.sources.tables.write_draft", failing_write), pytest.raises(
        InterruptedError
    ):
        yield


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Record every DataFrame written, whether as a table or as an intermediate result."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield written_dfs


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(df: DataFrame, class_name: str) -> Iterator:
    """Yield physical plan nodes of type `class_name`, including those inside AQE query stages."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        name = (node := stack.pop()).getClass().getSimpleName()
        if name == class_name:
            yield node
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += _scala_seq_to_list(node.children())


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _fields(node) -> set[str]:
    return set(re.findall(r"(\w+):", node.schema().catalogString()))


def find_shuffles(*dfs: DataFrame) -> list[tuple[set[str], str]]:
    """Return the column names (including nested fields) and subplan string of each shuffle."""
    exchanges = [
        node for df in dfs for node in find_plan_nodes(df, "ShuffleExchangeExec")
    ]
    return [(_fields(node), node.toString()) for node in exchanges]


def shuffled_columns(*dfs: DataFrame) -> set[str]:
    return set().union(*(columns for columns, _ in find_shuffles(*dfs)))


def _find_scans(df: DataFrame, table: str) -> list:
    scans = find_plan_nodes(df, "FileSourceScanExec")
    return [
        scan
        for scan in scans
        if table in scan.relation().location().rootPaths().toString()
    ]


def scanned_columns(dfs: Iterable[DataFrame], table: str) -> set[str]:
    """Return the columns read by file scans whose root path contains `table`."""
    return set().union(
        *(_fields(scan) for df in dfs for scan in _find_scans(df, table))
    )


def count_files_read(df: DataFrame, table: str) -> int:
    """Count the distinct files of `table` read when the DataFrame was collected."""
    partitions = [
        partition
        for scan in _find_scans(df, table)
        for partition in scan.inputRDD().partitions()
    ]
    return len(
        {
            split.urlEncodedPath()
            for partition in partitions
            for split in partition.files()
        }
    )


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match on the columns of `actual`, ignoring row order and float rounding error."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    columns = list(actual[0]) if actual else []
    sorted_actual, sorted_expected = (
        sorted(([row[column] for column in columns] for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        if not _is_close(actual_row, expected_row):
            assert dict(zip(columns, actual_row)) == dict(zip(columns, expected_row))
    assert len(actual) == len(expected)


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    return (0,) if value is None else (1,) if value != value else (2, value)


def _row_sort_key(row: list) -> tuple:
    return _sort_key(
        [None if isinstance(value, float) else value for value in row]
    ), _sort_key(row)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) or (a != a and b != b)
    return a == b
