"""Helpers for measuring a job's rows written, rows shuffled and peak memory."""

import tracemalloc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from tests.support import find_plan_nodes, shuffled_columns

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@contextmanager
def step_sizes(root: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each intermediate table."""
    row_counts, steps_dir = [], root / "steps"
    with patch(
        "noteloom.scaling.scratch.scratch_path",
        lambda *_: f"{steps_dir}/{uuid.uuid4().hex}",
    ):
        yield row_counts
    row_counts += [ds.dataset(step).count_rows() for step in steps_dir.iterdir()]


def count_shuffled_rows(collected_df: DataFrame, column: str) -> int:
    """Count the rows shuffled with `column` by a DataFrame that has already been collected."""
    exchanges = find_plan_nodes(collected_df, "ShuffleExchangeExec")
    matching_exchanges = [
        node for node in exchanges if column in list(node.schema().fieldNames())
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_exchanges
    )


def count_rows_shuffled_by_steps(steps: list[DataFrame], column: str) -> int:
    """Rerun the recorded `steps` that shuffle `column` and count the rows shuffled with it."""
    matching_steps = [step for step in steps if column in shuffled_columns(step)]
    for step in matching_steps:
        step.collect()
    return sum(count_shuffled_rows(step, column) for step in matching_steps)


def measure_peak_memory[Result](func: Callable[[], Result]) -> tuple[Result, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
