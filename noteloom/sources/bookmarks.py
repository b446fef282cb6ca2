"""Bookmarks that track a derived table's incremental progress through its source tables."""

import json

from pyspark.sql import functions as F

from noteloom.schemas import TableSpec
from noteloom.sources.workspace import Workspace


class Bookmark:
    """Job state in a single-row table. Set it last, so an interrupted job reprocesses its input."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._table = workspace.table(
            TableSpec(f"{name}_bookmark", {"state": "string"})
        )

    def get(self) -> dict:
        """Return the last saved state, or an empty dict if there is none."""
        return (
            json.loads(self._table.read().first()["state"])
            if self._table.exists()
            else {}
        )

    def set(self, **values: object) -> None:
        single_row_df = self._table.spark.range(1, numPartitions=1)
        self._table.replace(
            single_row_df.select(F.lit(json.dumps(values)).alias("state"))
        )
