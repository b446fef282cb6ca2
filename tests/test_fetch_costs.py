"""Shuffle cost of fetching a few rows from a table modified since its last snapshot."""

from noteloom.schemas import TableSpec
from noteloom.sources.tables import Table
from tests.costs import NO_BROADCAST, count_shuffled_rows
from tests.support import settings, collect_sorted_tuples


def test_fetch_merges_only_requested_rows_with_deltas(spark, tmp_path):
    def make_df(start: int, end: int, owner_expr: str, text: str):
        return spark.range(start, end).selectExpr(
            "id", f"{owner_expr} AS owner", f"'{text}' AS text"
        )

    columns = {"id": "bigint", "owner": "bigint", "text": "string"}
    table = Table(spark, str(tmp_path), TableSpec("things", columns, key=("id",)))
    table.replace(make_df(0, 1000, "id DIV 4", "first"))
    table.upsert(make_df(0, 2, "id", "second"))
    table.exchange(make_df(2, 3, "0", ""), make_df(0, 1, "0", "third"))
    with settings(spark, NO_BROADCAST):
        result_df = table.fetch(spark.range(1).toDF("owner"))
        assert collect_sorted_tuples(result_df) == [(0, 0, "third"), (3, 0, "first")]
    assert count_shuffled_rows(result_df, "text") < 1020
