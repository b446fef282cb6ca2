import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from pyspark.sql import functions as F

from noteloom.llm.components import EDGES_PER_TASK, connected_components
from noteloom.llm.groups import attach, with_group_values, with_running_total
from tests.llm.support import (
    sort_rows,
    find_component_ids,
    table,
    collect_sorted_tuples,
)
from tests.support import settings

NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_skewed_key_is_spread_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, -1, id) AS key")
    with settings(spark, {**NO_AQE_OR_BROADCAST, "spark.sql.shuffle.partitions": "16"}):
        result_df = with_group_values(df, "key", "id", size=F.count("*"))
        rows = result_df.select("size", F.spark_partition_id()).collect()
    assert Counter(size for size, _ in rows) == {2000: 2000, 1: 1000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 700


def test_attach_keeps_rows_with_unmatched_and_null_keys(spark):
    df = table(
        spark, "id long, key string", [(1, "a"), (2, "a"), (3, "b"), (None, None)]
    )
    lookup_df = table(
        spark, "key string, name string", [("a", "first"), ("c", "unused")]
    )
    actual = collect_sorted_tuples(attach(df, lookup_df, "key", "id"), "id", "name")
    assert actual == sort_rows([(1, "first"), (2, "first"), (3, None), (None, None)])


def test_running_totals_carry_over_between_ranges(spark):
    df = spark.range(100).withColumn("range", F.floor(F.col("id") / 7))
    totals_df = with_running_total(df, "total", F.col("id"), ["id"])
    assert collect_sorted_tuples(totals_df, "id", "total") == sort_rows(
        enumerate(accumulate(range(100)))
    )


def test_connected_components_span_multiple_batches(spark):
    edges = [
        *pairwise(range(300)),
        *((-5, leaf) for leaf in range(1000, 1200)),
        (2**62, -(2**63)),
    ]
    random.Random(0).shuffle(edges)
    expected = find_component_ids({node for edge in edges for node in edge}, edges)
    small_batch_conf = {
        EDGES_PER_TASK.name: "150",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, small_batch_conf):
        labels = connected_components(
            table(spark, "src long, dst long", edges)
        ).collect()
    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    assert {node: min(members[component]) for node, component in labels} == expected
