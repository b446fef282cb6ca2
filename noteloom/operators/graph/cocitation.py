"""Find pairs of notes that are co-cited by at least two notes.

Enumerating all pairs of a note's targets would be quadratic for an index note, and nearly all of
those pairs have no second citer. Instead, each edge is expanded from its cheaper endpoint, as in
degree-ordered 4-cycle enumeration (Chiba and Nishizeki, 1985). Usually that means joining to the
citer's other targets. When the citer's out-degree far exceeds the target's in-degree, the edge is
*wide* and is joined to the target's few other citers. A citer's wide edges are paired only when a
second citer shares both targets, which guarantees the pair is in the result. Counts are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.operators.graph.model import Graph
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import lookup

_WIDE_RATIO = 16
_ROWS_PER_SALT = 256


def find_cocited_pairs(graph: Graph) -> DataFrame:
    """Return pairs `note_a` < `note_b` with `common_citers` and their citers' `jaccard` index."""
    out_degrees = graph.edges.groupBy("src").agg(F.count("*").alias("targets"))
    in_degrees = graph.edges.groupBy("dst").agg(F.count("*").alias("citers"))
    edges_with_degrees = lookup(
        lookup(graph.edges, out_degrees, "src"), in_degrees, "dst", like=graph.edges
    )
    edges = _flag_wide_edges(edges_with_degrees)
    enriched = pairs = materialize(
        _pairs_from_narrow_edges(edges)
        .union(_pairs_from_wide_edges(edges))
        .groupBy("a", "b")
        .agg(F.count("*").alias("common_citers"))
        .filter(F.col("common_citers") >= 2)
    )
    cited = graph.nodes.join(in_degrees.withColumnRenamed("dst", "node"), "node")
    for side in "ab":
        enriched = lookup(
            enriched,
            cited.toDF(side, f"note_{side}", f"citers_{side}"),
            side,
            like=pairs,
        )
    union_size = F.col("citers_a") + F.col("citers_b") - F.col("common_citers")
    return enriched.select(
        "note_a",
        "note_b",
        "common_citers",
        (F.col("common_citers") / union_size).alias("jaccard"),
    )


def _ordered_pair() -> list[Column]:
    return [F.least("dst", "other").alias("a"), F.greatest("dst", "other").alias("b")]


def _salted_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], count_col: str
) -> DataFrame:
    """Join on `join_keys`, salting each key in proportion to its row count in `count_col`."""
    num_salts = F.ceil(F.col(count_col) / _ROWS_PER_SALT)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_left = left.withColumn("lane", F.pmod(F.xxhash64("dst"), num_salts))
    return salted_left.join(
        right.withColumn("lane", all_salts).drop(count_col), [*join_keys, "lane"]
    )


def _join_other_citers(edges: DataFrame) -> DataFrame:
    """Join each wide edge to every other citer of its target (the `witness`)."""
    joined = lookup(
        edges.selectExpr("src AS witness", "dst"), edges.filter("wide"), "dst"
    )
    return joined.filter(F.col("witness") != F.col("src")).select(
        "src", "witness", "dst", "targets"
    )


def _flag_wide_edges(edges_with_degrees: DataFrame) -> DataFrame:
    """Flag `wide` edges, unless a citer's witnesses yield no fewer pairs than direct pairing."""
    is_wide = F.col("targets") > _WIDE_RATIO * F.col("citers")
    edges = materialize(edges_with_degrees.withColumn("wide", is_wide))
    direct_citers = (
        _join_other_citers(edges)
        .groupBy("src", "targets", "witness")
        .count()
        .groupBy("src", "targets")
        .agg((F.sum(F.pow("count", 2)) >= F.pow("targets", 2)).alias("direct"))
        .filter("direct")
        .drop("targets")
    )
    flagged = lookup(edges, direct_citers, "src", "left")
    return materialize(flagged.withColumn("wide", F.col("wide") & F.isnull("direct")))


def _pairs_from_narrow_edges(edges: DataFrame) -> DataFrame:
    """Return one row per citer and target pair where the edge to the more cited note isn't wide."""
    narrow_edges = edges.filter("NOT wide").selectExpr(
        "src", "targets", "dst AS other", "citers AS most"
    )
    is_less_cited = (F.col("citers") < F.col("most")) | (
        (F.col("citers") == F.col("most")) & (F.col("dst") < F.col("other"))
    )
    pairs = _salted_join(spread(edges), narrow_edges, ["src"], "targets")
    return pairs.filter(is_less_cited).select(*_ordered_pair())


def _pairs_from_wide_edges(edges: DataFrame) -> DataFrame:
    """Return one row per citer and pair of its wide-edge targets that share a second citer."""
    keys = ["src", "witness"]
    shared = _join_other_citers(edges)
    shared = shared.join(shared.groupBy(keys).count().filter("count > 1"), keys)
    return (
        _salted_join(
            shared, shared.selectExpr(*keys, "count", "dst AS other"), keys, "count"
        )
        .filter(F.col("dst") < F.col("other"))
        .select("src", *_ordered_pair())
        .distinct()
        .drop("src")
    )
