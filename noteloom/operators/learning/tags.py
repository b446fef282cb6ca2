"""Suggests tags by k-nearest-neighbor voting, which scales to any number of tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.operators.search.descent import DEFAULT_REACH, find_similar_notes
from noteloom.scaling.skew import lookup, top_n_per_group

NUM_NEIGHBORS = 10
# Votes are scaled to integers so their sums don't depend on row order.
_VOTE_SCALE = 1_000_000


def suggest_tags(
    queries: DataFrame,
    tagged: DataFrame,
    count: int,
    dimension: int,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Suggest `count` distinct tags with a `rank` for each `note_id` and `embedding` in `queries`.

    `tagged` has the same columns plus `tags`. If the neighbors have too few tags, the result is
    padded with the most frequent ones.
    """
    note_tags = tagged.select(
        F.col("note_id").alias("related_id"), F.explode("tags").alias("tag")
    )
    top_tags = (
        note_tags.groupBy("tag")
        .count()
        .orderBy(F.desc("count"), "tag")
        .limit(count)
        .collect()
    )
    fallback_tags = F.lit([row["tag"] for row in reversed(top_tags)]).cast(
        "array<string>"
    )
    weight = ((1 + F.col("cosine")) * _VOTE_SCALE).cast("long")
    votes = (
        lookup(
            find_similar_notes(queries, tagged, NUM_NEIGHBORS, dimension, reach),
            note_tags,
            "related_id",
        )
        .select("note_id", weight.alias("vote"), "tag")
        .unionByName(
            queries.select("note_id", F.posexplode(fallback_tags).alias("vote", "tag"))
        )
        .groupBy("note_id", "tag")
        .agg(F.sum("vote").alias("votes"))
    )
    return top_n_per_group(votes, ["note_id"], [F.desc("votes"), "tag"], count).drop(
        "votes"
    )
