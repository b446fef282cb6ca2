"""Evaluates search rankings, treating notes that contain the query phrase as relevant."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions.text import terms
from noteloom.operators.vocabulary import term_counts
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import semi_join, lookup


def find_phrase_matches(
    requests: DataFrame, sections: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return (`query_id`, `note_id`) pairs where a section contains the query terms consecutively.

    Each query is checked only against the sections that contain its rarest term.
    """

    def to_padded_terms(column: str) -> Column:
        return F.concat(F.lit(" "), F.array_join(terms(F.col(column)), " "), F.lit(" "))

    texts = spread(sections.select("id", "note_id", "raw_content").dropna())
    phrases = requests.select("query_id", to_padded_terms("query_text").alias("phrase"))
    rarest_terms = materialize(
        phrases.select(
            "phrase", F.explode(F.split(F.trim("phrase"), " ")).alias("term")
        )
        .distinct()
        .join(term_counts(texts.select("raw_content")), "term", "left")
        .groupBy("phrase")
        .agg(F.min(F.struct("texts", "term"))["term"].alias("term"))
    )
    postings = texts.select(
        "id", F.explode(F.array_distinct(terms(F.col("raw_content"))))
    )
    candidates = lookup(postings.toDF("id", "term"), rarest_terms, "term").select(
        "id", "phrase"
    )
    matches = (
        candidates.join(texts, "id")
        .filter(F.contains(to_padded_terms("raw_content"), "phrase"))
        .select("phrase", "note_id")
        .distinct()
    )
    valid_matches = materialize(
        semi_join(materialize(matches), "note_id", notes.select("id"))
    )
    return lookup(valid_matches, phrases, "phrase").drop("phrase")


def evaluate_rankings(
    relevant: DataFrame, rankings: dict[str, DataFrame], sections: DataFrame, depth: int
) -> DataFrame:
    """Compute notes found, reciprocal rank and nDCG per `method` and query with `relevant` notes.

    Each ranking has `query_id`, `section_id` and a `rank` of at most `depth`. A note takes the
    rank of its highest-ranked section.
    """
    hits = None
    for method, ranking in rankings.items():
        labelled = ranking.select(
            "query_id", F.lit(method).alias("method"), "section_id", "rank"
        )
        hits = labelled if hits is None else hits.union(labelled)
    section_notes = sections.selectExpr("id AS section_id", "note_id")
    metrics = (
        lookup(materialize(hits), section_notes, "section_id")
        .join(relevant, ["query_id", "note_id"], "left_semi")
        .groupBy("query_id", "method", "note_id")
        .agg(F.min("rank").alias("rank"))
        .groupBy("query_id", "method")
        .agg(
            F.count("*").alias("found_notes"),
            (1 / F.min("rank")).alias("reciprocal_rank"),
            F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"),
        )
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 2) for rank in range(depth)))
    )
    ideal_dcg = ideal_dcgs[F.least("relevant_notes", F.lit(depth)).cast("int") - 1]
    return (
        relevant.groupBy("query_id")
        .agg(F.count("*").alias("relevant_notes"))
        .withColumn("method", F.explode(F.lit(list(rankings))))
        .join(metrics, ["query_id", "method"], "left")
        .fillna(0)
        .withColumn("ndcg", F.col("gain") / ideal_dcg)
        .drop("gain")
    )
