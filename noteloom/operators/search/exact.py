"""Exact vector search over the stored sections.

The `similarity` of a section is 1 minus its Euclidean distance to the query, rounded to six
decimals. It isn't cosine similarity: unit vectors with a cosine below 0.5 score below zero. Ties
go to the smaller section id, and invalid vectors are excluded on both sides. A large batch prunes
the parts of the table that the triangle inequality rules out; see `descent`.
"""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.functions.paths import REDUNDANT_ESCAPE_PATTERN
from noteloom.functions.vectors import SCORE_DECIMALS, is_valid_vector
from noteloom.operators.rejects import accepted
from noteloom.operators.search.batch import BY_SIMILARITY, QueryBatch, Summary
from noteloom.operators.search.descent import PrunedBatch
from noteloom.operators.search.kernels import Ranking
from noteloom.operators.search.requests import check_vectors
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import fits_broadcast
from noteloom.scaling.skew import lookup, anti_join
from noteloom.schemas import DIMENSION

MAX_MATCHES = 200
POOL_SIZE = 50

HIT_COLUMNS = (
    "query_id",
    "rank",
    "section_id",
    "note_id",
    "raw_content",
    "section_type",
    "section_order",
    "note_title",
    "note_path",
    "similarity",
)


def select_valid_queries(
    requests: DataFrame, dimension: int, *columns: Column | str
) -> DataFrame:
    """Select `query_id`, `vector` and the given columns from the valid requests."""
    valid_requests = accepted(check_vectors(requests, dimension))
    return valid_requests.select(
        "query_id", F.col("query_embedding").alias("vector"), *columns
    )


def build_query_batch(
    requests: DataFrame, dimension: int, *columns: Column | str
) -> PrunedBatch:
    return PrunedBatch(select_valid_queries(requests, dimension, *columns), dimension)


def find_most_similar(
    batch: QueryBatch, rows: DataFrame, most: int, ranking: Ranking = BY_SIMILARITY
) -> DataFrame:
    return batch.nearest(rows, most, ranking).withColumnRenamed("score", "similarity")


@dataclass(frozen=True)
class Corpus:
    """The sections to search. If `notes` is given, orphaned sections are excluded."""

    sections: DataFrame
    notes: DataFrame | None = None
    dimension: int = DIMENSION
    carried: tuple[str, ...] = ()
    """Small section columns that are passed through scoring along with the vectors."""

    def all_vectors(self, *columns: str) -> DataFrame:
        """Select only the columns needed for scoring. Text is fetched later, for the hits only."""
        valid = self.sections.filter(
            is_valid_vector(F.col("embedding"), self.dimension)
        )
        renamed = valid.withColumnRenamed("id", "section_id")
        return renamed.select(
            "section_id", "note_id", "embedding", *self.carried, *columns
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """The section vectors of existing notes.

        The notes table may be too large to broadcast, but few notes are missing. Those are found
        from the ids alone, to avoid shuffling the vectors.
        """
        if self.notes is None:
            return self.all_vectors()
        existing_ids = self.notes.selectExpr("id AS note_id")
        if fits_broadcast(existing_ids):
            return self.all_vectors().join(existing_ids, "note_id", "left_semi")
        referenced_ids = self.sections.select("note_id").distinct()
        missing_ids = referenced_ids.join(existing_ids, "note_id", "left_anti")
        return anti_join(
            self.all_vectors(), "note_id", materialize(missing_ids), like=self.sections
        )

    @cached_property
    def filed_vectors(self) -> DataFrame:
        """The section vectors of existing notes with their `note_path`, for filtering by folder.

        Sections stored with their paths also avoid a shuffle: the few stale paths are found
        without reading the vectors. Other sections are joined to the notes.
        """
        paths = self.notes.selectExpr("id AS note_id", "file_path AS note_path")
        if fits_broadcast(paths) or not self._stores_paths():
            return lookup(self.all_vectors(), paths, "note_id", like=self.sections)
        corrections = materialize(
            self.sections.selectExpr("note_id", "note_path AS stored")
            .distinct()
            .join(paths, "note_id", "left")
            .filter(
                F.col("note_path").isNull()
                | ~F.col("note_path").eqNullSafe(F.col("stored"))
            )
            .select("note_id", F.struct("note_path").alias("now"))
            .distinct()
        )
        path = F.when(F.col("now").isNull(), F.col("note_path")).otherwise(
            F.col("now.note_path")
        )
        rows = lookup(
            self.all_vectors("note_path"), corrections, "note_id", "left", self.sections
        )
        return rows.withColumn("note_path", path).drop("now").dropna(subset="note_path")

    def _stores_paths(self) -> bool:
        """Infer from one row whether sections store their paths. This only affects the plan."""
        sample = self.sections.limit(1)
        return (
            "note_path" in sample.columns
            and not sample.dropna(subset="note_path").isEmpty()
        )

    def describe(self, batch: QueryBatch, hits: DataFrame) -> DataFrame:
        """Add the stored columns of each hit's section and note."""
        if self.notes is not None:
            notes = self.notes.selectExpr(
                "id AS note_id", "title AS note_title", "file_path AS note_path"
            )
            hits = batch.attach(hits, notes, "note_id")
        sections = self.sections.drop(
            "note_id", "note_path", "embedding"
        ).withColumnsRenamed({"id": "section_id", "type": "section_type"})
        return batch.attach(hits, sections, "section_id")


def build_match_batch(requests: DataFrame, dimension: int) -> QueryBatch:
    limit = F.least("match_count", F.lit(MAX_MATCHES))
    eligible = requests.filter((limit > 0) & F.col("match_threshold").isNotNull())
    return build_query_batch(
        eligible, dimension, "folder_path", "match_threshold", limit.alias("limit")
    )


def best_above_threshold(batch: QueryBatch, rows: DataFrame) -> DataFrame:
    hits = find_most_similar(batch, rows, MAX_MATCHES)
    return hits.filter(F.col("similarity") > F.col("match_threshold"))


def match(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return the top sections strictly above `match_threshold` within `folder_path`.

    Hits include their section and note columns. Each request returns at most `match_count` rows,
    capped at 200. A null count defaults to 200.
    """
    batch = build_match_batch(requests, corpus.dimension)
    return corpus.describe(batch, best_above_threshold(batch, corpus.filed_vectors))


def candidates(
    corpus: Corpus, requests: DataFrame, count: int = POOL_SIZE, described: bool = True
) -> DataFrame:
    """Return the top `count` sections for each request, with no folder filter or threshold."""
    batch = build_query_batch(requests, corpus.dimension, F.lit(count).alias("limit"))
    hits = find_most_similar(batch, corpus.vectors, count)
    return corpus.describe(batch, hits) if described else hits


def summarize_above(
    corpus: Corpus,
    requests: DataFrame,
    threshold: Column,
    summary: Summary,
    in_folder: bool = False,
) -> DataFrame:
    """Return partial aggregates of all sections strictly above each request's `threshold`."""
    folder, rows = (
        (["folder_path"], corpus.filed_vectors) if in_folder else ([], corpus.vectors)
    )
    eligible = requests.withColumn("threshold", threshold.cast("double")).dropna(
        subset="threshold"
    )
    return build_query_batch(eligible, corpus.dimension, "threshold", *folder).above(
        rows, summary
    )


def find_best_request_per_section(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return each section's top-scoring request among those whose folder and threshold it matches.

    Ties go to the smaller `query_id`. The `requests` column counts the section's matching requests.
    """

    def aggregate_block(pairs: pa.Table) -> pa.Table:
        ranked = pairs.sort_by([("score", "descending"), ("query_id", "ascending")])
        sections = ranked.group_by(["section_id", "note_id"], use_threads=False)
        return sections.aggregate(
            [("query_id", "first"), ("score", "max"), ([], "count_all")]
        )

    ddl = "section_id string, note_id string, query_id_first long, score_max double, count_all long"
    summary = Summary(aggregate_block, ddl)
    query_id = F.col("query_id_first")
    return (
        summarize_above(
            corpus, requests, F.col("match_threshold"), summary, in_folder=True
        )
        .groupBy("section_id", "note_id")
        .agg(
            F.min_by(query_id, F.struct(-F.col("score_max"), query_id)).alias(
                "query_id"
            ),
            F.max("score_max").alias("similarity"),
            F.sum("count_all").alias("requests"),
        )
    )


_MATCH_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION match_notes(
    query_embedding ARRAY<FLOAT>,
    match_threshold DOUBLE,
    match_count INT,
    folder_path STRING DEFAULT NULL
)
RETURNS TABLE (
    rank INT, section_id STRING, note_id STRING, raw_content STRING, section_type STRING,
    section_order INT, note_title STRING, note_path STRING, similarity DOUBLE
)
RETURN
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY best.similarity DESC, best.id) AS rank, best.*
    FROM (
        SELECT s.id, s.note_id, s.raw_content, s.type, s.section_order, n.title, n.file_path,
            nanvl(round(1 - sqrt(aggregate(
                zip_with(s.embedding, query_embedding, (x, y) -> pow(double(x) - y, 2)),
                0D, (total, square) -> total + square
            )), {SCORE_DECIMALS}), NULL) AS similarity
        FROM note_embeddings s JOIN notes n ON n.id = s.note_id
        WHERE size(s.embedding) > 0 AND n.file_path LIKE regexp_replace(
            coalesce(folder_path, '') || '%', r'{REDUNDANT_ESCAPE_PATTERN}', '$1$2'
        )
        ORDER BY similarity DESC, s.id
        LIMIT {MAX_MATCHES}
    ) best
) ranked
WHERE ranked.similarity > match_threshold AND ranked.rank <= coalesce(match_count, {MAX_MATCHES})
"""


def register_match_function(spark: SparkSession) -> None:
    """Register a single-request SQL version of `match` over the views `notes` and `note_embeddings`.

    Call it as `SELECT * FROM match_notes(vector, threshold, count [, folder])`.
    """
    spark.sql(_MATCH_FUNCTION_SQL)
