"""Searches over a stream of requests, and standing queries over a stream of sections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from noteloom.operators.rejects import rejected
from noteloom.operators.search import adaptive, exact
from noteloom.operators.search.exact import MAX_MATCHES, Corpus
from noteloom.operators.search.requests import check_adaptive_requests
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import is_small
from noteloom.scaling.skew import top_n_per_group
from noteloom.schemas import DIMENSION, TableSpec
from noteloom.sources.tables import Table
from noteloom.streaming.feeds import build_stream_writer

_MATCH_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "section_id": "string",
    "note_id": "string",
    "similarity": "double",
}

ANSWERS = TableSpec(
    "search_answers",
    {**_MATCH_COLUMNS, "final_threshold": "double", "asked_at": "timestamp"},
)
STANDING_MATCHES = TableSpec(
    "standing_matches", {**_MATCH_COLUMNS, "created_at": "timestamp"}
)


def answer_search_requests(
    requests: DataFrame,
    answers: Table,
    rejects: Table,
    corpus: Corpus,
    schedule: adaptive.ThresholdSchedule = adaptive.DEFAULT_THRESHOLD_SCHEDULE,
) -> DataStreamWriter:
    """Append adaptive search results for each request, scanning the corpus once per batch."""
    # Materialize the join of sections and notes, unless small, to avoid recomputing it per batch.
    vectors = corpus.filed_vectors
    vectors = vectors if is_small(vectors) else materialize(vectors)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if answers.has_batch(batch_id):
            return
        rejects.upsert(
            rejected(
                check_adaptive_requests(batch_df, corpus.dimension),
                "search",
                "query_id",
            )
        )
        queries = adaptive.build_adaptive_batch(
            batch_df, corpus.dimension, "folder_path", "asked_at"
        )
        results = adaptive.apply_adaptive_threshold(queries, vectors, schedule).filter(
            "is_result"
        )
        answers.upsert(results.select(*ANSWERS.columns), batch_id)

    return build_stream_writer(answers, requests, write_batch)


def maintain_top_matches(
    sections: DataFrame,
    matches: Table,
    requests: DataFrame,
    notes: DataFrame,
    dimension: int = DIMENSION,
) -> DataStreamWriter:
    """Maintain each request's top matches across all sections received so far.

    Only the current batch's sections are scored. Their top matches are merged with the stored
    matches (at most 200 per request) and re-ranked, and the result overwrites the table.
    """
    queries = exact.build_match_batch(requests, dimension)
    limits = queries.queries.select("query_id", "limit")
    columns = [column for column in STANDING_MATCHES.columns if column != "rank"]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_vectors = Corpus(
            batch_df, notes, dimension, carried=("created_at",)
        ).filed_vectors
        new_matches = exact.best_above_threshold(queries, batch_vectors).select(columns)
        candidates = new_matches.union(matches.read().select(columns)).repartition(
            "query_id"
        )
        deduplicated = candidates.dropDuplicates(["query_id", "section_id"])
        order = [F.desc("similarity"), "section_id"]
        ranked = top_n_per_group(deduplicated, ["query_id"], order, MAX_MATCHES)
        top_matches = ranked.join(limits, "query_id").filter(
            F.col("rank") <= F.col("limit")
        )
        matches.replace(top_matches.drop("limit"))

    return build_stream_writer(matches, sections, write_batch)
