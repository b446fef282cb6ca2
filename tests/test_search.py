import math

import numpy as np
import pytest
import regex

from noteloom.operators.search.adaptive import ThresholdSchedule
from noteloom.plans import searching
from noteloom.schemas import NOTES, SAVED_FILTERS, SEARCH_REQUESTS, SECTIONS
from noteloom.sources.workspace import Workspace
from tests.support import assert_same_rows, load, collect_sorted_tuples, vector


def put_search(tables, scores: dict[str, float], requests: list[dict]) -> None:
    """Write requests and a note whose sections have the given scores for the default query vector."""
    section = {"note_id": "n", "type": "content", "raw_content": "text"}
    tables.put(NOTES, [{"id": "n", "file_path": "Work/n.md"}])
    tables.put(
        SECTIONS,
        [{**section, "id": i, "embedding": vector(s)} for i, s in scores.items()],
    )
    queries = [
        {"query_id": i, "query_embedding": vector(1.0), **r}
        for i, r in enumerate(requests)
    ]
    tables.put(SEARCH_REQUESTS, queries)


def test_threshold_is_exclusive_and_score_is_not_cosine_similarity(spark, tables):
    put_search(
        tables, {"a": 1, "b": 0.75, "c": 0.5, "d": -1}, [{"match_threshold": 0.5}]
    )
    matches = searching.match_notes(spark, tables.dir)
    assert collect_sorted_tuples(matches, "section_id", "similarity") == [
        ("a", 1.0),
        ("b", 0.75),
    ]


def test_limits_matches_to_200_and_breaks_ties_by_id(spark, tables):
    requests = [{"match_threshold": 0.0, "match_count": count} for count in (500, None)]
    put_search(tables, {f"{i:03d}": 0.5 for i in reversed(range(300))}, requests)
    matches = collect_sorted_tuples(
        searching.match_notes(spark, tables.dir), "query_id", "rank", "section_id"
    )
    assert matches == [
        (query_id, i + 1, f"{i:03d}") for query_id in (0, 1) for i in range(200)
    ]


def test_adaptive_search_lowers_threshold_until_min_results_is_met(spark, tables):
    requests = [{}, {"min_results": 3}, {"min_results": 4}]
    put_search(tables, {"a": 1, "b": 0.75, "c": 0.5, "d": -1}, requests)
    hits = searching.adaptive_search(spark, tables.dir)
    assert collect_sorted_tuples(
        hits.groupBy("query_id", "final_threshold", "fallback").count()
    ) == [
        (0, 0.8, False, 1),
        (1, 0.40000000000000013, False, 3),
        (2, 0.20000000000000015, True, 4),
    ]
    trace = searching.search_trace(
        spark, tables.dir, ladder=ThresholdSchedule(1, 0.5, 0.25)
    )
    assert collect_sorted_tuples(
        trace.filter("query_id = 2"), "threshold", "hits", "final_threshold"
    ) == [
        (0.5, 3, 0.25),
        (0.75, 2, 0.25),
        (1.0, 1, 0.25),
    ]


@pytest.mark.parametrize("step", [0, -0.1, math.nan, 1e-30])
def test_threshold_schedule_rejects_non_terminating_step(step):
    with pytest.raises(ValueError):
        ThresholdSchedule(step=step)


def test_display_rounds_half_away_from_zero(spark, tables):
    scores = {
        "a": -0.15,
        "b": -0.095,
        "c": -0.0445,
        "d": 0.0405,
        "e": 0.095,
        "f": 0.2845,
    }
    put_search(tables, scores, [{"max_results": 5}])
    buckets = searching.similarity_histogram(spark, tables.dir)
    assert collect_sorted_tuples(buckets.drop("query_id")) == [
        (-1, 2, 1),
        (0, 2, 2),
        (1, 1, 1),
        (2, 1, 1),
    ]
    percentages = collect_sorted_tuples(
        searching.hit_snippets(spark, tables.dir), "match_percent"
    )
    assert percentages == [(-9.5,), (-4.5,), (4.1,), (9.5,), (28.5,)]


@pytest.mark.parametrize(
    "job, reasons",
    [
        (searching.match_notes, {"1": "bad_vector", "2": "negative_count"}),
        (searching.adaptive_search, {"1": "bad_vector", "3": "bad_bounds"}),
        (searching.adaptive_search_sections, {"1": "bad_vector", "3": "bad_bounds"}),
        (searching.text_search, {"3": "bad_bounds", "4": "empty_query"}),
    ],
)
def test_invalid_requests_are_written_to_rejects(spark, tables, job, reasons):
    overrides = [{}, {"query_embedding": [1]}, {"match_count": -1}, {"min_results": 0}]
    requests = [
        {"query_text": "word", **fields} for fields in [*overrides, {"query_text": " "}]
    ]
    put_search(tables, {"a": 1}, requests)
    job(spark, tables.dir, store_dir=tables.store)
    rejects = Workspace(spark, tables.dir, tables.store).rejects("search").read()
    assert dict(collect_sorted_tuples(rejects, "item_key", "reason")) == reasons


def test_evaluation_scores_each_method_against_notes_containing_query_phrase(
    spark, sample_dir
):
    def normalize_text(text: str | None) -> str:
        return " {} ".format(
            " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        )

    sections = load(sample_dir, SECTIONS)
    note_by_section = {section["id"]: section["note_id"] for section in sections}
    note_ids = {note["id"] for note in load(sample_dir, NOTES)}
    texts = [
        (s["note_id"], normalize_text(s["raw_content"]))
        for s in sections
        if s["note_id"] in note_ids
    ]
    jobs = (
        searching.search_candidates,
        searching.keyword_search,
        searching.hybrid_search,
    )
    expected = []
    for method, job in zip(("vector", "keyword", "hybrid"), jobs):
        top_hits = job(spark, sample_dir).filter("rank <= 10")
        hits = collect_sorted_tuples(top_hits, "query_id", "rank", "section_id")[::-1]
        for request in load(sample_dir, SEARCH_REQUESTS):
            query_id, phrase = request["query_id"], normalize_text(
                request["query_text"]
            )
            if relevant := {
                note for note, text in texts if phrase.strip() and phrase in text
            }:
                best_ranks = {
                    note_by_section[section]: rank
                    for qid, rank, section in hits
                    if qid == query_id
                }
                ranks = [best_ranks[note] for note in relevant & best_ranks.keys()]
                idcg = sum(
                    1 / math.log2(rank + 2) for rank in range(min(10, len(relevant)))
                )
                row = {
                    "query_id": query_id,
                    "method": method,
                    "relevant_notes": len(relevant),
                }
                row.update(
                    found_notes=len(ranks),
                    reciprocal_rank=1 / min(ranks, default=math.inf),
                )
                expected.append(
                    {**row, "ndcg": sum(1 / math.log2(r + 1) for r in ranks) / idcg}
                )
    assert_same_rows(searching.search_evaluation(spark, sample_dir), expected)
