import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from noteloom.llm import iceberg
from noteloom.llm.divergence import BLOCK_PAIRS, SLICE_ROWS, audit_sources, share
from tests.llm.support import (
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_TABLE_CONF, settings

DOC_SCHEMA = "lang string, source string, text string"


def extract_terms(text: str | None) -> list[bytes]:
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def reference_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    docs_by_lang, result = defaultdict(list), []
    for lang, source, text in rows:
        docs_by_lang[lang or ""].append((source or "", extract_terms(text)))
    for lang, docs in docs_by_lang.items():
        doc_freq = Counter(term for _, terms in docs for term in set(terms))
        vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = defaultdict(Counter)
        for source, terms in docs:
            counts[source].update(terms)
        overall_shares = shares(sum(counts.values(), Counter()), vocab)
        source_shares = {source: shares(counts[source], vocab) for source in counts}
        for source, p in source_shares.items():
            divergences = {
                s: sum(chi_square_term(p[t], q[t]) for t in vocab)
                for s, q in source_shares.items()
                if s != source
            }
            overrepresented = [
                t for t in vocab if counts[source][t] and p[t] > overall_shares[t]
            ]
            term_scores = {
                t.decode(): chi_square_term(p[t], overall_shares[t])
                for t in overrepresented
            }
            result += [(lang, source, "pair", *row) for row in ranked(divergences)]
            result += [
                (lang, source, "term", *row) for row in ranked(term_scores)[:top_terms]
            ]
    return sort_rows(result)


def shares(counts: Counter, vocab: list) -> dict:
    smoothed_total = sum(counts[term] + 2 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // smoothed_total for term in vocab}


def chi_square_term(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def ranked(values: dict) -> list[tuple]:
    items = sorted(values, key=lambda item: (-values[item], item.encode()))
    return [(item, values[item], rank) for rank, item in enumerate(items, 1)]


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["a", "B", "é", "￿", "😀", None, "", "x:y"]
    rows = [
        (
            rng.choice(["en", "en", "de", None, ""]),
            rng.choice(sources),
            words(rng, 30, "aAbÉ語_"),
        )
        for _ in range(400)
    ]
    rows += [("en", "copies", f"Tie knot {'long語' * 300} {'long語' * 300}x")] * 5
    rows += [("en", "mute", None), ("en", "mute", ""), ("en", "digits", "1 2\0 3")]
    rows += [
        ("rare", "one", "few words"),
        ("rare", "two", "few"),
        ("alone", "one", "x"),
    ]
    return [
        *rows,
        ("en", "a", "once " * 50_000),
        ("de", "a", words(rng, 20_000, "abc")),
    ]


@pytest.mark.parametrize(
    "limits", [{}, {**LARGE_TABLE_CONF, SLICE_ROWS.name: 50, BLOCK_PAIRS.name: 9}]
)
def test_audit_sources_matches_reference(spark, limits):
    docs = with_conflicting_columns(table(spark, DOC_SCHEMA, make_corpus())).withColumn(
        "term", F.lit(1)
    )
    with settings(spark, limits):
        actual = collect_sorted_tuples(
            audit_sources(docs.repartition(3), min_documents=5, top_terms=3), "*"
        )
    assert actual == reference_divergence(make_corpus(), 5, 3)
    assert ("rare", "one", "pair", "two", 0, 1) in actual


def test_document_frequency_is_exact_at_each_prefix_level(spark):
    rows = [(lang or "", "s", (text or "").encode()) for lang, _, text in make_corpus()]
    texts = table(spark, "lang string, source string, text binary", rows).repartition(2)
    levels = list(
        iceberg.refine_prefixes(iceberg.count_terms(texts, block_bytes=4000), 5)
    )
    assert [level.width for level in levels] == [2 << depth for depth in range(12)]
    for width, prefixes in levels[:4]:
        min_length = width // 2 if width > 2 else 0
        doc_freq = Counter(
            (lang, prefix)
            for lang, _, text in rows
            for prefix in {
                t[:width] for t in extract_terms(text.decode()) if len(t) >= min_length
            }
        )
        expected = [(*key, count) for key, count in doc_freq.items() if count >= 5]
        assert collect_sorted_tuples(
            prefixes, "lang", "prefix", "documents"
        ) == sort_rows(expected)


def test_prefix_refinement_stops_early_for_rare_terms(spark):
    rows = [
        ("en", "s", b"the %c%c%s" % (97 + n // 3, 97 + n % 3, b"z" * 5000))
        for n in range(30)
    ]
    term_counts = iceberg.count_terms(
        table(spark, "lang string, source string, text binary", rows)
    )
    assert [level.width for level in iceberg.refine_prefixes(term_counts, 2)] == [2, 4]
    assert collect_sorted_tuples(
        iceberg.find_frequent_terms(term_counts, 2), "term", "documents"
    ) == [(b"the", 30)]


def test_shares_stay_exact_beyond_64_bits(spark):
    rows = [
        (0, 7),
        (9_223_372_034, 10**13 + 1),
        (9_223_372_035, 10**13 + 1),
        (10**15, 3 * 10**15),
    ]
    counts = table(spark, "n long, mass long", rows).withColumn(
        "p", share("n", "mass", 2)
    )
    assert collect_sorted_tuples(counts, "*") == sort_rows(
        (n, m, 1 + 10**9 * (n + 2) // m) for n, m in rows
    )


def test_audit_sources_handles_input_without_rows_or_terms(spark):
    assert audit_sources(table(spark, DOC_SCHEMA, [])).collect() == []
    rows_without_terms = [(None, None, None), ("", "s", "1")]
    assert collect_sorted_tuples(
        audit_sources(table(spark, DOC_SCHEMA, rows_without_terms)), "*"
    ) == reference_divergence(rows_without_terms, 10, 10)
