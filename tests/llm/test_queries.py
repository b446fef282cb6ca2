import base64
import hashlib
import re
import zlib
from collections import Counter
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from noteloom.llm import queries, queries_sql
from tests.llm.support import sort_rows, find_component_ids, collect_sorted_tuples
from tests.llm.test_secret_scan import reference_generic_spans, joined


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def pages(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "infilled_documents", "source_divergences"]
)
def test_queries_match_reference_sql(spark, sample_dir, name):
    conn = duckdb.connect()
    for view in ("documents", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{view}.parquet").create_view(view)
    expected = sort_rows(conn.sql(getattr(queries_sql, name.upper())).fetchall())
    assert (
        collect_sorted_tuples(getattr(queries, name)(spark, sample_dir), "*")
        == expected
    )


def test_detected_secrets_match_full_text_scan(spark, sample_dir, documents):
    expected = []
    for doc_id, doc in documents.items():
        spans = reference_generic_spans(doc["text"])
        counts = Counter(kind for kind, *_ in spans)
        serialized = joined(spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.document_secrets(spark, sample_dir), "*"
    ) == sort_rows(expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, documents):
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert {r.doc_id for r in rows} == {
        n for n in documents if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(r.lang_pred == documents[r.doc_id]["lang"] for r in rows) >= 0.98 * len(
        rows
    )


def test_all_sample_emails_are_pseudonymized(spark, sample_dir, documents):
    rows = queries.surrogate_texts(spark, sample_dir).collect()
    emails = {
        word
        for doc in documents.values()
        for word in doc["text"].split()
        if "@" in word
    }
    assert emails and emails.isdisjoint(
        word for row in rows for word in row.text.split()
    )
    assert all(
        (row.text != documents[row.doc_id]["text"]) == bool(row.kinds) for row in rows
    )
    pii_counts = Counter(kind for row in rows for kind in row.kinds)
    assert pii_counts.keys() == {"email", "phone", "card", "ipv4", "secret"}


def test_all_sample_documents_pass_tokenizer_parity_and_round_trip(
    spark, sample_dir, documents
):
    tokens_df = queries.piece_tokens(spark, sample_dir)
    assert tokens_df.filter("parity AND round_trip").count() == len(documents)


def test_removes_only_duplicate_lines(spark, sample_dir, documents):
    before = Counter(
        line for doc in documents.values() for line in doc["text"].split("\n")
    )
    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    after = Counter(line for row in rows for line in row.text.split("\n"))
    assert len(rows) == len(documents) and after.total() < before.total()
    assert {line.strip() for line in before} | {""} == {
        line.strip() for line in after
    } | {""}
    assert all(after[line] <= 1 for line in before if len(line.split()) > 50)


def test_simhash_fingerprints_and_components_match_brute_force(
    spark, sample_dir, documents
):
    def compute_simhash(text: str) -> int:
        terms = text.encode().lower().split()
        shingles = [
            b" ".join(terms[i : i + 4]) for i in range(max(len(terms) - 3, bool(terms)))
        ]
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
        )
        return sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )

    fingerprints = {
        doc_id: compute_simhash(doc["text"] or "") for doc_id, doc in documents.items()
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_component_ids(fingerprints, edges)
    result_df = queries.simhash_duplicates(spark, sample_dir)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_near_duplicate_vectors_cluster_with_originals(spark, sample_dir, tmp_path):
    originals = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows, id_offset = originals.to_pylist(), 10**6
    near_duplicates = [
        {
            **row,
            "vec_id": row["vec_id"] + id_offset,
            "embedding": [x + 0.01 for x in row["embedding"]],
        }
        for row in rows[:40]
    ]
    combined = pa.Table.from_pylist(rows + near_duplicates, originals.schema)
    pq.write_table(combined, tmp_path / "embeddings.parquet")
    dropped_df = queries.embedding_duplicates(spark, str(tmp_path)).filter("NOT kept")
    expected = [
        (row["vec_id"], 1, row["vec_id"] - id_offset) for row in near_duplicates
    ]
    assert collect_sorted_tuples(
        dropped_df, "vec_id", "n_links", "component_id"
    ) == sort_rows(expected)


def test_url_verdict_uses_longest_matching_rule(spark, sample_dir, pages):
    rows = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    assert len(rows) == len(pages)
    for page in pages:
        row, url = rows[page["page_id"]], urlsplit(page["url"])
        matching_rules = {
            entry["host"] + entry["path"]: entry["verdict"]
            for entry in queries.URL_LISTING
            if f".{row.host}".endswith(f".{entry['host']}")
            and url.path.startswith(entry["path"])
        }
        assert (row.host, row.path) == (url.netloc.lower(), url.path)
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if row.mined_tokens else "allow"
        )


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, documents):
    allocated, targets, total = Counter(), {}, 0
    for row in queries.source_mix(spark, sample_dir).collect():
        doc = documents[row.doc_id]
        assert (
            row.taken
            <= 2 * row.size
            == 2 * len(re.findall(r"[^ \t-\r]+", doc["text"] or ""))
        )
        allocated[doc["source"]] += row.taken
        targets[doc["source"]], total = row.target, total + row.size
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert allocated == pytest.approx(targets, rel=0.05)


def test_archived_pages_round_trip_with_digests(spark, sample_dir, pages):
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    last_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None)
            if last_page_ids[payload] == page_id
            else ("revisit", last_page_ids[payload])
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert collect_sorted_tuples(
        queries.archived_pages(spark, sample_dir), "*"
    ) == sort_rows(expected)
