"""Queries that run each operator on a full corpus table with its production settings.

The corpus directory contains `documents` (doc_id, text, lang, source), `embeddings` (vec_id,
embedding, label) and `pages` (page_id, url, html), each stored as `NAME.parquet`.
"""

import os
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteloom.llm import (
    language_id,
    mixing,
    pii,
    sentence_pieces,
    top_k,
    url_filter,
    warc,
)
from noteloom.llm.divergence import audit_sources
from noteloom.llm.embedding_dedup import cluster_embeddings
from noteloom.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from noteloom.llm.line_dedup import remove_repeated_runs
from noteloom.llm.secret_scan import (
    GENERIC_RULES,
    filter_by_kind,
    scan_secrets,
    format_spans,
)
from noteloom.llm.simhash import cluster_by_simhash
from noteloom.scaling.scratch import scratch_path
from noteloom.scaling.sizes import spread

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.noteloom.surrogates.secret"

URL_LISTING = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def load_piece_model_file(spark: SparkSession, model_path: str | None = None) -> bytes:
    """Load the SentencePiece model at `model_path`, defaulting to the one in `TOKENIZER_DIR`."""
    path = (
        model_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{PIECE_MODEL}"
    )
    return sentence_pieces.load_model_file(spark, path)


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a training mix with a budget of 150% of the corpus word count.

    Source weights cycle through 3, 1, 2, and each document is used at most twice.
    """
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    return mixing.plan_mix(docs, weights, budget_share=1.5, max_repeats=2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of 3 lines or 50 words from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_runs(docs.select("doc_id", "text"))


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenise each document, checking the round trip and parity with `sentencepiece`."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode_texts(
        docs, load_piece_model_file(spark, model_path)
    ).drop("text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return cluster_embeddings(vectors, threshold=0.93, label_col="label")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of 4-word shingles and cluster within Hamming distance 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_by_simhash(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. The 25% marked `held_out` are excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "text", "lang"
    )
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs.drop("lang"), model).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by the allow/block list, falling back to rules mined from the blocked URLs.

    The rules catch similar URLs that the list misses, such as a blocked site on another port.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    listing = spark.createDataFrame(pa.Table.from_pylist(list(URL_LISTING)))
    is_blocked = F.col("verdict") == url_filter.BLOCK
    labelled = url_filter.filter_urls(pages, listing).withColumn("blocked", is_blocked)
    return url_filter.filter_urls(pages, listing, url_filter.mine_rules(labelled)).drop(
        "url"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's target."""
    return plan_training_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).allocation()


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates.

    The key is read from `spark.noteloom.surrogates.secret`, or derived from the corpus if unset.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or pii.derive_corpus_key(
        docs
    )
    return pii.pseudonymize_pii(docs, key)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th vector, after quantising to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back a page index."""
    output_dir = archive_dir or scratch_path(spark, "archives")
    pages = read_corpus_table(spark, data_dir, "pages")
    warc.write_archives(
        pages, output_dir, captured_at or datetime.now(UTC), min_revisit_bytes=0
    )
    return warc.build_page_index(warc.read_archives(spark, output_dir)).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long"),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle, returning digests of the output and restored text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    infilled = fill_in_middle(
        docs, InfillingConfig("line", seed=7, percent=100, spm_percent=50)
    )
    return infilled.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic kinds."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    secrets = F.col("secrets")
    generic = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(docs).select(
        "doc_id",
        *[
            F.size(filter_by_kind(secrets, kind)).cast("long").alias(f"n_{kind}")
            for kind in generic
        ],
        F.sha2(format_spans(filter_by_kind(secrets, *generic)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute divergences between same-language sources, using terms in at least 10 documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return audit_sources(docs, min_documents=10, top_terms=10, smoothing=2)
