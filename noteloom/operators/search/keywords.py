"""BM25 keyword search (Robertson and Zaragoza, 2009), treating each section as a document.

The first pass counts terms, and a join weights each query's terms by inverse document frequency
(IDF). The second pass scores sections in place, like a vector search. Joining queries to sections
on terms instead would shuffle a row for nearly every pair, since common words match them all.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.text import terms
from noteloom.functions.words import split_terms
from noteloom.operators.search.batch import QueryBatch
from noteloom.operators.search.kernels import Ranking, Scorer
from noteloom.operators.vocabulary import WHOLE_CORPUS, term_counts
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import lookup

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Text blocks are sized as if they held vectors of this dimension.
_TEXT_DIMENSION = 256


def keyword_search(sections: DataFrame, requests: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` sections by BM25 `score` that share a term with each `query_text`."""
    documents = spread(sections.selectExpr("id AS section_id", "raw_content AS text"))
    checkpoint = IterationCheckpoint()
    is_corpus_total = F.col("term") == WHOLE_CORPUS
    term_stats = checkpoint.advance(
        term_counts(documents.select("text")),
        total=F.max("texts"),
        mean_length=F.max(
            F.when(is_corpus_total, F.col("occurrences") / F.col("texts"))
        ),
    )
    doc_freq = F.col("texts")
    idf = F.log(
        1 + (F.lit(checkpoint.measures["total"]) - doc_freq + 0.5) / (doc_freq + 0.5)
    )
    query_term = F.explode(F.array_distinct(terms(F.col("query_text")))).alias("term")
    queries = (
        lookup(requests.select("query_id", query_term), term_stats, "term")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", idf))).alias("terms"))
        .withColumn("limit", F.lit(top_k))
    )
    ranking = Ranking(
        scorer=partial(
            _make_bm25_scorer, mean_length=checkpoint.measures["mean_length"]
        )
    )
    return QueryBatch(queries, _TEXT_DIMENSION).nearest(documents, top_k, ranking)


def _make_bm25_scorer(queries: pa.Table, rows: pa.Table, mean_length: float) -> Scorer:
    """Build a BM25 scorer backed by an inverted index of the block, limited to the query terms."""
    term_lists = queries["terms"].combine_chunks()
    query_terms, idfs = term_lists.flatten().flatten()
    encoded_terms = query_terms.dictionary_encode()
    doc_terms = split_terms(rows["text"].combine_chunks())
    term_indices, doc_indices, term_freqs = doc_terms.count(encoded_terms.dictionary)

    doc_lengths = np.bincount(doc_terms.rows)[doc_indices]
    length_norms = BM25_K1 * (1 - BM25_B + BM25_B * doc_lengths / mean_length)
    tf_weights = (BM25_K1 + 1) * term_freqs / (term_freqs + length_norms)
    offsets = np.searchsorted(
        term_indices, np.arange(len(encoded_terms.dictionary) + 1)
    )
    postings = [
        slice(offsets[i], offsets[i + 1]) for i in encoded_terms.indices.to_pylist()
    ]
    weighted_postings = list(zip(postings, idfs.to_pylist()))
    query_offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(term_lists))])

    def score(query_indices: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(query_indices), len(rows)))
        for query_scores, i in zip(scores, query_indices):
            for posting, idf in weighted_postings[
                query_offsets[i] : query_offsets[i + 1]
            ]:
                query_scores[doc_indices[posting]] += idf * tf_weights[posting]
        scores[scores == 0] = -np.inf
        return scores

    return score
