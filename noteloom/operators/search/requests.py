"""Search request validation: flag invalid requests with a reject reason and fill in defaults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions.embedders import Embedder, embed
from noteloom.functions.text import has_words
from noteloom.functions.vectors import is_valid_vector
from noteloom.operators.rejects import REASON_COLUMN

# Default result count bounds for adaptive search requests.
MIN_RESULTS = 1
MAX_RESULTS = 5


def _reject_where(requests: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the reject reason on requests matching `condition`, preserving any existing reason."""
    existing = (
        F.col(REASON_COLUMN) if REASON_COLUMN in requests.columns else F.lit(None)
    )
    return requests.withColumn(
        REASON_COLUMN, F.coalesce(existing, F.when(condition, reason))
    )


def check_texts(requests: DataFrame) -> DataFrame:
    return _reject_where(requests, ~has_words(F.col("query_text")), "empty_query")


def embed_questions(requests: DataFrame, embedder: Embedder) -> DataFrame:
    """Compute `query_embedding` from `query_text`. It is null for out-of-vocabulary text."""
    embedding = embed(F.col("query_text"), embedder, known_only=True)
    return check_texts(requests).withColumn("query_embedding", embedding)


def check_vectors(requests: DataFrame, dimension: int) -> DataFrame:
    return _reject_where(
        requests, ~is_valid_vector(F.col("query_embedding"), dimension), "bad_vector"
    )


def check_match_requests(requests: DataFrame, dimension: int) -> DataFrame:
    return _reject_where(
        check_vectors(requests, dimension), F.col("match_count") < 0, "negative_count"
    )


def check_adaptive_requests(requests: DataFrame, dimension: int) -> DataFrame:
    with_defaults = requests.fillna(
        {"min_results": MIN_RESULTS, "max_results": MAX_RESULTS}
    )
    has_invalid_bounds = F.least("min_results", "max_results") < 1
    return _reject_where(
        check_vectors(with_defaults, dimension), has_invalid_bounds, "bad_bounds"
    )
