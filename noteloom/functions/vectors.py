"""Vector expressions. Arithmetic is in double, also for vectors of floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Whether `vector` is exactly `dimension` finite numbers. Never null."""
    # NaN is the greatest number, and a search among elements with a null gives null.
    finite = (F.array_max(vector) < float("inf")) & ~F.array_contains(
        vector, F.lit(float("-inf")).cast("float")
    )
    return F.coalesce((F.size(vector) == dimension) & finite, F.lit(False))


def is_nonzero_vector(vector: Column, dimension: int) -> Column:
    """Whether `vector` is usable and not zero, so that it has a cosine to others."""
    return is_valid_vector(vector, dimension) & (
        (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
    )


def dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
