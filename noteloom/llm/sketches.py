"""Int8 quantization of vectors, with a bound on the quantization error.

A *sketch* is the quantized vector, and *slack* is its angular error from the original. By the
triangle inequality, the angle between two sketches differs from the angle between the original
vectors by at most the sum of their slacks.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions.arrays import bind
from noteloom.llm.rows import dot

_INT8_MAX = 127
_ANGLE_TOLERANCE = 1e-6


def with_sketches(df: DataFrame) -> DataFrame:
    """Add `sketch` and `slack` columns for `vector`. Its `norm` must be finite and positive."""

    def quantize_to_int8(max_abs: Column) -> Column:
        return F.transform(
            "vector", lambda x: F.rint(x / max_abs * _INT8_MAX).cast("tinyint")
        )

    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector").cast("double"))
    cosine = dot("vector", "sketch") / F.col("norm") / F.sqrt(dot("sketch", "sketch"))
    slack = (F.acos(F.least(cosine, F.lit(1.0))) + _ANGLE_TOLERANCE).cast("float")
    return df.withColumn("sketch", bind(max_abs, quantize_to_int8)).withColumn(
        "slack", slack
    )


def is_within_error_margin(
    cosines: np.ndarray, slacks: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs whose cosine may have crossed `threshold` due to quantization.

    For each block of sketches, `cosines` holds a square matrix and `slacks` holds a row.
    """
    errors = slacks[:, :, None] + slacks[:, None, :]
    # Rotating by an angle a changes the cosine by at most a * sine + a * a / 2.
    return np.abs(cosines - threshold) <= errors * (
        math.sqrt(1 - threshold**2) + errors / 2
    )
