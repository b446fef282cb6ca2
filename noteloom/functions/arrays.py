"""Helpers for Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate the expensive expression `value` once and pass the result to `func`.

    Spark would otherwise re-evaluate it in each branch of `func`, and for every element processed
    by an array function inside `func`.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
