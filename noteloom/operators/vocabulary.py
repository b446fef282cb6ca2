"""Counts the terms of a corpus. Counts are pre-aggregated per batch, so only totals are shuffled."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.functions.words import split_batch, split_terms

WHOLE_CORPUS = ""
"""Sentinel term for the row that holds the corpus-wide text and occurrence counts."""


def term_counts(texts: DataFrame) -> DataFrame:
    """Return the document frequency (`texts`) and total `occurrences` of each `term`.

    The input must have a single, non-null text column.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in split_batch(batch[0])
        ):
            terms = split_terms(sub_batch)
            yield pa.record_batch(
                {
                    "term": pa.concat_arrays(
                        [terms.distinct, pa.array([WHOLE_CORPUS])]
                    ),
                    "texts": np.append(np.bincount(terms.count()[0]), len(sub_batch)),
                    "occurrences": np.append(np.bincount(terms.ids), len(terms.ids)),
                }
            )

    return (
        texts.mapInArrow(count_batch_terms, "term string, texts long, occurrences long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences"))
    )
