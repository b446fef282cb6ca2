"""Learns person names from a corpus, without requiring a predefined name list.

A word is classified as a name if it appears with a person cue in some document and is rarely
lowercase in the corpus. Two consecutive name words are then treated as a person in every document.
A company or city that "says" something passes the same test and is a false positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteloom.llm.entities import (
    extract_capitalised_pairs,
    extract_cued_words,
    split_name_parts,
    extract_prose_words,
)
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import fits_broadcast
from noteloom.scaling.skew import semi_join


def learn_names(texts: DataFrame, min_capitalised: float = 0.9) -> DataFrame:
    """Return each name as a lowercase `word`, with its `cues` count and `capitalised` fraction.

    Both metrics count each spelling once per row of `texts`, including duplicate rows. Rows with a
    null or empty `text` are ignored.
    """
    text = F.col("text")
    cue_counts = materialize(
        texts.select(F.explode(extract_cued_words(text)).alias("spelling"))
        .groupBy(F.lower("spelling").alias("word"))
        .agg(F.count("*").alias("cues"))
    )
    if cue_counts.isEmpty():
        return cue_counts.withColumn("capitalised", F.lit(1.0))
    occurrences = texts.select(F.explode(extract_prose_words(text)).alias("spelling"))
    occurrences = occurrences.withColumn("word", F.lower("spelling"))
    if fits_broadcast(cue_counts):
        occurrences = occurrences.join(cue_counts, "word", "left_semi")
    capitalised_ratio = F.avg((F.col("spelling") != F.col("word")).cast("int")).alias(
        "capitalised"
    )
    capitalised_words = (
        occurrences.groupBy("word")
        .agg(capitalised_ratio)
        .filter(F.col("capitalised") >= min_capitalised)
    )
    return materialize(cue_counts.join(capitalised_words, "word"))


def find_person_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return each `doc` whose `text` has two consecutive `names`, with those pairs as `people`."""
    pairs = texts.select(
        "doc", F.explode(extract_capitalised_pairs(F.col("text"))).alias("pair")
    )
    parts = split_name_parts(F.array("pair"))
    words = materialize(
        pairs.withColumn("part", F.explode(parts)).withColumn("word", F.lower("part"))
    )
    return materialize(
        semi_join(words, "word", names.select("word"))
        .groupBy("doc", "pair")
        .agg(F.size(F.collect_set("part")).alias("known"))
        .filter(F.col("known") == F.size(parts))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("pair")).alias("people"))
    )
