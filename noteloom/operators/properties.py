"""Filter notes by front matter by intersecting the posting lists of each filter's terms.

Keys, scalars, flat arrays and objects of those are evaluated in the JVM. A Python step is added to
the plan only if a filter or a note requires it, and it processes only those candidates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions import json_terms, json_values
from noteloom.functions.json_terms import IRREGULAR_TERM, OBJECT_TERM
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import semi_join, lookup

PostingsLookup = Callable[[DataFrame], DataFrame]
"""A function that returns the `build_note_postings` rows for the values in a `term` column."""

MEMBERSHIP_COLUMNS = ("filter_id", "note_id", "file_path")


def with_documents(notes: DataFrame) -> DataFrame:
    """Parse each note's `properties` into the VARIANT column `document`."""
    parsed = notes.withColumn("document", json_terms.document(F.col("properties")))
    return parsed.drop("properties").withColumnRenamed("id", "note_id")


def build_note_postings(documents: DataFrame, *extra_terms: Column) -> DataFrame:
    """Return one row per note and `term`. Only whole-object terms retain the `document`."""
    terms = F.concat(json_terms.extract_index_terms(F.col("document")), *extra_terms)
    payload = F.when(F.col("term").isin(OBJECT_TERM, IRREGULAR_TERM), F.col("document"))
    return documents.withColumn("term", F.explode(terms)).withColumn(
        "document", payload
    )


def by_property(notes: DataFrame, filters: DataFrame) -> DataFrame:
    """Run `members` on notes that have no stored index. Each note's JSON is parsed once."""
    with_properties = notes.select("id", "file_path", "properties").dropna(
        subset="properties"
    )
    postings = build_note_postings(materialize(with_documents(spread(with_properties))))
    return members(lambda terms: semi_join(postings, "term", terms.distinct()), filters)


def members(lookup_postings: PostingsLookup, filters: DataFrame) -> DataFrame:
    """Return `filter_id`, `note_id` and `file_path` for each note and filter that match.

    The note's properties must have the filter's `property_key` at the top level and contain its
    `property_json` object; null conditions are ignored. A filter whose JSON is not an object
    matches nothing. Numbers are compared exactly, except that those with an exponent or over 38
    digits are compared as doubles.
    """

    def get_term_postings(term: str) -> DataFrame:
        return lookup_postings(
            filters.sparkSession.range(1).select(F.lit(term).alias("term"))
        )

    parsed_filters = materialize(_with_terms(filters))
    filter_terms = parsed_filters.selectExpr(
        "filter_id", "recheck", "size(terms) AS n", "explode(terms) AS term"
    )
    matches = (
        lookup(lookup_postings(filter_terms.select("term")), filter_terms, "term")
        .groupBy(*MEMBERSHIP_COLUMNS, "recheck", "n")
        .count()
        .filter("count = n")
    )
    if (
        parsed_filters.filter("recheck").isEmpty()
        and get_term_postings(IRREGULAR_TERM).isEmpty()
    ):
        return matches.select(*MEMBERSHIP_COLUMNS)
    candidates = matches.filter("recheck").select("filter_id", "file_path")
    candidates = lookup(
        candidates.join(get_term_postings(OBJECT_TERM), "file_path"),
        parsed_filters,
        "filter_id",
    )
    irregular = lookup(
        get_term_postings(IRREGULAR_TERM),
        parsed_filters.withColumn("term", F.lit(IRREGULAR_TERM)),
        "term",
    )
    json_text = F.col("document").cast("string")
    key = F.col("property_key")
    verified = candidates.unionByName(irregular).filter(
        (key.isNull() | F.array_contains(F.json_object_keys(json_text), key))
        & json_values.contains(json_text, F.col("property_json"))
    )
    return (
        matches.filter("NOT recheck")
        .select(*MEMBERSHIP_COLUMNS)
        .union(verified.select(*MEMBERSHIP_COLUMNS))
    )


def _with_terms(filters: DataFrame) -> DataFrame:
    """Drop filters that cannot match, and add the required `terms` and a `recheck` flag."""
    value = F.col("value")
    terms = F.col("terms")
    key = F.col("property_key")
    terms_with_key = F.array_append(
        F.array_remove(terms, OBJECT_TERM), json_terms.key_term(key)
    )
    return (
        filters.select("filter_id", "property_key", "property_json")
        .fillna({"property_json": "{}"})
        .withColumn("value", json_terms.document(F.col("property_json")))
        .filter(value.isNotNull())
        .withColumn("terms", json_terms.extract_query_terms(value))
        .withColumn("recheck", json_terms.needs_recheck(value, terms))
        .withColumn("terms", F.when(key.isNull(), terms).otherwise(terms_with_key))
        .drop("value")
    )
