"""Finds titles that a note mentions in plain text without linking to them.

There are too many titles to fit in a task's memory, so matching uses two joins. The first joins on
each title's leading bigram to find candidate start positions and lengths. The second compares the
full phrases at those spans. Titles that share a prefix therefore don't multiply the candidates,
and titles of any length can be matched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions import markdown
from noteloom.functions.arrays import bind
from noteloom.functions.text import TERM, terms
from noteloom.scaling.scratch import materialize
from noteloom.scaling.sizes import spread
from noteloom.scaling.skew import HotKeys, lookup

# Replaces each link. Terms are lowercase, so no phrase can match across this uppercase token.
_LINK_PLACEHOLDER = " LINK "


def find_unlinked_mentions(notes: DataFrame) -> DataFrame:
    """Count `mentions` of titles with two or more terms, per `note_id` and `mentioned_id`.

    Matching ignores case and punctuation. A note's own title and titles it links to are excluded.
    """
    phrases = materialize(_title_phrases(notes))
    prefixes = phrases.select("opening", "length").distinct()
    texts = spread(
        notes.filter(F.col("content").isNotNull()).select("id", "title", "content")
    )

    hot_keys = HotKeys.find(texts, "opening", _extract_bigrams)
    # There is at most one span per term position and title length, so note size bounds each list.
    candidate_spans = (
        hot_keys.join(_extract_bigrams(texts), prefixes)
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "length")).alias("places"))
    )
    phrase_counts = materialize(
        texts.join(candidate_spans, "id")
        .select(
            F.col("id").alias("note_id"),
            F.explode(_phrases_at_positions()).alias("phrase"),
        )
        .groupBy("note_id", "phrase")
        .agg(F.count("*").alias("mentions"))
    )
    owners = phrases.select("phrase", "mentioned_id")
    return lookup(phrase_counts, owners, "phrase").select(
        "note_id", "mentioned_id", "mentions"
    )


def _normalize_title(title: Column) -> Column:
    return F.array_join(terms(title), " ")


def _extract_unlinked_terms() -> Column:
    plain_text = markdown.replace_links(F.lower("content"), _LINK_PLACEHOLDER)
    return F.regexp_extract_all(plain_text, F.lit(TERM), 0)


def _title_phrases(notes: DataFrame) -> DataFrame:
    words = F.split("phrase", " ")
    return (
        notes.groupBy(_normalize_title(F.col("title")).alias("phrase"))
        .agg(F.min_by("id", "file_path").alias("mentioned_id"))
        .filter(F.col("phrase").contains(" "))
        .withColumns(
            {"opening": F.xxhash64(words[0], F.get(words, 1)), "length": F.size(words)}
        )
    )


def _extract_bigrams(texts: DataFrame) -> DataFrame:
    bigram_hashes = bind(
        _extract_unlinked_terms(),
        lambda words: F.transform(
            words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
        ),
    )
    return texts.select("id", F.posexplode(bigram_hashes).alias("start", "opening"))


def _phrases_at_positions() -> Column:
    def extract_phrases(note: Column) -> Column:
        def get_phrase(span: Column) -> Column:
            indices = F.sequence(span.start, span.start + span.length - 1)
            phrase = F.array_join(F.transform(indices, lambda i: note.words[i]), " ")
            return F.when(span.start + span.length <= F.size(note.words), phrase)

        candidates = F.transform("places", get_phrase)
        return F.filter(
            candidates, lambda phrase: ~F.array_contains(note.ignored, phrase)
        )

    titles = F.array_append(
        markdown.extract_link_targets(F.col("content")), F.coalesce("title", F.lit(""))
    )
    ignored = F.array_distinct(F.transform(titles, _normalize_title))
    return bind(
        F.struct(_extract_unlinked_terms().alias("words"), ignored.alias("ignored")),
        extract_phrases,
    )
