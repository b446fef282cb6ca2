"""Replaces PII with realistic surrogates, consistently across a corpus.

Training on text full of `<EMAIL>` placeholders teaches a model to generate them. Surrogates keep
the text natural and make undetected values harder to spot. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.functions.arrays import bind
from noteloom.llm.entities import (
    has_capitalised_pair,
    has_mention,
    identity,
    mention_pattern,
    parse_mention,
    extract_titled_names,
)
from noteloom.llm.groups import attach
from noteloom.llm.name_evidence import learn_names, find_person_names
from noteloom.llm.rows import document_key, pack_rows, unpack_rows
from noteloom.llm.surrogates import assign_surrogates, interleave, match_original_format
from noteloom.scaling.scratch import materialize


def find_mentions(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per PII `mention`, with its `doc`, `place`, `kind`, `value` and `identity`.

    `place` is the mention's index within its document. The kinds are email, phone, card, iban,
    ssn, ipv4, ipv6, secret, given_name (from the name list) and surname (any other part of a name).
    A card or account number that fails its checksum has a null kind. `gender` is inferred for
    given names from titles in the same document, and is null otherwise.
    """
    return _extract_mentions(_split_pii_candidates(docs, id_col, text_col)[0], text_col)


def pseudonymize_pii(
    docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace PII in each text with surrogates, adding their count `n_replaced` and their `kinds`.

    The same person, address or number gets the same surrogate in all documents, and different ones
    get different surrogates. Names are also learned from the corpus, and an email address based on
    a name uses that name's surrogate. The result is deterministic for a given `key` and corpus. The
    key appears in the query plan, and the original values are written to `spark.checkpoint.dir`, so
    treat that directory and the event logs as being as sensitive as the input.

    Null, empty and PII-free texts are unchanged, and long texts are not truncated. Duplicate rows
    and rows with a null or shared id are all rewritten. Other columns pass through uninspected,
    except that existing `n_replaced` and `kinds` are overwritten. Empty input gives empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    candidates, clean_docs = _split_pii_candidates(docs, id_col, text_col)
    mentions = materialize(_extract_mentions(candidates, text_col))
    entity = F.struct("kind", "identity").alias("entity")
    surrogates = assign_surrogates(mentions.filter(F.isnotnull("kind")), key)
    resolved = attach(
        mentions.select("*", entity),
        surrogates.select(entity, "surrogate"),
        "entity",
        "doc",
    )
    prefix = F.left("mention", F.length("mention") - F.length("value"))
    replacement = F.concat(
        prefix, match_original_format(F.col("kind"), F.col("surrogate"), F.col("value"))
    )
    piece = (
        F.when(F.isnull("kind"), F.col("mention")).otherwise(replacement).alias("piece")
    )
    edits = materialize(
        resolved.groupBy("doc").agg(
            F.sort_array(F.collect_list(F.struct("place", piece)))["piece"].alias(
                "pieces"
            ),
            F.count("kind").alias("count"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )
    text = F.col("row")[text_col].cast("string")
    rewritten = interleave(
        F.split(text, mention_pattern(text, F.col("people"))), F.col("pieces")
    )
    # Most documents have no PII, so they bypass the join and avoid a shuffle.
    return unpack_rows(
        candidates.join(edits, "doc", "left").unionByName(
            clean_docs, allowMissingColumns=True
        ),
        **{text_col: F.when(F.col("count") > 0, rewritten).otherwise(text)},
        n_replaced=F.coalesce("count", F.lit(0)),
        kinds=F.coalesce("kinds", F.array()),
    )


def derive_corpus_key(docs: DataFrame, text_col: str = "text") -> bytes:
    """Derive a key from the hashes of all the original texts.

    This avoids managing a secret, but the key changes with the corpus and can be guessed if the
    corpus contains very little PII. Supply your own key if either is a concern.
    """
    hashes = [
        F.xxhash64(F.lit(seed), F.col(text_col).cast("string")) for seed in range(4)
    ]
    sums = docs.agg(
        *[F.sum(text_hash.cast("decimal(38, 0)")) for text_hash in hashes]
    ).first()
    return " ".join(map(str, sums)).encode()


def _split_pii_candidates(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split into packed rows that may have PII (with `doc` and learned `people`) and the rest."""
    text = F.col(text_col).cast("string")
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key, text.alias("text"))
    is_candidate = has_mention(text)
    names = learn_names(texts)
    if names.isEmpty():
        candidates = pack_rows(
            docs.filter(is_candidate),
            doc_key,
            F.array().cast("array<string>").alias("people"),
        )
    else:
        is_candidate |= has_capitalised_pair(text)
        candidates = pack_rows(docs.filter(is_candidate), doc_key).join(
            find_person_names(texts, names), "doc", "left"
        )
    return candidates, pack_rows(docs.filter(~is_candidate))


def _extract_mentions(candidates: DataFrame, text_col: str) -> DataFrame:
    text = F.col("row")[text_col].cast("string")
    mentions = F.regexp_extract_all(text, mention_pattern(text, F.col("people")), 0)

    def with_gender(names: Column) -> Column:
        def to_struct(mention: Column, index: Column) -> Column:
            matches = [
                F.when(F.array_contains(names[g], mention), g)
                for g in ("female", "male")
            ]
            gender = F.coalesce(*matches).alias("gender")
            return F.struct(index.alias("place"), mention.alias("mention"), gender)

        return F.transform(mentions, to_struct)

    return (
        candidates.select(
            "doc", F.inline(bind(extract_titled_names(text), with_gender))
        )
        .distinct()
        .select("*", F.inline(F.array(parse_mention(F.col("mention")))))
        .withColumn("identity", identity(F.col("kind"), F.col("value")))
    )
