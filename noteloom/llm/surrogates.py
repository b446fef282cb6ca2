"""Pseudonymizes each identity with a surrogate of the same kind, script, gender and format.

All randomness is seeded by an HMAC of the identity, so it can't be reproduced without the key.
"""

import hashlib
import hmac
import string
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.llm.entities import (
    CASELESS_KINDS,
    DIGIT_KINDS,
    GIVEN_NAMES,
    HAN_SURNAMES,
    NAME_KINDS,
    iban_checksum,
    luhn_checksum,
)
from noteloom.llm.rows import union_all
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import lookup

# (character class, replacement alphabet) pairs. The first matching class is used.
_ALPHABETS = (
    (r"\d", string.digits),
    (r"[\p{IsCyrillic}&&\p{L}]", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"[\p{IsGreek}&&\p{L}]", "αβγδεζηθικλμνξοπρτυφχψω"),
    (r"\p{Lu}", string.ascii_uppercase),
    (r"\p{L}", string.ascii_lowercase),
)
_HEX_ALPHABETS = ((r"\d", string.digits), ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF"))


class _NamePhonemes(NamedTuple):
    """Phonemes for generating synthetic names. Each pair of endings is (female, other)."""

    consonants: str
    vowels: str
    female_surname: str
    surname_endings: tuple[str, str]
    given_endings: tuple[str, str]


_PHONEMES_BY_SCRIPT = {
    "Cyrillic": _NamePhonemes(
        "бвгдзклмнпрст", "аеиоу", "[ая]$", ("нова", "нов"), ("лина", "мир")
    ),
    "Greek": _NamePhonemes(
        "βγδζκλμνπρτφ", "αειο", "[^ςσ]$", ("λίδου", "λίδης"), ("νία", "νος")
    ),
    "Latin": _NamePhonemes(
        "bdfghklmnprstvw", "aeiou", "(ov|[sc]k)a$", ("nova", "ner"), ("lia", "rus")
    ),
}

# Common characters in female and male Chinese given names.
_HAN_FEMALE = "芳娜敏静丽艳娟霞秀玲婷雪慧莹"
_HAN_MALE = "伟强磊军勇杰涛超刚辉鹏斌浩峰"
_LETTERS = r"\p{L}+"

# Short formats have few possible values. After this many collisions, each retry adds length.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 3


def assign_surrogates(identities: DataFrame, key: bytes) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `identity`) pair.

    Surrogates are unique within a kind: on a collision, one identity keeps the value and the others
    retry. They also never equal an original value, except for given names, which are real names
    permuted within their list. An unlisted name with a `gender` on any row gets a synthetic given
    name of its most frequent gender. Names are assigned first, so that email addresses containing
    them can reuse their surrogates.
    """
    checkpoint = IterationCheckpoint()
    gender = F.mode("gender", deterministic=True).alias("gender")
    is_name = F.col("kind").isin(*NAME_KINDS)
    originals = checkpoint.advance(
        identities.groupBy("kind", "identity").agg(gender),
        names=F.count_if(is_name),
        others=F.count_if(~is_name),
    )
    with_null_owner = originals.withColumn(
        "owner", F.lit(None).cast("map<string, string>")
    )
    if not checkpoint.measures["names"]:
        return _generate_unique_surrogates(
            with_null_owner, checkpoint.measures["others"], key
        )
    names = _generate_unique_surrogates(
        with_null_owner.filter(is_name), checkpoint.measures["names"], key
    )
    non_names = originals.filter(~is_name).join(
        _match_email_owners(originals, names), ["kind", "identity"], "left"
    )
    return names.unionByName(
        _generate_unique_surrogates(
            materialize(non_names), checkpoint.measures["others"], key
        )
    )


def _match_email_owners(originals: DataFrame, names: DataFrame) -> DataFrame:
    """Return emails whose local part contains any of `names`, with a name-to-surrogate `owner` map."""
    words = F.array_distinct(_extract_words(F.substring_index("identity", "@", 1)))
    email_words = originals.filter("kind = 'email'").withColumn(
        "word", F.explode(words)
    )
    name_lookup = names.groupBy(F.col("identity").alias("word")).agg(
        F.min("surrogate").alias("new")
    )
    return (
        lookup(email_words, name_lookup, "word")
        .groupBy("kind", "identity")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "new"))).alias("owner"))
    )


def _generate_unique_surrogates(
    originals: DataFrame, row_count: int, key: bytes
) -> DataFrame:
    """Generate surrogates, retrying collisions until all `row_count` rows have a unique one."""
    reserved = originals.filter("kind != 'given_name'").selectExpr(
        "kind", "identity AS surrogate"
    )
    pending = originals
    pending_count = row_count
    assigned = []
    for attempt in count():
        message = F.concat_ws(":", F.lit(attempt), "kind", "identity")
        checkpoint = IterationCheckpoint()
        accepted = checkpoint.advance(
            pending.withColumn("seed", _hmac(key, message))
            .withColumn("surrogate", _generate_surrogate(key, attempt))
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
            .join(reserved, ["kind", "surrogate"], "left_anti"),
            rows=F.count("*"),
        )
        assigned.append(accepted)
        pending_count -= checkpoint.measures["rows"]
        if not pending_count:
            return union_all(assigned)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = originals.join(union_all(assigned), ["kind", "identity"], "left_anti")


def match_original_format(kind: Column, surrogate: Column, value: Column) -> Column:
    """Apply the punctuation and capitalization of the original mention to its surrogate."""

    def match_char_case(new: Column, old: Column) -> Column:
        return F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    def match_case(new: Column, old: Column) -> Column:
        letters = F.zip_with(F.split(new, ""), F.split(old, ""), match_char_case)
        return F.coalesce(F.array_join(letters, ""), new)

    # A name in an email address can change length, so match case word by word.
    words = F.zip_with(_extract_words(surrogate), _extract_words(value), match_case)
    return (
        F.when(
            kind.isin(*DIGIT_KINDS),
            interleave(F.split(value, r"\d"), F.split(surrogate, "")),
        )
        .when(kind == "iban", interleave(F.split(value, r"\w"), F.split(surrogate, "")))
        .when(~kind.isin(*CASELESS_KINDS), surrogate)
        .when(~value.rlike(r"\p{Ll}"), F.upper(surrogate))
        .when(kind.isin(*NAME_KINDS), F.initcap(surrogate))
        .when(kind == "email", interleave(F.split(surrogate, _LETTERS), words))
        .otherwise(match_case(surrogate, value))
    )


def interleave(separators: Column, tokens: Column) -> Column:
    """Concatenate alternating elements of `separators` and `tokens`, starting with a separator."""
    parts = F.zip_with(
        separators, tokens, lambda sep, token: F.concat_ws("", sep, token)
    )
    return F.array_join(parts, "")


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104), keyed with the SHA-256 digest of `key`."""
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def _random_index(position: Column, num_choices: Column | int) -> Column:
    """Derive a pseudorandom index in [0, `num_choices`) from the row's seed and `position`."""
    return F.pmod(F.xxhash64("seed", position), F.lit(num_choices)).cast("int")


def _random_char(alphabet: str, position: Column) -> Column:
    return F.substr(
        F.lit(alphabet), _random_index(position, len(alphabet)) + 1, F.lit(1)
    )


def _generate_surrogate(key: bytes, attempt: int) -> Column:
    kind, original = F.col("kind"), F.col("identity")
    extra_length = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    padded = F.concat(original, F.lit("0" * extra_length))
    # Preserve the first digit (card network or trunk prefix) and the top-level domain (country).
    first = F.substr(original, F.lit(1), F.lit(1))
    rest = F.substr(padded, F.lit(2))
    card_payload = F.concat(first, _randomize_chars(F.substr(padded, F.lit(3))))
    check_digit = F.pmod(-luhn_checksum(F.concat(card_payload, F.lit("0"))), F.lit(10))
    email_prefix = F.concat(
        F.repeat(first, extra_length), F.regexp_replace(original, r"[^.]+$", "")
    )
    return (
        F.when(kind == "given_name", _build_given_name_map(key)[original])
        .when(
            kind == "surname", _generate_name(original, F.col("gender"), extra_length)
        )
        .when(
            kind == "email",
            F.concat(
                _generate_email(email_prefix), F.substring_index(original, ".", -1)
            ),
        )
        .when(kind == "card", F.concat(card_payload, check_digit.cast("string")))
        .when(kind.isin(*DIGIT_KINDS), F.concat(first, _randomize_chars(rest)))
        .when(kind == "iban", _generate_iban(padded))
        .when(kind == "ipv4", _generate_ipv4(original, extra_length))
        .when(
            original.rlike("^[0-9A-Fa-f:-]+$"), _randomize_chars(padded, _HEX_ALPHABETS)
        )
        .otherwise(_randomize_chars(padded))
    )


def _randomize_chars(
    text: Column, alphabets: tuple[tuple[str, str], ...] = _ALPHABETS
) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        cases = [
            F.when(char.rlike(pattern), _random_char(alphabet, position))
            for pattern, alphabet in alphabets
        ]
        return F.coalesce(*cases, char)

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_LETTERS), 0)


def _generate_email(original: Column) -> Column:
    """Randomize an email address, replacing names in the row's `owner` map with their surrogates."""
    randomized = _randomize_chars(original)
    old_words = _extract_words(F.substring_index(original, "@", 1))
    new_words = _extract_words(randomized)
    words = F.zip_with(
        old_words,
        new_words,
        lambda name, fallback: F.coalesce(F.col("owner")[name], fallback),
    )
    return interleave(F.split(randomized, _LETTERS), words)


def _generate_ipv4(original: Column, extra_length: int) -> Column:
    """Generate an IPv4 address with the original's digits per octet plus `extra_length`, up to 3."""

    def replace_octet(octet: Column, position: Column) -> Column:
        bounds = F.lit([1, 10, 100, 224])
        digits = F.least(F.length(octet) + extra_length, F.lit(3))
        low = bounds[digits - 1]
        return (low + _random_index(position, bounds[digits] - low)).cast("string")

    return F.array_join(F.transform(F.split(original, r"\."), replace_octet), ".")


def _generate_iban(original: Column) -> Column:
    """Generate an IBAN with the same country code and format, and valid check digits."""
    country = F.left(original, F.lit(2))
    bban = _randomize_chars(F.substr(original, F.lit(5)))
    check_digits = 98 - iban_checksum(F.concat(country, F.lit("00"), bban))
    return F.format_string("%s%02d%s", country, check_digits, bban)


def _generate_name(original: Column, gender: Column, extra_length: int) -> Column:
    positions = F.sequence(
        F.lit(1), F.greatest(F.floor(F.length(original) / 3), F.lit(2)) + extra_length
    )

    def build_name(phonemes: _NamePhonemes) -> Column:
        def build_syllable(position: Column) -> Column:
            return F.concat(
                _random_char(phonemes.consonants, position),
                _random_char(phonemes.vowels, -position),
            )

        def select_ending(
            is_female: Column, female_ending: str, other_ending: str
        ) -> Column:
            return F.when(is_female, female_ending).when(~is_female, other_ending)

        ending = F.coalesce(
            select_ending(gender == "female", *phonemes.given_endings),
            select_ending(
                original.rlike(phonemes.female_surname), *phonemes.surname_endings
            ),
        )
        return F.concat(
            F.array_join(F.transform(positions, build_syllable), ""), ending
        )

    script_cases = [
        F.when(original.rlike(rf"\p{{Is{script}}}"), build_name(phonemes))
        for script, phonemes in _PHONEMES_BY_SCRIPT.items()
    ]
    han_case = F.when(
        original.rlike(r"\p{IsHan}"),
        _generate_han_name(F.length(original) + extra_length, gender),
    )
    return F.coalesce(*script_cases, han_case, build_name(_PHONEMES_BY_SCRIPT["Latin"]))


def _generate_han_name(length: Column, gender: Column) -> Column:
    def generate_char(position: Column) -> Column:
        return (
            F.when(position == 1, _random_char(HAN_SURNAMES, position))
            .when(gender == "female", _random_char(_HAN_FEMALE, position))
            .when(gender == "male", _random_char(_HAN_MALE, position))
            .otherwise(_random_char(_HAN_FEMALE + _HAN_MALE, position))
        )

    return F.array_join(F.transform(F.sequence(F.lit(1), length), generate_char), "")


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next in its HMAC-sorted list, so no name maps to itself."""
    names, successors = [], []
    for name_list in GIVEN_NAMES.values():
        cycle = name_list.lower().split()
        cycle.sort(key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        names += cycle
        successors += [*cycle[1:], cycle[0]]
    return F.map_from_arrays(
        *(F.split(F.lit(" ".join(items)), " ") for items in (names, successors))
    )
