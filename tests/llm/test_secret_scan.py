"""All credentials in this module are synthetic or come from published test vectors."""

import base64
import hashlib
import random
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from noteloom.llm import checksums
from noteloom.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    scan_secrets,
    format_spans,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    sort_rows,
    preserves_conflicting_columns,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
GENERIC_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    *("password", "PassWD", "secret", "TOKEN", "api_key", "apikey", "toKen", "ſecret"),
    *("=", ":", " ", '"', "'", "\n", "é😀", "İ", "x", "-"),
    *("AKIA", "akia", "ABCDEFGH", "0123456789ab", "deadbeef", "DEADBEEF0123"),
]


def reference_generic_spans(text: str | None) -> list[tuple]:
    """Return the expected spans by running each pattern over the full text."""
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            GENERIC_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def joined(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def digits(number: int, alphabet: str, length: int) -> str:
    exponents = reversed(range(length))
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in exponents
    )


def make_crc_token(prefix: str) -> str:
    body = "MadeUpForThisTestOnly".ljust(30, "Z")
    return prefix + body + digits(zlib.crc32(body.encode()), checksums.BASE62, 6)


def wallet_key() -> str:
    data = bytes.fromhex("0488ade4") + bytes(range(74))
    checksum = hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return digits(int.from_bytes(data + checksum), checksums.BASE58, 111)


def make_armoured_key() -> str:
    data = b"not a key at all, only bytes"
    parts = data, checksums.crc24(data).to_bytes(3)
    body, checksum = (base64.b64encode(part).decode() for part in parts)
    block = "PGP PRIVATE KEY BLOCK-----"
    return (
        f"-----BEGIN {block}\nComment: made up\n\n{body}\n={checksum}\n-----END {block}"
    )


CHECKSUMMED_SECRETS = {
    "github_token": make_crc_token("ghp_"),
    "npm_token": make_crc_token("npm_"),
    "wallet_key": wallet_key(),
    "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    "pgp_key": make_armoured_key(),
}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert [
        secret[:3] for secret in SecretScanner(GENERIC_RULES).find(text)
    ] == reference_generic_spans(text)


def test_edge_case_rows_match_full_text_scan(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        "token=token:abcdefgh",
        "😀 SECRET': 'abcdef",
        "f" * 23,
        "F" + "f" * 24,
    ]
    texts += ["token=" + "a1" * 200_000, words(rng, 100_000) + " AKIA" + "Z" * 16]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(300)]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    scanned_df = scan_secrets(table(spark, TEXT_SCHEMA, rows).repartition(3))
    actual = collect_sorted_tuples(
        scanned_df.withColumn("spans", format_spans(F.col("secrets"))),
        "doc_id",
        "spans",
    )
    assert actual == sort_rows(
        (doc_id, joined(reference_generic_spans(text))) for doc_id, text in rows
    )


@pytest.mark.parametrize("kind", CHECKSUMMED_SECRETS)
def test_detection_requires_valid_checksum(kind):
    secret = CHECKSUMMED_SECRETS[kind]
    scanner = SecretScanner(RULES)
    (finding,) = scanner.find(f"é {secret}.")
    assert (*finding[:3], finding[-1]) == (kind, 2, 2 + len(secret), True)
    midpoint = len(secret) // 2
    corrupted = (
        secret[:midpoint]
        + ("2" if secret[midpoint] != "2" else "3")
        + secret[midpoint + 1 :]
    )
    assert scanner.find(f"é {corrupted}.") == []


def test_checksums_match_published_vectors():
    assert checksums.crc24(b"123456789") == 0x21CF02
    assert checksums.is_bech32("A12UEL5L") and not checksums.is_bech32("A12UEL5A")
    assert checksums.is_base58_check("1111111111111111111114oLvT2")


def test_reports_both_checksum_verified_and_generic_spans(spark):
    docs_df = table(
        spark, TEXT_SCHEMA, [(1, f"token = '{CHECKSUMMED_SECRETS['github_token']}'")]
    )
    assignment, token = scan_secrets(docs_df).first().secrets
    assert tuple(assignment) == ("assign", 0, 49, 9, 49, False)
    assert tuple(token) == ("github_token", 9, 49, 9, 49, True)


def test_patterns_run_only_at_keyword_matches():
    scanner = SecretScanner(RULES)
    clean_text = words(random.Random(1), 20_000, "abcdefghlmnop")
    assert scanner.find(clean_text) == [] and scanner.attempts == 0
    assert (
        len(scanner.find(f"{clean_text} {'ab' * 5000} {clean_text}"))
        == scanner.attempts
        == 1
    )


def test_custom_rules_extra_columns_and_empty_tables(spark):
    docs_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, [(1, "see PIN-1234 and pin-1")])
    )
    rules = [SecretRule("pin", ("pin-",), r"(?i)pin-(?P<value>\d+)", min_length=4)]
    rows = scan_secrets(docs_df.withColumn("secrets", F.lit(0)), rules).collect()
    assert preserves_conflicting_columns(rows)
    assert list(map(tuple, rows[0].secrets)) == [("pin", 4, 12, 8, 12, False)]
    assert scan_secrets(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="keywords"):
        scan_secrets(docs_df, [SecretRule("any", (), ".")])
