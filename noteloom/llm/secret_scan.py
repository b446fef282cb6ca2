"""Detects credentials in text using a keyword prefilter, regex matching and checksum validation.

A single Aho-Corasick automaton scans each text once for the keywords of all rules. A rule's regex
is tried only where one of its keywords starts, so extra rules add little cost on clean text. The
scan runs within each partition, without a shuffle.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noteloom.llm import checksums
from noteloom.llm.batches import decode_in_chunks, to_utf8_bytes


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Matches are leftmost and non-overlapping. Those that fail validation are dropped.
    """

    kind: str
    keywords: tuple[str, ...]
    """Case-insensitive match prefixes. All hex digits are treated as equivalent."""
    pattern: str
    """Regex whose `value` group captures the secret. Without one, the whole match is used."""
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

# Publicly documented credential formats that include a checksum.
CHECKED_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=checksums.has_crc32_tail,
    ),
    SecretRule(
        "npm_token",
        ("npm_",),
        r"npm_[A-Za-z0-9]{36}",
        checksum=checksums.has_crc32_tail,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{checksums.BASE58}]{{107}}",
        checksum=checksums.is_base58_check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        checksum=checksums.is_bech32,
    ),
    SecretRule(
        "pgp_key",
        ("-----BEGIN PGP PRIVATE",),
        r"-----BEGIN PGP PRIVATE KEY BLOCK-----\s++(?:\w+: (?:(?!-----).)*+\s++)*+"
        r"(?P<value>[A-Za-z0-9+/=\s]++)-----END PGP PRIVATE KEY BLOCK-----",
        checksum=checksums.has_armour_crc,
    ),
)

RULES = GENERIC_RULES + CHECKED_RULES

_OFFSET_FIELDS = dict.fromkeys(["start", "end", "value_start", "value_end"], pa.int64())
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_OFFSET_FIELDS, "verified": pa.bool_()})
)
_DECODE_CHUNK_BYTES = 1 << 20
# Hex strings have no fixed prefix. Mapping every hex digit to "0" lets one keyword match them all.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add a `secrets` column of findings, sorted by start offset and then by rule order.

    Each finding has a `kind`, the `start` and `end` of the match, the offsets of its value, and a
    `verified` flag for a passed checksum. Offsets are zero-based code points, with exclusive ends.
    Findings of different kinds may overlap. Null or empty text has no findings, invalid UTF-8 is
    decoded as U+FFFD, and texts and secrets have no length limit. All rows (including duplicates)
    and columns are kept, but an existing `secrets` is overwritten. Empty input gives empty output.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            chunks = decode_in_chunks(texts, _DECODE_CHUNK_BYTES)
            yield pa.array(
                [scanner.find(text) for chunk in chunks for text in chunk],
                _FINDINGS_TYPE,
            )

    if not all(rule.keywords and all(rule.keywords) for rule in rules) or not rules:
        raise ValueError("a scan needs rules, and each rule needs keywords")
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each use of the result.
    udf = F.arrow_udf(scan, from_arrow_type(_FINDINGS_TYPE)).asNondeterministic()
    return docs.withColumn("secrets", udf(to_utf8_bytes(F.col(text_col))))


def filter_by_kind(secrets: Column, *kinds: str) -> Column:
    return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))


def format_spans(secrets: Column) -> Column:
    """Format findings as comma-separated 'kind:start:end' spans, without exposing the secrets."""
    spans = F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(spans, ",")


class SecretScanner:
    """Scans text with rules compiled once per task. `attempts` counts regex match attempts."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules, self.attempts = rules, 0
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            # Hits are ordered by end offset. Equal-length keywords are thus also ordered by start.
            length = min(map(len, rule.keywords))
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_text(keyword[:length])].add(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), sorted(rule_ids)))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[tuple]:
        findings = []
        last_match_end = [0] * len(self._rules)
        for end_index, (length, rule_ids) in self._automaton.iter(
            _normalize_text(text)
        ):
            start = end_index + 1 - length
            for rule_id in rule_ids:
                if start < last_match_end[rule_id]:
                    continue
                self.attempts += 1
                if match := self._patterns[rule_id].match(text, start):
                    last_match_end[rule_id] = match.end()
                    if finding := _validate_match(self._rules[rule_id], match):
                        findings.append((start, rule_id, finding))
        return [finding for *_, finding in sorted(findings)]


def _validate_match(rule: SecretRule, match: re.Match) -> tuple | None:
    group = match.re.groupindex.get("value", 0)
    if len(match[group]) < rule.min_length or (
        rule.checksum and not rule.checksum(match[group])
    ):
        return None
    return rule.kind, *match.span(), *match.span(group), rule.checksum is not None


def _normalize_text(text: str) -> str:
    """Normalise text for keyword matching, mapping each code point to one ASCII character."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
