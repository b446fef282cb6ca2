"""Deterministic IDs and hash-based sampling that are stable across reruns and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def derive_id(*natural_key: Column | str) -> Column:
    """Derive a UUID-formatted surrogate key from a row's natural key columns."""
    digest = F.md5(F.concat_ws("\x1f", *natural_key))
    for position in (21, 17, 13, 9):
        digest = F.overlay(digest, F.lit("-"), position, 0)
    return digest


def fingerprint(text: Column) -> Column:
    """Return a SHA-256 digest to use in place of long text in equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def is_held_out(key: Column, holdout_buckets: int) -> Column:
    """Return whether the key hashes into the first `holdout_buckets` of 16 MD5 buckets."""
    return F.substring(F.md5(key), 1, 1).isin(*"0123456789abcdef"[:holdout_buckets])
