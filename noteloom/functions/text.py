"""Column expressions for whitespace, words and terms. Lengths and offsets are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. Patterns that use these need (?U).
SPACE = r"[\s\x1c-\x1f]"
NON_SPACE = r"[^\s\x1c-\x1f]"
TERM = r"[\p{L}\p{M}\p{N}]+"

_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def has_words(text: Column) -> Column:
    """Return whether text contains a non-whitespace character; false for null."""
    # A regex match copies the whole string, so short-circuit on a visible ASCII first character.
    starts_with_visible_ascii = F.ascii(text).between(ord("!"), ord("~"))
    return F.coalesce(
        starts_with_visible_ascii | text.rlike(f"(?U){NON_SPACE}"), F.lit(False)
    )


def ends_with_whitespace(text: Column) -> Column:
    return F.coalesce(F.substring(text, -1, 1).rlike(f"(?U){SPACE}"), F.lit(False))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"(?U){NON_SPACE}+")), F.lit(0))


def character_count(text: Column) -> Column:
    return F.coalesce(F.length(text), F.lit(0))


def terms(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and numbers, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def truncate_text(
    text: Column, max_length: int, prefix_length: int, suffix: str
) -> Column:
    """Truncate text longer than `max_length` to `prefix_length` code points plus `suffix`."""
    truncated = F.concat(F.substring(text, 1, prefix_length), F.lit(suffix))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def decode(content: Column) -> Column:
    """Decode UTF-8 and normalize line endings to LF, preserving any BOM; null if invalid."""
    text = content.cast("string")
    without_crlf = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    return F.when(
        F.is_valid_utf8(text), F.replace(without_crlf, F.lit("\r"), F.lit("\n"))
    )


def detect_decode_error(content: Column) -> Column:
    """Return an error code if a file's bytes can't be stored as text, otherwise null."""
    text = content.cast("string")
    return (
        F.when(content.isNull(), "unreadable")
        .when(~F.is_valid_utf8(text), "bad_utf8")
        .when(text.contains("\0"), "nul")
    )
