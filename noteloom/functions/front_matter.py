"""Convert YAML front matter to JSON. Only the YAML block is sent to Python, not the whole note."""

import datetime
import json
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import yaml
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noteloom.functions import markdown
from noteloom.functions.json_values import compact_json

_RESULT_TYPE = pa.struct(
    {"properties": pa.string(), "unstorable": pa.bool_(), "excessive": pa.bool_()}
)

# The C loader is several times faster. It is more lenient about the constructs below, and very
# deep nesting would overflow its stack, so such blocks fall back to the Python loader.
_FAST_LOADER = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
_NEEDS_STRICT_LOADER = re.compile(r"[\t\ufeff?!%\\]|:[\[\]{},]|[|>][-+\d]*#")
_MAX_FAST_LOADER_LENGTH = 4096

# YAML aliases can expand a few lines into unbounded data (a "billion laughs" attack).
_MAX_ALIASED_VALUES = 1_000_000
# Each nesting level takes at least one character and at most this many stack frames.
_STACK_FRAMES_PER_LEVEL = 4


def properties(content: Column, strict: bool = False) -> Column:
    """Parse a note's front matter into a struct of `properties`, `unstorable` and `excessive`.

    `properties` is compact JSON with sorted keys and ISO dates. It is null if the front matter is
    missing, invalid, empty or not a mapping. `unstorable` flags values that aren't JSON
    serializable: NaN, infinity, sets, binary values and, with `strict`, unquoted dates. Both
    `excessive` and `unstorable` are set if aliases are circular or expand to over a million
    values. Nesting depth is unlimited.
    """

    def convert_batch(blocks: pa.Array) -> pa.Array:
        encoded = blocks.dictionary_encode()
        results = [
            _yaml_to_json(block, strict) for block in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, _RESULT_TYPE).take(encoded.indices)

    # Mark as nondeterministic so Spark doesn't re-parse each block for a filter on the result.
    udf = F.arrow_udf(convert_batch, from_arrow_type(_RESULT_TYPE)).asNondeterministic()
    return udf(markdown.front_matter(content))


class _AliasExpansionError(Exception):
    """Raised when front matter aliases exceed the expansion limit."""


@contextmanager
def _raised_recursion_limit(block: str) -> Iterator[None]:
    """Temporarily raise the recursion limit, which is safe as pure Python calls use no C stack."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + _STACK_FRAMES_PER_LEVEL * len(block))
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)


def _yaml_to_json(block: str, strict: bool) -> tuple[str | None, bool, bool]:
    try:
        with _raised_recursion_limit(block):
            mapping = _load_yaml(block)
            if not mapping or not isinstance(mapping, dict):
                return None, False, False
            budget = iter(range(len(block) + _MAX_ALIASED_VALUES))
            json_text = compact_json(_to_json_compatible(mapping, strict, budget))
        # Escape sequences can produce surrogates: combine valid pairs and fail on unpaired ones.
        return (
            json_text.encode("utf-16", "surrogatepass").decode("utf-16"),
            False,
            False,
        )
    except (_AliasExpansionError, RecursionError):
        return None, True, True
    except (TypeError, ValueError):
        return None, True, False


def _load_yaml(block: str) -> object:
    use_fast_loader = len(
        block
    ) <= _MAX_FAST_LOADER_LENGTH and not _NEEDS_STRICT_LOADER.search(block)
    try:
        return yaml.load(block, _FAST_LOADER if use_fast_loader else yaml.SafeLoader)
    except (
        yaml.YAMLError,
        ValueError,
        LookupError,
        AttributeError,
        TypeError,
        ArithmeticError,
    ):
        # Besides syntax errors, values such as the date 2024-13-45 fail in their constructors.
        return None


def _to_json_compatible(value: object, strict: bool, budget: Iterator[int]) -> object:
    """Recursively convert keys and, unless `strict` is set, dates to strings."""
    if next(budget, None) is None:
        raise _AliasExpansionError
    if isinstance(value, dict):
        return {
            _stringify_key(
                _to_json_compatible(key, strict, budget)
            ): _to_json_compatible(item, strict, budget)
            for key, item in value.items()
        }
    if isinstance(value, (list, tuple)):
        return [_to_json_compatible(item, strict, budget) for item in value]
    if isinstance(value, datetime.date) and not strict:
        return value.isoformat()
    return value


def _stringify_key(key: object) -> str:
    return key if isinstance(key, str) else json.dumps(key, allow_nan=False)
