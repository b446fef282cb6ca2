"""Functions for JSON string columns whose schema varies from row to row.

Spark's VARIANT type is used where possible. It normalizes numbers (1.0 becomes 1) and has no
containment test, so extracting values verbatim and rechecking matches use small Python UDFs.
"""

import json
from collections.abc import Callable
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noteloom.functions.arrays import bind

_ENTRY_TYPE = pa.struct(
    [(name, pa.string()) for name in ("key", "value_type", "value_json", "shown")]
)


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of VARIANT values, or return null for any other input."""
    # The brackets make the parser read to the end, instead of stopping after the first value.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    objects = F.try_variant_get(wrapped, "$", "array<map<string,variant>>")
    return bind(objects, lambda parsed: F.when(F.size(parsed) == 1, parsed[0]))


def json_type_name(value: Column) -> Column:
    """Return the JSON type name of a VARIANT value."""
    variant_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return bind(
        variant_type,
        lambda name: (
            F.when(name.isin("string", "boolean", "array", "object"), name)
            .when(name.isNull() | (name == "void"), "null")
            .otherwise("number")
        ),
    )


def tags(properties: Column) -> Column:
    """Return the sorted, distinct, lowercased strings in 'tags'. A scalar string is one tag."""
    values = bind(
        parse_json_object(properties)["tags"],
        lambda value: F.coalesce(
            F.try_variant_get(value, "$", "array<variant>"), F.array(value)
        ),
    )
    strings = F.filter(values, lambda value: F.schema_of_variant(value) == "STRING")
    lowercased = F.transform(strings, lambda value: F.lower(value.cast("string")))
    return F.sort_array(F.array_distinct(lowercased))


def entries(text: Column) -> Column:
    """Return a JSON object's top-level entries sorted by key, or null for any other input.

    Each entry has a `key`, `value_type`, `value_json` (compact, with numbers preserved verbatim)
    and `shown`, a display value that equals `value_json` except that strings are unquoted.
    """

    def extract_entries(document: dict) -> list[tuple]:
        records = []
        for key, value in sorted(document.items()):
            value_type = _TYPE_NAMES[type(value)]
            value_json = compact_json(value)
            fields = (
                key,
                value_type,
                value_json,
                value if value_type == "string" else value_json,
            )
            records.append(tuple(field.encode(errors="replace") for field in fields))
        return records

    return _map_objects(text, extract_entries, pa.list_(_ENTRY_TYPE))


def contains(text: Column, query: Column) -> Column:
    """Return whether JSON object `text` contains `query`; false if either is null or not an object.

    Objects contain a subset of their entries, arrays a subset of their elements in any order,
    and scalars an equal scalar of the same type.
    """

    def compare_batch(texts: pa.Array, queries: pa.Array) -> pa.Array:
        pairs = zip(
            map(_try_parse_object, texts.to_pylist()),
            map(_try_parse_object, queries.to_pylist()),
        )
        return pa.array(
            [None not in pair and _contains(*pair) for pair in pairs], pa.bool_()
        )

    return F.arrow_udf(compare_batch, "boolean")(text, query)


def is_invalid_json(text: Column) -> Column:
    """Return whether text is invalid under the strict JSON grammar.

    Spark's built-in parsers accept some invalid JSON and reject some valid JSON.
    """

    def is_invalid(json_text: str) -> bool:
        try:
            json.loads(
                json_text,
                parse_int=str,
                parse_float=str,
                parse_constant=_reject_constant,
            )
        except (ValueError, RecursionError):
            return True
        return False

    def check_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(is_invalid, texts.fill_null("null").to_pylist()), pa.bool_()
        )

    return F.arrow_udf(check_batch, "boolean")(text)


class _JsonNumber(str):
    """A JSON number that preserves its source text."""

    def canonical(self) -> str:
        """Return a canonical form shared by equal numbers, such as 3, 3.0 and 30e-1."""
        try:
            sign, digits, exponent = Decimal(self).as_tuple()
        except InvalidOperation:
            return str(self)
        significand = "".join(map(str, digits)).rstrip("0")
        return (
            f"{'-' * sign}.{significand}e{exponent + len(digits)}"
            if significand
            else "0"
        )


_TYPE_NAMES = {
    str: "string",
    _JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _try_parse_object(text: str | None) -> dict | None:
    if text is None:
        return None
    try:
        value = json.loads(
            text,
            parse_int=_JsonNumber,
            parse_float=_JsonNumber,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _map_objects(
    text: Column, convert: Callable[[dict], object], return_type: pa.DataType
) -> Column:
    """Apply `convert` once per distinct JSON object in each batch."""

    def convert_one(json_text: str) -> object:
        document = _try_parse_object(json_text)
        try:
            return None if document is None else convert(document)
        except RecursionError:
            return None

    def convert_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        results = [
            convert_one(json_text) for json_text in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, return_type).take(encoded.indices)

    # Mark as nondeterministic so Spark doesn't re-parse each text for a filter on the result.
    return F.arrow_udf(
        convert_batch, from_arrow_type(return_type)
    ).asNondeterministic()(text)


def compact_json(value: object) -> str:
    """Serialize `value` as compact JSON with sorted keys and a decimal point in every float."""
    if isinstance(value, dict):
        entries = [
            f"{compact_json(key)}:{compact_json(value[key])}" for key in sorted(value)
        ]
        return "{" + ",".join(entries) + "}"
    if isinstance(value, float):
        text = json.dumps(value, allow_nan=False)
        return text if "." in text else text.replace("e", ".0e")
    if isinstance(value, list):
        return "[" + ",".join([compact_json(item) for item in value]) + "]"
    if isinstance(value, _JsonNumber):
        return str(value)
    return (
        json.encoder.encode_basestring(value)
        if isinstance(value, str)
        else json.dumps(value)
    )


def _serialize_scalar(value: object) -> str:
    return value.canonical() if isinstance(value, _JsonNumber) else compact_json(value)


def _contains(value: object, query: object) -> bool:
    if type(value) is not type(query):
        return False
    if isinstance(query, dict):
        return all(key in value and _contains(value[key], query[key]) for key in query)
    if isinstance(query, list):
        return all(
            any(_contains(item, query_item) for item in value) for query_item in query
        )
    return _serialize_scalar(value) == _serialize_scalar(query)
