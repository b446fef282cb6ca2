"""Inverted index terms for JSON objects, computed in the JVM using Spark's VARIANT type.

A term encodes one value and its key path. An object contains another only if it has all of the
other's terms. This is usually also sufficient; see `needs_recheck` for the exceptions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from noteloom.functions.arrays import bind
from noteloom.functions.json_values import json_type_name

OBJECT_TERM = "{"
"""The root term shared by all regular objects."""

IRREGULAR_TERM = "!"
"""The only term for an object that VARIANT can't represent, such as one with duplicate keys."""

_MAX_DEPTH = 6
_RECHECK_MARKER = "~"
_MAX_TERM_LENGTH = 200
_NUMBER_PATTERN = r"^(-?)(\d*)\.?(\d*)E?\+?(-?\d*)$"


def document(text: Column) -> Column:
    """Parse a JSON object to a VARIANT (a VARIANT string if irregular); null for other input."""
    # The parser stops after the first value. The sentinel verifies that it consumed all the input.
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )

    def unwrap_object(items: Column) -> Column:
        has_sentinel = (F.size(items) == 2) & (
            F.get(items, 1).cast("string") == sentinel
        )
        return F.when(has_sentinel & text.rlike(r"^\s*\{"), items[0])

    parsed = bind(F.try_variant_get(wrapped, "$", "array<variant>"), unwrap_object)
    looks_like_object = text.rlike(r"\}\s*+\z") & F.json_object_keys(text).isNotNull()
    return F.coalesce(parsed, F.when(looks_like_object, text.cast("variant")))


def key_term(key: Column) -> Column:
    """Return the key-existence term for a top-level `key`."""
    return _hash_long_term(F.concat(F.lit("?"), key))


def extract_index_terms(value: Column) -> Column:
    """Return the distinct index terms of a `document`, or an empty array for null."""
    key_terms = F.transform(
        F.map_keys(value.cast("map<string,variant>")), lambda key: key_term(key)
    )
    return (
        F.when(value.isNull(), _empty_terms())
        .when(_is_irregular(value), F.array(F.lit(IRREGULAR_TERM)))
        .otherwise(F.array_union(key_terms, _build_terms(_nodes(value))))
    )


def extract_query_terms(value: Column) -> Column:
    """Return the distinct terms that a regular object must have to contain this `document`."""

    def implied_by_children(node: Column) -> Column:
        has_children = _is_container(node) & ~node["value"].cast("string").isin(
            "{}", "[]"
        )
        return has_children & ~_node_needs_recheck(node)

    terms = F.array_distinct(
        _build_terms(F.filter(_nodes(value), lambda n: ~implied_by_children(n)))
    )
    return F.when(_is_irregular(value), F.array(F.lit(OBJECT_TERM))).otherwise(terms)


def needs_recheck(value: Column, query_terms: Column) -> Column:
    """Return whether a match on `query_terms` still requires an exact containment check.

    Terms don't record which array element holds a value, and they only cover six nesting levels.
    """
    return _is_irregular(value) | F.exists(
        query_terms, lambda term: term.startswith(_RECHECK_MARKER)
    )


def _is_irregular(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _empty_terms() -> Column:
    return F.array().cast("array<string>")


def _nodes(root: Column) -> Column:
    """Flatten `root` into nodes with a `path` and `level`; `listed` flags array elements."""

    def make_node(
        path: Column, value: Column, level: Column, is_array_element: bool
    ) -> Column:
        fields = {
            "path": path,
            "value": value,
            "kind": json_type_name(value),
            "level": level,
        }
        fields["listed"] = F.lit(is_array_element)
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        value = parent["value"]
        level = parent["level"] + 1

        def entry_to_node(entry: Column) -> Column:
            segment = F.concat_ws(":", F.length(entry["key"]), entry["key"])
            return make_node(F.concat(path, segment), entry["value"], level, False)

        def element_to_node(element: Column) -> Column:
            return make_node(F.concat(path, F.lit("*")), element, level, True)

        entries = F.transform(
            F.map_entries(value.cast("map<string,variant>")), entry_to_node
        )
        elements = F.transform(value.cast("array<variant>"), element_to_node)
        return F.when(parent["kind"] == "object", entries).otherwise(elements)

    def expand_level(nodes: Column, level: Column) -> Column:
        frontier = F.filter(
            nodes, lambda node: (node["level"] == level) & _is_container(node)
        )
        return F.concat(nodes, F.flatten(F.transform(frontier, get_children)))

    initial_nodes = F.array(make_node(F.lit(""), root, F.lit(0), False))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_MAX_DEPTH - 1)), initial_nodes, expand_level
    )


def _is_container(node: Column) -> Column:
    return node["kind"].isin("object", "array")


def _node_needs_recheck(node: Column) -> Column:
    return node["listed"] | (node["level"] == _MAX_DEPTH)


def _build_terms(nodes: Column) -> Column:
    def build_term(node: Column) -> Column:
        path, json_type = node["path"], node["kind"]
        bracket = F.when(json_type == "object", OBJECT_TERM).otherwise("[")
        container_term = F.concat_ws(
            "", F.when(_node_needs_recheck(node), _RECHECK_MARKER), bracket, path
        )
        encoded = bind(
            node["value"].cast("string"), lambda text: _encode_scalar(text, json_type)
        )
        scalar_term = F.concat(F.lit("="), path, F.lit("="), encoded)
        return F.when(_is_container(node), container_term).otherwise(scalar_term)

    return F.transform(F.transform(nodes, build_term), _hash_long_term)


def _encode_scalar(text: Column, json_type: Column) -> Column:
    return (
        F.when(json_type == "string", F.concat(F.lit('"'), text))
        .when(
            (json_type == "number") & text.rlike(_NUMBER_PATTERN),
            _normalize_number(text),
        )
        .otherwise(F.coalesce(text, json_type))
    )


def _normalize_number(text: Column) -> Column:
    """Return a canonical form shared by equal numbers, such as 3, 3.0 and 30e-1."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    magnitude = (
        F.zeroifnull(exponent.try_cast("int")) + F.length(digits) - F.length(fraction)
    )
    canonical = F.concat_ws(
        "", sign, F.rtrim(digits, F.lit("0")), F.lit("e"), magnitude
    )
    return F.when(digits == "", "0").otherwise(canonical)


def _hash_long_term(term: Column) -> Column:
    """Replace a long term with its hash, keeping the first character as a type prefix."""
    digest = F.concat(F.left(term, F.lit(1)), F.lit("#"), F.sha2(term, 256))
    return F.when(F.octet_length(term) > _MAX_TERM_LENGTH, digest).otherwise(term)
