"""Parse semi-structured JSON with Spark's variant type. Fields may be scalars, objects or arrays."""

import re
from collections.abc import Collection, Iterable

from crmweave.functions.sql import case_when, let, literal, is_in, quoted

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches from the end of the previous match to the next numeric value, skipping string literals.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)

_FALSY_LITERALS = ("[]", "{}", "0", "0.0", "-0.0", "false")

# By default the parser accepts non-standard JSON and rejects long strings and numbers.
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": 2**31 - 1,
    "maxNumLen": 2**31 - 1,
}


def parse_json_as(text: str, data_type: str) -> str:
    """Parse a string as ``data_type``, returning null unless it is exactly one well-formed JSON value.

    Spark's parser stops after the first value, so it would accept ``502 Bad Gateway``. Wrapping
    the input as the first field of a two-field object detects trailing content.
    """
    options = ", ".join(
        literal(str(part))
        for option in _STRICT_PARSER_OPTIONS.items()
        for part in option
    )
    wrapped = f"""concat('{{"value":', {text}, ',"is_whole":true}}')"""
    parsed = f"from_json({wrapped}, {literal(f'value {data_type}, is_whole boolean')}, map({options}))"
    return let("pair", parsed, "IF(pair.is_whole, pair.value, NULL)")


def parse_variant(text: str) -> str:
    """Parse JSON as a variant, returning null if it is malformed or exceeds the 128 MiB variant limit."""
    return parse_json_as(text, "variant")


def quote_numbers(text: str) -> str:
    """Quote the numbers in a JSON string so that parsing preserves formats like ``1.50`` and ``1e3``."""
    return f"""regexp_replace({text}, {literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""


def may_lose_number_format(text: str, ignored_keys: Collection[str]) -> str:
    """Check whether parsing a JSON string could change the formatting of a numeric field."""
    pattern = r'"(?=\s*+:\s*+(?:-0|-?\d++[.eE]|-?\d{38}))' + "".join(
        f'(?<!"{re.escape(key)}")' for key in ignored_keys
    )
    return f"({text} RLIKE {literal(pattern)})"


def get_json_field(value: str, key: str, data_type: str = "variant") -> str:
    """Extract an object field as ``data_type``, returning null if it is missing or cannot be cast.

    When extracted as a variant, a JSON null is preserved and can be distinguished from a missing key.
    """
    path = literal(f'$["{key}"]')
    return f"try_variant_get({value}, {path}, {literal(data_type)})"


def cast_variant(value: str, data_type: str) -> str:
    """Cast a variant to ``data_type``. Values or nested values that cannot be cast become null."""
    return f"try_variant_get({value}, '$', {literal(data_type)})"


def variant_to_struct(value: str, keys: Iterable[str], data_type: str) -> str:
    """Extract the given keys into a struct of ``data_type`` fields in a single pass over the object."""
    return cast_variant(
        value,
        f"struct<{','.join(f'{quoted(key)}:{data_type}' for key in dict.fromkeys(keys))}>",
    )


def members(value: str) -> str:
    """Convert a JSON object to a map of keys to variants, returning null for other types."""
    return cast_variant(value, "map<string,variant>")


def get_string_value(value: str) -> str:
    """Return the value of a JSON string, or null for other types."""
    return f"IF(schema_of_variant({value}) = 'STRING', {cast_variant(value, 'string')}, NULL)"


def json_type(value: str) -> str:
    """Return the JSON type name: string, number, boolean, array, object or null."""
    prefixes = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "VOID": "null",
    }
    branches = (
        (f"startswith(kind, '{prefix}')", literal(type_name))
        for prefix, type_name in prefixes.items()
    )
    return let("kind", f"schema_of_variant({value})", case_when(branches, "'number'"))


def is_truthy_scalar(text: str) -> str:
    """Check whether a value's string form alone rules out an object, an array, zero and false."""
    return f"NOT (left({text}, 1) IN ('{{', '[') OR {is_in(text, _FALSY_LITERALS)})"


def is_truthy(value: str) -> str:
    """Check whether a value is anything other than null, empty, zero or false."""
    is_string = f"schema_of_variant({value}) = 'STRING'"
    return let(
        "text",
        cast_variant(value, "string"),
        f"IF({is_in('text', _FALSY_LITERALS)}, {is_string}, text <> '')",
    )


def merge_json_fields(json_text: str, texts: str) -> str:
    """Merge a map of strings into a JSON object, overwriting matching keys and preserving the rest."""
    existing = f"coalesce({members(parse_variant(json_text))}, map())"
    unchanged = (
        f"map_filter({existing}, (key, _) -> NOT map_contains_key({texts}, key))"
    )
    updates = f"transform_values({texts}, (_, text) -> CAST(text AS variant))"
    return f"IF(size({texts}) > 0, to_json(map_concat({unchanged}, {updates})), {json_text})"
