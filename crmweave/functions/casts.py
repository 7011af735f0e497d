"""Strict casts between strings and column types.

A plain ``try_cast`` trims whitespace, parses ``2025`` as a date and assumes a time zone. These casts
only accept values that match the source's known format.
"""

from dataclasses import dataclass

from crmweave.functions.sql import literal, matches
from crmweave.functions.times import format_utc_timestamp

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_NUMBER_PATTERN = _DECIMAL_PATTERN + r"([eE][+-]?[0-9]{1,3})?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
)


@dataclass(frozen=True)
class LiteralFormat:
    """Regex patterns for a source's numeric and boolean literals."""

    whole: str
    fractional: str
    true: str
    false: str


JSON_FORMAT = LiteralFormat(_NUMBER_PATTERN, _NUMBER_PATTERN, "true", "false")
EXPORT_FORMAT = LiteralFormat("[0-9]+", _DECIMAL_PATTERN, "true|1|yes", "false|0|no")
UPLOAD_FORMAT = LiteralFormat(
    _DECIMAL_PATTERN, _DECIMAL_PATTERN, "(?i:true)", "(?i:false)"
)


def matches_type_format(text: str, data_type: str, fmt: LiteralFormat) -> str:
    """Check whether a string matches a type's format. It may still overflow or be an invalid date."""
    if data_type in INTEGRAL_TYPES:
        return matches(text, fmt.whole)
    if data_type.startswith(("decimal", "double", "float")):
        return matches(text, fmt.fractional)
    patterns = {
        "boolean": f"{fmt.true}|{fmt.false}",
        "date": _DATE_PATTERN,
        "timestamp": _TIMESTAMP_PATTERN,
    }
    return (
        matches(text, patterns[data_type])
        if data_type in patterns
        else f"({text} IS NOT NULL)"
    )


def cast_from_string(text: str, data_type: str, fmt: LiteralFormat) -> str:
    """Cast a string to ``data_type``, returning null if invalid. Integral types accept ``7.0`` but not ``7.5``."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        value = matches(text, fmt.true)
    elif data_type in INTEGRAL_TYPES:
        number = f"try_cast({text} AS decimal(38, 18))"
        value = (
            f"try_cast(IF({number} = floor({number}), {number}, NULL) AS {data_type})"
        )
    elif data_type == "timestamp":
        with_seconds = f"IF(substring({text}, 17, 1) = ':', {text}, overlay({text}, {literal(':00')}, 17, 0))"
        value = f"try_cast({with_seconds} AS timestamp)"
    else:
        value = f"try_cast({text} AS {data_type})"
    return f"IF({matches_type_format(text, data_type, fmt)}, {value}, NULL)"


def cast_to_string(value: str, data_type: str) -> str:
    """Cast a value to a string that round-trips. Two values are equal if and only if their strings are."""
    return (
        format_utc_timestamp(value)
        if data_type == "timestamp"
        else f"CAST({value} AS string)"
    )
