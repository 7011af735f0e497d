"""Helpers for quoting and composing Spark SQL expressions.

Most projections in this library are generated from a table's schema and are therefore wide.
A SQL string costs one JVM call per column, whereas a ``Column`` tree costs several per
node, which adds up to seconds per job.
"""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

Scalar = str | int | float | bool | Decimal | datetime | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal.

    Datetimes must be timezone-aware so that the session time zone cannot affect them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark substitutes ${...} even inside quotes, unless the dollar sign is escaped.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value}D"
    if isinstance(value, int | Decimal):
        return str(value)
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def is_in(value: str, allowed_values: Iterable[Scalar]) -> str:
    """Check whether ``value`` is one of ``allowed_values``."""
    literals = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({literals}))" if literals else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regex. A trailing newline is not ignored."""
    return "(" + text + " RLIKE " + literal(rf"\A(?:{pattern})\z") + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, returning false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, returning true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` branches, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def first_matching_label(otherwise: str | None = None, **conditions: str) -> str:
    """Build a CASE expression that returns the name of the first keyword argument whose condition is true."""
    branches = ((condition, literal(label)) for label, condition in conditions.items())
    return case_when(branches, literal(otherwise))


def array_of(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def struct_of(**fields: str) -> str:
    """Build a struct from named expressions."""
    struct_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in fields.items()
    )
    return f"named_struct({struct_args})"


def coalesce_of(values: Iterable[str]) -> str:
    """Return the first non-null value among the expressions."""
    return f"coalesce({', '.join(values)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
