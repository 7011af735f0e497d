"""Validation rules for a module's fields, expressed as SQL conditions on a row's typed values."""

from collections.abc import Callable, Iterable

from crmweave.functions.sql import case_when, literal, struct_of
from crmweave.modules import Field


def build_violation_conditions(field: Field, value: str) -> dict[str, str]:
    """Map each of a field's validation rules to a condition that is true when ``value`` violates it."""
    conditions = {}
    if field.required:
        conditions["missing_required"] = f"{value} IS NULL"
    if field.limit:
        conditions["too_long"] = f"length({value}) > {field.limit}"
    if field.bounds:
        conditions["out_of_range"] = (
            f"{value} NOT BETWEEN {field.bounds[0]} AND {field.bounds[1]}"
        )
    return conditions


def first_violation(
    fields: Iterable[Field],
    get_value: Callable[[Field], str],
    should_check: Callable[[Field], str] = lambda _: "true",
) -> str:
    """Return a struct with the ``reason`` and ``column_name`` of a row's first violation, or null if it is valid."""
    branches = (
        (
            f"{should_check(field)} AND {condition}",
            struct_of(reason=literal(reason), column_name=literal(field.column)),
        )
        for field in fields
        for reason, condition in build_violation_conditions(
            field, get_value(field)
        ).items()
    )
    return case_when(branches, "CAST(NULL AS struct<reason:string,column_name:string>)")
