"""Validate and apply proposed edits, given as JSON objects that map column names to values.

A validated proposal stores its values in a ``changes`` map, as strings in one canonical format per type.
The map is sparse, distinguishes a missing key from a null, and its strings compare like the typed values.
"""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.casts import JSON_FORMAT, cast_from_string, cast_to_string
from crmweave.functions.json_values import (
    json_type,
    members,
    quote_numbers,
    parse_variant,
    cast_variant,
)
from crmweave.functions.rules import first_violation
from crmweave.functions.sql import (
    case_when,
    first_matching_label,
    let,
    literal,
    is_in,
    quoted,
    struct_of,
)
from crmweave.modules import Module
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    select_columns,
    get_scalar_column_types,
    update_where,
)
from crmweave.operators.keyed import flag_matches, lookup, with_previous_value

# Columns that a proposal cannot set on create and on update, respectively.
READ_ONLY_ON_CREATE = ("id", "source_id", "created_at")
READ_ONLY_ON_UPDATE = (
    *READ_ONLY_ON_CREATE,
    "source_created_time",
    "source_modified_time",
)

# Every applied patch overwrites these, so they are excluded from field-level diffs.
_AUDIT_COLUMNS = ("sync_status", "updated_at")
_JSON_COLUMNS = ("custom_fields",)
_PATCH_ORDER = ["proposed_at", "change_id"]


def _proposed_value_expr(column: str, data_type: str) -> str:
    return f"CAST(changes[{literal(column)}] AS {data_type})"


def _is_proposed_expr(column: str) -> str:
    return f"map_contains_key(changes, {literal(column)})"


def _json_entries_expr() -> str:
    """Build SQL that parses ``proposed_data`` into entries with a ``text`` value, preserving number formatting."""
    typed_members, raw_members = (
        members(parse_variant(json_expr))
        for json_expr in ("proposed_data", quote_numbers("proposed_data"))
    )
    entry_struct = struct_of(
        key="key",
        nested="nested",
        text=cast_variant("IF(nested, typed, spelled)", "string"),
    )
    entry = let("nested", f"{json_type('typed')} IN ('array', 'object')", entry_struct)
    return f"map_values(map_zip_with({typed_members}, {raw_members}, (key, typed, spelled) -> {entry}))"


def _normalize_entry_expr(column_types: Mapping[str, str]) -> str:
    """Build SQL that adds a canonical ``value`` to a proposal ``entry``; the value is null if it cannot be parsed."""
    columns_by_type = defaultdict(list)
    for column, data_type in column_types.items():
        columns_by_type[data_type].append(column)
    canonical_expr = case_when(
        (
            is_in("entry.key", columns),
            cast_to_string(
                cast_from_string("entry.text", data_type, JSON_FORMAT), data_type
            ),
        )
        for data_type, columns in columns_by_type.items()
    )
    value = f"IF(entry.nested AND NOT {is_in('entry.key', _JSON_COLUMNS)}, NULL, {canonical_expr})"
    return struct_of(key="entry.key", text="entry.text", value=value)


def _validate_proposals(
    proposals: DataFrame, table: DataFrame, module: Module, creates: bool
) -> DataFrame:
    """Parse staged proposals into ``changes`` maps. Any invalid value rejects its whole proposal with a ``reason``."""
    column_types = get_scalar_column_types(
        table, READ_ONLY_ON_CREATE if creates else READ_ONLY_ON_UPDATE
    )
    entry_filter = is_in("entry.key", column_types) + (
        " AND entry.text <> ''" if creates else ""
    )
    entries = f"transform(filter({_json_entries_expr()}, entry -> {entry_filter}), entry -> {_normalize_entry_expr(column_types)})"
    parsed = with_columns_no_inline(
        with_columns_no_inline(proposals, entries=entries),
        changes="map_from_arrays(entries.key, entries.value)",
        unreadable="get(filter(entries, entry -> entry.text IS NOT NULL AND entry.value IS NULL), 0).key",
    )
    violation = first_violation(
        (field for field in module.fields if field.column in column_types),
        lambda field: _proposed_value_expr(field.column, field.type),
        lambda field: "true" if creates else _is_proposed_expr(field.column),
    )
    parse_error = first_matching_label(
        not_an_object="entries IS NULL", bad_value="unreadable IS NOT NULL"
    )
    return select_columns(
        with_columns_no_inline(parsed, violation=violation),
        "record_id",
        "changes",
        change_id="id",
        proposed_at="created_at",
        reason=f"coalesce({parse_error}, violation.reason)",
        column_name="coalesce(unreadable, violation.column_name)",
        raw_record="proposed_data",
    )


def validate_creations(
    proposals: DataFrame, table: DataFrame, module: Module
) -> DataFrame:
    """Validate proposals for new rows, ignoring unknown and read-only keys, nulls and empty strings."""
    return _validate_proposals(proposals, table, module, creates=True)


def validate_patches(
    proposals: DataFrame, table: DataFrame, module: Module
) -> DataFrame:
    """Validate proposed updates, ignoring unknown and read-only keys. The target rows must exist."""
    validated = _validate_proposals(proposals, table, module, creates=False)
    flagged = flag_matches(
        validated, select_columns(table, record_id="id"), ["record_id"], "found"
    )
    return with_columns(flagged, reason="IF(found, reason, 'unknown_record')").drop(
        "found"
    )


def refused(validated: DataFrame) -> DataFrame:
    """Return the proposals that failed validation, with the reason and the offending column."""
    return select_columns(
        validated.filter("reason IS NOT NULL"),
        "change_id",
        "record_id",
        "reason",
        "column_name",
        "raw_record",
    )


def _explode_assignments(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").selectExpr(
        "record_id", *_PATCH_ORDER, "explode(changes) AS (column_name, new_value)"
    )


def build_proposed_rows(validated: DataFrame, table: DataFrame) -> DataFrame:
    """Convert accepted proposals into rows with their ``change_id`` and the table's writable columns."""
    values = {
        name: _proposed_value_expr(name, data_type)
        for name, data_type in get_scalar_column_types(
            table, READ_ONLY_ON_CREATE
        ).items()
    }
    return select_columns(validated.filter("reason IS NULL"), "change_id", **values)


def apply_patches(table: DataFrame, validated: DataFrame, as_of: datetime) -> DataFrame:
    """Apply accepted patches to a table, keeping the latest value for each column.

    A row's patches are merged before the join, first per column and then per row, so the
    size of its aggregation state does not depend on how often it was edited.
    """
    per_column = aggregate(
        _explode_assignments(validated),
        ["record_id", "column_name"],
        new_value="max_by(new_value, struct(proposed_at, change_id))",
    )
    per_row = aggregate(
        per_column.withColumnRenamed("record_id", "id"),
        ["id"],
        changes="map_from_entries(collect_list(struct(column_name, new_value)))",
    )
    values = {
        name: f"IF({_is_proposed_expr(name)}, {_proposed_value_expr(name, data_type)}, {quoted(name)})"
        for name, data_type in get_scalar_column_types(
            table, READ_ONLY_ON_UPDATE
        ).items()
    }
    values |= {"sync_status": "'modified'", "updated_at": literal(as_of)}
    patched = update_where(
        table.join(per_row, "id", "left"), "changes IS NOT NULL", **values
    )
    return select_columns(patched, *table.columns)


def count_patches(validated: DataFrame) -> DataFrame:
    """Count the accepted, non-empty ``patches`` per ``id``, omitting IDs that have none."""
    applied = select_columns(
        validated.filter("reason IS NULL AND size(changes) > 0"), id="record_id"
    )
    return aggregate(applied, ["id"], patches="count(*)")


def changed_fields(table: DataFrame, validated: DataFrame) -> DataFrame:
    """Return one row per accepted patch and changed column, with the old and new values.

    The old value is the row's value immediately before the patch, with earlier patches applied.
    """
    column_types = get_scalar_column_types(
        table, (*READ_ONLY_ON_UPDATE, *_AUDIT_COLUMNS)
    )
    assignments = _explode_assignments(validated).filter(
        is_in("column_name", column_types)
    )
    history = with_previous_value(
        assignments, ["record_id", "column_name"], _PATCH_ORDER, "new_value"
    )
    stored_map_args = ", ".join(
        f"{literal(name)}, {cast_to_string(quoted(name), data_type)}"
        for name, data_type in column_types.items()
    )
    patched_ids = select_columns(
        validated.filter("reason IS NULL"), id="record_id"
    ).distinct()
    stored_values = select_columns(
        table.join(patched_ids, "id", "left_semi"),
        record_id="id",
        stored=f"map({stored_map_args})",
    )
    diffs = select_columns(
        lookup(history, stored_values, ["record_id"], "inner"),
        "change_id",
        "column_name",
        "record_id",
        old_value="IF(previous IS NULL, stored[column_name], previous.new_value)",
        new_value="new_value",
    )
    return diffs.filter("old_value IS DISTINCT FROM new_value")
