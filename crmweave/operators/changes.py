"""Detect changes between two snapshots of a table and build change log entries from them."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.casts import cast_to_string
from crmweave.functions.sql import (
    array_of,
    first_matching_label,
    join_identifiers,
    literal,
    quoted,
    struct_of,
)
from crmweave.functions.times import TIMESTAMP_FORMAT
from crmweave.operators.digests import filter_changed_ranges
from crmweave.operators.frames import (
    aggregate,
    align_to_schema,
    with_columns,
    with_columns_no_inline,
    select_columns,
    require_columns,
)
from crmweave.operators.keyed import lookup, with_surrogate_ids

_ROW_IMAGE_JSON_OPTIONS = f"map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {literal(TIMESTAMP_FORMAT)})"


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: str = "id", ignore: Collection[str] = ()
) -> DataFrame:
    """Return one row per key that was created, updated or deleted between two snapshots of a table.

    ``changed_columns`` lists the columns that differ in an updated row, excluding those in ``ignore``.
    ``old_values`` and ``new_values`` hold the full row as JSON, or ``{}`` for a missing side. Newly added
    columns are treated as null in ``before``. Only rows in key ranges flagged as changed are shuffled.
    """
    require_columns(after, before.columns)
    compared_columns = sorted(set(after.columns) - set(ignore))
    row_struct = f"struct({join_identifiers(after.columns)})"
    before, after = filter_changed_ranges(
        align_to_schema(before, after), after, key, compared_columns
    )
    joined = select_columns(before, key, old=row_struct).join(
        select_columns(after, key, new=row_struct), key, "full"
    )
    changed_columns_expr = array_of(
        f"IF(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {literal(name)})"
        for name in compared_columns
    )
    diffs = with_columns_no_inline(
        joined,
        changed_columns=f"IF(old IS NULL OR new IS NULL, array(), array_compact({changed_columns_expr}))",
    )
    change_type = first_matching_label(
        created="old IS NULL",
        deleted="new IS NULL",
        updated="size(changed_columns) > 0",
    )
    return select_columns(
        with_columns(diffs, change_type=change_type).filter("change_type IS NOT NULL"),
        key,
        "change_type",
        "changed_columns",
        old_values=f"coalesce(to_json(old, {_ROW_IMAGE_JSON_OPTIONS}), '{{}}')",
        new_values=f"coalesce(to_json(new, {_ROW_IMAGE_JSON_OPTIONS}), '{{}}')",
    )


def find_drifted_fields(
    stored: DataFrame, remote: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Join stored and remote records on ``table_name`` and ``source_id`` and return one row per differing field."""
    join_keys = ["table_name", "source_id"]
    joined = lookup(
        stored,
        select_columns(
            remote, *join_keys, remote=f"struct({join_identifiers(column_types)})"
        ),
        join_keys,
        "inner",
    )
    value_pairs_expr = array_of(
        struct_of(
            column_name=literal(name),
            stored_value=cast_to_string(quoted(name), dtype),
            remote_value=cast_to_string(f"remote.{quoted(name)}", dtype),
        )
        for name, dtype in column_types.items()
    )
    return joined.selectExpr("table_name", "id", f"inline({value_pairs_expr})").filter(
        "stored_value IS DISTINCT FROM remote_value"
    )


def group_changes_by_patch(field_changes: DataFrame) -> DataFrame:
    """Aggregate field changes into one update per patch, with JSON objects containing only the changed fields."""

    def json_object_expr(value_column: str) -> str:
        return f"to_json(map_from_entries(sort_array(collect_list(struct(column_name, {value_column})))))"

    updates = aggregate(
        field_changes,
        ["change_id", "record_id"],
        old_values=json_object_expr("old_value"),
        new_values=json_object_expr("new_value"),
    )
    return with_columns(updates, change_type="'updated'")


def build_change_log_entries(
    changes: DataFrame,
    key_columns: Sequence[str],
    change_log: DataFrame | None,
    as_of: datetime,
    source: str = "local",
    status: str = "pending",
) -> DataFrame:
    """Build new change log rows from ``changes``, which must be unique on ``key_columns``."""
    return select_columns(
        with_surrogate_ids(changes, change_log, key_columns),
        *"id table_name record_id change_type old_values new_values".split(),
        change_source=literal(source),
        detected_at=literal(as_of),
        processing_status=literal(status),
    )
