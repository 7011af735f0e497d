"""Set-based inserts, deletes and status updates. Each returns the updated table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.sql import any_of, join_identifiers, literal, quoted
from crmweave.operators.frames import (
    aggregate,
    align_to_schema,
    with_columns,
    select_columns,
    require_columns,
    union_all,
    update_where,
)
from crmweave.operators.keyed import flag_matches, lookup, with_surrogate_ids

# Sync statuses that can be set manually; the conflict status only comes from conflict detection.
SETTABLE_STATUSES = ("pending", "synced", "modified", "error")


def prepare_new_records(
    df: DataFrame, table: DataFrame, unique_keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Assign a surrogate ``id`` to each row, identified by ``unique_keys``, and queue it for the next push."""
    now = literal(as_of)
    return with_columns(
        with_surrogate_ids(df, table, unique_keys),
        sync_status="'pending'",
        sync_version="1",
        created_at=now,
        updated_at=now,
    )


def insert_records(table: DataFrame, records: DataFrame) -> DataFrame:
    """Append records to a table, filling missing columns with nulls."""
    return table.unionByName(align_to_schema(records, table))


def filter_unprocessed(
    df: DataFrame, processed_log: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in the log of previous runs, or all rows if there is no log."""
    return (
        df
        if processed_log is None
        else df.join(select_columns(processed_log, *keys), list(keys), "left_anti")
    )


def evolve_schema(
    table: DataFrame, column_types: Mapping[str, str], /, **backfill: str
) -> DataFrame:
    """Add missing columns, then backfill nulls from SQL expressions; ``backfilled`` flags changed rows."""
    missing = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in column_types.items()
        if name not in table.columns
    }
    return with_columns(
        with_columns(table, **missing),
        **{
            name: f"coalesce({quoted(name)}, {value})"
            for name, value in backfill.items()
        },
        backfilled=any_of(
            f"{quoted(name)} IS NULL AND {value} IS NOT NULL"
            for name, value in backfill.items()
        ),
    )


def flag_key_collisions(
    df: DataFrame, table: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a ``collides`` flag for rows whose non-null key exists in the table or in an earlier row by ``order_by``."""
    require_columns(table, [key])
    sort_key = f"struct({join_identifiers(order_by)})"
    all_keys = union_all(
        [select_columns(df, key, claim=sort_key), select_columns(table, key)]
    ).filter(f"{quoted(key)} IS NOT NULL")
    duplicate_keys = aggregate(
        all_keys,
        [key],
        stored="bool_or(claim IS NULL)",
        winner="min(claim)",
        claims="count(claim)",
    )
    duplicate_keys = duplicate_keys.filter("claims > IF(stored, 0, 1)")
    joined = lookup(df, duplicate_keys, [key])
    return select_columns(
        joined, *df.columns, collides=f"coalesce(stored OR winner <> {sort_key}, false)"
    )


def update_by_ids(
    table: DataFrame, ids: DataFrame, as_of: datetime, **values: str
) -> DataFrame:
    """Update columns in the rows whose ``id`` is in ``ids``."""
    flagged = flag_matches(table, ids, ["id"], "chosen")
    if "updated_at" in table.columns:
        values = {**values, "updated_at": literal(as_of)}
    return select_columns(update_where(flagged, "chosen", **values), *table.columns)


def require_settable_status(status: str | None) -> None:
    """Raise ``ValueError`` if the sync status cannot be set manually."""
    if status not in SETTABLE_STATUSES:
        raise ValueError(
            f"status must be one of {', '.join(SETTABLE_STATUSES)}, not {status!r}"
        )


def set_status(
    table: DataFrame, ids: DataFrame, status: str, as_of: datetime
) -> DataFrame:
    """Set the sync status of the rows whose ``id`` is in ``ids``."""
    require_settable_status(status)
    return update_by_ids(table, ids, as_of, sync_status=literal(status))


def attach(
    table: DataFrame,
    enrichments: DataFrame,
    column: str,
    as_of: datetime,
    **extra_updates: str,
) -> DataFrame:
    """Store ``enrichments`` in a nested column, joining on ``id``, and queue the enriched rows for a push.

    ``extra_updates`` sets other columns of those rows; its expressions can reference the enrichment as ``found``.
    """
    joined = table.join(select_columns(enrichments, "id", found=column), "id", "left")
    enriched = update_where(
        joined,
        "found IS NOT NULL",
        **extra_updates,
        sync_status="'modified'",
        updated_at=literal(as_of),
    )
    value_expr = f"coalesce(found, {column})" if column in table.columns else "found"
    return select_columns(
        with_columns(enriched, **{column: value_expr}),
        *dict.fromkeys([*table.columns, column]),
    )


def delete(table: DataFrame, ids: DataFrame, as_of: datetime) -> DataFrame:
    """Soft-delete the rows whose ``id`` is in ``ids``, or hard-delete them if the table has no ``deleted_at``."""
    if "deleted_at" not in table.columns:
        return lookup(table, select_columns(ids, "id").distinct(), ["id"], "left_anti")
    return update_by_ids(table, ids, as_of, deleted_at=literal(as_of))


def without_ambiguous_keys(table: DataFrame, key: str) -> DataFrame:
    """Drop all rows with a duplicate key, including the first occurrence. Rows with null keys are kept."""
    require_columns(table, [key])
    duplicate_keys = aggregate(
        table.filter(f"{quoted(key)} IS NOT NULL"), [key], _rows="count(*)"
    ).filter("_rows > 1")
    return select_columns(
        lookup(table, select_columns(duplicate_keys, key), [key], "left_anti"),
        *table.columns,
    )
