"""Outbound sync to the remote system: build payloads, detect conflicts and apply push results."""

from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.casts import cast_to_string
from crmweave.functions.json_values import get_json_field, parse_variant
from crmweave.functions.sql import (
    array_of,
    first_matching_label,
    literal,
    is_in,
    quoted,
    struct_of,
)
from crmweave.functions.text import is_empty
from crmweave.functions.times import format_utc_timestamp
from crmweave.modules import Module
from crmweave.operators.changes import build_change_log_entries
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    update_where,
)
from crmweave.operators.keyed import latest_per_key, lookup
from crmweave.sources.replies import CALL_ORDER, typed_body_expr, parse_replies

IS_UNSENT = "(deleted_at IS NULL AND sync_status IN ('pending', 'modified'))"

# Outcomes in which the remote system accepted the row.
ACCEPTED_OUTCOMES = ("created", "updated")

# The columns of a mirror row that a push can change.
SYNC_STATE_COLUMNS = ("source_id", "sync_status", "sync_version", "last_sync_at")

_ROW_KEYS = ["table_name", "id"]
_PAYLOAD_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx",
}


def build_outbound_rows(df: DataFrame, module: Module) -> DataFrame:
    """Build push payloads from each mirror row's non-null ``module.own`` columns, using remote field names.

    ``payload`` is the JSON object and ``fields`` lists the same values as strings. ``push_action``
    is ``create`` for a row that does not exist in the remote system yet, otherwise ``update``.
    """
    own_fields = [field for field in module.own if field.column in df.columns]
    payload_struct = struct_of(
        **{field.remote_name: quoted(field.column) for field in own_fields}
    )
    options = ", ".join(
        literal(text) for option in _PAYLOAD_OPTIONS.items() for text in option
    )
    field_entries = array_of(
        struct_of(
            field=literal(field.remote_name),
            field_value=cast_to_string(quoted(field.column), field.type),
        )
        for field in own_fields
    )
    return select_columns(
        df,
        "id",
        *SYNC_STATE_COLUMNS,
        "source_modified_time",
        table_name=literal(module.table),
        push_action=f"IF({is_empty('source_id')}, 'create', 'update')",
        field_count=" + ".join(
            f"CAST({quoted(field.column)} IS NOT NULL AS int)" for field in own_fields
        ),
        fields=f"filter({field_entries}, entry -> entry.field_value IS NOT NULL)",
        payload=f"to_json({payload_struct}, map({options}))",
    )


def build_payload_lines(outbound: DataFrame) -> DataFrame:
    """Serialize each outbound row as a JSON line with its identifiers, push action and ``data``."""
    header = (
        "to_json(struct(id, source_id, push_action), map('ignoreNullFields', 'false'))"
    )
    return select_columns(
        outbound,
        "table_name",
        line=f"""concat('{{"record":', {header}, ',"data":', payload, '}}')""",
    )


def with_remote_state(outbound: DataFrame, remote_records: DataFrame) -> DataFrame:
    """Add an ``in_conflict`` flag and, for conflicting rows, the ``remote_modified_time``.

    A row is ``in_conflict`` if the remote record changed after the version that was edited
    locally. A null timestamp on either side is not treated as a conflict.
    """
    join_keys = ["table_name", "source_id"]
    latest_remote = aggregate(
        remote_records, join_keys, remote_modified_time="max(source_modified_time)"
    )
    is_remote_newer = "remote_modified_time > source_modified_time"
    return with_columns(
        lookup(outbound, latest_remote, join_keys),
        in_conflict=f"coalesce({is_remote_newer}, false)",
        remote_modified_time=f"IF({is_remote_newer}, remote_modified_time, NULL)",
    )


def build_conflict_log(outbound: DataFrame, as_of: datetime) -> DataFrame:
    """Build conflict log entries from the output of ``with_remote_state``."""
    return select_columns(
        outbound.filter("in_conflict"),
        *_ROW_KEYS,
        "source_id",
        "source_modified_time",
        "remote_modified_time",
        conflict_type="'concurrent_modification'",
        detected_at=literal(as_of),
    )


def open_conflicts(
    outbound: DataFrame, change_log: DataFrame | None, as_of: datetime
) -> DataFrame:
    """Convert the conflicts flagged by ``with_remote_state`` into change log entries for users to resolve."""
    conflicts = select_columns(
        outbound.filter("in_conflict"),
        "table_name",
        record_id="id",
        change_type="'updated'",
        old_values=f"to_json({struct_of(remote_modified_time=format_utc_timestamp('source_modified_time'))})",
        new_values=f"to_json({struct_of(remote_modified_time=format_utc_timestamp('remote_modified_time'))})",
    )
    return build_change_log_entries(
        conflicts,
        ["table_name", "record_id"],
        change_log,
        as_of,
        source="remote",
        status="conflict",
    )


def apply_local_wins(
    table: DataFrame, resolved_conflicts: DataFrame, as_of: datetime
) -> DataFrame:
    """Requeue rows whose conflicts, given by ``id`` and ``new_values``, were resolved by keeping the local version.

    Each row takes the timestamp of the remote version it overrides; otherwise the next push would
    detect the same conflict again.
    """
    remote_time_expr = get_json_field(
        parse_variant("new_values"), "remote_modified_time", "timestamp"
    )
    joined = table.join(
        aggregate(
            resolved_conflicts,
            ["id"],
            wins="count(*)",
            overruled=f"max({remote_time_expr})",
        ),
        "id",
        "left",
    )
    requeued = update_where(
        joined,
        "wins > 0",
        sync_status="'modified'",
        source_modified_time="greatest(source_modified_time, overruled)",
        updated_at=literal(as_of),
    )
    return select_columns(requeued, *table.columns)


def push_results(outbound: DataFrame, replies: DataFrame, as_of: datetime) -> DataFrame:
    """Add each outbound row's ``outcome`` and resulting sync state, based on its latest push reply."""
    push_replies = select_columns(
        parse_replies(replies.filter("record_id IS NOT NULL"), ["push"]),
        "table_name",
        *CALL_ORDER,
        id="record_id",
        answered="document IS NOT NULL",
        answer=f"get({typed_body_expr('push')}.data, 0)",
    )
    outcome = first_matching_label(
        empty="field_count = 0",
        conflict="in_conflict",
        unanswered="answered IS NOT TRUE",
        rejected="answer.status IS DISTINCT FROM 'success'",
        created="push_action = 'create'",
        otherwise="updated",
    )
    classified = with_columns(
        outbound.join(
            latest_per_key(push_replies, _ROW_KEYS, CALL_ORDER), _ROW_KEYS, "left"
        ),
        outcome=outcome,
    )
    is_accepted = is_in("outcome", ACCEPTED_OUTCOMES)
    new_sync_state = struct_of(
        source_id="IF(outcome = 'created', answer.details.id, source_id)",
        sync_status=f"CASE WHEN {is_accepted} THEN 'synced' WHEN outcome = 'empty' THEN sync_status ELSE 'error' END",
        sync_version="IF(outcome = 'updated', coalesce(sync_version, 0) + 1, sync_version)",
        last_sync_at=f"IF({is_accepted}, {literal(as_of)}, last_sync_at)",
    )
    return select_columns(
        classified,
        *outbound.columns,
        "outcome",
        message="answer.message",
        after=new_sync_state,
    )


def apply_push_results(
    table: DataFrame, results: DataFrame, as_of: datetime
) -> DataFrame:
    """Update a mirror table's sync state columns from its push results."""
    updates = select_columns(results.filter("outcome <> 'empty'"), "id", "after")
    values = {name: f"after.{name}" for name in SYNC_STATE_COLUMNS}
    joined = table.join(updates, "id", "left")
    return select_columns(
        update_where(joined, "after IS NOT NULL", **values, updated_at=literal(as_of)),
        *table.columns,
    )
