"""Row-by-row reference implementations of the pull and push sync jobs."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter

from tests.brute_force.fields import (
    MIN_TIMESTAMP,
    FIELDS,
    MALFORMED,
    MIRROR_TABLES,
    NAME_COLUMN,
    MODULE_FIELDS,
    SALES_TABLES,
    get_nested,
    groups,
    latest_by_key,
    live,
    parse,
    scalar_text,
)
from tests.brute_force.files import stage_bulk_exports
from tests.brute_force.pages import (
    arrival_order,
    iter_validated_records,
    flatten_records,
    quarantine_records,
    refresh_recent_emails,
    get_latest_visits,
)
from tests.support.tables import NOW

_remote_key = itemgetter("table_name", "source_id")
_local_key = itemgetter("table_name", "id")


def _get_mirror_rows(stored, tables=MIRROR_TABLES):
    return [
        row | {"table_name": table, "outcome": "kept"}
        for table in tables
        for row in stored[table]
    ]


def _get_modified_time(row):
    return row.get("source_modified_time") or MIN_TIMESTAMP


def _apply_upserts(
    stored, changes, accept=lambda row, values: True, tables=MIRROR_TABLES
):
    """Upsert each (table, values) change in order and return the resulting mirror rows."""
    rows_by_key = groups(_get_mirror_rows(stored, tables), _remote_key)
    for table, values in changes:
        target_rows = rows_by_key[table, values["source_id"]]
        if not target_rows:
            target_rows.append(
                {
                    "table_name": table,
                    "id": None,
                    "deleted_at": None,
                    "outcome": "inserted",
                }
            )
        for row in target_rows:
            if accept(row, values):
                row |= values | {"sync_status": "synced", "last_sync_at": NOW}
                row["outcome"] = row["outcome"].replace("kept", "updated")
    return [row for group in rows_by_key.values() for row in group]


def _as_changes(records):
    return [
        (
            r["table_name"],
            {field.column: r[field.column] for field in FIELDS[r["table_name"]]},
        )
        for r in records
    ]


def _get_latest_versions(stored):
    return latest_by_key(
        flatten_records(stored),
        _remote_key,
        lambda record: (_get_modified_time(record), arrival_order(record)),
    )


def high_water_marks(stored):
    completed_pulls = [
        job
        for job in stored.sync_jobs
        if job["direction"] == "pull"
        and job["status"] in ("completed", "completed_with_errors")
    ]
    for table in MIRROR_TABLES:
        completion_times = [
            job["completed_at"]
            for job in completed_pulls
            if job["table_name"] == table and job["completed_at"]
        ]
        watermark = max(
            completion_times
            or [row["last_sync_at"] for row in stored[table] if row["last_sync_at"]],
            default=None,
        )
        yield {
            "table_name": table,
            "mark": watermark,
            "since": watermark and watermark - timedelta(seconds=300),
        }


def _get_incremental_records(stored):
    cutoffs = {
        watermark["table_name"]: watermark["since"] or MIN_TIMESTAMP
        for watermark in high_water_marks(stored)
    }
    return [
        r
        for r in flatten_records(stored)
        if not r["source_modified_time"]
        or _get_modified_time(r) >= cutoffs[r["table_name"]]
    ]


def incremental_pull(stored):
    return _apply_upserts(
        stored,
        _as_changes(
            latest_by_key(
                _get_incremental_records(stored), _remote_key, arrival_order
            ).values()
        ),
    )


def sync_ledger(stored):
    pulled_records = _get_incremental_records(stored)
    events = [(row["table_name"], row["outcome"]) for row in incremental_pull(stored)]
    events += [(row["table_name"], "taken") for row in pulled_records]
    events += [(row["table_name"], "failed") for row in quarantine_records(stored)]
    for entry in [*high_water_marks(stored), {"table_name": "total"}]:
        counts = Counter(
            outcome
            for table, outcome in events
            if entry["table_name"] in (table, "total")
        )
        timestamps = [entry.get("mark")] + [
            r["source_modified_time"]
            for r in pulled_records
            if r["table_name"] == entry["table_name"]
        ]
        status = "completed_with_errors" if counts["failed"] else "completed"
        entry |= {
            outcome: counts[outcome]
            for outcome in ("taken", "inserted", "updated", "failed")
        }
        yield entry | {
            "status": status,
            "next_mark": max(filter(None, timestamps), default=None),
        }


def pull_sales_modules(stored):
    records = (
        row
        for row in iter_validated_records(stored, SALES_TABLES, "module_pages")
        if not row["reason"]
    )
    for row in _apply_upserts(
        stored,
        _as_changes(latest_by_key(records, _remote_key, arrival_order).values()),
        tables=SALES_TABLES,
    ):
        is_new_invoice = (row["table_name"], row["outcome"]) == ("invoices", "inserted")
        if is_new_invoice:
            row["invoice_name"] = (
                row["source_id"] if row["subject"] is None else row["subject"][:255]
            )
        yield row


def hourly_sync_cycle(stored, emails=(), visits=()):
    mirror = [
        row | {"modified_time": row["source_modified_time"]}
        for row in incremental_pull(stored)
    ]
    recent_contacts = [
        r
        for r in mirror
        if r["table_name"] == "contacts"
        and _get_modified_time(r) > NOW - timedelta(minutes=90)
    ]
    yield from mirror
    for table, existing_rows, refreshed_rows in (
        ("email_tracking", emails, refresh_recent_emails(stored)),
        ("visits", visits, get_latest_visits(recent_contacts, stored.visit_feed)),
    ):
        rows = {row["source_id"]: row | {"outcome": "kept"} for row in existing_rows}
        for row in refreshed_rows:
            rows[row["source_id"]] = row | {
                "outcome": "updated" if row["source_id"] in rows else "inserted"
            }
        yield from (row | {"table_name": table} for row in rows.values())


def auto_sync_stream(stored):
    return _apply_upserts(
        stored,
        _as_changes(_get_latest_versions(stored).values()),
        lambda row, incoming: _get_modified_time(row) <= _get_modified_time(incoming),
    )


def bulk_pull(stored):
    changes = [
        (row["target_table"], row["values"])
        for row in stage_bulk_exports(stored)
        if row["status"] == "ok"
    ]
    return [
        row
        for row in _apply_upserts(stored, changes)
        if row["outcome"] != "inserted"
        or row.get(NAME_COLUMN.get(row["table_name"], "source_id"))
    ]


def mirror_drift(stored):
    latest_versions = _get_latest_versions(stored)
    for row in live(_get_mirror_rows(stored)):
        if row["sync_status"] == "synced" and (
            remote := latest_versions.get(_remote_key(row))
        ):
            for column in (field.column for field in MODULE_FIELDS[row["table_name"]]):
                if row[column] != remote[column]:
                    diff = {
                        "stored_value": scalar_text(row[column]),
                        "remote_value": scalar_text(remote[column]),
                    }
                    yield row | diff | {"column_name": column}


def _iter_pending_pushes(rows):
    for row in live(rows):
        if row["sync_status"] in ("pending", "modified"):
            payload = {
                f.remote: scalar_text(row[f.column])
                for f in MODULE_FIELDS[row["table_name"]]
                if row[f.column] is not None
            }
            yield row | {
                "payload": payload,
                "push_action": "update" if row["source_id"] else "create",
            }


def outbound_payloads(stored):
    return [
        r | {"field": field, "field_value": value}
        for r in _iter_pending_pushes(_get_mirror_rows(stored))
        for field, value in r["payload"].items()
    ]


def push_preview(stored):
    for rows in groups(
        _iter_pending_pushes(_get_mirror_rows(stored)), itemgetter("table_name")
    ).values():
        action_counts = Counter(row["push_action"] for row in rows)
        totals = {
            "total_records": len(rows),
            "creates": action_counts["create"],
            "updates": action_counts["update"],
        }
        for row in sorted(rows, key=itemgetter("id"))[:5]:
            yield row | totals | {"field_count": len(row["payload"])}


def detect_conflicts(stored, mirror=None):
    latest_versions = _get_latest_versions(stored)
    for row in _iter_pending_pushes(mirror or _get_mirror_rows(stored)):
        remote_time = _get_modified_time(latest_versions.get(_remote_key(row), {}))
        if row["source_modified_time"] and remote_time > row["source_modified_time"]:
            yield row | {
                "remote_modified_time": remote_time,
                "conflict_type": "concurrent_modification",
            }


def push_changes(stored, mirror=None):
    conflict_keys = set(map(_local_key, detect_conflicts(stored, mirror)))
    push_responses = (
        response
        for response in stored.service_replies
        if response["endpoint"] == "push"
    )
    latest_responses = latest_by_key(
        push_responses,
        itemgetter("table_name", "record_id"),
        itemgetter("called_at", "reply_id"),
    )
    sync_metadata = {"sync_status": "synced", "last_sync_at": NOW}
    for row in _iter_pending_pushes(mirror or _get_mirror_rows(stored)):
        response = latest_responses.get(_local_key(row), {})
        body = parse(response.get("body"))
        if not row["payload"]:
            yield row | {"outcome": "empty"}
        elif _local_key(row) in conflict_keys:
            yield row | {"outcome": "conflict", "sync_status": "error"}
        elif response.get("http_status") != 200 or body is MALFORMED:
            yield row | {"outcome": "unanswered", "sync_status": "error"}
        elif get_nested(body, "data", 0, "status") != "success":
            yield row | {"outcome": "rejected", "sync_status": "error"}
        elif row["push_action"] == "create":
            yield row | sync_metadata | {
                "outcome": "created",
                "source_id": get_nested(body, "data", 0, "details", "id"),
            }
        else:
            yield row | sync_metadata | {
                "outcome": "updated",
                "sync_version": (row["sync_version"] or 0) + 1,
            }


def full_sync(stored):
    pending_keys = set(map(_local_key, _iter_pending_pushes(_get_mirror_rows(stored))))
    mirror = bulk_pull(stored)
    push_results = {_local_key(row): row for row in push_changes(stored, mirror)}
    for row in mirror:
        if result := push_results.get(_local_key(row)):
            row |= {
                "outcome": f"push_{result['outcome']}",
                "sync_status": result["sync_status"],
            }
        elif row["outcome"] == "updated":
            row["outcome"] = (
                "overwritten" if _local_key(row) in pending_keys else "refreshed"
            )
    for rows in groups(mirror, itemgetter("table_name", "outcome")).values():
        yield rows[0] | {
            "records": len(rows),
            "synced_records": sum(row["sync_status"] == "synced" for row in rows),
        }
