"""Reference implementations that apply staged edits and conversions sequentially."""

import re
from collections import defaultdict
from operator import itemgetter

from tests.brute_force.fields import (
    MIN_TIMESTAMP,
    FIELDS,
    MIRROR_TABLES,
    Field,
    convert,
    live,
    parse,
    scalar_text,
)
from tests.support.tables import NOW

_LEAD_FIELDS = {
    f.column: f
    for f in [*FIELDS["leads"], Field("converted", "bool", None, "", [])]
    if f.column != "source_id"
}


def _get_approved_changes(stored, *change_types):
    approved = (
        c
        for c in stored.staged_changes
        if (c["table_name"], c["review_status"]) == ("leads", "approved")
    )
    return sorted(
        (c for c in approved if c["change_type"] in change_types),
        key=lambda c: (c["created_at"] or MIN_TIMESTAMP, c["id"]),
    )


def _values(change, is_ignored):
    """Return a change's applicable values cast to their column types, or None if the change is invalid."""
    proposed = parse(change["proposed_data"])
    values = {}
    if not isinstance(proposed, dict):
        return None
    for column, value in proposed.items():
        if column in _LEAD_FIELDS and not is_ignored(column, value):
            field = _LEAD_FIELDS[column]
            text = scalar_text(value)
            if isinstance(value, list | dict) or (
                field.limit and len(text or "") > field.limit
            ):
                return None
            try:
                values[column] = None if value is None else convert(text, field.kind)
            except ValueError:
                return None
    return values


def _apply_lead_updates(stored):
    leads = {lead["id"]: lead | {"patches": 0} for lead in stored.leads}
    field_diffs = []
    for change in _get_approved_changes(stored, "update", "enrich"):
        values = _values(
            change,
            lambda column, _: column in ("source_created_time", "source_modified_time"),
        )
        if values and (lead := leads.get(change["record_id"])):
            for column, value in values.items():
                if lead[column] != value:
                    diff = {
                        "old_value": scalar_text(lead[column]),
                        "new_value": scalar_text(value),
                    }
                    field_diffs.append(
                        change
                        | diff
                        | {"change_id": change["id"], "column_name": column}
                    )
            lead |= values | {
                "patches": lead["patches"] + 1,
                "sync_status": "modified",
                "updated_at": NOW,
            }
    return leads, field_diffs


def bulk_update_records(stored):
    return _apply_lead_updates(stored)[0].values()


def field_changes(stored):
    return _apply_lead_updates(stored)[1]


def create_records(stored):
    for change in _get_approved_changes(stored, "create"):
        values = _values(change, lambda _, value: value is None or value == "")
        metadata = {"outcome": "created", "sync_status": "pending", "created_at": NOW}
        yield {"change_id": change["id"]} | (
            {"outcome": "rejected"} if values is None else values | metadata
        )


def row_changes(stored):
    updated_leads = _apply_lead_updates(stored)[0]
    deleted_ids = {
        change["record_id"] for change in _get_approved_changes(stored, "delete")
    }
    for lead in live(stored.leads):
        changed_columns = sorted(
            column
            for column in lead
            if column != "updated_at"
            and lead[column] != updated_leads[lead["id"]][column]
        )
        if lead["id"] in deleted_ids:
            yield {
                "change_type": "deleted",
                "ref_id": lead["id"],
                "changed_columns": [],
            }
        elif changed_columns:
            yield {
                "change_type": "updated",
                "ref_id": lead["id"],
                "changed_columns": changed_columns,
            }
    for record in create_records(stored):
        if record["outcome"] == "created":
            yield {
                "change_type": "created",
                "ref_id": record["change_id"],
                "changed_columns": [],
            }


def convert_leads(stored):
    accounts = sorted(live(stored.accounts), key=itemgetter("id"), reverse=True)
    min_id_by_name = {
        account["account_name"].lower(): account["id"] for account in accounts
    }
    for lead in live(stored.leads):
        if lead["lead_status"] == "Qualified":
            account_id = (
                min_id_by_name.get(lead["company"].lower()) if lead["company"] else None
            )
            metadata = {"source_id": None, "sync_status": "pending", "created_at": NOW}
            yield lead | metadata | {
                "lead_id": lead["id"],
                "account_local_id": account_id,
            }


def convert_sales_documents(stored):
    ordered_quote_ids = {order["quote_id"] for order in live(stored.sales_orders)}
    invoiced_order_ids = {
        invoice["sales_order_id"] for invoice in live(stored.invoices)
    }
    for source_table, status_column, name_column, converted_ids, target_by_status in [
        (
            "quotes",
            "quote_stage",
            "subject",
            ordered_quote_ids,
            {"Confirmed": "sales_orders", "Closed Won": "invoices"},
        ),
        (
            "sales_orders",
            "status",
            "sales_order_name",
            invoiced_order_ids,
            {"Delivered": "invoices"},
        ),
    ]:
        for row in (
            row
            for row in live(stored[source_table])
            if row[status_column] in target_by_status
        ):
            conversion = {
                "from_table": source_table,
                "from_id": row["id"],
                "to_table": target_by_status[row[status_column]],
            }
            if row["source_id"] and row["source_id"] in converted_ids:
                yield conversion | {"outcome": "skipped"}
            elif row[name_column] is None or len(row[name_column]) > 255:
                yield conversion | {"outcome": "rejected"}
            else:
                metadata = {
                    "source_id": None,
                    "document_name": row[name_column],
                    "sync_status": "pending",
                    "created_at": NOW,
                }
                yield row | conversion | metadata | {"outcome": "created"}


def _get_validation_errors(change, rows):
    table = change["table_name"]
    proposed = parse(change["proposed_data"])
    row = (
        {}
        if change["change_type"] == "create"
        else rows.get((table, change["record_id"]))
    )
    if row is None or change["change_type"] == "delete":
        return ["not_found"] if row is None else []
    if not isinstance(proposed, dict):
        return ["bad_data"]
    text_by_column = {
        column: scalar_text(value) for column, value in (row | proposed).items()
    }
    required = {
        "accounts": ["account_name"],
        "contacts": ["first_name", "last_name"],
        "leads": ["last_name"],
    }
    errors = [
        column for column in required.get(table, []) if not text_by_column.get(column)
    ]
    is_email_valid = re.fullmatch(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,})?",
        text_by_column.get("email") or "",
    )
    return (
        errors
        if is_email_valid or table not in ("contacts", "leads")
        else ["email", *errors]
    )


def validate_staged_changes(stored):
    rows = {
        (table, row["id"]): row
        for table in MIRROR_TABLES
        for row in live(stored[table])
    }
    for change in (
        change for change in stored.staged_changes if change["push_status"] == "pending"
    ):
        errors = _get_validation_errors(change, rows)
        result = {
            "change_id": change["id"],
            "errors": errors,
            "validation_status": "invalid" if errors else "valid",
        }
        should_queue = not errors and change["review_status"] == "approved"
        yield change | result | {"push_status": "queued" if should_queue else "pending"}


def field_timeline(stored):
    entries = sorted(
        (entry for entry in stored.change_log if entry["detected_at"]),
        key=itemgetter("detected_at", "id"),
    )
    periods = []
    open_periods_by_record = defaultdict(dict)
    for entry in entries:
        open_periods = open_periods_by_record[entry["table_name"], entry["record_id"]]
        values = parse(entry["new_values"])
        if entry["change_type"] == "deleted":
            while open_periods:
                open_periods.popitem()[1]["valid_to"] = entry["detected_at"]
            continue
        for field, value in values.items() if isinstance(values, dict) else ():
            previous = open_periods.get(field, {})
            if not isinstance(value, dict | list) and (
                not previous or previous["field_value"] != scalar_text(value)
            ):
                previous["valid_to"] = entry["detected_at"]
                period_start = {
                    "change_id": entry["id"],
                    "valid_from": entry["detected_at"],
                }
                open_periods[field] = (
                    entry
                    | period_start
                    | {"field": field, "field_value": scalar_text(value)}
                )
                periods.append(open_periods[field])
    return periods


def field_values_at(stored, time=NOW):
    started_periods = (
        period for period in field_timeline(stored) if period["valid_from"] <= time
    )
    return [
        period
        for period in started_periods
        if "valid_to" not in period or period["valid_to"] > time
    ]
