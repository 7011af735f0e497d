"""Reference implementations of the jobs that read fetched API response pages."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from operator import itemgetter

from tests.brute_force.fields import (
    MIN_TIMESTAMP,
    FIELDS,
    MIRROR_TABLES,
    NAME_COLUMN,
    RawNumber,
    convert,
    get_nested,
    groups,
    latest_by_key,
    live,
    parse,
    scalar_text,
)
from tests.support.tables import NOW

arrival_order = itemgetter("fetched_at", "page_id", "pos")


def iter_page_records(stored, module_names, page_table="record_pages"):
    """Yield (page, position, record) for each record. A malformed page yields one empty record at position -1."""
    for page in {page["page_id"]: page for page in stored[page_table]}.values():
        if page["module_name"] in module_names:
            candidates = [
                get_nested(parse(page["body"]), key)
                for key in ("data", "email_related_list")
            ]
            records = next(
                (candidate for candidate in candidates if isinstance(candidate, list)),
                None,
            )
            for pos, record in [(-1, {})] if records is None else enumerate(records):
                yield page, pos, record if isinstance(record, dict) else {}


def _field_text(record, field):
    value = record.get(field.remote)
    if isinstance(value, dict):
        if field.column.endswith(("_id", "_by")):
            value = value.get("id")
        else:
            value = (
                value.get("name")
                if field.column.endswith("_name")
                else value.get("name") or value.get("id")
            )
    return scalar_text(value)


def iter_validated_records(stored, tables=MIRROR_TABLES, page_table="record_pages"):
    for page, pos, record in iter_page_records(
        stored, [table.title() for table in tables], page_table
    ):
        table = page["module_name"].lower()
        row = {"table_name": table, "pos": pos, "record": record}
        errors = set()
        for field in FIELDS[table]:
            text = _field_text(record, field)
            if field.limit and len(text or "") > field.limit:
                errors.add("too_long")
            try:
                row[field.column] = (
                    convert(text, field.kind) if text or field.kind == "text" else None
                )
            except ValueError:
                errors.add("bad_value")
        checks = {
            "bad_page": pos < 0,
            "no_id": not row["source_id"],
            "missing_required": table in NAME_COLUMN
            and row[NAME_COLUMN[table]] is None,
            "too_long": "too_long" in errors,
            "bad_value": "bad_value" in errors,
            "out_of_range": not 0 <= (row.get("probability") or 0) <= 100,
        }
        reason = next((name for name, failed in checks.items() if failed), None)
        yield row | {
            "page_id": page["page_id"],
            "fetched_at": page["fetched_at"],
            "reason": reason,
        }


def quarantine_records(stored):
    return [row for row in iter_validated_records(stored) if row["reason"]]


def flatten_records(stored):
    rows = [row for row in iter_validated_records(stored) if not row["reason"]]
    for row in rows:
        name_parts = [
            row[column]
            for column in ("first_name", "last_name")
            if row.get(column) is not None
        ]
        row["full_name"] = " ".join(name_parts) if name_parts else None
    return rows


def collect_custom_fields(stored):
    json_types = {
        str: "string",
        RawNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    for row in flatten_records(stored):
        for key, value in row["record"].items():
            if not key.startswith("$") and key not in [
                field.remote for field in FIELDS[row["table_name"]]
            ]:
                scalar = None if isinstance(value, list | dict) else scalar_text(value)
                yield row | {
                    "field": key,
                    "json_type": json_types[type(value)],
                    "scalar_value": scalar,
                }


_EMAIL_KEYS = {
    "source_id": (100, "message_id id"),
    "parent_module": (50, "Module"),
    "parent_source_id": (100, "Entity_Id"),
    "subject": (500, "Subject subject"),
    "from_email": (255, "Sender from From"),
    "to_email": (255, "Sent_To to To"),
    "status": (50, "status Status"),
    "bounce_type": (50, "Bounce_Reason bounce_type Bounce_Type"),
    "category": (50, "Source source Category category"),
    "open_count": ("int", "No_of_Opens open_count Open_Count"),
    "click_count": ("int", "No_of_Clicks click_count Click_Count"),
    "sent_time": ("time", "Sent_On sent_time Sent_Time Date_Sent"),
    "first_open": ("time", "First_Opened first_open First_Open"),
    "last_open": ("time", "Last_Opened last_open Last_Open"),
    "created_time": ("time", "Created_Time"),
    "modified_time": ("time", "Modified_Time"),
}


def _email_text(value):
    if isinstance(value, list):
        return ", ".join(map(_email_text, value))
    return scalar_text(
        value.get("email") or value.get("type") or value.get("id")
        if isinstance(value, dict)
        else value
    )


def _parse_emails(stored):
    for page, pos, record in iter_page_records(stored, ["Emails"]):
        raw_fields = {}
        for column, (_, keys) in _EMAIL_KEYS.items():
            values = [record.get(key) for key in keys.split()]
            raw_fields[column] = _email_text(
                next(
                    (
                        v
                        for v in values
                        if (Decimal(v) if isinstance(v, RawNumber) else v)
                    ),
                    None,
                )
            )
        raw_fields["parent_module"] = (
            raw_fields["parent_module"] or page["parent_module"] or "unknown"
        ).lower()
        raw_fields["parent_source_id"] = (
            raw_fields["parent_source_id"] or page["parent_source_id"] or ""
        )
        row = {"page_id": page["page_id"], "fetched_at": page["fetched_at"], "pos": pos}
        try:
            for column, (type_or_limit, _) in _EMAIL_KEYS.items():
                text = (
                    raw_fields[column] or "0"
                    if type_or_limit == "int"
                    else raw_fields[column]
                )
                row[column] = text and (
                    text[:type_or_limit]
                    if isinstance(type_or_limit, int)
                    else convert(text, type_or_limit)
                )
        except ValueError:
            continue
        if row["source_id"]:
            yield row


def import_emails(stored):
    emails = (
        row
        for row in _parse_emails(stored)
        if (row["created_time"] or NOW) >= datetime(2010, 1, 1, tzinfo=UTC)
    )
    return latest_by_key(emails, itemgetter("source_id"), arrival_order).values()


def refresh_recent_emails(stored):
    recent_emails = (
        row
        for row in _parse_emails(stored)
        if (row["modified_time"] or MIN_TIMESTAMP) >= NOW - timedelta(minutes=90)
    )
    return latest_by_key(recent_emails, itemgetter("source_id"), arrival_order).values()


def stream_email_tracking(stored):
    latest_emails = latest_by_key(
        _parse_emails(stored),
        itemgetter("source_id"),
        lambda row: (row["modified_time"] or MIN_TIMESTAMP, arrival_order(row)),
    )
    return latest_emails.values()


def email_engagement(stored):
    def truncate_to_month(timestamp):
        return timestamp and date(*timestamp.astimezone(UTC).timetuple()[:2], 1)

    for (sender, sent_month), emails in groups(
        import_emails(stored),
        lambda e: (e["from_email"], truncate_to_month(e["sent_time"])),
    ).items():
        opened = sum(email["open_count"] > 0 for email in emails)
        yield {
            "from_email": sender,
            "sent_month": sent_month,
            "emails": len(emails),
            "opened": opened,
            "clicked": sum(email["click_count"] > 0 for email in emails),
            "bounced": sum(email["bounce_type"] is not None for email in emails),
            "recipients": len({email["parent_source_id"] for email in emails} - {""}),
            "open_rate": opened / len(emails),
        }


def summarize_pages(stored):
    table_by_module = {table.title(): table for table in MIRROR_TABLES} | {
        "Emails": "email_tracking"
    }
    valid_by_page = groups(
        [*flatten_records(stored), *_parse_emails(stored)], itemgetter("page_id")
    )
    records_by_page = groups(
        iter_page_records(stored, table_by_module), lambda entry: entry[0]["page_id"]
    )
    for page_id, module_name in {
        page["page_id"]: page["module_name"] for page in stored.record_pages
    }.items():
        modified_times = (
            row.get("source_modified_time") or row.get("modified_time")
            for row in valid_by_page[page_id]
        )
        if module_name in table_by_module:
            yield {
                "page_id": page_id,
                "table_name": table_by_module[module_name],
                "loadable": len(valid_by_page[page_id]),
                "failed": len(records_by_page[page_id]) - len(valid_by_page[page_id]),
                "newest": max(filter(None, modified_times), default=None),
                "distinct_ids": len(
                    {row["source_id"] for row in valid_by_page[page_id]}
                ),
            }


def get_latest_visits(parents, feed):
    """Return the latest delivered version of each visit for the given non-deleted parent records."""
    parent_ids = {parent["source_id"] for parent in live(parents)} - {None, ""}
    deliveries = (
        row
        for row in feed
        if row["source_id"] and row["parent_source_id"] in parent_ids
    )
    latest = latest_by_key(
        deliveries, itemgetter("source_id"), itemgetter("fetched_at", "delivery_id")
    )
    return [row | {"parent_module": "contacts"} for row in latest.values()]


def email_visit_attribution(stored):
    delivered = (
        email
        for email in import_emails(stored)
        if email["sent_time"] and not email["bounce_type"]
    )
    emails_by_parent = groups(delivered, itemgetter("parent_source_id"))
    visits = get_latest_visits(stored.contacts, stored.visit_feed)
    visit_counts = Counter()
    for visit in sorted(
        visits,
        key=lambda visit: (visit["visited_time"] or MIN_TIMESTAMP, visit["source_id"]),
    ):
        prior_emails = [
            e
            for e in emails_by_parent[visit["parent_source_id"]]
            if e["sent_time"] <= (visit["visited_time"] or MIN_TIMESTAMP)
        ]
        email = max(prior_emails, key=itemgetter("sent_time", "source_id"), default={})
        if email:
            visit_counts[email["source_id"]] += 1
            email = email | {
                "email_id": email["source_id"],
                "visit_no": visit_counts[email["source_id"]],
            }
        yield email | visit | {"visit_id": visit["source_id"]}
