"""Remote field definitions for the mirror tables, and helpers shared by the reference implementations."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

MIRROR_TABLES = ["accounts", "contacts", "leads", "deals"]
SALES_TABLES = ["quotes", "sales_orders", "invoices"]
MIN_TIMESTAMP = datetime(1, 1, 2, tzinfo=UTC)


class Field(NamedTuple):
    column: str
    kind: str
    limit: int | None
    remote: str
    headers: list[str]


def _parse_fields(spec: str) -> list[Field]:
    """Parse comma-separated entries of the form ``column:limit or kind[:remote name[:export headers]]``."""
    fields = []
    for entry in spec.split(","):
        column, limit_or_kind, remote_name, headers = [
            *entry.strip().split(":"),
            "",
            "",
        ][:4]
        remote_name = remote_name or "_".join(
            word.capitalize() for word in column.split("_")
        )
        default_headers = (
            [f"{remote_name}.id", remote_name]
            if column.endswith("_id")
            else [remote_name]
        )
        kind, limit = (
            ("text", int(limit_or_kind))
            if limit_or_kind.isdigit()
            else (limit_or_kind, None)
        )
        fields.append(
            Field(
                column,
                kind,
                limit,
                remote_name,
                headers.split("|") if headers else default_headers,
            )
        )
    return fields


_PERSON_FIELD_SPEC = "first_name:100, last_name:100, title:255, email:255, phone:50, lead_source:100, email_opt_out:bool"
_DOCUMENT_FIELD_SPEC = (
    "account_id:100:Account_Name, contact_id:100:Contact_Name, deal_id:100:Deal_Name, grand_total:money,"
    "terms_and_conditions:text:Terms_and_Conditions, description:text"
)
MODULE_FIELDS = {
    "accounts": _parse_fields(
        "account_name:255, parent_account_id:100:Parent_Account, industry:100, annual_revenue:money, phone:50,"
        "website:255, billing_street:500, billing_city:100, shipping_street:500, description:text"
    ),
    "contacts": _parse_fields(
        f"{_PERSON_FIELD_SPEC}, account_id:100:Account_Name, department:100, mailing_city:100, description:text"
    ),
    "leads": _parse_fields(
        f"{_PERSON_FIELD_SPEC}, company:255, website:255, industry:100, lead_status:50, annual_revenue:money,"
        "number_of_employees:int:No_of_Employees, city:100, country:100, description:text"
    ),
    "deals": _parse_fields(
        "deal_name:255, account_id:100:Account_Name, contact_id:100:Contact_Name, stage:100, amount:money,"
        "probability:percent, close_date:date:Closing_Date, lead_source:100, description:text"
    ),
    "quotes": _parse_fields(
        f"{_DOCUMENT_FIELD_SPEC}, subject:500, quote_stage:100, quote_date:date, valid_until:date:Valid_Till"
    ),
    "sales_orders": _parse_fields(
        f"{_DOCUMENT_FIELD_SPEC}, sales_order_name:255:Subject, quote_id:100:Quote_Name, status:100, order_date:date,"
        "due_date:date"
    ),
    "invoices": _parse_fields(
        f"{_DOCUMENT_FIELD_SPEC}, subject:500, sales_order_id:100:Sales_Order, status:100, invoice_date:date, due_date:date"
    ),
}
_SHARED_FIELDS = _parse_fields(
    "source_id:100:id:Record Id|Id, owner_id:100:Owner:Owner, owner_name:255:Owner:Owner.name,"
    "source_created_by:100:Created_By:Created By, source_modified_by:100:Modified_By:Modified By,"
    "source_created_time:time:Created_Time:Created Time, source_modified_time:time:Modified_Time:Modified Time"
)
FIELDS = {
    table: _SHARED_FIELDS + module_fields
    for table, module_fields in MODULE_FIELDS.items()
}
NAME_COLUMN = {
    "accounts": "account_name",
    "deals": "deal_name",
    "sales_orders": "sales_order_name",
}


class RawNumber(str):
    """A JSON number preserved as its original text."""


MALFORMED = object()


def parse(body: str | None):
    try:
        return json.loads(body, parse_float=RawNumber, parse_int=RawNumber)
    except (TypeError, ValueError):
        return MALFORMED


def get_nested(value, *path):
    """Return the value at ``path`` in parsed JSON, or None on a missing segment or a container type mismatch."""
    for segment in path:
        exists = (
            isinstance(value, dict) and segment in value
            if isinstance(segment, str)
            else isinstance(value, list) and value
        )
        value = value[segment] if exists else None
    return value


def scalar_text(value) -> str | None:
    return (
        value
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def convert(
    text: str, kind: str, number_pattern: str = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
):
    """Cast ``text`` to the type named by ``kind``, raising ValueError if it is not a valid value."""
    if kind == "text":
        return text
    if kind == "bool":
        return bool(["false", "true"].index(text))
    if kind == "date":
        return date(*datetime.strptime(text, "%Y-%m-%d").timetuple()[:3])
    if kind == "time":
        timestamp = datetime.fromisoformat(text)
        if timestamp.tzinfo is None:
            raise ValueError(text)
        return timestamp
    if not re.fullmatch(number_pattern, text, re.ASCII):
        raise ValueError(text)
    value = Decimal(text)
    if kind == "int":
        if value != int(value) or not -(2**31) <= value < 2**31:
            raise ValueError(text)
        return int(value)
    value = value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=99))
    if abs(value) >= (1000 if kind == "percent" else 10**13):
        raise ValueError(text)
    return value


def live(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["deleted_at"] is None]


def groups(rows, key) -> dict:
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[key(row)].append(row)
    return rows_by_key


def latest_by_key(rows, key, sort_key) -> dict:
    return {key(row): row for row in sorted(rows, key=sort_key)}


def fold(text: str | None) -> str:
    return (text or "").strip(" ").lower()
