"""Normalize flat and nested email records into a single schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crmweave.functions.casts import JSON_FORMAT, cast_from_string
from crmweave.functions.json_values import (
    variant_to_struct,
    is_truthy,
    is_truthy_scalar,
    get_json_field,
    cast_variant,
)
from crmweave.functions.sql import (
    any_of,
    array_of,
    coalesce_of,
    first_matching_label,
    let,
)
from crmweave.functions.text import is_empty
from crmweave.operators.frames import (
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from crmweave.sources.pages import (
    ARRIVAL_ORDER,
    UNREADABLE_CONDITIONS,
    raw_payload_expr,
    explode_records,
    get_unique_pages,
)

EMAIL_MODULE = "Emails"
EMAIL_TABLE = "email_tracking"


@dataclass(frozen=True)
class EmailField:
    """An output column, its JSON keys in priority order, and the members to extract if the value is an object."""

    column: str
    keys: tuple[str, ...]
    cut: int | None = None
    type: str = "string"
    object_members: tuple[str, ...] = ("email", "type", "id")


# The remote system's key aliases for each field, and the lengths that strings are truncated to.
EMAIL_FIELDS = (
    EmailField("source_id", ("message_id", "id"), 100),
    EmailField("parent_module", ("Module",), 50),
    EmailField("parent_source_id", ("Entity_Id",), 100, object_members=("id",)),
    EmailField("subject", ("Subject", "subject"), 500),
    EmailField(
        "from_email", ("Sender", "from", "From"), 255, object_members=("email",)
    ),
    EmailField("to_email", ("Sent_To", "to", "To"), 255, object_members=("email",)),
    EmailField("status", ("status", "Status"), 50, object_members=("type",)),
    EmailField("open_count", ("No_of_Opens", "open_count", "Open_Count"), type="int"),
    EmailField(
        "click_count", ("No_of_Clicks", "click_count", "Click_Count"), type="int"
    ),
    EmailField(
        "first_open", ("First_Opened", "first_open", "First_Open"), type="timestamp"
    ),
    EmailField(
        "last_open", ("Last_Opened", "last_open", "Last_Open"), type="timestamp"
    ),
    EmailField("bounce_type", ("Bounce_Reason", "bounce_type", "Bounce_Type"), 50),
    EmailField(
        "sent_time",
        ("Sent_On", "sent_time", "Sent_Time", "Date_Sent"),
        type="timestamp",
    ),
    EmailField("category", ("Source", "source", "Category", "category"), 50),
    EmailField("modified_time", ("Modified_Time",), type="timestamp"),
    EmailField("created_time", ("Created_Time",), type="timestamp"),
)

EMAIL_COLUMNS = tuple(field.column for field in EMAIL_FIELDS)

# Stored emails also have lineage columns identifying the source record.
EMAIL_SCHEMA = (
    ", ".join(f"{f.column} {f.type}" for f in EMAIL_FIELDS)
    + ", fetched_at timestamp, page_id bigint, pos int"
)


_KEYS = [key for field in EMAIL_FIELDS for key in field.keys]


def _key_values_expr() -> str:
    """Build SQL for a struct of the ``_KEYS`` values as strings. Fields are numbered, as some keys differ only in case."""
    struct_fields = ",".join(f"key_{index}:string" for index in range(len(_KEYS)))
    return f"CAST({variant_to_struct('record', _KEYS, 'string')} AS struct<{struct_fields}>)"


def _nested_text_expr(field: EmailField) -> str:
    """Build SQL for the first truthy value among a field's keys as a string; arrays are joined with commas."""
    candidates = array_of(get_json_field("record", key) for key in field.keys)
    first_truthy = f"get(filter({candidates}, choice -> {is_truthy('choice')}), 0)"
    member_text = coalesce_of(
        get_json_field("item", key, "string") for key in field.object_members
    )
    item_text = f"IF({cast_variant('item', 'struct<>')} IS NULL, {cast_variant('item', 'string')}, {member_text})"
    items = f"coalesce({cast_variant('chosen', 'array<variant>')}, array(chosen))"
    return let(
        "chosen",
        first_truthy,
        f"array_join(transform({items}, item -> {item_text}), ', ')",
    )


def _field_text_expr(field: EmailField) -> str:
    """Build SQL for a field's string value. Most values are truthy scalars, which skip the nested extraction."""
    first_non_empty = coalesce_of(
        f"nullif(texts.key_{_KEYS.index(key)}, '')" for key in field.keys
    )
    return let(
        "found",
        first_non_empty,
        f"IF(found IS NULL OR {is_truthy_scalar('found')}, found, {_nested_text_expr(field)})",
    )


def read_emails(pages: DataFrame, mark_empty: bool = False) -> DataFrame:
    """Parse each record in the email pages into a typed row, with a ``reason`` if it cannot be loaded.

    An email with no parent record inherits the parent of its page.
    """
    email_pages = select_columns(
        get_unique_pages(pages, [EMAIL_MODULE]),
        "page_id",
        "fetched_at",
        "body",
        page_module="nullif(parent_module, '')",
        page_parent="parent_source_id",
    )
    records = with_columns_no_inline(
        explode_records(email_pages, mark_empty=mark_empty), texts=_key_values_expr()
    )
    extracted = with_columns_no_inline(
        records, **{f"raw_{f.column}": _field_text_expr(f) for f in EMAIL_FIELDS}
    )
    typed = with_columns_no_inline(
        extracted,
        **{
            f.column: cast_from_string(
                f"nullif(raw_{f.column}, '')", f.type, JSON_FORMAT
            )
            for f in EMAIL_FIELDS
        },
    )
    cast_failed = any_of(
        f"raw_{f.column} <> '' AND {f.column} IS NULL"
        for f in EMAIL_FIELDS
        if f.type != "string"
    )
    validated = with_columns_no_inline(
        typed,
        reason=first_matching_label(
            **UNREADABLE_CONDITIONS, no_id=is_empty("source_id"), bad_value=cast_failed
        ),
    )
    with_defaults = with_columns(
        validated,
        parent_module="lower(coalesce(parent_module, page_module, 'unknown'))",
        parent_source_id="coalesce(parent_source_id, page_parent, '')",
        open_count="coalesce(open_count, 0)",
        click_count="coalesce(click_count, 0)",
    )
    return select_columns(
        with_defaults,
        *ARRIVAL_ORDER,
        "reason",
        **{
            f.column: f"left({f.column}, {f.cut})" if f.cut else f.column
            for f in EMAIL_FIELDS
        },
        table_name=f"'{EMAIL_TABLE}'",
        raw_record=raw_payload_expr("reason"),
    )
