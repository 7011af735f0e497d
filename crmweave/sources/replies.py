"""Stored responses from external services: the company registry, the scrapers and the remote system."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from crmweave.functions.json_values import parse_variant, cast_variant
from crmweave.functions.sql import literal, is_in
from crmweave.operators.frames import with_columns_no_inline, select_columns
from crmweave.session import allow_duplicate_json_keys

# Sort columns that order calls chronologically.
CALL_ORDER = ("called_at", "reply_id")

# Response body schema per endpoint, limited to the fields that are used.
BODY_SCHEMAS = {
    "push": "struct<data:array<struct<status:string,message:string,details:struct<id:string>>>>",
    "search": "struct<items:array<struct<company_number:string,title:string,company_status:string,"
    "date_of_creation:string>>>",
    "profile": "struct<company_number:string,company_name:string,company_status:string,company_type:string,"
    "date_of_creation:string,sic_codes:array<string>,registered_office_address:struct<address_line_1:string,"
    "address_line_2:string,locality:string,region:string,postal_code:string>>",
    "officers": "struct<items:array<struct<name:string,officer_role:string,appointed_on:string,"
    "resigned_on:string,nationality:string>>>",
    "controllers": "struct<items:array<struct<name:string,kind:string,notified_on:string,ceased_on:string,"
    "natures_of_control:array<string>>>>",
    "filings": "struct<items:array<struct<date:string,category:string,description:string>>>",
    "charges": "struct<items:array<struct<status:string,created_on:string>>>",
    # Scraper arrays mix strings with other types, and a missing key is distinct from a null.
    "scraper": "array<struct<emails:variant,phones:variant,phoneNumbers:variant,links:variant,socialLinks:variant>>",
}


def parse_replies(replies: DataFrame, endpoints: Iterable[str]) -> DataFrame:
    """Return the replies for the given endpoints with a parsed ``document``, which is null for invalid replies.

    A reply is valid if its HTTP status is 200 and its body is well-formed JSON.
    """
    allow_duplicate_json_keys(replies.sparkSession)
    endpoint_replies = replies.filter(is_in("endpoint", endpoints))
    return with_columns_no_inline(
        endpoint_replies,
        document=f"IF(http_status = 200, {parse_variant('body')}, NULL)",
    )


def get_valid_replies(replies: DataFrame, endpoints: Iterable[str]) -> DataFrame:
    """Return the valid replies for the given endpoints, with their parsed ``document``."""
    return parse_replies(replies.filter("http_status = 200"), endpoints).filter(
        "document IS NOT NULL"
    )


def failed_replies(replies: DataFrame, endpoints: Iterable[str]) -> DataFrame:
    """Return the invalid replies for the given endpoints, with their original columns and a failure ``reason``."""
    failed_df = parse_replies(replies, endpoints).filter("document IS NULL")
    return select_columns(
        failed_df,
        *replies.columns,
        reason="IF(http_status = 200, 'malformed_body', 'failed_call')",
    )


def about(replies: DataFrame, table_name: str) -> DataFrame:
    """Filter replies to those that reference a row of the given mirror table, renaming ``record_id`` to ``id``."""
    table_replies = replies.filter(
        f"table_name = {literal(table_name)} AND record_id IS NOT NULL"
    )
    return table_replies.withColumnRenamed("record_id", "id")


def typed_body_expr(endpoint: str) -> str:
    """Build SQL that casts ``document`` to an endpoint's schema. Missing or mismatched fields become null."""
    return cast_variant("document", BODY_SCHEMAS[endpoint])
