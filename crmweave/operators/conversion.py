"""Convert records of one module into new records of another, such as leads into contacts."""

from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.sql import quoted
from crmweave.operators.frames import aggregate, with_columns, select_columns
from crmweave.operators.keyed import lookup
from crmweave.operators.mutations import prepare_new_records

# Supported conversions. Each maps target columns to source columns where the names differ.
CONVERSIONS = {
    ("leads", "contacts"): {"account_name": "company"},
    ("leads", "accounts"): {
        "account_name": "company",
        "employees": "number_of_employees",
    },
    ("contacts", "leads"): {"company": "account_name"},
    ("quotes", "sales_orders"): {
        "sales_order_name": "subject",
        "quote_id": "source_id",
    },
    ("quotes", "invoices"): {"invoice_name": "subject"},
    ("sales_orders", "invoices"): {
        "invoice_name": "sales_order_name",
        "sales_order_id": "source_id",
    },
}

_EXCLUDED_COLUMNS = ("id", "created_at", "updated_at", "deleted_at", "last_sync_at")
_EXCLUDED_PREFIXES = ("sync_", "source_")


def get_column_renames(source: str, target: str) -> dict[str, str]:
    """Return the ``CONVERSIONS`` column mapping for two tables, raising ``ValueError`` for an unsupported pair."""
    if (source, target) not in CONVERSIONS:
        allowed = ", ".join(" to ".join(pair) for pair in CONVERSIONS)
        raise ValueError(f"cannot convert {source} to {target}; allowed are {allowed}")
    return CONVERSIONS[source, target]


def build_conversion_exprs(
    source: DataFrame, target: DataFrame, column_renames: dict[str, str]
) -> dict[str, str]:
    """Map ``target`` columns to the SQL expressions that populate them from a ``source`` row.

    Shared columns are copied, except for the source record's key, audit and sync columns.
    """
    copied_columns = (
        name
        for name in source.columns
        if name not in _EXCLUDED_COLUMNS and not name.startswith(_EXCLUDED_PREFIXES)
    )
    column_mapping = column_renames | {name: name for name in copied_columns}
    exprs = {
        name: quoted(source_name)
        for name, source_name in column_mapping.items()
        if name in target.columns and source_name in source.columns
    }
    return {"source_id": "CAST(NULL AS string)"} | exprs


def convert_records(
    source: DataFrame,
    target: DataFrame,
    column_renames: dict[str, str],
    as_of: datetime,
) -> DataFrame:
    """Build one new pending ``target`` record per ``source`` row, with the original id in ``converted_id``."""
    converted = select_columns(
        source,
        converted_id="id",
        **build_conversion_exprs(source, target, column_renames),
    )
    return prepare_new_records(converted, target, ["converted_id"], as_of)


def link_accounts(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Link each contact to the lowest-id account with the same ``account_name``, ignoring case.

    ``account_local_id`` is that account's id, and ``account_id`` is its remote key if it has one.
    """
    name_key = "lower(nullif(account_name, ''))"
    accounts_by_name = aggregate(
        with_columns(accounts, name_key=name_key),
        ["name_key"],
        account_local_id="min(id)",
        account_id="min_by(source_id, id)",
    )
    return lookup(
        with_columns(contacts.drop("account_id"), name_key=name_key),
        accounts_by_name,
        ["name_key"],
    ).drop("name_key")
