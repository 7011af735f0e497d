"""Tests for pulling and converting sales documents and tracing quotes to their invoices."""

from datetime import date
from decimal import Decimal

import pytest

from crmweave.plans.pull import high_water_marks, pull_sales_modules
from crmweave.plans.sales import convert_sales_documents, quote_to_cash
from tests.brute_force import pages, sync
from tests.brute_force.fields import SALES_TABLES
from tests.support.tables import (
    NOW,
    StoredTables,
    assert_rows_appended,
    index_by,
    read_table,
    collect_rows,
    write_tables,
)


def test_document_conversion_is_idempotent_with_stable_ids(
    spark, awkward, tmp_path, stop_before
):
    with stop_before("invoices.parquet"):
        convert_sales_documents(spark, awkward, output=tmp_path)
    rows = collect_rows(convert_sales_documents(spark, awkward, output=tmp_path))
    for table in ("sales_orders", "invoices"):
        new_ids = [
            row["new_id"]
            for row in rows
            if (row["outcome"], row["to_table"]) == ("created", table)
        ]
        assert_rows_appended(tmp_path, awkward, table, new_ids)
    assert (
        len(read_table(tmp_path, "conversion_quarantine"))
        == sum(row["outcome"] == "rejected" for row in rows)
        > 0
    )
    rerun_rows = collect_rows(convert_sales_documents(spark, [awkward, tmp_path]))
    assert len(rerun_rows) == len(rows) and {row["outcome"] for row in rerun_rows} == {
        "skipped",
        "rejected",
    }


def test_missing_target_tables_are_created_and_sources_can_be_soft_deleted(
    spark, tmp_path
):
    quotes = [
        {
            "id": 1,
            "source_id": "q",
            "subject": "Pumps",
            "quote_stage": "Confirmed",
            "tax": Decimal(2),
        },
        {"id": 2, "subject": "", "quote_stage": "Closed Won"},
        {"id": 3, "quote_stage": "Closed Won"},
    ]
    output_dir = tmp_path / "out"
    convert_sales_documents(
        spark,
        write_tables(tmp_path / "data", quotes=quotes),
        output=output_dir,
        delete_source=True,
    )
    [order], [invoice] = read_table(output_dir, "sales_orders"), read_table(
        output_dir, "invoices"
    )
    assert (
        order["sales_order_name"],
        order["quote_id"],
        order["tax"],
        order["source_id"],
    ) == ("Pumps", "q", 2, None)
    assert (invoice["invoice_name"], invoice["sync_status"]) == ("", "pending")
    assert index_by(read_table(output_dir, "quotes"), "id", "deleted_at") == {
        1: NOW,
        2: NOW,
        3: None,
    }
    assert index_by(
        read_table(output_dir, "conversion_quarantine"), "from_id", "reason"
    ) == {3: "missing_required"}


@pytest.mark.parametrize(
    "routes", [[], [("invoices", "quotes", "true")], [("leads", "contacts", "true")]]
)
def test_invalid_conversion_routes_are_rejected(spark, awkward, routes):
    with pytest.raises(ValueError):
        convert_sales_documents(spark, awkward, routes=routes)


def test_quote_to_cash_does_not_double_count_orders_or_invoices(spark, tmp_path):
    quotes = [
        {"id": 1, "source_id": "q", "grand_total": Decimal(90)},
        {"id": 2, "source_id": "q"},
    ]
    orders = [
        {"id": 1, "source_id": "o", "quote_id": "q", "grand_total": Decimal(50)},
        {"id": 2, "source_id": "o", "quote_id": "gone", "grand_total": Decimal(7)},
        {
            "id": 3,
            "source_id": "c",
            "quote_id": "q",
            "grand_total": Decimal(1000),
            "status": "Cancelled",
        },
    ]
    invoice_values = [
        ("o", 30, 10, date(2025, 6, 30)),
        ("o", -5, 1, date(2025, 7, 1)),
        ("c", 3, 3, None),
    ]
    invoices = [
        {"id": invoice_id, "sales_order_id": order_id, "due_date": due_date}
        | {"grand_total": Decimal(total), "balance_due": Decimal(balance_due)}
        for invoice_id, (order_id, total, balance_due, due_date) in enumerate(
            invoice_values
        )
    ]
    write_tables(tmp_path, quotes=quotes, sales_orders=orders, invoices=invoices)
    assert set(map(tuple, quote_to_cash(spark, tmp_path).collect())) == {
        (1, None, 90, 1, 50, 2, 25, 11, 10),
        (2, None, None, 0, 0, 0, 0, 0, 0),
        (None, None, None, 1, 7, 1, 3, 3, 0),
    }


def test_interrupted_sales_pull_resumes_and_record_counts_reconcile(
    spark, awkward, tmp_path, stop_before
):
    with stop_before("invoices.parquet"):
        pull_sales_modules(spark, awkward, output=tmp_path)
    assert not (tmp_path / "sync_marks.parquet").exists()
    pull_sales_modules(spark, awkward, output=tmp_path)

    expected = list(sync.pull_sales_modules(StoredTables(awkward)))
    ledger = index_by(read_table(tmp_path, "pull_ledger"), "table_name")
    records = list(
        pages.iter_validated_records(
            StoredTables(awkward), SALES_TABLES, "module_pages"
        )
    )
    for table in SALES_TABLES:
        outcomes = [row["outcome"] for row in expected if row["table_name"] == table]
        assert len(index_by(read_table(tmp_path, table), "id")) == len(outcomes)
        assert all(
            ledger[table][outcome] == outcomes.count(outcome)
            for outcome in ("inserted", "updated")
        )
    failed_count = sum(record["reason"] is not None for record in records)
    assert (
        len(read_table(tmp_path, "record_quarantine"))
        == ledger["total"]["failed"]
        == failed_count
    )
    watermarks = index_by(
        high_water_marks(spark, [awkward, tmp_path], modules=SALES_TABLES),
        "table_name",
        "mark",
    )
    assert watermarks == {table: ledger[table]["next_mark"] for table in SALES_TABLES}


def test_sales_pull_accepts_single_module_and_rejects_non_sales_modules(spark, awkward):
    assert {
        row["table_name"]
        for row in collect_rows(pull_sales_modules(spark, awkward, modules="quotes"))
    } == {"quotes"}
    for module in ("leads", "nothing"):
        with pytest.raises(ValueError, match="unknown"):
            pull_sales_modules(spark, awkward, modules=[module])
