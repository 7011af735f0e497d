"""Tests for the output of the enrichment and validation jobs."""

from collections import Counter
from decimal import Decimal

import pytest

from crmweave.plans import enrichment, quality
from tests.support.tables import (
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (enrichment.registry_enrich_accounts, "registry"),
        (enrichment.scrape_enrich_accounts, "scraped"),
    ],
)
def test_only_enriched_accounts_change(spark, awkward, tmp_path, job, column):
    result_rows = collect_rows(job(spark, awkward, output=tmp_path / "first"))
    enriched_ids = {
        row["id"] for row in result_rows if row.get("outcome") != "no_profile"
    }
    written_rows = read_table(tmp_path / "first", "accounts")
    assert (
        enriched_ids
        and {
            row["id"]
            for row in written_rows
            if row[column] and row["sync_status"] == "modified"
        }
        == enriched_ids
    )
    assert_same_rows(
        [row for row in written_rows if row["id"] not in enriched_ids],
        [
            row | {column: None}
            for row in read_table(awkward, "accounts")
            if row["id"] not in enriched_ids
        ],
    )
    reasons = {
        row["reason"] for row in read_table(tmp_path / "first", "failed_replies")
    }
    assert reasons == {"failed_call", "malformed_body"}

    job(spark, [awkward, tmp_path / "first"], output=tmp_path / "second")
    assert index_by(
        read_table(tmp_path / "second", "accounts"), "id", column
    ) == index_by(written_rows, "id", column)


def test_enrichment_plan_totals_calls_and_costs(spark, tmp_path):
    accounts = [
        {"id": account_id, "account_name": "Acme", "website": "acme.example"}
        for account_id in range(500)
    ]
    data_dir = write_tables(tmp_path / "data", accounts=accounts)
    providers = [
        "website_contact",
        "pronet_company",
        "snaps",
        "pals",
        "maps",
    ]
    enrichment.plan_enrichment(
        spark, data_dir, output=tmp_path / "out", providers=providers
    )
    total = index_by(read_table(tmp_path / "out", "enrichment_costs"), "provider")[
        "total"
    ]
    assert (total["calls"], total["cost"]) == (2500, Decimal("31.50"))
    call_counts = Counter(
        call["provider"] for call in read_table(tmp_path / "out", "planned_calls")
    )
    assert call_counts == dict.fromkeys(providers, 500)


def test_required_columns_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        leads=[
            {"id": 1, "source_id": "a", "number_of_employees": 0},
            {"id": 2, "city": " "},
        ],
    )
    required_columns = {"leads": ["city", "number_of_employees"]}
    quality.validate_records(
        spark,
        data_dir,
        output=tmp_path / "out",
        table_names=["leads"],
        required=required_columns,
    )
    assert index_by(
        read_table(tmp_path / "out", "issue_counts"), "issue", "issues"
    ) == {"missing_required": 2, "unlinked": 1}
