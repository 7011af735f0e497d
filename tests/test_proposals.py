"""Tests for rule-based enrichment proposals and staged change validation."""

import json

import pytest

from crmweave.plans.proposals import apply_enrichment_rule, validate_staged_changes
from tests.support.tables import (
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_tables,
)


@pytest.fixture
def base(tmp_path):
    # The synthetic company name has 17 trigrams. Adding a two-letter word gives 20, for exactly 85% similarity.
    name = "abcdefghijklmnop"
    leads = [
        {"id": 1, "company": f"{name} Ltd", "industry": " "},
        {"id": 2, "company": name, "industry": "Kept", "number_of_employees": 0},
        {"id": 3, "company": "Other"},
    ]
    prospects = [
        {"id": 1, "company_name": f"{name} xyz", "company_size": 1},
        {"id": 2, "company_name": f"{name} xy", "industry": "Near", "company_size": 20},
        {"id": 3, "company_name": name.upper(), "industry": "Exact"},
        {"id": 4, "company_name": name, "industry": "Later"},
        {"id": 5, "company_name": "Other", "industry": "x" * 101},
    ]
    return write_tables(tmp_path / "base", leads=leads, prospects=prospects)


def test_best_match_is_proposed_once_per_missing_field(spark, base, tmp_path):
    rows = (
        apply_enrichment_rule(spark, base, output=tmp_path / "first")
        .filter("lead_id < 3")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (1, "industry", 3, 100, "Exact", "pending"),
        (1, "number_of_employees", 2, 85, "20", "pending"),
    ]
    assert read_table(tmp_path / "first", "enrichment_report") == [
        {"matched_records": 3, "proposals": 3}
    ]
    assert not (tmp_path / "first" / "leads.parquet").exists()
    apply_enrichment_rule(spark, [base, tmp_path / "first"], output=tmp_path / "second")
    assert not read_table(tmp_path / "second", "enrichment_proposals.appended")


def test_valid_proposals_can_be_applied_immediately(spark, base, tmp_path):
    proposals_df = apply_enrichment_rule(
        spark, base, output=tmp_path / "out", min_confidence=100, apply=True
    )
    assert index_by(proposals_df, "lead_id", "review_status") == {
        1: "applied",
        3: "rejected",
    }
    leads = {
        lead["id"]: (lead["industry"], lead["sync_status"])
        for lead in read_table(tmp_path / "out", "leads")
    }
    assert leads == {1: ("Exact", "modified"), 2: ("Kept", None), 3: (None, None)}


def test_valid_approved_changes_are_queued_once_and_other_rows_are_preserved(
    spark, awkward, tmp_path
):
    validation_results = index_by(
        validate_staged_changes(spark, awkward, output=tmp_path / "first"), "change_id"
    )
    expected = [
        change
        | {
            column: validation_results.get(change["id"], change)[column]
            for column in ("validation_status", "push_status")
        }
        | {"validation_errors": validation_results.get(change["id"], {}).get("errors")}
        for change in read_table(awkward, "staged_changes")
    ]
    assert_same_rows(read_table(tmp_path / "first", "staged_changes"), expected)
    queued_ids = {
        change_id
        for change_id, result in validation_results.items()
        if result["push_status"] == "queued"
    }
    assert (
        queued_ids
        and set(index_by(read_table(tmp_path / "first", "push_queue.appended"), "id"))
        == queued_ids
    )
    validate_staged_changes(
        spark, [awkward, tmp_path / "first"], output=tmp_path / "second"
    )
    assert not read_table(tmp_path / "second", "push_queue.appended")


def test_validation_rules_support_any_table_and_column(spark, tmp_path):
    proposals = [
        {"amount": 0},
        {"Amount": 1, "description": "not an address"},
        {"amount": None, "description": ""},
    ]
    defaults = {
        "table_name": "deals",
        "record_id": 1,
        "change_type": "update",
        "push_status": "pending",
    }
    changes = [
        defaults | {"id": i, "proposed_data": json.dumps(values)}
        for i, values in enumerate(proposals)
    ]
    write_tables(tmp_path, deals=[{"id": 1}], staged_changes=changes)
    rules = {"deals": {"description": ["email"], "amount": ["required"]}}
    validation_df = validate_staged_changes(
        spark, tmp_path, table_names=["deals"], rules=rules
    )
    assert index_by(validation_df, "change_id", "errors") == {
        0: [],
        1: ["amount", "description"],
        2: ["amount"],
    }


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (apply_enrichment_rule, {"fields": {"shoe_size": "industry"}}),
        (apply_enrichment_rule, {"match_fields": ["company", "shoe_size"]}),
        (validate_staged_changes, {"rules": {"leads": {"shoe_size": ["required"]}}}),
        (validate_staged_changes, {"rules": {"leads": {"email": ["polite"]}}}),
    ],
)
def test_unknown_fields_and_rules_are_rejected(spark, awkward, job, options):
    with pytest.raises(ValueError):
        collect_rows(job(spark, awkward, **options))
