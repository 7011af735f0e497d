"""Tests for pull and push outputs, including resuming after interruption, idempotency and filtered runs."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from crmweave.modules import MODULES, Field, Module
from crmweave.plans import ingest, pull, push
from crmweave.plans.access import snapshot_tables
from crmweave.plans.history import job_history, list_conflicts
from tests.brute_force import pages, sync
from tests.brute_force.fields import FIELDS, MIRROR_TABLES
from tests.support.files import make_delimited_bytes
from tests.support.tables import (
    NOW,
    StoredTables,
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_tables,
)


def page(page_id, module, *records):
    return {
        "page_id": page_id,
        "module_name": module,
        "fetched_at": NOW,
        "body": json.dumps({"data": records}),
    }


def export(file_id, *rows):
    metadata = {
        "file_id": file_id,
        "kind": "export",
        "target_table": "leads",
        "file_name": "x.csv",
    }
    return metadata | {"landed_at": NOW, "file_bytes": make_delimited_bytes(list(rows))}


def read_sent_payloads(folder):
    files = (folder / "payloads").glob("table_name=*/part-*")
    lines = (
        (file.parent.name.partition("=")[2], line)
        for file in files
        for line in file.read_bytes().splitlines()
    )
    return [json.loads(line) | {"table": table} for table, line in lines]


def assert_mirror_equals(folder, expected):
    for table in MIRROR_TABLES:
        actual_rows, columns = read_table(folder, table), [
            field.column for field in FIELDS[table]
        ] + ["sync_status"]
        expected_rows = [row for row in expected if row["table_name"] == table]
        assert None not in index_by(actual_rows, "id")
        assert_same_rows(
            *(
                [{name: row.get(name) for name in columns} for row in rows]
                for rows in (actual_rows, expected_rows)
            )
        )


def test_interrupted_incremental_pull_preserves_watermarks_and_resumes(
    spark, awkward, tmp_path, stop_before
):
    with stop_before("leads.parquet"):
        pull.incremental_pull(spark, awkward, output=tmp_path)
    assert (
        not (tmp_path / "leads.parquet").exists()
        and not (tmp_path / "sync_marks.parquet").exists()
    )

    pull.incremental_pull(spark, awkward, output=tmp_path)
    assert_mirror_equals(tmp_path, sync.incremental_pull(StoredTables(awkward)))
    assert len(read_table(tmp_path, "record_quarantine")) == len(
        pages.quarantine_records(StoredTables(awkward))
    )
    expected_watermarks = index_by(
        list(sync.sync_ledger(StoredTables(awkward)))[:-1], "table_name", "next_mark"
    )
    assert (
        index_by(
            pull.high_water_marks(spark, [awkward, tmp_path]), "table_name", "mark"
        )
        == expected_watermarks
    )


def test_pull_stores_custom_fields_and_can_preserve_local_edits(spark, tmp_path):
    leads = [
        {"id": 1, "source_id": "a", "city": "Edited", "sync_status": "modified"},
        {"id": 2, "source_id": "b", "city": "Stale", "sync_status": "synced"},
    ]
    records = [
        {"id": "a", "City": "Remote"},
        {"id": "b", "Tags": [1, None], "Note": None, "$editable": True},
    ]
    data_dir = write_tables(
        tmp_path / "data", leads=leads, record_pages=[page(1, "Leads", *records)]
    )
    pull.incremental_pull(
        spark,
        data_dir,
        output=tmp_path / "out",
        modules=["leads"],
        keep_local_edits=True,
    )
    leads_by_id = index_by(read_table(tmp_path / "out", "leads"), "id")
    assert (
        leads_by_id[1]["city"],
        leads_by_id[1]["sync_status"],
        leads_by_id[2]["city"],
    ) == ("Edited", "modified", None)
    assert json.loads(leads_by_id[2]["custom_fields"]) == {
        "Tags": [1, None],
        "Note": None,
    }


def test_initial_module_pull_creates_table(spark, data, tmp_path):
    records = [
        (page_row["fetched_at"], page_row["page_id"], pos, record)
        for page_row, pos, record in pages.iter_page_records(
            StoredTables(data), ["Quotes"]
        )
        # Position -1 indicates an unreadable page, which has no record.
        if pos >= 0
    ]
    latest_by_id = {
        record["id"]: (record.get("Subject"), record.get("Grand_Total"))
        for *_, record in sorted(records)
    }
    expected = {
        source_id: (subject, total and Decimal(total))
        for source_id, (subject, total) in latest_by_id.items()
    }
    pages_only_dir = write_tables(
        tmp_path, record_pages=read_table(data, "record_pages")
    )
    quotes = index_by(pull.pull_module(spark, pages_only_dir), "id").values()
    assert {
        quote["source_id"]: (quote["subject"], quote["grand_total"]) for quote in quotes
    } == expected


def test_pull_module_does_full_load_from_module_and_record_pages(spark, tmp_path):
    record = {
        "id": "a",
        "Subject": "New",
        "Terms_and_Conditions": "Net 30",
        "Valid_Till": "2025-08-01",
    }
    write_tables(
        tmp_path,
        quotes=[
            {
                "id": 1,
                "source_id": "a",
                "subject": "Old",
                "tax": Decimal(3),
                "last_sync_at": NOW,
            }
        ],
        module_pages=[
            page(1, "Quotes", record | {"Modified_Time": "2020-01-01T00:00Z"})
        ],
        record_pages=[page(1, "Quotes", {"id": "b", "Subject": "Other"})],
    )
    quotes = index_by(pull.pull_module(spark, tmp_path), "source_id")
    columns = ("subject", "terms_and_conditions", "valid_until", "tax", "custom_fields")
    actual_values = [str(quotes["a"][name]) for name in columns]
    assert (
        actual_values == ["New", "Net 30", "2025-08-01", "3.00", "{}"]
        and quotes["b"]["subject"] == "Other"
    )


@pytest.mark.parametrize("mark", [None, NOW - timedelta(days=9)])
@pytest.mark.parametrize(
    ("job", "files"),
    [
        (pull.bulk_pull, []),
        (pull.bulk_pull, [export(1, ["Id"], ["a"])]),
        (push.full_sync, [export(1, ["Id"], ["a"])]),
    ],
)
def test_sync_without_pages_does_not_advance_watermark(
    spark, tmp_path, job, files, mark
):
    leads = [{"id": 1, "source_id": "a", "last_sync_at": mark}]
    base_dir = write_tables(
        tmp_path / "base",
        leads=leads,
        landed_files=files,
        record_pages=[],
        service_replies=[],
    )
    job(spark, base_dir, output=tmp_path / "out", modules=["leads"])
    watermarks_df = pull.high_water_marks(
        spark, [base_dir, tmp_path / "out"], modules=["leads"]
    )
    assert index_by(watermarks_df, "table_name", "mark") == {"leads": mark}
    runs = read_table(tmp_path / "out", "sync_jobs.appended")
    assert [run["completed_at"] > run["started_at"] == NOW for run in runs] == [
        True
    ] * len(files)


def test_export_missing_account_name_updates_but_does_not_insert(spark, tmp_path):
    landed_files = [
        export(1, ["Id", "Phone"], ["a", "1"], ["unknown", "2"])
        | {"target_table": "accounts"}
    ]
    accounts = [{"id": 1, "source_id": "a", "account_name": "Acme"}]
    data_dir = write_tables(
        tmp_path / "data", accounts=accounts, landed_files=landed_files
    )
    output_dir = tmp_path / "out"
    assert index_by(ingest.stage_bulk_exports(spark, data_dir), "row_no", "status") == {
        1: "ok",
        2: "ok",
    }
    assert index_by(
        pull.bulk_pull(spark, data_dir, output=output_dir, modules=["accounts"]),
        "account_name",
        "phone",
    ) == {"Acme": "1"}
    assert index_by(
        read_table(output_dir, "export_quarantine"), "row_no", "reason"
    ) == {2: "missing_required"}


def test_standard_and_custom_modules_are_ingested_in_one_pass(spark, tmp_path):
    schema = spark.createDataFrame(
        [], "id bigint, source_id string, bid_count int"
    ).schema
    modules = [*MODULES.values(), Module.from_schema("Tenders", schema)]
    valid_records = [
        {"id": "1"} | {field.remote_name: "x" for field in module.own if field.required}
        for module in modules
    ]
    valid_pages = [
        page(index, module.name, valid_records[index])
        for index, module in enumerate(modules)
    ]
    write_tables(
        tmp_path,
        record_pages=[
            *valid_pages,
            page(99, "Tenders", {"id": "2", "Bid_Count": "lots"}),
        ],
    )
    loaded_tables = sorted(
        index_by(ingest.flatten_records(spark, tmp_path, modules=modules), "table_name")
    )
    assert loaded_tables == sorted([*MODULES, "tenders"])
    assert index_by(
        ingest.quarantine_records(spark, tmp_path, modules=modules), "page_id", "reason"
    ) == {99: "bad_value"}


def test_rejects_unknown_modules_and_conflicting_field_types(spark, awkward):
    with pytest.raises(ValueError, match="unknown module"):
        ingest.flatten_records(spark, awkward, modules=["nothing"])
    with pytest.raises(ValueError, match="differ in type"):
        ingest.flatten_records(
            spark,
            awkward,
            modules=["leads", Module("Odd", (Field("phone", type="int"),))],
        )


def test_quarantine_preserves_raw_records(spark, tmp_path):
    # The error page is synthetic test data.
    malformed_page = page(2, "Deals") | {"body": "<h1>Try later</h1>"}
    data_dir = write_tables(
        tmp_path / "data",
        record_pages=[page(1, "Deals", {"id": "a", "Amount": 5}), malformed_page],
    )
    ingest.quarantine_records(spark, data_dir, output=tmp_path / "out")
    raw_by_reason = index_by(
        read_table(tmp_path / "out", "record_quarantine"), "reason", "raw_record"
    )
    assert raw_by_reason == {
        "missing_required": '{"Amount":5,"id":"a"}',
        "bad_page": malformed_page["body"],
    }


def test_bulk_pull_is_idempotent(spark, awkward, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    expected = sync.bulk_pull(StoredTables(awkward))
    pull.bulk_pull(spark, awkward, output=first_dir)
    assert_mirror_equals(first_dir, expected)
    assert read_table(first_dir, "unreadable_files") and read_table(
        first_dir, "export_quarantine"
    )
    assert index_by(
        read_table(first_dir, "bulk_pull_ledger"), "table_name", "inserted"
    )["total"] == sum(row["id"] is None for row in expected)

    pull.bulk_pull(spark, [awkward, first_dir], output=second_dir)
    for table in MIRROR_TABLES:
        assert_same_rows(
            *(
                [row | {"sync_outcome": None} for row in read_table(run_dir, table)]
                for run_dir in (first_dir, second_dir)
            )
        )


def test_bulk_pull_updates_only_exported_columns_and_merges_custom_fields(
    spark, tmp_path
):
    lead = {
        "id": 1,
        "source_id": "a",
        "city": "Old",
        "title": "Old",
        "phone": "Old",
        "custom_fields": '{"Score":7}',
    }
    landed_files = [
        export(
            1,
            ["Id", "City", "Title", "Region", "Tier"],
            ["a", "First", "First", "North", "1"],
        ),
        export(2, ["Record Id", "Title", "Region", "Tier"], ["a", "", "South", ""]),
    ]
    data_dir = write_tables(tmp_path / "data", leads=[lead], landed_files=landed_files)
    pull.bulk_pull(spark, data_dir, output=tmp_path / "out", modules=["leads"])
    [updated_lead] = read_table(tmp_path / "out", "leads")
    assert (updated_lead["city"], updated_lead["title"], updated_lead["phone"]) == (
        "First",
        None,
        "Old",
    )
    assert json.loads(updated_lead["custom_fields"]) == {
        "Score": 7,
        "Region": "South",
        "Tier": "1",
    }


def test_restarted_push_sends_rows_and_increments_versions_exactly_once(
    spark, awkward, tmp_path, stop_before
):
    with stop_before("push_ledger.parquet"):
        push.push_changes(spark, awkward, output=tmp_path)
    push.push_changes(spark, awkward, output=tmp_path)

    expected_by_key = {
        (row["table_name"], row["id"]): row
        for row in sync.push_changes(StoredTables(awkward))
    }
    sent_records = sorted(
        (payload["table"], payload["record"]["id"], sorted(payload["data"]))
        for payload in read_sent_payloads(tmp_path)
    )
    assert sent_records == sorted(
        (*key, sorted(row["payload"]))
        for key, row in expected_by_key.items()
        if row["outcome"] not in ("empty", "conflict")
    )
    conflict_keys = {
        (row["table_name"], row["id"])
        for row in read_table(tmp_path, "conflicts.appended")
    }
    assert conflict_keys == {
        key for key, row in expected_by_key.items() if row["outcome"] == "conflict"
    }
    for table in MIRROR_TABLES:
        expected_rows = [
            expected_by_key.get((table, row["id"]), row)
            for row in read_table(awkward, table)
        ]
        for column in ("sync_version", "sync_status", "source_id"):
            assert index_by(read_table(tmp_path, table), "id", column) == index_by(
                expected_rows, "id", column
            )


def test_push_with_explicit_ids_ignores_sync_status(spark, tmp_path):
    leads = [
        {"id": 1, "city": "X", "annual_revenue": Decimal(5), "sync_status": "error"},
        {"id": 2, "city": "Y", "sync_status": "pending"},
    ]
    data_dir = write_tables(
        tmp_path / "data", leads=leads, record_pages=[], service_replies=[]
    )
    result_df = push.push_changes(
        spark, data_dir, output=tmp_path / "out", modules=["leads"], ids={"leads": [1]}
    )
    assert index_by(result_df, "id", "outcome") == {1: "unanswered"}
    assert [payload["data"] for payload in read_sent_payloads(tmp_path / "out")] == [
        {"City": "X", "Annual_Revenue": 5}
    ]


def test_full_sync_resumes_after_interruption_in_either_phase(
    spark, awkward, tmp_path, stop_before
):
    for output_name in ("pull/deals.parquet", "payloads"):
        with stop_before(output_name):
            push.full_sync(spark, awkward, output=tmp_path)
    report_df = push.full_sync(spark, awkward, output=tmp_path)
    expected = [
        {name: row[name] for name in report_df.columns}
        for row in sync.full_sync(StoredTables(awkward))
    ]
    assert_same_rows(report_df, expected)
    synced_count = sum(
        row["sync_status"] == "synced"
        for table in MIRROR_TABLES
        for row in read_table(tmp_path, table)
    )
    assert synced_count == sum(row["synced_records"] for row in expected)


def test_conflicts_are_resolved_only_once(spark, awkward, tmp_path):
    assert collect_rows(push.resolve_conflicts(spark, awkward, output=tmp_path))
    assert not collect_rows(push.resolve_conflicts(spark, [awkward, tmp_path]))


def test_record_resolved_as_local_wins_is_pushed_on_next_run(spark, tmp_path):
    lead = {
        "id": 1,
        "source_id": "a",
        "city": "Mine",
        "sync_status": "modified",
        "source_modified_time": NOW - timedelta(days=1),
    }
    success_reply = {
        "endpoint": "push",
        "table_name": "leads",
        "record_id": 1,
        "body": '{"data":[{"status":"success"}]}',
    }
    base_dir, push_dir, decision_dir, resolved_dir, snapshot_dir = (
        tmp_path / name for name in ("base", "pushed", "decided", "resolved", "copy")
    )
    write_tables(
        base_dir,
        leads=[lead],
        record_pages=[page(1, "Leads", {"id": "a", "Modified_Time": NOW.isoformat()})],
        service_replies=[
            success_reply | {"reply_id": 1, "called_at": NOW, "http_status": 200}
        ],
        change_log=[],
    )
    assert index_by(
        push.push_changes(spark, base_dir, output=push_dir, modules=["leads"]),
        "id",
        "outcome",
    ) == {1: "conflict"}
    assert index_by(
        list_conflicts(spark, [base_dir, push_dir]), "record_id", "conflict_state"
    ) == {1: "unresolved"}
    assert index_by(job_history(spark, [base_dir, push_dir]), "job_type", "status") == {
        "push": "completed_with_errors"
    }

    [conflict_entry] = read_table(push_dir, "change_log.appended")
    write_tables(
        decision_dir,
        change_log=[conflict_entry | {"conflict_resolution": "local_wins"}],
    )
    push.resolve_conflicts(
        spark,
        [base_dir, push_dir, decision_dir],
        output=resolved_dir,
        table_names=["leads"],
    )
    snapshot_tables(
        spark, [base_dir, push_dir, decision_dir, resolved_dir], output=snapshot_dir
    )
    assert index_by(
        push.push_changes(spark, snapshot_dir, modules=["leads"]), "id", "outcome"
    ) == {1: "updated"}
    without_old_replies_df = push.push_changes(
        spark, snapshot_dir, modules=["leads"], replies_since=NOW + timedelta(hours=1)
    )
    assert index_by(without_old_replies_df, "id", "outcome") == {1: "unanswered"}
