"""Test that page summaries let later jobs skip old pages without changing their results."""

import json
from datetime import timedelta

import pytest

from crmweave.modules import MIRROR_TABLES, MODULES, Field, Module
from crmweave.plans import activity, pull, push
from crmweave.session import run_concurrently
from crmweave.sources.page_index import Feed, PageIndex
from crmweave.sources.tables import Output, Tables
from tests.brute_force import pages, sync
from tests.support.stages import task_figures
from tests.support.tables import (
    NOW,
    StoredTables,
    assert_same_rows,
    assert_rows_match_ignoring_nulls,
    index_by,
    read_table,
    collect_rows,
    write_file,
    write_tables,
)

LATER = NOW + timedelta(hours=1)


def page(page_id, *records, module="Leads", fetched_at=NOW):
    return {
        "page_id": page_id,
        "module_name": module,
        "fetched_at": fetched_at,
        "body": json.dumps({"data": records}),
    }


def lead(source_id, hours_ago, **fields):
    return {
        "id": source_id,
        "Modified_Time": (NOW - timedelta(hours=hours_ago)).isoformat(),
        **fields,
    }


def with_summaries_cleared(spark, folders, output_dir):
    """Write an empty ``page_summaries`` override to ``output_dir`` and return the data folders with it appended."""
    Output(spark, output_dir).write(
        "page_summaries", Tables(spark, folders)["page_summaries"].limit(0)
    )
    return [*folders, output_dir]


def test_second_pull_gives_same_tables_with_and_without_summaries(
    spark, data, tmp_path
):
    folders = [data, tmp_path / "first"]
    pull.incremental_pull(spark, data, output=folders[1])
    inputs = {
        "pruned": folders,
        "full": with_summaries_cleared(spark, folders, tmp_path / "forgotten"),
    }

    def run_second_pull(name):
        pull.incremental_pull(spark, inputs[name], output=tmp_path / name, as_of=LATER)
        return Tables(spark, [*inputs[name], tmp_path / name])

    pruned, full = run_concurrently(
        spark, lambda: run_second_pull("pruned"), lambda: run_second_pull("full")
    )
    for table in (*MIRROR_TABLES, "sync_marks", "pull_ledger", "record_quarantine"):
        assert_same_rows(
            pruned[table].drop("pages_parsed"), full[table].drop("pages_parsed")
        )
    assert pruned["record_quarantine"].count() == len(
        pages.quarantine_records(StoredTables(data))
    )
    assert not read_table(tmp_path / "pruned", "page_summaries.appended")

    cutoffs = index_by(pruned["pull_ledger"], "table_name", "since")
    records = [
        row
        for row in pages.flatten_records(StoredTables(data))
        if row["source_modified_time"]
    ]
    recent_page_ids = {
        row["page_id"]
        for row in records
        if row["source_modified_time"] >= cutoffs[row["table_name"]]
    }
    assert index_by(pruned["pull_ledger"], "table_name", "pages_parsed")[
        "total"
    ] == len(recent_page_ids)


def test_skipped_pages_still_contribute_failures_and_undated_records(spark, tmp_path):
    undated = {
        "id": "b",
        "City": "Timeless",
        "Annual_Revenue": 1.5,
        "Created_Time": "0999-01-01T00:00:00.000001Z",
    }
    old_pages = [
        page(1, lead("a", 48), undated | {"Rank": 1e3}, {"City": "No id"}),
        page(2),
        page(3) | {"body": "{"},
    ]
    base_dir = write_tables(
        tmp_path / "base", leads=[], record_pages=[*old_pages, page(4, lead("c", 1))]
    )
    pull.incremental_pull(spark, base_dir, output=tmp_path / "first", modules=["leads"])

    # Replace the old page bodies with a sentinel record so that any reparsing shows up in the result.
    sentinel_pages = [page(row["page_id"], lead("trap", 0)) for row in old_pages]
    landed_pages = [
        *sentinel_pages,
        page(4, lead("c", 1)),
        page(5, lead("d", 0), fetched_at=NOW - timedelta(days=9)),
    ]
    folders = [
        base_dir,
        tmp_path / "first",
        write_tables(tmp_path / "landed", record_pages=landed_pages),
    ]
    result = pull.incremental_pull(
        spark, folders, output=tmp_path / "second", modules=["leads"]
    )
    assert index_by(result, "source_id", "outcome") == {
        "a": "kept",
        "b": "updated",
        "c": "updated",
        "d": "inserted",
    }
    ledger = index_by(read_table(tmp_path / "second", "pull_ledger"), "table_name")[
        "leads"
    ]
    assert [ledger[name] for name in ("pages_parsed", "taken", "failed")] == [2, 3, 2]
    before, after = (
        index_by(read_table(tmp_path / run, "leads"), "source_id")["b"]
        for run in ("first", "second")
    )
    assert after == before | {"sync_outcome": "updated"}


def test_pages_are_reparsed_when_overlap_grows_or_validation_rules_change(
    spark, tmp_path
):
    record_pages = [
        page(1, lead("a", 48, City="Long name")),
        page(2, lead("b", 24, City="Ely")),
        page(3, lead("c", 1)),
    ]
    folders = [
        write_tables(tmp_path / "base", leads=[], record_pages=record_pages),
        tmp_path / "first",
    ]
    strict, lenient = (Module("Leads", (Field("city", limit),)) for limit in (5, 50))
    pull.incremental_pull(spark, folders[0], output=folders[1], modules=[strict])
    for module, counts in ((strict, (2, 1)), (lenient, (3, 0))):
        total = index_by(
            pull.sync_ledger(spark, folders, modules=[module], overlap_seconds=10**6),
            "table_name",
        )["total"]
        assert (total["taken"], total["failed"]) == counts


def test_page_landed_during_interrupted_pull_is_deferred_to_next_run(
    spark, tmp_path, stop_before
):
    base_dir = write_tables(tmp_path / "base", leads=[])
    out_dir = tmp_path / "out"
    write_file(
        base_dir / "record_pages.parquet" / "a.parquet",
        "record_pages",
        [page(1, lead("a", 2))],
    )
    with stop_before("page_summaries.appended.parquet"):
        pull.incremental_pull(spark, base_dir, output=out_dir, modules=["leads"])
    write_file(
        base_dir / "record_pages.parquet" / "b.parquet",
        "record_pages",
        [page(2, lead("b", 1))],
    )
    assert list(
        index_by(
            pull.incremental_pull(spark, base_dir, output=out_dir, modules=["leads"]),
            "source_id",
        )
    ) == ["a"]
    assert (
        index_by(
            pull.incremental_pull(spark, [base_dir, out_dir], modules=["leads"]),
            "source_id",
            "outcome",
        )["b"]
        == "inserted"
    )


def test_old_page_files_are_not_scanned(spark, tmp_path):
    base_dir = write_tables(tmp_path / "base", leads=[])
    old_pages = [
        page(page_id, lead("a", 48), fetched_at=NOW - timedelta(days=2))
        for page_id in range(500)
    ]
    write_file(
        base_dir / "record_pages.parquet" / "old.parquet", "record_pages", old_pages
    )
    pull.summarize_pages(spark, base_dir, output=tmp_path / "index", modules=["leads"])
    write_file(
        base_dir / "record_pages.parquet" / "new.parquet",
        "record_pages",
        [page(500, lead("b", 0))],
    )
    index = PageIndex(
        Tables(spark, [base_dir, tmp_path / "index"]), [Feed.of(MODULES["leads"])]
    )
    recent_pages_df = index.modified_since("TIMESTAMP '2025-06-30T00:00:00Z'").pages
    with task_figures(
        spark, tmp_path / "log", "Input Metrics", "Records Read"
    ) as stages:
        assert list(index_by(recent_pages_df, "page_id")) == [500]
    assert sum(map(sum, stages.values())) < 10


def test_jobs_prune_summarized_pages_and_match_brute_force(spark, data, tmp_path):
    folders = [data, tmp_path / "index"]
    tables = StoredTables(data)
    pull.summarize_pages(spark, data, output=folders[1])
    assert not collect_rows(pull.summarize_pages(spark, folders))

    for job, expected in (
        (activity.refresh_recent_emails, pages.refresh_recent_emails(tables)),
        (push.detect_conflicts, sync.detect_conflicts(tables)),
        (pull.incremental_pull, sync.incremental_pull(tables)),
    ):
        assert_rows_match_ignoring_nulls(
            job(spark, folders, output=tmp_path / job.__name__), expected
        )
    email_pages = [
        row
        for row in pages.summarize_pages(tables)
        if row["table_name"] == "email_tracking"
    ]
    [ledger] = read_table(tmp_path / "refresh_recent_emails", "email_ledger")
    assert ledger["failed"] == sum(row["failed"] for row in email_pages)
    recent_pages = [
        row
        for row in email_pages
        if row["newest"] and row["newest"] >= NOW - timedelta(minutes=90)
    ]
    assert ledger["pages_parsed"] == len(recent_pages) < len(email_pages)


@pytest.mark.parametrize(
    ("hours_ago", "suspects"), [(9, [1, 3, 4]), (3, [3, 4]), (1, [4])]
)
def test_conflict_check_skips_summarized_pages_without_newer_record_version(
    spark, tmp_path, hours_ago, suspects
):
    record_pages = [
        page(1, lead("a", 5)),
        page(2, lead("b", 1)),
        page(3, lead("a", 2), lead("c", 8)),
    ]
    base_dir = write_tables(tmp_path / "base", record_pages=record_pages)
    pull.summarize_pages(spark, base_dir, output=tmp_path / "index", modules=["leads"])
    edited_leads = [
        {
            "id": 1,
            "source_id": "a",
            "source_modified_time": NOW - timedelta(hours=hours_ago),
        }
    ]
    later_dir = write_tables(
        tmp_path / "later",
        record_pages=[*record_pages, page(4, lead("d", 1))],
        leads=edited_leads,
    )
    tables = Tables(spark, [base_dir, tmp_path / "index", later_dir])
    leads_df = tables["leads"].selectExpr("*", "'leads' AS table_name")
    assert (
        sorted(
            index_by(
                PageIndex(tables, [Feed.of(MODULES["leads"])]).revising(leads_df),
                "page_id",
            )
        )
        == suspects
    )


def test_incremental_pull_handles_extreme_timestamps(spark, tmp_path):
    timestamps = {
        "Leads": "0000-01-01T00:00:00Z",
        "Contacts": "9999-12-31T23:59:59-10:00",
    }
    record_pages = [
        page(i, {"id": "a", "Modified_Time": timestamps[name]}, module=name)
        for i, name in enumerate(timestamps)
    ]
    result = pull.incremental_pull(
        spark,
        write_tables(tmp_path, record_pages=record_pages),
        modules=["leads", "contacts"],
    )
    assert dict(result.select("table_name", "outcome").collect()) == {
        "leads": "inserted",
        "contacts": "inserted",
    }
