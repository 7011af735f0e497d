"""Tests for the hourly sync cycle on stored emails and visits: phases, failures, restarts and subsequent runs."""

from datetime import timedelta

import pytest

from crmweave.modules import MIRROR_TABLES
from crmweave.plans import activity
from crmweave.plans.cycle import hourly_sync_cycle
from crmweave.sources.storage import Folder
from crmweave.sources.tables import Tables
from tests.brute_force import sync
from tests.support.tables import (
    NOW,
    StoredTables,
    assert_same_rows,
    assert_rows_match_ignoring_nulls,
    index_by,
    read_table,
    collect_rows,
    sample_folder,
)

CYCLE_OUTPUT_TABLES = (
    *MIRROR_TABLES,
    "email_tracking",
    "visits",
    "sync_marks",
    "record_quarantine",
    "email_quarantine",
)


class SimulatedCrash(BaseException):
    """Simulate process termination. Extends BaseException so that job error handlers do not catch it."""


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return data folders containing the emails and visits imported as of one hour before NOW."""
    base_dir = sample_folder("sf0.001")
    import_dir = tmp_path_factory.mktemp("imported")
    cutoff = NOW - timedelta(hours=1)
    activity.import_emails(
        spark,
        base_dir,
        output=import_dir / "emails",
        fetched_before=cutoff,
        as_of=cutoff,
    )
    activity.import_visits(
        spark,
        [base_dir, import_dir / "emails"],
        output=import_dir / "visits",
        fetched_before=cutoff,
        as_of=cutoff,
    )
    return [base_dir, import_dir / "emails", import_dir / "visits"]


@pytest.fixture(scope="module")
def undisturbed(spark, stored, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("cycle")
    return hourly_sync_cycle(spark, stored, output=output_dir), [*stored, output_dir]


def get_logged_runs(spark, folders):
    """Return the table name and status of each run logged by a cycle."""
    runs = [
        run
        for run in index_by(Tables(spark, folders)["sync_jobs"], "id").values()
        if run["created_at"] == NOW
    ]
    assert all(run["completed_at"] > run["started_at"] for run in runs)
    return sorted(
        (run["table_name"], run["status"].removesuffix("_with_errors")) for run in runs
    )


def inject_publish_failure(patch, path_suffix, error):
    original_publish = Folder.publish

    def publish_or_fail(folder, name, write):
        if (folder / name).endswith(path_suffix):
            raise error
        return original_publish(folder, name, write)

    patch.setattr(Folder, "publish", publish_or_fail)


def test_cycle_refreshes_stored_tables_and_logs_every_phase(spark, stored, undisturbed):
    result_df, folders = undisturbed
    emails = read_table(stored[1], "email_tracking")
    visits = read_table(stored[2], "visits")
    expected = list(sync.hourly_sync_cycle(StoredTables(stored[0]), emails, visits))
    assert_rows_match_ignoring_nulls(result_df, expected)
    for table, original_rows in (("email_tracking", emails), ("visits", visits)):
        written_rows = index_by(Tables(spark, folders)[table], "source_id")
        assert set(written_rows) == {
            row["source_id"] for row in expected if row["table_name"] == table
        }
        assert all(
            row.keys() == original_rows[0].keys() for row in written_rows.values()
        )
    assert get_logged_runs(spark, folders) == sorted(
        (table, "completed") for table in CYCLE_OUTPUT_TABLES[:6]
    )


def test_phase_failure_is_logged_isolated_and_retryable(
    spark, stored, undisturbed, tmp_path, monkeypatch
):
    folders = [*stored, tmp_path]
    expected_tables = Tables(spark, undisturbed[1])
    with monkeypatch.context() as patch:
        inject_publish_failure(
            patch, "2-emails/email_ledger.parquet", OSError("the disk is full")
        )
        result_df = hourly_sync_cycle(spark, stored, output=tmp_path)
    assert {
        row["outcome"]
        for row in collect_rows(result_df.filter("table_name = 'email_tracking'"))
    } == {"kept"}
    tables = Tables(spark, folders)
    assert_same_rows(tables["email_tracking"], read_table(stored[1], "email_tracking"))
    assert_same_rows(tables["visits"], expected_tables["visits"])
    assert ("email_tracking", "failed") in get_logged_runs(spark, folders)
    assert (
        "OSError: the disk is full"
        in index_by(tables["sync_jobs"], "id", "error_message").values()
    )

    hourly_sync_cycle(spark, stored, output=tmp_path)
    assert_same_rows(
        Tables(spark, folders)["email_tracking"], expected_tables["email_tracking"]
    )
    assert {("email_tracking", "failed"), ("email_tracking", "completed")} < set(
        get_logged_runs(spark, folders)
    )


def test_restart_after_crash_in_any_phase_produces_same_tables(
    spark, stored, undisturbed, tmp_path, monkeypatch
):
    for crash_point in (
        "1-pull/deals.parquet",
        "2-emails/email_ledger.parquet",
        "3-visits/visit_refresh_ledger.parquet",
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_publish_failure(patch, crash_point, SimulatedCrash())
            hourly_sync_cycle(spark, stored, output=tmp_path)
        with pytest.raises(RuntimeError, match="unfinished run"):
            Tables(spark, tmp_path)
    assert_same_rows(hourly_sync_cycle(spark, stored, output=tmp_path), undisturbed[0])
    resumed_tables = Tables(spark, [*stored, tmp_path])
    expected_tables = Tables(spark, undisturbed[1])
    for table in CYCLE_OUTPUT_TABLES:
        assert_same_rows(resumed_tables[table], expected_tables[table])
    assert get_logged_runs(spark, [*stored, tmp_path]) == get_logged_runs(
        spark, undisturbed[1]
    )


def test_subsequent_cycle_skips_old_pages(spark, undisturbed, tmp_path):
    hourly_sync_cycle(
        spark, undisturbed[1], output=tmp_path, as_of=NOW + timedelta(hours=2)
    )
    first_cycle, second_cycle = (
        Tables(spark, folder) for folder in (undisturbed[1][-1], tmp_path)
    )
    first_page_count, second_page_count = (
        index_by(tables["pull_ledger"], "table_name", "pages_parsed")["total"]
        for tables in (first_cycle, second_cycle)
    )
    assert (
        second_page_count < first_page_count / 2
        and second_cycle["email_ledger"].first().pages_parsed == 0
    )
