"""End-to-end test of a daily pipeline in which each job reads the output of the preceding jobs."""

from datetime import timedelta

from crmweave.jobs import get_registered_jobs
from crmweave.modules import MIRROR_TABLES
from crmweave.session import run_concurrently
from crmweave.sources.tables import CHANGES_ONLY_CONF, Tables
from tests.support.tables import NOW, assert_same_rows, index_by, read_table

DAILY_JOBS = (
    "full_sync",
    "incremental_pull",
    "import_uploads",
    "promote_prospects",
    "create_records",
    "bulk_update_records",
    "convert_leads",
    "merge_duplicates",
    "registry_enrich_accounts",
    "scrape_enrich_accounts",
    "consolidate_accounts",
    "delete_records",
    "resolve_conflicts",
    "set_sync_status",
    "push_changes",
)


def run_daily_cycle(spark, base_folder, folder):
    jobs = get_registered_jobs()
    folders = [base_folder]
    for minute, job_name in enumerate(DAILY_JOBS):
        jobs[job_name](
            spark,
            list(folders),
            output=folder / job_name,
            as_of=NOW + timedelta(minutes=minute),
        )
        folders.append(folder / job_name)
    return Tables(spark, folders)


def test_changes_only_mode_produces_same_mirror_as_full_rewrite(
    spark, awkward, tmp_path
):
    changes_only_spark = spark.newSession()
    changes_only_spark.conf.set(CHANGES_ONLY_CONF, "true")
    rewritten_tables, incremental_tables = run_concurrently(
        spark,
        lambda: run_daily_cycle(spark, awkward, tmp_path / "whole"),
        lambda: run_daily_cycle(changes_only_spark, awkward, tmp_path / "changes"),
    )
    for table in MIRROR_TABLES:
        assert_same_rows(incremental_tables[table], rewritten_tables[table])
    for table in (*MIRROR_TABLES, "change_log", "sync_jobs"):
        assert set(index_by(rewritten_tables[table], "id")) > set(
            index_by(read_table(awkward, table), "id")
        )
    assert (
        len(read_table(tmp_path / "changes" / "delete_records", "leads.changed"))
        < rewritten_tables["leads"].count() / 2
    )
