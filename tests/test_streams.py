"""Tests that streaming results are independent of file arrival order, micro-batch boundaries and crashes."""

import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from hashlib import sha256
from random import Random

import pytest

from crmweave.operators.frames import create_literal_df
from crmweave.plans.activity import import_emails
from crmweave.plans.ingest import land_pages
from crmweave.plans.reports import dashboard_counts
from crmweave.sources.tables import Output, Tables
from crmweave.streaming.activity import stream_email_tracking, stream_visit_traffic
from crmweave.streaming.mirror import auto_sync_stream
from crmweave.streaming.prospects import stream_screen_prospects
from crmweave.streaming.upserts import UpsertedTable
from tests.support.stages import shuffle_rows_per_task
from tests.support.tables import (
    NOW,
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_file,
    write_tables,
)


def make_file_lander(source_dir, table, folder, parts):
    """Return a function that writes one of `parts` random splits of a table to the landing folder."""
    rows = read_table(source_dir, table)
    Random(0).shuffle(rows)

    def land_file(part):
        # Streams skip hidden files, so writing one and then renaming it prevents partial reads.
        hidden_path = folder / f"{table}.parquet" / f"_{part}.parquet"
        write_file(hidden_path, table, rows[part::parts])
        hidden_path.rename(hidden_path.with_name(f"{part}.parquet"))

    return land_file


@pytest.mark.parametrize(
    ("job", "table", "crash_at"),
    [
        (auto_sync_stream, "record_pages", "leads.upserts/0000000002.changes.parquet"),
        (stream_email_tracking, "record_pages", "batches/1/email_quarantine.parquet"),
        (
            stream_visit_traffic,
            "visit_feed",
            "hourly_traffic.upserts/0000000002.changes.parquet",
        ),
    ],
)
def test_crashes_and_late_files_do_not_change_the_result(
    spark, awkward, tmp_path, stop_before, job, table, crash_at
):
    land_file = make_file_lander(awkward, table, tmp_path / "landing", parts=4)

    def run_stream():
        return job(
            spark,
            [awkward, tmp_path / "landing"],
            output=tmp_path / "out",
            files_per_batch=1,
        )

    land_file(0)
    land_file(1)
    with stop_before(crash_at):
        run_stream()
    land_file(2)
    run_stream()
    land_file(3)
    assert_same_rows(run_stream(), job(spark, awkward))


def test_screening_resumes_after_crash_without_data_loss_or_duplicates(
    spark, awkward, tmp_path
):
    land_file = make_file_lander(awkward, "prospects", tmp_path / "landing", parts=2)
    output_dir = tmp_path / "out"
    land_file(0)
    stream_screen_prospects(spark, [awkward, tmp_path / "landing"], output=output_dir)
    # Simulate a crash after the batch was written but before it was committed to the checkpoint.
    for commit_file in (output_dir / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    land_file(1)
    result_df = stream_screen_prospects(
        spark, [awkward, tmp_path / "landing"], output=output_dir
    )
    assert_same_rows(result_df, stream_screen_prospects(spark, awkward))
    assert (output_dir / "screened_prospects.parquet" / "dedup_status=skipped").is_dir()


@pytest.mark.parametrize(
    ("job", "module", "options"),
    [
        (auto_sync_stream, "Leads", {"modules": ["leads"]}),
        (stream_email_tracking, "Emails", {}),
    ],
)
def test_appended_pages_are_streamed_across_restarts(
    spark, tmp_path, job, module, options
):
    existing_page = {
        "page_id": 1,
        "module_name": module,
        "fetched_at": NOW,
        "body": '{"data":[{"id":"old"}]}',
    }
    input_dirs = [
        write_tables(tmp_path / "base", record_pages=[existing_page], leads=[])
    ]
    for name, expected_ids in [
        ("new", {"old", "new"}),
        ("later, too", {"old", "new", "later, too"}),
    ]:
        (tmp_path / f"{name}.json").write_text(json.dumps({"data": [{"id": name}]}))
        land_pages(
            spark,
            input_dirs,
            output=tmp_path / name,
            path=str(tmp_path / f"{name}.json"),
            module_name=module,
        )
        input_dirs.append(tmp_path / name)
        assert (
            set(
                index_by(
                    job(spark, input_dirs, output=tmp_path / "out", **options),
                    "source_id",
                )
            )
            == expected_ids
        )
    with pytest.raises(FileExistsError):
        job(spark, input_dirs[1:], output=tmp_path / "out", **options)


def test_small_batch_does_not_rewrite_or_shuffle_stored_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    keys = [sha256(str(i).encode()).hexdigest() for i in range(10_000)]
    base_dir = write_tables(
        tmp_path / "base",
        leads=[{"id": i, "source_id": key} for i, key in enumerate(keys)],
    )

    def land_and_run(part, changed_keys):
        visits = [
            {
                "delivery_id": part * len(keys) + i,
                "source_id": key,
                "visited_time": NOW - timedelta(i % 40),
            }
            for i, key in enumerate(changed_keys)
        ]
        write_file(
            base_dir / "visit_feed.parquet" / f"{part}.parquet",
            "visit_feed",
            visits[: 2 if part else None],
        )
        body = json.dumps({"data": [{"id": key} for key in changed_keys[:10]]})
        page = {
            "page_id": part,
            "module_name": "Leads",
            "fetched_at": NOW,
            "body": body,
        }
        write_file(
            base_dir / "record_pages.parquet" / f"{part}.parquet",
            "record_pages",
            [page],
        )
        auto_sync_stream(
            session, base_dir, output=tmp_path / "mirror", modules=["leads"]
        )
        stream_visit_traffic(session, base_dir, output=tmp_path / "traffic")

    land_and_run(0, keys)
    with shuffle_rows_per_task(spark, tmp_path / "log") as stages:
        land_and_run(1, ["new", *keys[100:109]])
    assert max(map(sum, stages.values())) < 1_000
    assert re.search(
        r"PartitionFilters: \[visit_day#\w+ IN \(\d+,\d+,\d+\)",
        (tmp_path / "log" / "events").read_text(),
    )
    upserted_ids = index_by(
        read_table(tmp_path / "mirror" / "leads.upserts", "0000000002.changes"),
        "source_id",
        "id",
    )
    assert len(upserted_ids) == 10 and upserted_ids["new"] >= len(keys)
    assert (
        len(read_table(tmp_path / "traffic" / "visits.upserts", "0000000002.changes"))
        == 2
    )


def test_email_stream_continues_from_an_import(spark, awkward, tmp_path):
    imported_emails = index_by(
        import_emails(spark, awkward, output=tmp_path / "import"), "source_id"
    )
    write_file(tmp_path / "landing" / "record_pages.parquet", "record_pages", [])
    streamed_ids = set(
        index_by(
            stream_email_tracking(spark, [tmp_path / "import", tmp_path / "landing"]),
            "source_id",
        )
    )
    assert streamed_ids == set(imported_emails)


def test_batch_jobs_read_streaming_output(spark, awkward, tmp_path):
    streamed_df = auto_sync_stream(spark, awkward, output=tmp_path, modules=["leads"])
    counts = index_by(
        dashboard_counts(spark, [awkward, tmp_path]), "table_name", "synced_records"
    )
    assert (
        counts["leads"]
        == streamed_df.filter("deleted_at IS NULL AND sync_status = 'synced'").count()
    )


def test_upserted_table_across_snapshots_and_replays(spark, tmp_path):
    def create_df(values):
        return create_literal_df(spark, values.items(), "key string, value int")

    table = UpsertedTable(
        Output(spark, tmp_path),
        "counts",
        ["key"],
        create_df({}),
        batches_per_snapshot=3,
    )
    expected_states = [{"kept": 0, "a": 0}]
    table.start_from(create_df(expected_states[0]))
    for batch_id, key in enumerate(["a", None, "b", "a", None]):
        expected_states.append(expected_states[-1] | {key: batch_id + 1})
        table.upsert(batch_id, create_df({key: batch_id + 1}))
        table.upsert(batch_id, create_df({"replayed": 0}))
        assert index_by(table.read(), "key", "value") == expected_states[-1]
        assert index_by(table.read(batch_id), "key", "value") == expected_states[-2]
    assert (tmp_path / "counts.upserts" / "0000000003.snapshot.parquet").is_dir()


def test_active_stream_ingests_new_files_and_output_is_readable(
    spark, awkward, tmp_path
):
    land_file = make_file_lander(awkward, "visit_feed", tmp_path / "landing", parts=2)
    output_dir = tmp_path / "out"

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while not (
            output_dir / "hourly_traffic.upserts" / f"{count:010}.changes.parquet"
        ).exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    land_file(0)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_visit_traffic,
            spark,
            tmp_path / "landing",
            output=output_dir,
            every="1 second",
        )
        try:
            wait_for_batches(1)
            land_file(1)
            wait_for_batches(2)
            rows_while_active = collect_rows(
                Tables(spark, output_dir)["hourly_traffic"].filter("visits > 0")
            )
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(rows_while_active, stream_visit_traffic(spark, awkward))
    assert_same_rows(rows_while_active, stream_future.result())
